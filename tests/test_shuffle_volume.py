"""Check operator shuffle volume when a graph has too many vertices to broadcast."""

import math
import random
from datetime import datetime
from decimal import Decimal
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from tests.helpers import (
    DIRTY_EDGES,
    assert_rows_equal,
    make_clustered_edges,
    collect_plan_metrics,
    get_executed_plan,
    frame,
    make_graph,
    largest_task_share,
    star,
)
from wedgework.incremental.keyed_table import BUCKET_ROWS_CONF
from wedgework.incremental.views import AdjacencyView
from wedgework.operators import four_vertices, joins
from wedgework.operators.edges import simplify
from wedgework.operators.four_vertices import four_vertex_census, vertex_four_cycles
from wedgework.operators.link_prediction import open_wedge_suggestions
from wedgework.operators.local_estimates import estimate_local_clustering
from wedgework.operators.rewiring import pair_stubs_randomly
from wedgework.operators.triangles import edge_support, list_triangles, triangle_count
from wedgework.plans.maintenance import store_graph, update_vertex_triangles
from wedgework.sources.matched import DEGREE_PROFILE_SCHEMA, generate_matched_graph
from wedgework.sources.tables import EVENT_SCHEMA
from wedgework.storage.scratch import materialize


@pytest.fixture
def few_broadcast(spark):
    """Lower the broadcast threshold to fit the degrees of only 40 vertices."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "960")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_random_cliques(n_cliques, size):
    ids = random.Random(0).sample(range(1 << 30), n_cliques * size)
    return [
        pair
        for start in range(0, len(ids), size)
        for pair in combinations(ids[start : start + size], 2)
    ]


def measure_edge_shuffle_bytes(graph):
    """Return the size in bytes of a single shuffle of all edges."""
    return collect_plan_metrics(graph.edges.repartition("src", "dst")).shuffled_bytes


def test_triangle_count_builds_adjacency_lists_in_one_edge_shuffle(
    spark, few_broadcast, record_costs
):
    graph = make_graph(spark, make_random_cliques(100, 20))
    costs = record_costs()
    assert_rows_equal(triangle_count(graph), [(100 * 1140,)])
    assert (
        max(cost.shuffled_bytes for cost in costs) / measure_edge_shuffle_bytes(graph)
        < 1.6
    )


def test_suggestions_weight_and_select_arcs_in_one_pass(
    spark, no_broadcast, record_costs
):
    missing_edge, *edges = make_random_cliques(100, 20)
    graph = make_graph(spark, edges)
    costs = record_costs()
    assert_rows_equal(
        open_wedge_suggestions(graph), [(*sorted(missing_edge), 18, 18 / 19)]
    )
    selection_costs = costs[: 1 + [cost.rows for cost in costs].index(2 * len(edges))]
    assert (
        sum(cost.shuffled_bytes for cost in selection_costs)
        / measure_edge_shuffle_bytes(graph)
        < 5.2
    )


def test_four_cycle_count_avoids_per_wedge_shuffle(spark, no_broadcast, record_costs):
    graph = make_graph(spark, make_random_cliques(30, 40))
    costs = record_costs()
    cycles = vertex_four_cycles(graph)
    assert (
        sum(cost.shuffled_bytes for cost in [*costs, collect_plan_metrics(cycles)])
        / measure_edge_shuffle_bytes(graph)
        < 14
    )
    assert_rows_equal(cycles.drop("id"), [(39, 3 * math.comb(39, 3))] * 1200)


def test_four_cycle_count_combines_low_and_high_degree_vertices(spark, monkeypatch):
    monkeypatch.setattr(four_vertices, "_BUNDLED_DEGREE", 8)
    graph = make_graph(spark, make_clustered_edges(2))
    adjacency = {}
    for vertex, neighbor in graph.arcs.collect():
        adjacency.setdefault(vertex, set()).add(neighbor)
    expected = [
        (
            v,
            sum(
                math.comb(len(adjacency[v] & adjacency[w]), 2)
                for w in adjacency
                if w != v
            ),
        )
        for v in adjacency
    ]
    assert_rows_equal(vertex_four_cycles(graph).drop("degree"), expected)


def test_edge_support_avoids_degree_joins(spark, few_broadcast):
    support = edge_support(make_graph(spark, make_random_cliques(100, 5)))
    assert get_executed_plan(support).count("Join") == 1
    assert_rows_equal(support.drop("src", "dst"), [(4, 4, 3, 1.0)] * 1000)


@pytest.mark.parametrize(
    "links",
    [make_clustered_edges(4), [*combinations(range(70), 2), *star(200)]],
    ids=["hubs", "grid"],
)
def test_edge_support_matches_with_and_without_broadcast_degrees(spark, request, links):
    expected = edge_support(make_graph(spark, links)).collect()
    request.getfixturevalue("few_broadcast")
    assert_rows_equal(edge_support(make_graph(spark, links)), expected)


def test_local_estimates_avoid_per_wedge_shuffle(spark, no_broadcast):
    rng = random.Random(1)
    ids = rng.sample(range(1 << 30), 6000)
    graph = make_graph(spark, [rng.sample(ids, 2) for _ in range(36_000)])
    assert (
        collect_plan_metrics(estimate_local_clustering(graph)).shuffled_bytes
        / measure_edge_shuffle_bytes(graph)
        < 14
    )


def test_local_estimates_match_with_and_without_broadcast(spark, request):
    graph = make_graph(spark, make_clustered_edges(6))
    expected = estimate_local_clustering(graph, per_vertex=10).collect()
    request.getfixturevalue("no_broadcast")
    assert graph.hubs("id")
    assert_rows_equal(estimate_local_clustering(graph, per_vertex=10), expected)


def test_random_pairing_does_not_store_random_key_per_stub(spark):
    n_stubs = 20_000
    edges_df = pair_stubs_randomly(
        spark.range(n_stubs).selectExpr("xxhash64(id) AS draw", "id"), n_stubs, seed=1
    )
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in edges_df.inputFiles())
        < 8 * n_stubs
    )
    assert sorted(endpoint for edge in edges_df.collect() for endpoint in edge) == list(
        range(n_stubs)
    )


def test_matched_graph_materializes_each_edge_once(spark, record_costs):
    profile = frame(spark, [(20, 500, 0.2)], DEGREE_PROFILE_SCHEMA)
    costs = record_costs()
    graph = generate_matched_graph(profile, corrections=0)
    assert (
        graph.edges.where("src < dst").distinct().count()
        == graph.edge_table.rows
        > 4900
    )
    assert sum(cost.rows for cost in costs) / graph.edge_table.rows < 1.5


def test_sparse_ids_are_stored_with_low_overhead(spark):
    ids = materialize(
        spark.range(100_000).selectExpr("pmod(xxhash64(id), shiftleft(1L, 40)) AS id")
    )
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in ids.frame.inputFiles())
        / ids.rows
        < 6.5
    )


def test_census_avoids_per_wedge_and_per_triangle_shuffle(spark, few_broadcast):
    graph = make_graph(spark, make_random_cliques(100, 20))
    census = four_vertex_census(graph)
    assert_rows_equal(
        census.where("n_induced > 0").drop("n_copies"),
        [("clique", Decimal(100 * math.comb(20, 4)))],
    )
    assert (
        collect_plan_metrics(census).shuffled_bytes / measure_edge_shuffle_bytes(graph)
        < 10
    )


def test_large_batch_writes_arcs_once_and_updates_triangle_counts(
    spark, no_broadcast, tmp_path, record_costs
):
    edges = make_random_cliques(20, 5)
    spark.conf.set(BUCKET_ROWS_CONF, 100)
    try:
        store = store_graph(frame(spark, edges), str(tmp_path))
        costs = record_costs()
        AdjacencyView(store).refresh()
    finally:
        spark.conf.unset(BUCKET_ROWS_CONF)
    assert [cost.rows for cost in costs] == [2 * len(edges)]
    now = datetime(2025, 3, 1)
    removed_edges = edges[::10]
    events = frame(
        spark,
        [
            (event_id, now, now, "remove", *edge)
            for event_id, edge in enumerate(removed_edges)
        ],
        EVENT_SCHEMA,
    )
    assert_rows_equal(
        update_vertex_triangles(store, events).drop("id"),
        [(6, 0, 3, 3)] * 40 + [(6, 0, 1, 5)] * 60,
    )


def test_simplify_bounds_task_size_for_materialized_edges(spark, monkeypatch):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 1000)
    raw_edges = [
        *star(20_000),
        *[(7, 3)] * 20_000,
        *make_random_cliques(100, 20),
        *DIRTY_EDGES,
    ]
    edges_df = simplify(materialize(frame(spark, raw_edges)))
    assert "Aggregate" not in get_executed_plan(edges_df).partition("Exchange")[2]
    assert largest_task_share(edges_df) < 1 / 8
    assert_rows_equal(
        edges_df,
        {
            tuple(sorted(edge))
            for edge in raw_edges
            if None not in edge and edge[0] != edge[1]
        },
    )
