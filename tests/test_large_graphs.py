"""Tests of shuffle volume for graphs that are too large to process in a single task."""

import random
from itertools import combinations
from tests.helpers import (
    assert_rows_equal,
    make_clustered_edges,
    collect_plan_metrics,
    frame,
    make_graph,
    make_named_graphs,
    wheel,
)
from wedgework.operators import bit_matrix, joins
from wedgework.operators.closure import flag_closed_wedges, tally_wedges
from wedgework.operators.estimates import sample_wedge_tallies
from wedgework.operators.sampling import sample_wedges
from wedgework.sources.edge_files import load_graphs, write_edge_list
from wedgework.sources.tables import LINK_SCHEMA

NEAR_CLIQUE = [pair for pair in combinations(range(120), 2) if sum(pair) % 7]


def measure_edge_shuffle_bytes(edges_df):
    """Return the size in bytes of one full shuffle of the edges."""
    return collect_plan_metrics(edges_df.repartition(*edges_df.columns)).shuffled_bytes


def test_loading_edge_files_shuffles_only_edges(
    spark, monkeypatch, tmp_path, record_costs
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 2000)
    rows = [
        (name, *edge)
        for name in ("", "named")
        for edge in [*NEAR_CLIQUE, (9, 4), (4, 9), (7, 7)]
    ]
    write_edge_list(
        frame(spark, rows, f"name string, {LINK_SCHEMA}"), str(tmp_path), ["name"]
    )
    recorded_metrics = record_costs()
    loaded = load_graphs(spark, str(tmp_path), "name string")
    assert loaded.rows == 2 * len(NEAR_CLIQUE)
    assert_rows_equal(
        loaded.frame, [(name, *edge) for name in ("", "named") for edge in NEAR_CLIQUE]
    )
    assert (
        sum(metrics.shuffled_bytes for metrics in recorded_metrics)
        / measure_edge_shuffle_bytes(loaded.frame)
        < 1
    )


def test_wedge_sampling_shuffles_arcs_without_extra_columns(spark):
    graph = make_graph(spark, NEAR_CLIQUE)
    assert (
        collect_plan_metrics(sample_wedges(graph)).shuffled_bytes
        / measure_edge_shuffle_bytes(graph.edges)
        < 2.5
    )


def test_degree_join_shuffles_only_closed_wedge_endpoints(spark, no_broadcast):
    rng = random.Random(1)
    graph = make_graph(spark, [rng.sample(range(2000), 2) for _ in range(20_000)])
    assert (
        collect_plan_metrics(sample_wedge_tallies(graph, budget=300)).shuffled_bytes
        / measure_edge_shuffle_bytes(graph.edges)
        < 6
    )


def test_wedge_counts_are_unchanged_when_bin_lookup_is_deferred(spark, request):
    graph = make_graph(
        spark, [*make_clustered_edges(6), *combinations(range(1000, 1006), 2)]
    )
    expected = tally_wedges(
        flag_closed_wedges(graph, sample_wedges(graph, budget=50))
    ).collect()
    assert all(
        any(row[f"q{wedge_type}"] for row in expected) for wedge_type in range(4)
    )
    request.getfixturevalue("no_broadcast")
    assert graph.hubs("id")
    assert_rows_equal(sample_wedge_tallies(graph, budget=50).drop("n_wedges"), expected)


def test_bit_matrix_strip_replication_is_sized_per_graph(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    graphs = make_named_graphs(
        spark,
        {"large": wheel(3000)} | {f"small {index}": wheel(100) for index in range(30)},
    )
    support_df = bit_matrix.edge_triangles(graphs)
    assert_rows_equal(support_df.groupBy("triangles").count(), [(1, 6000), (2, 6000)])
    assert (
        collect_plan_metrics(support_df).shuffled_bytes
        / measure_edge_shuffle_bytes(graphs.edges)
        < 4
    )
