import math
from datetime import date
from itertools import combinations, permutations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    assert_rows_equal,
    make_clustered_edges,
    frame,
    make_graph,
    make_named_graphs,
    star,
    wheel,
)
from wedgework import Graph
from wedgework.operators import census, rankings, triangles


def test_shuffle_joins_match_brute_force(spark, no_broadcast):
    edges_by_graph = {
        "first": make_clustered_edges(1),
        "second": make_clustered_edges(2),
        "wheel": wheel(80),
    }
    graphs = make_named_graphs(spark, edges_by_graph)
    references = {name: ReferenceGraph(edges) for name, edges in edges_by_graph.items()}

    def build_expected_rows(get_rows):
        return [
            (name, *row)
            for name, reference in references.items()
            for row in get_rows(reference)
        ]

    assert_rows_equal(
        triangles.list_triangles(graphs),
        build_expected_rows(lambda reference: reference.triangles),
    )
    assert_rows_equal(
        triangles.local_clustering(graphs),
        build_expected_rows(ReferenceGraph.vertex_measures),
    )
    expected_support = build_expected_rows(
        lambda reference: [
            (*edge, len(reference.common(*edge))) for edge in reference.edges
        ]
    )
    assert_rows_equal(
        triangles.edge_support(graphs).select("name", "src", "dst", "triangles"),
        expected_support,
    )


VERTEX_STRATEGY = st.one_of(st.integers(-4, 4), st.integers(-2, 2), st.none())


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.tuples(VERTEX_STRATEGY, VERTEX_STRATEGY), min_size=20, max_size=60),
        min_size=15,
        max_size=15,
    )
)
def test_random_small_graphs_match_brute_force(spark, edge_lists):
    edges_by_graph = {str(index): edges for index, edges in enumerate(edge_lists)}
    expected = [
        (name, *row)
        for name, edges in edges_by_graph.items()
        for row in ReferenceGraph(edges).vertex_measures()
    ]
    assert_rows_equal(
        triangles.local_clustering(make_named_graphs(spark, edges_by_graph)), expected
    )


def test_forward_adjacency_lists_stay_short_with_hubs(spark):
    adjacency_df = (
        make_graph(spark, wheel(2000) + star(2000, hub=-1)).forward_lists().frame
    )
    assert adjacency_df.agg(F.max(F.size("neighbors"))).first()[0] <= 4


def test_regular_graph_has_no_outliers(spark):
    assert_rows_equal(
        rankings.clustering_outliers(make_graph(spark, combinations(range(6), 2))), []
    )


def test_directed_census_is_invariant_to_vertex_relabeling(spark):
    patterns = {
        "cycle": "ab bc ca",
        "transitive": "ab bc ac",
        "sends_both": "ab ba ca cb",
        "receives_both": "ab ba ac bc",
        "sends_and_receives": "ab ba ca bc",
        "two_mutual": "ab ba bc cb ac",
        "three_mutual": "ab ba bc cb ac ca",
    }
    edges = []
    for n_copies, pattern in enumerate(patterns.values(), 1):
        for order in list(permutations("abc")) * n_copies:
            id_offset = len(edges)
            edges += [
                (id_offset + order.index(src), id_offset + order.index(dst))
                for src, dst in pattern.split()
            ]
    expected = [
        (triangle_type, 6 * n_copies)
        for n_copies, triangle_type in enumerate(patterns, 1)
    ]
    assert_rows_equal(census.directed_triangle_census(frame(spark, edges)), expected)


def test_triangle_growth_uses_latest_edge_date(spark):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 5)
    dated_edges = [
        (1, 2, None),
        (1, 3, None),
        (2, 3, None),
        (2, 4, second_day),
        (3, 4, first_day),
    ]
    graph = Graph.from_edges(
        frame(spark, dated_edges, "src bigint, dst bigint, day date")
    )
    assert_rows_equal(
        census.triangle_growth(graph, "day"),
        [(first_day, 1, 0, 4, 1), (second_day, 1, 1, 5, 2)],
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_top_named_vertices_are_ranked_by_triangles_then_name_bytes(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    edges = [(" é", "b"), ("b\t", ""), ("", "é"), ("b", "B"), ("b", " b "), ("x", None)]
    top_df = rankings.top_named_vertices(
        frame(spark, edges, "src_name string, dst_name string")
    )
    assert_rows_equal(
        top_df,
        [
            (1, "", 2, 1, 1.0),
            (2, "b", 3, 1, 1 / 3),
            (3, "é", 2, 1, 1.0),
            (4, "B", 1, 0, None),
        ],
    )


def test_hub_removal_uses_full_graph_degrees(spark):
    effect_df = census.hub_removal_effect(make_graph(spark, wheel(10)), [3, 10])
    n_wedges = math.comb(10, 2) + 30
    assert_rows_equal(
        effect_df,
        [
            (3, 11, 0, 0, 0, None),
            (10, 1, 10, 10, 0, 0.0),
            (None, 0, 20, n_wedges, 10, 30 / n_wedges),
        ],
    )
