import math
from itertools import combinations, product

import pytest

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    DIAMOND_EDGES,
    assert_rows_equal,
    make_clustered_edges,
    frame,
    make_graph,
    star,
)
from wedgework.operators import closure, link_prediction, neighbors

pytestmark = pytest.mark.usefixtures("no_broadcast")

LINKS = make_clustered_edges(5)
REFERENCE_GRAPH = ReferenceGraph(LINKS)


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph(spark, LINKS)


def test_neighbor_lists_are_paginated_in_id_order(spark, graph):
    centers_df = frame(
        spark,
        [
            (vertex,)
            for vertex in [
                *REFERENCE_GRAPH.degree,
                *REFERENCE_GRAPH.degree,
                None,
                10**9,
            ]
        ],
        "id bigint",
    )
    expected = []
    for vertex, neighbor_ids in REFERENCE_GRAPH.neighbors.items():
        for start in range(0, len(neighbor_ids), 5):
            page = sorted(neighbor_ids)[start : start + 5]
            expected.append(
                (
                    vertex,
                    start // 5,
                    page,
                    [REFERENCE_GRAPH.degree[neighbor] for neighbor in page],
                )
            )
    assert_rows_equal(
        neighbors.neighbor_lists(graph, centers_df, page_size=5), expected
    )


def test_edge_triplets_keep_edges_without_attributes(spark):
    attributes_df = frame(
        spark, [(0, "Hub "), (1, None), (9, "unused")], "id bigint, segment string"
    )
    triplets_df = neighbors.edge_triplets(make_graph(spark, star(2)), attributes_df)
    assert_rows_equal(
        triplets_df, [(0, leaf, 2, 2, "Hub ", 1, 1, None) for leaf in (1, 2)]
    )


def test_validate_probes_classifies_all_vertex_combinations(spark):
    wedges = [*product([1, 2, 3, 4, 99, None], repeat=3), *[(2, 1, 3)] * 100]
    probes = [(probe_id, *wedge) for probe_id, wedge in enumerate(wedges)]
    is_adjacent = ReferenceGraph(DIAMOND_EDGES).adjacent
    expected = [
        (
            n,
            c,
            a,
            b,
            a != b and is_adjacent(c, a) and is_adjacent(c, b),
            is_adjacent(a, b),
        )
        for n, c, a, b in probes
    ]
    probes_df = frame(
        spark, probes, "probe_id bigint, center bigint, end_a bigint, end_b bigint"
    )
    diamond = make_graph(spark, DIAMOND_EDGES)
    assert_rows_equal(closure.validate_probes(diamond, probes_df), expected)
    assert_rows_equal(
        closure.tally_wedges(closure.get_valid_probe_wedges(diamond, probes_df)),
        [(2, 0, 2, 0, 0, 2), (3, 2, 0, 4, 0, 6)],
    )


def test_link_scores_match_brute_force(spark, graph):
    pairs = list(combinations([*sorted(REFERENCE_GRAPH.degree), 10**9, 10**9 + 1], 2))
    expected = []
    for src, dst in pairs:
        common_neighbors = REFERENCE_GRAPH.common(src, dst)
        union_size = (
            REFERENCE_GRAPH.degree.get(src, 0)
            + REFERENCE_GRAPH.degree.get(dst, 0)
            - len(common_neighbors)
        )
        adamic_adar = math.fsum(
            1 / math.log(REFERENCE_GRAPH.degree[vertex]) for vertex in common_neighbors
        )
        jaccard = len(common_neighbors) / union_size if union_size else None
        expected.append(
            (
                src,
                dst,
                REFERENCE_GRAPH.adjacent(src, dst),
                len(common_neighbors),
                jaccard,
                adamic_adar,
            )
        )
    scores_df = link_prediction.link_scores(graph, frame(spark, pairs))
    assert_rows_equal(
        scores_df.select(
            "src", "dst", "adjacent", "common_neighbors", "jaccard", "discounted"
        ),
        expected,
    )


@pytest.mark.parametrize("min_score", [0.0501, link_prediction.DEFAULT_MIN_SCORE])
def test_suggestions_include_all_pairs_above_min_score(graph, min_score):
    expected = []
    for pair in (
        set(combinations(sorted(REFERENCE_GRAPH.degree), 2)) - REFERENCE_GRAPH.edges
    ):
        score = sum(
            1 / REFERENCE_GRAPH.degree[vertex]
            for vertex in REFERENCE_GRAPH.common(*pair)
        )
        if score > min_score:
            expected.append((*pair, len(REFERENCE_GRAPH.common(*pair)), score))
    assert expected
    assert_rows_equal(
        link_prediction.open_wedge_suggestions(graph, min_score), expected
    )


def test_suggestions_do_not_enumerate_hub_wedges(spark):
    """About ten billion wedges are centered on the two hubs, too many to enumerate."""
    two_hub_graph = make_graph(spark, star(100_000) + star(100_000, hub=-1))
    assert_rows_equal(
        link_prediction.open_wedge_suggestions(two_hub_graph),
        [(-1, 0, 100_000, 50_000.0)],
    )
