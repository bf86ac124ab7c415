import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    DIAMOND_EDGES,
    EXTREME_ID_EDGES,
    TINY_EDGES,
    assert_rows_equal,
    make_graph,
    make_named_graphs,
    star,
)
from wedgework.operators.components import connected_components
from wedgework.operators.rewiring import rewired_links, shuffled_baseline

BOW_TIE_EDGES = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)]
BOOK_EDGES = [(-1, 0), *star(30), *star(30, hub=-1), (1, 2)]
SMALL_GRAPHS = {
    "tiny": TINY_EDGES,
    "diamond": DIAMOND_EDGES,
    "bow tie": BOW_TIE_EDGES,
    "book": BOOK_EDGES,
    "extreme ids": EXTREME_ID_EDGES,
}


@pytest.fixture(scope="module")
def small_graphs(spark):
    return make_named_graphs(spark, SMALL_GRAPHS)


def expected_rows(get_rows):
    return [
        (name, *row)
        for name, edges in SMALL_GRAPHS.items()
        for row in get_rows(ReferenceGraph(edges))
    ]


def test_connected_components_with_long_path_and_disjoint_subgraphs(spark):
    edges = [*pairwise(range(100, 1100)), *TINY_EDGES, *EXTREME_ID_EDGES]
    assert_rows_equal(
        connected_components(make_graph(spark, edges).edge_table),
        ReferenceGraph(edges).components().items(),
    )


def test_rewiring_preserves_degrees_and_pairs_stubs_uniformly(spark):
    """The hub has half of the stubs, so about a quarter of the edges should be self-loops on it."""
    edges = rewired_links(make_graph(spark, star(4000)), urn_size=9).collect()
    assert (
        Counter(endpoint for edge in edges for endpoint in edge)
        == ReferenceGraph(star(4000)).degree
    )
    assert edges.count((0, 0)) == pytest.approx(1000, abs=80)


@pytest.mark.parametrize("operator", [shuffled_baseline])
def test_empty_graph_returns_no_rows(spark, operator):
    assert_rows_equal(operator(make_graph(spark, [])), [])
