import math
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    assert_rows_equal,
    make_clustered_edges,
    get_executed_plan,
    make_named_graphs,
    star,
    wheel,
)
from wedgework.operators import bit_matrix, triangles


def test_bit_matrix_counts_triangles_across_graphs_with_hubs_and_multiple_strips(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(bit_matrix, "is_dense", lambda graph: True)
    edges_by_name = {
        "wheel": wheel(2500),
        "star": star(30),
        "groups": make_clustered_edges(3),
    }
    graphs = make_named_graphs(spark, edges_by_name)
    references = {name: ReferenceGraph(rows) for name, rows in edges_by_name.items()}
    triangles_per_vertex = {
        (name, vertex): 0
        for name, reference in references.items()
        for vertex in reference.degree
    }
    triangles_per_edge = {
        tuple(edge): 0 for edge in graphs.edges.select("name", "src", "dst").collect()
    }
    for name, reference in references.items():
        for a, b, c in map(sorted, reference.triangles):
            for vertex, opposite_edge in ((a, (b, c)), (b, (a, c)), (c, (a, b))):
                triangles_per_vertex[name, vertex] += 1
                triangles_per_edge[name, *opposite_edge] += 1

    assert_rows_equal(
        triangles.vertex_triangles(graphs),
        [(*key, count) for key, count in triangles_per_vertex.items()],
    )
    support_df = triangles.edge_support(graphs).select(
        "name", "src", "dst", "triangles"
    )
    assert_rows_equal(
        support_df, [(*key, count) for key, count in triangles_per_edge.items()]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_mixed_input_uses_bit_matrix_for_dense_and_adjacency_lists_for_sparse_graphs(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    n, n_spokes = 520, 3000
    graphs = make_named_graphs(
        spark,
        {
            "full": list(combinations(range(n), 2)),
            "wheel": wheel(n_spokes),
            "star": star(9),
        },
    )
    dense, sparse = bit_matrix.split_by_density(graphs)
    assert not bit_matrix.is_dense(graphs)
    assert (dense.edge_table.rows, sparse.edge_table.rows) == (
        math.comb(n, 2),
        2 * n_spokes + 9,
    )

    totals_df = triangles.triangle_count(graphs)
    assert "bit_count" in get_executed_plan(
        totals_df
    ) and "array_intersect" in get_executed_plan(totals_df)
    assert_rows_equal(
        totals_df, [("full", math.comb(n, 3)), ("wheel", n_spokes), ("star", 0)]
    )
    assert_rows_equal(
        triangles.vertex_triangles(graphs).groupBy("name", "triangles").count(),
        [
            ("full", math.comb(n - 1, 2), n),
            ("wheel", n_spokes, 1),
            ("wheel", 2, n_spokes),
            ("star", 0, 10),
        ],
    )
    assert_rows_equal(
        triangles.edge_support(graphs).groupBy("name", "triangles").count(),
        [
            ("full", n - 2, math.comb(n, 2)),
            ("wheel", 2, n_spokes),
            ("wheel", 1, n_spokes),
            ("star", 0, 9),
        ],
    )
