from tests.helpers import DIRTY_EDGES, assert_rows_equal, frame, star
from wedgework.operators import degrees, edges


def test_simplify(spark):
    simplified_df = edges.simplify(frame(spark, DIRTY_EDGES))
    assert_rows_equal(simplified_df, [(0, 1), (1, 2), (1, 3), (2, 3)])
    assert_rows_equal(edges.simplify(simplified_df), simplified_df.collect())


def test_symmetrize_does_not_deduplicate(spark):
    symmetric_df = edges.symmetrize(frame(spark, [(1, 2), (2, 1), (3, 3), (4, None)]))
    assert_rows_equal(symmetric_df, [(1, 2), (1, 2), (2, 1), (2, 1), (3, 3), (3, 3)])


def test_vertices_include_self_loops_and_edges_with_one_null_endpoint(spark):
    assert_rows_equal(
        edges.vertices(frame(spark, DIRTY_EDGES)), [(vertex,) for vertex in range(6)]
    )


def test_reciprocal_edges(spark):
    assert_rows_equal(
        edges.reciprocal_edges(frame(spark, DIRTY_EDGES)),
        [(0, 1), (1, 0), (1, 2), (2, 1), (4, 4)],
    )


def test_collapse_reciprocal_handles_zero_id_and_heavily_duplicated_edges(spark):
    edges_df = frame(spark, DIRTY_EDGES + [(2, 1)] * 5000 + [(9, 8)] * 5000)
    expected = [(0, 1), (1, 2), (1, 2), (1, 3), (3, 2), (4, 4)] + [(9, 8)] * 5000
    assert_rows_equal(edges.collapse_reciprocal(edges_df), expected)


def test_audit_accounts_for_every_row(spark):
    assert_rows_equal(
        edges.audit_links(frame(spark, DIRTY_EDGES)), [(11, 3, 1, 1, 2, 4, 4, 0.5)]
    )
    assert_rows_equal(
        edges.audit_links(frame(spark, [])), [(0, 0, 0, 0, 0, 0, 0, None)]
    )


def compute_bins_with_total(spark, edge_rows):
    binned_df = degrees.with_degree_bin(degrees.degrees(frame(spark, edge_rows)))
    return degrees.with_total_wedges(degrees.wedges_per_bin(binned_df))


def test_wedge_counts_do_not_overflow_32_bits(spark):
    n_wedges = 100_000 * 99_999 // 2
    assert_rows_equal(
        compute_bins_with_total(spark, star(100_000)),
        [(1, 100_000, 0), (1011, 1, n_wedges), (None, 100_001, n_wedges)],
    )


def test_empty_graph_returns_only_totals_row(spark):
    assert_rows_equal(compute_bins_with_total(spark, []), [(None, 0, 0)])
