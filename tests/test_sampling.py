from collections import Counter
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tests.brute_force import ReferenceGraph, hoeffding_bound
from tests.helpers import (
    DIAMOND_EDGES,
    EXTREME_ID_EDGES,
    TINY_EDGES,
    assert_rows_equal,
    make_clustered_edges,
    frame,
    make_graph,
    make_named_graphs,
    star,
    wheel,
)
from wedgework import Binning, Graph
from wedgework.operators import (
    closure,
    estimates,
    local_estimates,
    sampling,
    triangle_sampling,
)


def test_large_budget_samples_every_wedge_once(spark):
    graphs = make_named_graphs(
        spark, {str(degree): star(degree) for degree in range(1, 30)}
    )
    wedges = sampling.sample_wedges(graphs).select("name", "end_a", "end_b")
    assert_rows_equal(
        wedges,
        [
            (str(d), *pair)
            for d in range(1, 30)
            for pair in combinations(range(1, d + 1), 2)
        ],
    )


def test_estimates_are_exact_when_bins_fit_budget(spark, no_broadcast):
    edges_by_name = {
        "tiny": TINY_EDGES,
        "extreme ids": EXTREME_ID_EDGES,
        "clustered": make_clustered_edges(3),
        "matching": [(1, 2)],
    }
    expected = []
    for name, reference in (
        (name, ReferenceGraph(edges)) for name, edges in edges_by_name.items()
    ):
        expected += [
            (name, b, n, n, clustering, float(t), hoeffding_bound(n))
            for b, (n, clustering, t) in reference.profile.items()
        ]
        n, t = sum(reference.wedges.values()), len(reference.triangles)
        expected.append((name, None, n, n, 3 * t / n if n else None, float(t), None))
    assert_rows_equal(
        estimates.profile_report(make_named_graphs(spark, edges_by_name)), expected
    )


def test_wedges_are_classified_by_vertex_count_in_bin(spark):
    assert_rows_equal(
        estimates.sample_wedge_tallies(make_graph(spark, TINY_EDGES)),
        [(2, 4, 2, 0, 2, 0, 4), (3, 3, 2, 1, 0, 0, 3)],
    )
    single_bin_graph = make_graph(spark, DIAMOND_EDGES, binning=Binning(tau=2))
    assert_rows_equal(
        estimates.sample_wedge_tallies(single_bin_graph), [(2, 8, 2, 0, 0, 6, 8)]
    )


def test_sampling_and_closure_check_can_run_separately(spark):
    graph = make_graph(spark, TINY_EDGES)
    flagged_wedges = closure.flag_closed_wedges(graph, sampling.sample_wedges(graph))
    assert_rows_equal(
        flagged_wedges.where("closed").select("center", "end_a", "end_b"),
        [(2, 3, 4), (3, 2, 4), (4, 2, 3)],
    )


def test_graph_without_wedges(spark):
    graph = make_graph(spark, [(1, 2), (3, 4)])
    assert_rows_equal(estimates.approx_totals(graph), [(0, 0, None, 0.0, 0)])
    assert_rows_equal(
        local_estimates.estimate_average_clustering(graph), [(0, 0, None, None)]
    )
    assert_rows_equal(
        triangle_sampling.adaptive_triangle_estimate(graph), [(0, 0, 0.0, 0.0, 0.0)]
    )
    assert_rows_equal(triangle_sampling.sample_triangles(graph), [])


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, request):
    def collect_sample(edges_df, seed=1):
        return set(
            sampling.sample_wedges(Graph.from_links(edges_df), 20, seed).collect()
        )

    edges = make_clustered_edges(4)
    baseline = collect_sample(frame(spark, edges))
    assert collect_sample(frame(spark, edges), seed=2) != baseline
    request.getfixturevalue("no_broadcast")
    assert (
        collect_sample(
            frame(spark, [edge[::-1] for edge in reversed(edges * 2)]).repartition(5)
        )
        == baseline
    )


def test_wedge_sampling_is_uniform_within_bin(spark):
    """Measure sampling frequencies over independent copies of a graph whose degree-4 and degree-6 centers share a bin."""
    n_copies = 1500
    budget = 8
    edges = star(4) + star(6, hub=-1)
    graphs = make_named_graphs(
        spark, dict.fromkeys(map(str, range(n_copies)), edges), binning=Binning(tau=2)
    )
    sampled_wedges = sampling.sample_wedges(graphs, budget).where("center <= 0")
    counts = Counter(sampled_wedges.select("center", "end_a", "end_b").collect())
    assert list(counts.values()) == pytest.approx(
        [n_copies * budget / 21] * 21, rel=0.13
    )


def test_error_bounds_hold_when_half_of_hub_neighbors_form_clique(spark):
    """Correlated samples that share a neighbor would estimate a coefficient near 0 or 1/2 instead of the true 1/4."""
    edges = star(400) + list(combinations(range(1, 201), 2))
    graphs = Graph.from_edges(
        frame(spark, edges).selectExpr("explode(sequence(1, 30)) AS copy", "*"),
        ["copy"],
    )
    expected = ReferenceGraph(edges).clustering(0)
    for budget in (30, 300):
        hub_rows = (
            estimates.approx_clustering_by_bin(graphs, budget)
            .where("bin = 400")
            .collect()
        )
        assert [row.n_samples for row in hub_rows] == [budget] * 30
        assert all(
            abs(row.clustering - expected) <= hoeffding_bound(budget)
            for row in hub_rows
        )
        assert abs(
            sum(row.clustering for row in hub_rows) / 30 - expected
        ) <= hoeffding_bound(30 * budget)


def test_bloom_filters_preserve_small_sample_of_large_graph(spark, request):
    graph = make_graph(spark, wheel(3000))
    expected = estimates.approx_triangles_by_bin(graph, 50).collect()
    request.getfixturevalue("no_broadcast")
    assert_rows_equal(estimates.approx_triangles_by_bin(graph, 50), expected)


@pytest.fixture(scope="module")
def few_triangles(spark):
    """Return the disjoint union of a dense, triangle-free bipartite graph and a wheel with 3000 triangles."""
    return make_graph(
        spark,
        wheel(3000)
        + [(-left, -100 - right) for left in range(1, 51) for right in range(40)],
    )


def test_adaptive_estimate_samples_until_target_precision(few_triangles):
    (row,) = triangle_sampling.adaptive_triangle_estimate(
        few_triangles, precision=0.2
    ).collect()
    assert 0.8 * row.estimate <= row.lower < 3000 < row.upper <= 1.2 * row.estimate
    assert 3000 < row.n_samples < few_triangles.forward_lists().figures["n_pairs"]


def test_adaptive_estimate_is_exact_when_all_wedges_are_sampled(spark):
    square = [(1, 2), (2, 3), (3, 4), (1, 4)]
    assert_rows_equal(
        triangle_sampling.adaptive_triangle_estimate(make_graph(spark, square)),
        [(4, 1, 0.0, 0.0, 0.0)],
    )
    assert_rows_equal(
        triangle_sampling.adaptive_triangle_estimate(make_graph(spark, DIAMOND_EDGES)),
        [(8, 2, 2.0, 2.0, 2.0)],
    )


def test_triangle_sampling_retries_until_requested_size(few_triangles):
    sample = triangle_sampling.sample_triangles(few_triangles, 200).collect()
    assert (
        len({row[:3] for row in sample} & ReferenceGraph(wheel(3000)).triangles)
        == len(sample)
        == 200
    )
    assert {row[3:] for row in sample} == {(3, 3000)}


def test_rejects_invalid_parameters(few_triangles):
    with pytest.raises(ValueError):
        sampling.sample_wedge_centers(few_triangles, budget=0)
    with pytest.raises(ValueError):
        triangle_sampling.adaptive_triangle_estimate(few_triangles, precision=0)


def test_undersized_neighbor_pool_fails_job(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_POOL_PER_SAMPLE", 0)
    with pytest.raises(PySparkException, match="short of its quota"):
        sampling.sample_wedges(make_graph(spark, star(500))).collect()


def test_undersized_shortlist_fails_job(few_triangles, monkeypatch):
    monkeypatch.setattr(local_estimates, "_SHORTLIST_MARGIN", -150)
    with pytest.raises(PySparkException, match="too short"):
        local_estimates.estimate_average_clustering(few_triangles, 100).collect()
