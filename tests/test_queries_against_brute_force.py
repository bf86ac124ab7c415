"""Check queries with no SQL equivalent against brute force: exact results must match, estimates must be within bounds."""

import math
from collections import Counter, defaultdict
from statistics import fmean, linear_regression

import numpy as np
import pytest

from tests.brute_force import ReferenceGraph, area_under_curve, hoeffding_bound
from tests.helpers import assert_rows_equal, connect_duckdb, frame
from wedgework.queries import (
    changes,
    cleaning,
    degree_tables,
    edge_lists,
    estimated,
    exact,
    learned,
    synthetic,
)

SAMPLE_BUDGET = 10_000


@pytest.fixture(scope="module")
def select(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def network(select):
    return ReferenceGraph(select("SELECT src, dst FROM raw_edges"))


@pytest.fixture(scope="module")
def trials(select):
    rows = select(
        "SELECT trial_id, family, list((src, dst)) FROM trial_edges WHERE src <> dst GROUP BY ALL"
    )
    return {
        (trial_id, family): ReferenceGraph(edges) for trial_id, family, edges in rows
    }


@pytest.fixture(scope="module")
def larger_network(larger_dir):
    return ReferenceGraph(connect_duckdb(larger_dir).sql("FROM raw_edges").fetchall())


def assert_sample_size(n_samples, n_wedges, budget=SAMPLE_BUDGET):
    assert (
        n_samples == n_wedges
        if n_wedges <= budget
        else abs(n_samples - budget) <= 6 * math.sqrt(budget)
    )


def assert_within_error_bounds(normalized_errors):
    """Assert that few errors exceed the 99% bound and none exceeds twice that. Errors are given as multiples of the bound."""
    assert max(normalized_errors, default=0) <= 2
    assert (
        sum(error > 1 for error in normalized_errors)
        <= 2 + len(normalized_errors) / 100
    )


def assert_profile(rows, graph):
    assert sorted(row.bin for row in rows) == sorted(graph.profile)
    normalized_errors = []
    for row in rows:
        n_wedges, clustering, triangles = graph.profile[row.bin]
        assert row.n_wedges == n_wedges
        assert_sample_size(row.n_samples, n_wedges)
        abs_error = max(
            abs(row.clustering - clustering), abs(row.triangles - triangles) / n_wedges
        )
        if "error" in row:
            assert row.error == pytest.approx(hoeffding_bound(row.n_samples))
        if n_wedges <= SAMPLE_BUDGET or clustering == 0:
            assert abs_error < 1e-12
        assert (
            abs_error
            <= 6 * math.sqrt(clustering * (1 - clustering) / row.n_samples)
            + 12 / row.n_samples
        )
        normalized_errors.append(abs_error / hoeffding_bound(row.n_samples))
    assert_within_error_bounds(normalized_errors)


def assert_report(rows, graph):
    *bins, totals = rows
    assert [row.bin for row in bins] == sorted(graph.profile)
    assert_profile(bins, graph)
    n_closed = sum(row.n_wedges * row.clustering for row in bins)
    n_wedges = sum(graph.wedges.values())
    n_samples = sum(row.n_samples for row in bins)
    assert_rows_equal(
        [totals], [(None, n_wedges, n_samples, n_closed / n_wedges, n_closed / 3, None)]
    )


def triangle_tolerance(graph):
    """Return six standard deviations of the estimated total, plus a few samples' weight for bins with few closed wedges."""
    sampled_bins = [
        (n, clustering)
        for n, clustering, _ in graph.profile.values()
        if n > SAMPLE_BUDGET
    ]
    stddev = math.sqrt(
        sum(n * n * clustering / SAMPLE_BUDGET for n, clustering in sampled_bins)
    )
    return 2 * stddev + 4 * max((n for n, _ in sampled_bins), default=0) / SAMPLE_BUDGET


def test_copurchase_clustering_profile(spark, data_dir, select):
    edges = select(
        "SELECT DISTINCT a.l_partkey, b.l_partkey FROM lineitem a JOIN lineitem b USING (l_orderkey)"
    )
    assert_profile(
        estimated.copurchase_clustering_profile(spark, data_dir).collect(),
        ReferenceGraph(edges),
    )


def test_edge_file_estimate_report(spark, data_dir, select):
    graph = ReferenceGraph(select(edge_lists.READ_EDGE_LIST_SQL))
    assert_report(
        edge_lists.edge_file_estimate_report(spark, data_dir).collect(), graph
    )


def test_edge_file_comparison_run(spark, data_dir, select):
    graph = ReferenceGraph(select(edge_lists.READ_EDGE_LIST_SQL))
    coefficients = defaultdict(list)
    for vertex, bin_ in graph.bin.items():
        coefficients[bin_].append(graph.clustering(vertex))
    leaf_bin, *rows = sorted(
        edge_lists.edge_file_comparison_run(spark, data_dir).collect()
    )
    assert leaf_bin == (1, None, None, None, None)
    assert_rows_equal(
        [(row.bin, row.exact) for row in rows],
        [(b, fmean(coefficients[b])) for b in graph.profile],
    )
    assert all(
        row.covered == (abs(row.estimate - row.exact) <= row.error) for row in rows
    )
    assert_within_error_bounds(
        [abs(row.estimate - graph.profile[row.bin][1]) / row.error for row in rows]
    )


def test_profile_report_with_high_degree_bins(spark, larger_dir, larger_network):
    assert max(larger_network.profile) > 1000
    assert_report(estimated.profile_report(spark, larger_dir).collect(), larger_network)


def test_named_edge_estimate_report(spark, data_dir, select):
    graph = ReferenceGraph([row[2:] for row in select(cleaning.HASH_VERTEX_IDS_SQL)])
    assert_report(
        estimated.named_edge_estimate_report(spark, data_dir).collect(), graph
    )


def test_estimate_queries_use_same_sample(spark, data_dir, network):
    report = estimated.profile_report(spark, data_dir).collect()
    assert_report(report, network)
    *bins, totals = report
    assert abs(totals.triangles - len(network.triangles)) <= triangle_tolerance(network)

    count = (totals.triangles, math.floor(totals.triangles))
    assert_rows_equal(
        estimated.estimate_profile_by_bin(spark, data_dir), [row[:-1] for row in bins]
    )
    assert_rows_equal(
        estimated.estimate_graph_totals(spark, data_dir),
        [(totals.n_wedges, totals.clustering, *count)],
    )
    assert_rows_equal(estimated.approx_triangle_count(spark, data_dir), [count])
    assert_rows_equal(
        estimated.approx_global_clustering(spark, data_dir), [(totals.clustering,)]
    )
    by_bin = [(row.bin, row.clustering, row.n_samples) for row in bins]
    assert_rows_equal(estimated.approx_clustering_by_bin(spark, data_dir), by_bin)


def test_sampled_wedges_match_center_quotas(spark, data_dir, network):
    centers = estimated.sample_wedge_centers(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in centers],
        [(v, d, network.bin[v]) for v, d in network.degree.items()],
    )
    for row in centers:
        assert row.bin_wedges == network.profile.get(row.bin, [0])[0]
        assert (
            abs(
                row.n_samples
                - network.wedges[row.id]
                * SAMPLE_BUDGET
                / max(row.bin_wedges, SAMPLE_BUDGET)
            )
            < 1
        )
        assert row.sampled == (row.n_samples > 0)

    wedges = estimated.sample_wedges(spark, data_dir).collect()
    quotas = {row.id: row.n_samples for row in centers if row.sampled}
    assert len(set(wedges)) == len(wedges)
    assert Counter(wedge[0] for wedge in wedges) == quotas
    arc_counts = Counter()
    closed_by_bin = defaultdict(list)
    for center, end_a, end_b, *bins in wedges:
        assert end_a < end_b and {end_a, end_b} <= network.neighbors[center]
        assert bins == [network.bin[center], network.bin[end_a], network.bin[end_b]]
        arc_counts.update([(center, end_a), (center, end_b)])
        closed_by_bin[bins[0]].append(network.adjacent(end_a, end_b))
    assert all(
        n <= 4 * quotas[center] / network.degree[center] + 25
        for (center, _), n in arc_counts.items()
    )
    assert_within_error_bounds(
        [
            abs(fmean(flags) - network.profile[b][1]) / hoeffding_bound(len(flags))
            for b, flags in closed_by_bin.items()
        ]
    )


def test_estimate_average_clustering(spark, data_dir, network):
    coefficients = [
        network.clustering(vertex)
        for vertex, n_wedges in network.wedges.items()
        if n_wedges
    ]
    (row,) = estimated.estimate_average_clustering(spark, data_dir).collect()
    assert (row.n_centers, row.n_samples, row.error) == (
        len(coefficients),
        SAMPLE_BUDGET,
        pytest.approx(hoeffding_bound(SAMPLE_BUDGET)),
    )
    assert abs(row.avg_clustering - fmean(coefficients)) <= row.error


def test_estimate_local_clustering(spark, data_dir, network):
    rows = estimated.estimate_local_clustering(spark, data_dir).collect()
    expected_sizes = [
        (v, network.degree[v], min(n_wedges, 100))
        for v, n_wedges in network.wedges.items()
        if n_wedges
    ]
    assert_rows_equal([row[:3] for row in rows], expected_sizes)
    errors = []
    for row in rows:
        n_wedges, exact_clustering = network.wedges[row.id], network.clustering(row.id)
        assert math.isclose(row.triangles, row.clustering * n_wedges)
        if n_wedges <= 100 or exact_clustering in (0, 1):
            assert (row.clustering, row.triangles) == (
                exact_clustering,
                network.vertex_triangles[row.id],
            )
        if n_wedges > 100:
            errors.append(row.clustering - exact_clustering)
    assert_within_error_bounds([abs(error) / hoeffding_bound(100) for error in errors])
    assert abs(fmean(errors)) <= 0.25 / math.sqrt(len(errors))


def test_sample_triangles(spark, data_dir, network):
    def add_degree_range(triangle):
        degrees = [network.degree[vertex] for vertex in triangle]
        return (*triangle, min(degrees), max(degrees))

    sample = [
        tuple(row) for row in estimated.sample_triangles(spark, data_dir).collect()
    ]
    population = {add_degree_range(triangle) for triangle in network.triangles}
    assert len(sample) == len(set(sample) & population) == min(5000, len(population))
    for column in (0, 3, 4):
        sample_values, population_values = (
            np.sort([row[column] for row in rows]) for rows in (sample, population)
        )
        cdfs = [
            np.searchsorted(values, population_values, "right") / len(values)
            for values in (sample_values, population_values)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.03


def test_adaptive_triangle_estimate(spark, data_dir, network):
    (row,) = estimated.adaptive_triangle_estimate(spark, data_dir).collect()
    assert row.n_wedges == sum(network.wedges.values())
    assert (
        0.95 * row.estimate
        <= row.lower
        <= len(network.triangles)
        <= row.upper
        <= 1.05 * row.estimate
    )


def test_adaptive_triangle_estimate_stops_before_sampling_all_wedges(
    spark, larger_dir, larger_network
):
    (row,) = estimated.adaptive_triangle_estimate(spark, larger_dir).collect()
    assert (
        0.95 * row.estimate
        <= row.lower
        < len(larger_network.triangles)
        < row.upper
        <= 1.05 * row.estimate
    )


def test_stream_triangle_estimate(spark, data_dir, network):
    (row,) = changes.stream_triangle_estimate(spark, data_dir).collect()
    n_edges = len(network.edges)
    n_triangles = len(network.triangles)
    n_edge_sharing_pairs = sum(
        math.comb(len(network.common(*edge)), 2) for edge in network.edges
    )
    assert row.estimate == 64 * row.kept_triangles
    assert abs(row.kept_edges - n_edges / 4) <= 3 * math.sqrt(n_edges)
    assert abs(row.estimate - n_triangles) <= 6 * math.sqrt(
        63 * n_triangles + 6 * n_edge_sharing_pairs
    )


def assert_bin_estimates(rows, get_expected, budget=SAMPLE_BUDGET):
    for row in rows:
        n_wedges, clustering, _ = get_expected(row)
        assert_sample_size(row.n_samples, n_wedges, budget)
        assert_rows_equal(
            [(row.n_wedges, row.exact, row.error)],
            [(n_wedges, clustering, hoeffding_bound(row.n_samples))],
        )
        assert row.covered == (abs(row.estimate - row.exact) <= row.error)
        assert n_wedges > budget or row.estimate == row.exact
    assert_within_error_bounds(
        [
            abs(row.estimate - row.exact) / row.error
            for row in rows
            if row.n_wedges > budget
        ]
    )


def group_edges_by_spec(edges_df):
    edges_by_spec = defaultdict(list)
    for spec_id, src, dst in edges_df.collect():
        edges_by_spec[spec_id].append((src, dst))
    assert all(len(set(rows)) == len(rows) for rows in edges_by_spec.values())
    return edges_by_spec


def select_growth_specs(select, family):
    predicate = f"family = '{family}' AND n_vertices >= 2 AND edges_per_step >= 1"
    return select(
        f"SELECT spec_id, n_vertices, edges_per_step FROM graph_specs WHERE {predicate}"
    )


def test_growing_random(spark, data_dir, select):
    edges_by_spec = group_edges_by_spec(synthetic.growing_random(spark, data_dir))
    for spec_id, n, m in select_growth_specs(select, "growing_random"):
        edges, steps = edges_by_spec.pop(spec_id, []), np.arange(1, n)
        expected = steps @ (
            1 - np.cumprod(((1 - 2 / (steps + 1) ** 2) ** m)[::-1])[::-1]
        )
        assert all(0 <= src < dst < n for src, dst in edges)
        assert abs(len(edges) - expected) <= 5 * math.sqrt(expected)
    assert not edges_by_spec


def test_preferential_attachment(spark, data_dir, select):
    edges_by_spec = group_edges_by_spec(
        synthetic.preferential_attachment(spark, data_dir)
    )
    for spec_id, n, m in select_growth_specs(select, "barabasi"):
        edges = edges_by_spec.pop(spec_id)
        attachment_counts = Counter(dst for _, dst in edges)
        assert all(0 <= src < dst for src, dst in edges)
        assert (
            attachment_counts.keys() == set(range(1, n))
            and max(attachment_counts.values()) <= m
        )
    assert not edges_by_spec


def test_degree_distribution(spark, data_dir, network):
    degree, expected = network.degree, []
    for d in set(degree.values()):
        vertices, tail = [v for v in degree if degree[v] == d], [
            v for v in degree if degree[v] >= d
        ]
        wedge_share = sum(network.wedges[v] for v in tail) / sum(
            network.wedges.values()
        )
        avg_neighbor_degree = fmean(
            fmean(degree[neighbor] for neighbor in network.neighbors[v])
            for v in vertices
        )
        expected.append(
            (
                d,
                len(vertices),
                len(tail) / len(degree),
                wedge_share,
                avg_neighbor_degree,
            )
        )
    assert_rows_equal(degree_tables.degree_distribution(spark, data_dir), expected)


def test_segment_cohesion(spark, data_dir, select, network):
    get_segment = dict(select("SELECT vertex_id, segment FROM vertex_attrs")).get
    expected = []
    for segment, n_vertices in Counter(map(get_segment, network.degree)).items():
        endpoint_counts = {
            edge: [*map(get_segment, edge)].count(segment) for edge in network.edges
        }
        subgraph = ReferenceGraph(edge for edge, n in endpoint_counts.items() if n == 2)
        n_cut = [*endpoint_counts.values()].count(1)
        n_wedges = sum(subgraph.wedges.values())
        n_triangles = len(subgraph.triangles)
        clustering = 3 * n_triangles / n_wedges if n_wedges else None
        expected.append(
            (
                segment,
                n_vertices,
                len(subgraph.edges),
                n_cut,
                n_wedges,
                n_triangles,
                clustering,
            )
        )
    assert_rows_equal(exact.segment_cohesion(spark, data_dir), expected)


def test_triangle_counts_by_degree_bin(spark, data_dir, network):
    mix_counts = Counter(
        tuple(sorted(network.bin[v] for v in triangle))
        for triangle in network.triangles
    )
    assert_rows_equal(
        exact.triangle_degree_mix(spark, data_dir),
        [(*mix, n, n / mix_counts.total()) for mix, n in mix_counts.items()],
    )
    expected = []
    for bin_ in set(network.bin.values()):
        triangle_counts = [
            sum(n for mix, n in mix_counts.items() if mix.count(bin_) == n_in_bin)
            for n_in_bin in (1, 2, 3)
        ]
        expected.append((bin_, *triangle_counts, sum(triangle_counts)))
    assert_rows_equal(exact.exact_triangles_by_bin(spark, data_dir), expected)


def test_clustering_outliers(spark, data_dir, network):
    centers = [row[:3] for row in sorted(network.vertex_measures()) if row[1] >= 2]
    slope, intercept = linear_regression(
        *zip(*((math.log(d), math.log1p(t)) for _, d, t in centers))
    )
    rows = [
        (v, d, t, slope, intercept, math.log1p(t) - intercept - slope * math.log(d))
        for v, d, t in centers
    ]
    expected = {
        row
        for sign in (1, -1)
        for row in sorted(rows, key=lambda row: sign * row[-1])[:50]
    }
    assert_rows_equal(exact.clustering_outliers(spark, data_dir), expected)


def assert_beats_baseline(rows, baseline, auc_tolerance, mean_tolerance):
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out and row.label is not None]
    labels = [row.label for row in held_out]
    scores = [row.score for row in held_out]
    assert min(labels.count(True), labels.count(False)) >= 50
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve([*map(baseline, held_out)], labels) - auc_tolerance
    )
    assert abs(fmean(scores) - fmean(labels)) <= mean_tolerance


def test_spam_vertex_classifier(spark, larger_dir):
    connection = connect_duckdb(larger_dir)
    graph = ReferenceGraph(connection.sql("FROM raw_edges").fetchall())
    spam_labels = dict(
        connection.sql("SELECT vertex_id, is_spam FROM vertex_attrs").fetchall()
    )
    rows = learned.spam_vertex_classifier(spark, larger_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(v, spam_labels.get(v), v % 5 == 0) for v in graph.degree],
    )
    assert_beats_baseline(
        rows,
        lambda row: graph.degree[row.id] / (1 + graph.vertex_triangles[row.id]),
        0.03,
        0.06,
    )


def test_rescore_spam_from_saved_model(spark, larger_dir, larger_network):
    connection = connect_duckdb(larger_dir)
    graph = ReferenceGraph(
        row[:2] for row in connection.sql(changes.MERGE_EDGE_CHANGES_SQL).fetchall()
    )
    spam_labels = dict(
        connection.sql(
            "SELECT vertex_id, is_spam FROM vertex_attrs WHERE is_spam IS NOT NULL"
        ).fetchall()
    )
    rows = learned.rescore_spam_from_saved_model(spark, larger_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows], [row[:3] for row in graph.vertex_measures()]
    )
    assert all(
        (row.old_score is None) == (row.id not in larger_network.degree) for row in rows
    )
    held_out = [row for row in rows if row.id % 5 == 0 and row.id in spam_labels]
    labels = [spam_labels[row.id] for row in held_out]
    baseline = [row.degree / (1 + row.triangles) for row in held_out]
    assert (
        area_under_curve([row.score for row in held_out], labels)
        >= area_under_curve(baseline, labels) - 0.03
    )


def test_wedge_closure_model(spark, larger_dir):
    connection = connect_duckdb(larger_dir)
    graph = ReferenceGraph(connection.sql("FROM raw_edges").fetchall())
    candidate_pairs = (
        ReferenceGraph(
            connection.sql("SELECT end_a, end_b FROM wedge_probes").fetchall()
        ).edges
        - graph.edges
    )
    added_edges = ReferenceGraph(
        connection.sql("SELECT src, dst FROM edge_events WHERE op = 'add'").fetchall()
    ).edges
    rows = learned.wedge_closure_model(spark, larger_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(*pair, pair in added_edges, pair[1] % 5 == 0) for pair in candidate_pairs],
    )
    assert_beats_baseline(
        rows, lambda row: len(graph.common(row.src, row.dst)), 0.05, 0.07
    )


def test_vertex_role_clusters(spark, data_dir, network):
    rows = sorted(
        learned.vertex_role_clusters(spark, data_dir).collect(),
        key=lambda row: (row.degree, row.id),
    )
    assert_rows_equal(
        [row[:3] for row in rows], [row[:3] for row in network.vertex_measures()]
    )
    features = np.array(
        [
            (math.log(d), math.log1p(t), network.clustering(v) or 0)
            for v, d, t, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    roles = np.array([row.role for row in rows])
    assert set(roles) == set(range(5))

    centroids = np.array([features[roles == role].mean(axis=0) for role in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == roles).mean() >= 0.99
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(features, 5)
    )
    assert distances[np.arange(len(rows)), roles].sum() <= baseline_inertia
