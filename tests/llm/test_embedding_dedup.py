import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_corpus, min_component_ids
from wedgework.llm.cell_index import CellIndex
from wedgework.llm.embedding_dedup import group_similar_embeddings, measure_link_recall
from wedgework.storage.scratch import materialize

SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(left, right):
    both_valid = all(
        v and None not in v and all(map(math.isfinite, v)) and any(v)
        for v in (left, right)
    )
    if not both_valid or len(left) != len(right):
        return 0
    return math.sumprod(
        *([value / math.hypot(*vector) for value in vector] for vector in (left, right))
    )


def brute_force_groups(rows):
    ids = [row[0] for row in rows]
    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if cosine_similarity(rows[i][1], rows[j][1]) >= 0.9
    ]
    n_links = np.bincount(np.array(links, int).ravel(), minlength=len(rows)).tolist()
    return [
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, n_links, min_component_ids(ids, links))
    ]


def brute_force_link_counts(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.concatenate(
        [
            (block @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for block in np.array_split(unit_vectors, 100)
        ]
    )


def make_near_duplicate_pairs(seed, n_pairs):
    """Generate unclustered unit vectors, each paired with a near-duplicate at cosine similarity 0.901."""
    base, orthogonal = np.random.default_rng(seed).normal(size=(2, n_pairs, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    near_duplicates = 0.901 * base + math.sqrt(
        1 - 0.901**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack([base, near_duplicates])


def make_embeddings_df(spark, points):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )


def collect_embedding_groups(spark, points, index=CellIndex()):
    return (
        group_similar_embeddings(make_embeddings_df(spark, points), index=index)
        .toArrow()
        .sort_by("vec_id")
    )


def test_edge_cases_match_brute_force(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    vectors += [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e200, 1e199],
        [1e-200, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    vectors += [[math.cos(angle), math.sin(angle)] for angle in (0.45, 0.9, 1.36)]
    rows = [
        *enumerate(vectors),
        (8, [1.0, 0.0]),
        (None, [2.0, 0.0]),
        (None, [0.0, -1.0]),
        (None, None),
    ]
    assert_rows_equal(
        group_similar_embeddings(make_corpus(spark, rows, SCHEMA)),
        brute_force_groups(rows),
    )


def test_large_group_is_counted_once_across_cells_and_tiles(spark, no_broadcast):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [
            rng.normal(size=(100, 8)),
            1 + 0.35 * rng.normal(size=(100, 8)),
            np.ones((40, 8)),
        ]
    )
    rows = list(enumerate(points.tolist()))
    # Each vector probes five of the nine cells, so every pair shares a cell and no link can be missed.
    index = CellIndex(probes=5, cell_rows=112, page_rows=30)
    assert_rows_equal(
        group_similar_embeddings(make_corpus(spark, rows, SCHEMA), index=index),
        brute_force_groups(rows),
    )


def test_dense_cluster_keeps_all_links_without_self_join(spark, record_costs):
    rng, n_dense = np.random.default_rng(3), 15_000
    points = np.vstack(
        [1 + 0.1 * rng.normal(size=(n_dense, 64)), rng.normal(size=(2 * n_dense, 64))]
    )
    write_metrics = record_costs()
    groups = collect_embedding_groups(spark, points)
    # A tiled self-join of the dense cluster would replicate each of its vectors fifteen times.
    assert max(metrics.rows for metrics in write_metrics) <= len(points)
    actual = groups["n_links"].to_numpy()
    expected = brute_force_link_counts(points)
    assert (
        actual == expected
    ).all(), f"{actual.sum() // 2} of {expected.sum() // 2} links"
    assert groups["component_id"].to_pylist() == [0] * n_dense + list(
        range(n_dense, len(points))
    )


@pytest.mark.parametrize(("probes", "max_cells"), [(1, 100), (4, 6)])
def test_exhaustive_index_links_cross_cell_pairs_exactly_once(spark, probes, max_cells):
    """Tight clusters lie far from cell boundaries, while the scattered vectors have neighbours in other cells."""
    rng = np.random.default_rng(4)
    clustered = np.repeat(rng.normal(size=(10, 5)), 15, axis=0) + 0.02 * rng.normal(
        size=(150, 5)
    )
    rows = list(
        enumerate(
            [
                *clustered.tolist(),
                *rng.normal(size=(200, 5)).tolist(),
                *rng.normal(size=(50, 3)).tolist(),
            ]
        )
    )
    index = CellIndex(
        probes,
        cell_rows=20,
        page_rows=30,
        max_cells=max_cells,
        exhaustive=True,
        sweep_rows=50,
    )
    assert_rows_equal(
        group_similar_embeddings(make_corpus(spark, rows, SCHEMA), index=index),
        brute_force_groups(rows),
    )


def test_exhaustive_index_has_full_recall_on_unclustered_vectors(spark):
    base, noise = np.random.default_rng(5).normal(size=(2, 12_000, 64))
    points = np.vstack([base, base + 0.46 * noise])
    groups = collect_embedding_groups(spark, points, CellIndex(exhaustive=True))
    actual = groups["n_links"].to_numpy()
    expected = brute_force_link_counts(points)
    assert (
        actual == expected
    ).all(), f"{actual.sum() // 2} of {expected.sum() // 2} links"


def test_recall_is_high_just_above_the_threshold(spark):
    points = make_near_duplicate_pairs(1, 3000)
    expected = (points @ points.T >= 0.9).sum(axis=1) - 1

    groups = group_similar_embeddings(
        make_corpus(spark, list(enumerate(points.tolist())), SCHEMA),
        index=CellIndex(cell_rows=100),
    )
    actual = np.array([row.n_links for row in sorted(groups.collect())])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum()


def test_shuffle_size_scales_linearly_and_recall_stays_high(spark, record_costs):
    write_metrics, shuffled_bytes = record_costs(), []
    for n_pairs in (25_000, 50_000):
        assert (
            np.mean(
                collect_embedding_groups(spark, make_near_duplicate_pairs(6, n_pairs))[
                    "n_links"
                ].to_numpy()
                == 1
            )
            >= 0.95
        )
        shuffled_bytes.append(max(metrics.shuffled_bytes for metrics in write_metrics))
    assert shuffled_bytes[1] < 2.15 * shuffled_bytes[0]


@pytest.mark.parametrize("max_cells", [16_384, 40])
def test_probe_count_scales_with_table_size_to_preserve_recall(spark, max_cells):
    """As in a large table, most vectors are outside the sample used to fit the centroids."""
    index = CellIndex(
        probes=2, cell_rows=100, max_cells=max_cells, sample_per_cell=4, probed_cells=16
    )
    assert [
        index.probes_for(n_vectors) for n_vectors in (0, 1599, 1600, 3200, 20_000)
    ] == [2, 2, 3, 4, 6]
    vectors = make_embeddings_df(spark, make_near_duplicate_pairs(9, 10_000))
    nodes = materialize(
        vectors.withColumnRenamed("vec_id", "node"), width=F.max(F.size("embedding"))
    )

    def colocated_pair_fraction(index):
        assignments = (
            index.place(nodes, 0.9).select("node", "cells").toArrow().sort_by("node")
        )
        left, right = np.split(np.array(assignments["cells"].to_pylist()), 2)
        return (
            ((left[:, :, None] == right[:, None]) & (right[:, None] >= 0))
            .any(axis=(1, 2))
            .mean()
        )

    assert colocated_pair_fraction(replace(index, probed_cells=10**9)) < 0.9
    assert colocated_pair_fraction(index) > 0.95


def test_two_level_index_limits_cell_size(spark):
    vectors = make_embeddings_df(spark, make_near_duplicate_pairs(7, 5000))
    index = CellIndex(cell_rows=100, max_cells=24)
    nodes = materialize(
        vectors.withColumnRenamed("vec_id", "node"), width=F.max(F.size("embedding"))
    )
    cells = np.array(index.place(nodes, 0.9).toArrow()["cells"].to_pylist())
    assert cells.shape == (10_000, 5) and np.bincount(cells[cells >= 0]).max() < 400
    n_links, _, recall = measure_link_recall(
        vectors, F.col("vec_id") % 10 == 0, index=index
    ).first()
    assert n_links == 1000 and recall >= 0.9


def test_recall_reflects_missed_links_of_query_vectors(spark):
    points = make_near_duplicate_pairs(8, 1000)
    index = CellIndex(probes=1, cell_rows=50)
    n_found = (
        collect_embedding_groups(spark, points, index)["n_links"].to_numpy()[::4].sum()
    )
    assert 100 < n_found < 450
    recall = measure_link_recall(
        make_embeddings_df(spark, points), F.col("vec_id") % 4 == 0, index=index
    )
    assert_rows_equal(recall, [(500, n_found, n_found / 500)])


def test_sketch_quantization_causes_no_false_positives_or_negatives(spark):
    """One large component coarsens a sketch's quantization, and the similarities are within 1e-9 of the threshold."""
    rng, n_pairs = np.random.default_rng(2), 100
    base, orthogonal = rng.normal(size=(2, n_pairs, 256))
    base += 200 * np.eye(n_pairs, 256)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    cosines = 0.9 + rng.choice([-1e-9, 1e-9], (n_pairs, 1))
    near_duplicates = cosines * base + np.sqrt(
        1 - cosines**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    # The first vector's small components quantize to zero, lowering the pair's cosine similarity from 0.97 to 0.89.
    lossy_pair = [[127.0, *[small_value] * 4095] for small_value in (0.49, 1.0)]
    rows = list(enumerate([*base.tolist(), *near_duplicates.tolist(), *lossy_pair]))
    assert_rows_equal(
        group_similar_embeddings(make_corpus(spark, rows, SCHEMA)),
        brute_force_groups(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(make_corpus(spark, [], SCHEMA)).collect() == []
