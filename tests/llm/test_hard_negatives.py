import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import LONG_MAX, LONG_MIN, assert_rows_equal, frame
from tests.llm.corpora import make_corpus
from wedgework.llm.cover_tree import NO_SCORE, CoverTree, SearchState
from wedgework.llm.hard_negatives import (
    ForestConfig,
    MiningConfig,
    bearing,
    mine_hard_negatives,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def clamped_dot_product(anchor, vector):
    return max(-LONG_MAX, min(sum(a * b for a, b in zip(anchor, vector)), LONG_MAX))


def brute_force_negatives(rows, anchor_modulus, mining_config=MiningConfig()):
    valid_rows, triplets = [], []
    for vec_id, vector, label in rows:
        if (
            None not in (vec_id, vector, label)
            and None not in vector
            and all(map(math.isfinite, vector))
        ):
            quantized = [
                math.floor(max(LONG_MIN, min(mining_config.scale * value, LONG_MAX)))
                for value in vector
            ]
            valid_rows.append((vec_id, quantized, label))
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        ranked = sorted(
            (-clamped_dot_product(anchor, vector), i, label)
            for i, vector, label in valid_rows
        )
        positives = [
            (i, -score)
            for score, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        for positive_id, positive_score in positives[: mining_config.n_positives]:
            score_range = range(
                mining_config.least_percent * positive_score,
                mining_config.most_percent * positive_score + 1,
            )
            negatives = [
                (i, -score)
                for score, i, label in ranked
                if label != anchor_label and -100 * score in score_range
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[: mining_config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triplets


def assert_matches_brute_force(
    spark,
    rows,
    anchor_modulus,
    mining_config=MiningConfig(),
    forest_config=ForestConfig(),
):
    expected = brute_force_negatives(rows, anchor_modulus, mining_config)
    result_df = mine_hard_negatives(
        make_corpus(spark, rows, SCHEMA),
        F.col("vec_id") % anchor_modulus == 0,
        mining_config,
        forest_config,
    )
    assert expected
    assert_rows_equal(result_df, expected)


def make_clustered_points(seed, n_points, dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dimensions)) * rng.uniform(50, 100, (40, 1))
    return np.floor(
        centres[rng.integers(40, size=n_points)]
        + 4 * rng.normal(size=(n_points, dimensions))
    ).astype(int)


def test_edge_case_rows_match_brute_force(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 0.0],
    ]
    vectors += [[1.0], [0.9, 0.1, 5.0]]
    vectors += [
        [1.0, 0.0],
        [1.0, 0.0],
        [-1.0, -0.001],
        [0.8, 0.0],
        [0.79, 0.0],
        [8e6, 1e-2],
        [8e6, 2e-2],
        [8e6, 0.0],
    ]
    rows = [
        (2 * i + label, vector, label)
        for i, vector in enumerate(vectors)
        for label in (0, 1)
    ]
    rows += [
        rows[20],
        (None, [1.0, 0.0], 0),
        (99, [1.0, 0.0], None),
        (100, [1.0, 1.0], 7),
    ]
    rows += [(LONG_MIN, [1.0, 0.0], 1), (LONG_MAX, [1.0, 0.0], 1)]
    assert_matches_brute_force(spark, rows, 1, MiningConfig(n_positives=12))


def test_supports_vectors_of_any_finite_magnitude(spark):
    rng = np.random.default_rng(0)
    magnitudes = rng.choice([1, 1e7, 1e12, 1e30], (300, 1), p=[0.6, 0.2, 0.17, 0.03])
    rows = list(
        zip(
            range(300),
            (magnitudes * rng.normal(size=(300, 3))).tolist(),
            rng.integers(9, size=300).tolist(),
        )
    )
    # The element-wise products of these vectors overflow int64, but their sums do not.
    rows += [
        (300, [1e9, 1e9, 1.0], 10),
        (301, [1e9, -1e9, 1.0], 10),
        (302, [-1e9, 1e9, 0.9], 11),
    ]
    assert (300, 301, 1, 302, 256 * 256, 256 * 230) in brute_force_negatives(rows, 5)
    assert_matches_brute_force(
        spark,
        rows,
        5,
        MiningConfig(n_positives=20),
        ForestConfig(tree_rows=100, leaf_rows=2),
    )


def test_skewed_label_and_repeated_vector_are_split_across_trees(spark, no_broadcast):
    rng = np.random.default_rng(0)
    points = np.vstack([make_clustered_points(1, 800, 6) / 256, np.full((400, 6), 0.2)])
    labels = np.where(rng.random(1200) < 0.5, 0, rng.integers(60, size=1200))
    rows = list(zip(rng.permutation(1200).tolist(), points.tolist(), labels.tolist()))
    assert_matches_brute_force(
        spark, rows, 20, MiningConfig(3, 4, 50, 110), ForestConfig(70, 2, 2, 13)
    )


@pytest.mark.parametrize("dimensions", [1, 3, 32])
def test_tree_search_is_exact_and_prunes_most_points(dimensions):
    points = make_clustered_points(dimensions, 2000, dimensions)
    scores = points[:60] @ points.T
    high = np.sort(scores, axis=1)[
        np.arange(60), np.random.default_rng(0).choice([1999, 1900, 1200, 300], 60)
    ]
    search = SearchState.start(points[:60], high - np.abs(high) // 5, high, 5)
    tree = CoverTree.build(np.arange(2000), points, leaf_rows=8)
    assert (
        tree.descend(
            search, lambda queries, candidates: (queries[:, None] + candidates) % 3 > 0
        )
        < scores.size / 3
    )
    for query, row in enumerate(scores):
        expected = sorted(
            (-s, i)
            for i, s in enumerate(row)
            if search.low[query] <= s <= high[query] and (query + i) % 3
        )
        assert [
            (-s, i)
            for s, i in zip(search.scores[query], search.ids[query])
            if s != NO_SCORE
        ] == expected[:5]


@pytest.mark.parametrize("scale", [1, 2**10 + 1, 2**21 + 1])
def test_queries_with_same_anchor_reuse_scores_and_are_exact_at_any_scale(scale):
    rng = np.random.default_rng(scale)
    points = scale * rng.integers(-60, 60, (600, 32)) + rng.integers(2, size=(600, 32))
    tree = CoverTree.build(np.arange(600), points, leaf_rows=8)
    anchors = np.repeat(points[:20], 4, axis=0)
    scores = anchors @ points.T
    high = np.sort(scores, axis=1)[np.arange(80), np.tile([598, 590, 400, 5], 20)]
    search = SearchState.start(anchors, high - np.abs(high) // 5, high, 3)
    assert (
        tree.descend(
            search,
            lambda queries, candidates: np.ones((len(queries), len(candidates)), bool),
        )
        < scores.size / 2
    )
    for query, row in enumerate(scores):
        expected = sorted(
            (-s, i) for i, s in enumerate(row) if search.low[query] <= s <= high[query]
        )
        assert [
            (-s, i)
            for s, i in zip(search.scores[query], search.ids[query])
            if s != NO_SCORE
        ] == expected[:3]


def test_partitioning_by_direction_enables_pruning_when_clusters_outnumber_tree_rows(
    spark,
):
    rng = np.random.default_rng(0)
    points = np.floor(
        32 * np.tile(rng.normal(size=(300, 64)), (60, 1))
        + 2 * rng.normal(size=(18_000, 64))
    ).astype(int)
    vectors_df = frame(
        spark, list(enumerate(points.tolist())), "id bigint, vector array<bigint>"
    )
    ids_by_direction = (
        vectors_df.orderBy(bearing("vector"), "id")
        .select("id")
        .toArrow()["id"]
        .to_numpy()
    )
    scores = points[:20] @ points.T
    scored_fractions = []
    for order in (np.arange(len(points)), ids_by_direction):
        search = SearchState.start(
            points[:20], scores.max(axis=1) * 4 // 5, scores.max(axis=1), 5
        )
        trees = (
            CoverTree.build(ids, points[ids], ForestConfig().leaf_rows)
            for ids in np.sort(order.reshape(-1, 250))
        )
        n_scored = sum(
            tree.descend(
                search, lambda queries, candidates: queries[:, None] + candidates >= 0
            )
            for tree in trees
        )
        assert (search.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
        scored_fractions.append(n_scored / scores.size)
    assert scored_fractions[0] > 0.9 and scored_fractions[1] < 0.25


def test_tree_outside_all_score_ranges_computes_one_score_per_query():
    points = 100 + np.random.default_rng(0).integers(5, size=(500, 8))
    search = SearchState.start(
        -points[:10], np.zeros(10, int), np.full(10, LONG_MAX), 5
    )
    assert (
        CoverTree.build(np.arange(500), points, leaf_rows=8).descend(
            search, lambda queries, candidates: True
        )
        == 10
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_points(0, 500, 4)
    squared_norms = (points**2).sum(axis=1)
    augmented_points = np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    )
    tree = CoverTree.build(np.arange(500), points, leaf_rows=1)

    def check_subtree(node):
        children = range(*tree.first_child[node : node + 2])
        subtree_points = [
            point for child in children for point in check_subtree(child)
        ] or [tree.centre[node]]
        max_distance = max(
            math.dist(augmented_points[tree.centre[node]], augmented_points[point])
            for point in subtree_points
        )
        assert tree.radius[node] == pytest.approx(max_distance, abs=1e-3)
        if max_distance:
            child_scale = 2.0 ** (math.ceil(math.log2(max_distance)) - 1)
            centres = tree.centre[children]
            assert (
                tree.centre[node] in centres
                and tree.radius[children].max() <= child_scale
            )
            assert all(
                math.dist(*pair) > child_scale
                for pair in combinations(augmented_points[centres], 2)
            )
        return subtree_points

    assert sorted(check_subtree(0)) == list(range(500))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_empty_without_rows_anchors_or_second_label(spark, rows):
    assert (
        mine_hard_negatives(
            make_corpus(spark, rows, SCHEMA), F.col("vec_id") == 0
        ).collect()
        == []
    )
