from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_text,
    min_component_ids,
    replace_word,
)
from wedgework.llm.jaccard import parity_bitmap, similarity_upper_bounds
from wedgework.llm.minhash import (
    MinHasher,
    estimate_jaccard,
    link_recall,
    find_near_duplicate_classes,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    n_common = len(left & right)
    return n_common / (len(left) + len(right) - n_common)


def brute_force_classes(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [shingle_set(row[1]) for row in rows]
    similar_pairs = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
    ]
    return list(zip(ids, min_component_ids(ids, similar_pairs)))


def test_minhash_estimate_approximates_exact_jaccard(spark):
    words = make_random_text("source", 3000).split()
    hasher = MinHasher()
    pairs = [
        (" ".join(words[:1500]), " ".join(words[shift : shift + 1500]))
        for shift in range(0, 1501, 100)
    ]
    pairs += [(None, " "), ("Few words", "few  WORDS"), ("few words", "other words")]
    estimate_col = estimate_jaccard(hasher.signature("a"), hasher.signature("b"))
    similarity_df = frame(spark, pairs, "a string, b string").select(
        "*", estimate_col, hasher.jaccard("a", "b")
    )
    for a, b, estimated, exact in similarity_df.collect():
        assert exact == jaccard(shingle_set(a), shingle_set(b))
        assert estimated == pytest.approx(
            exact, abs=4 * (exact * (1 - exact) / 125) ** 0.5
        )


def test_edge_case_rows_and_duplicates_match_brute_force(spark):
    original = make_random_text("original", 49)
    # Changing one word leaves exactly 40 of 50 shingles in common.
    rows = [
        *EDGE_CASE_ROWS,
        (3, original),
        (None, original),
        (2, replace_word(original, 20, "changed")),
    ]
    rows += [
        (5, make_random_text("short", 48)),
        (4, replace_word(make_random_text("short", 48), 20, "changed")),
    ]
    expected = brute_force_classes(rows)
    assert {(3, 2), (None, 2), (5, 5)} <= set(expected)
    assert_rows_equal(find_near_duplicate_classes(make_corpus(spark, rows)), expected)


def test_finds_similar_pairs_that_do_not_match_bucket_pivot(spark, no_broadcast):
    """The near-duplicate pairs share a passage with document 0, which is the pivot of most of their buckets but matches none of them."""
    passage = make_random_text("passage", 100)
    chain_words = make_random_text("chain", 400).split()
    rows = [(0, passage)]
    rows += [
        (
            1 + n,
            f"{passage} {make_random_text(n // 2, 18)} {make_random_text(-1 - n, 9)}",
        )
        for n in range(30)
    ]
    rows += [(100 + n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(30)]
    expected = brute_force_classes(rows)
    assert len({class_id for _, class_id in expected}) == 17
    assert_rows_equal(
        find_near_duplicate_classes(make_corpus(spark, rows), page_rows=3), expected
    )


def test_bitmap_filter_has_no_false_negatives_and_prunes_most_dissimilar_pairs():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=6000, dtype=np.uint64)
    lengths = np.rint(2 ** rng.uniform(0, 12, 500)).astype(int)
    starts = rng.integers(lengths // 3 + 1)
    left, right = np.triu_indices(len(starts))
    n_common = (
        np.minimum.outer(starts + lengths, starts + lengths)
        - np.maximum.outer(starts, starts)
    ).clip(0)
    exact = (n_common / (lengths[:, None] + lengths - n_common))[left, right]

    bounds = similarity_upper_bounds(
        lengths,
        [parity_bitmap(hashes[i : i + n]) for i, n in zip(starts, lengths)],
        left,
        right,
    )
    assert (bounds >= exact).all()
    has_similar_size = np.minimum(lengths[left], lengths[right]) >= 0.8 * np.maximum(
        lengths[left], lengths[right]
    )
    assert (bounds[has_similar_size & (exact < 0.7)] < 0.8).mean() > 0.99


def test_candidates_are_verified_regardless_of_signature_similarity(spark):
    """Among many pairs at the similarity threshold, some match in only one of four signature positions."""
    hasher = MinHasher(n_bands=4, band_size=1)
    originals = [make_random_text(seed, 49) for seed in range(400)]
    pairs_df = frame(
        spark,
        [(text, replace_word(text, 20, "changed")) for text in originals],
        "a string, b string",
    )
    underestimated_pairs = pairs_df.where(
        estimate_jaccard(hasher.signature("a"), hasher.signature("b")) == 0.25
    ).collect()
    rows = list(enumerate(text for pair in underestimated_pairs for text in pair))
    assert rows
    assert_rows_equal(
        find_near_duplicate_classes(make_corpus(spark, rows), hasher),
        [(i, i - i % 2) for i, _ in rows],
    )


def test_recall_accounts_for_query_pairs_missed_by_lsh_bands(spark):
    rows = [
        (2 * n + variant, replace_word(make_random_text(n, 49), 20, f"word{variant}"))
        for n in range(700)
        for variant in (0, 1)
    ]
    docs = make_corpus(spark, rows)
    is_query = F.col("doc_id") % 10 == 0
    low_recall_hasher = MinHasher(n_bands=2)
    assert_rows_equal(link_recall(docs, is_query), [(140, 140, 1.0)])

    buckets = dict(
        docs.select(
            "doc_id", low_recall_hasher.bands(low_recall_hasher.signature("text"))
        ).collect()
    )
    n_candidates = sum(
        not set(buckets[i]).isdisjoint(buckets[i + 1]) for i in range(0, 1400, 10)
    )
    assert 40 < n_candidates < 120
    assert_rows_equal(
        link_recall(docs, is_query, low_recall_hasher),
        [(140, n_candidates, n_candidates / 140)],
    )


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(make_corpus(spark, [])).collect() == []
