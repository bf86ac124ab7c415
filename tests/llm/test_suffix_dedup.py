import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_text,
)
from wedgework.llm.shingles import word_hashes
from wedgework.llm.suffix_dedup import remove_duplicate_passages


def brute_force_removed_words(rows, min_words):
    """Map each document id to the word positions covered by an n-gram that also occurs earlier in the corpus."""
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = (text or "").encode().split(), set()
        for start in range(len(words) - min_words + 1):
            ngram_hash = hash(tuple(words[start : start + min_words]))
            if ngram_hash in seen:
                removed[doc_id].update(range(start, start + min_words))
            seen.add(ngram_hash)
    return removed


def assert_matches_brute_force(result, rows, min_words):
    expected = brute_force_removed_words(rows, min_words)
    texts = dict(rows)
    assert len(result) == len(rows) and any(expected.values())
    for row in result:
        removed = expected[row.doc_id]
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert row.n_removed_words == len(removed)
        if removed:
            words = enumerate(texts[row.doc_id].encode().split())
            assert row.text.encode().split() == [
                word for position, word in words if position not in removed
            ]
        else:
            assert row.text == texts[row.doc_id]


@pytest.mark.parametrize(("min_words", "share_rows"), [(1, 512), (7, 3), (12, 512)])
def test_two_word_vocabulary_matches_brute_force(spark, min_words, share_rows):
    """With such a small vocabulary, a suffix's best match to the left is rarely its neighbour to the right."""
    rng = random.Random(min_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ] + [(60, "c " * 99)]
    assert_matches_brute_force(
        remove_duplicate_passages(
            make_corpus(spark, rows), min_words, share_rows
        ).collect(),
        rows,
        min_words,
    )


def test_frequent_passage_is_split_across_tasks(spark, no_broadcast):
    rng = random.Random(2)
    passage = make_random_text("passage", 90).split()
    excerpts = [
        " ".join(passage[rng.randrange(30) : rng.randrange(60, 91)]) for _ in range(150)
    ]
    rows = [
        (n, f"{make_random_text(n, n % 40)}\n{excerpt}\t{make_random_text(-n, n % 9)}")
        for n, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(
        remove_duplicate_passages(make_corpus(spark, rows), share_rows=8).collect(),
        rows,
        50,
    )


def test_keeps_first_occurrence_and_leaves_edge_case_rows_unchanged(spark):
    passage = make_random_text("passage", 50)
    short_passage = make_random_text("short", 49)
    expected_text_by_row = {
        (
            2,
            f"before\n{passage}  after {short_passage} x",
        ): f"before\nafter {short_passage} x",
        (3, passage): "",
        (4, f"ends with it {passage}\n"): "ends with it",
        (None, f"{passage} without an id"): "without an id",
    }
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{passage} {short_passage}"),
        (1, f"{passage} {short_passage}"),
        *expected_text_by_row,
        (3, passage),
    ]
    result_df = remove_duplicate_passages(make_corpus(spark, rows))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed_spans",
        "n_removed_words",
    ]
    actual = Counter((row.doc_id, row.text, row.spans) for row in result_df.collect())
    assert actual == Counter(
        (row[0], expected_text_by_row.get(row, row[1]), "extra") for row in rows
    )


@pytest.mark.parametrize("share_rows", [1, 512])
def test_32_bit_hash_collisions_are_not_treated_as_duplicates(spark, share_rows):
    colliding_words = ["id45158", "id75823"]
    common_words = [f"w{i}" for i in range(49)]
    assert (
        len(set(word_hashes([word.encode() for word in colliding_words]) % 2**32)) == 1
    )
    texts = [
        " ".join([*common_words[:position], word, *common_words[position:]])
        for position in range(50)
        for word in colliding_words
    ]
    rows = list(enumerate([*texts, texts[-1]]))
    result = remove_duplicate_passages(
        make_corpus(spark, rows), share_rows=share_rows
    ).collect()
    assert {row.doc_id: row.text for row in result} == dict(enumerate([*texts, ""]))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_corpus(spark, [])).collect() == []
