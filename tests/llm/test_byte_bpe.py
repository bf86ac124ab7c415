import base64
import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
import tiktoken

from tests.helpers import assert_rows_equal, frame
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_random_text
from wedgework.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    decode_ids,
    encode_texts,
    split_into_segments,
    resolve_tokenizer_file,
)
from wedgework.llm.queries import RANKS_FILE, load_standard_vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\x1c",
    "'",
    "'ll",
    "'s",
    "l",
    "é",
    "the",
    "12",
    "...",
    "😀",
    "漢",
]


def make_reference_encoding():
    lines = map(
        bytes.split, resolve_tokenizer_file(RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def assert_round_trip(spark, vocabulary, rows, **chunk_options):
    encoding = make_reference_encoding()
    encoded = encode_texts(make_corpus(spark, rows), vocabulary, **chunk_options)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded.withColumn("decoded", decode_ids("ids", vocabulary)), expected
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary):
    assert_round_trip(
        spark,
        vocabulary,
        [
            *EDGE_CASE_ROWS,
            EDGE_CASE_ROWS[-1],
            (None, EDGE_CASE_ROWS[-1][1]),
            (1, "a <|endoftext|> b"),
        ],
    )


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(3, 3), (16, 5), (40, 24)])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, vocabulary, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(200)]
    texts += ["x" * 500, " " * 500, f"words before {'y' * 200} and after it " * 3]
    assert_round_trip(
        spark,
        vocabulary,
        list(enumerate(texts)),
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )


def test_long_pretoken_merges_only_the_chunks_it_spans(spark, vocabulary):
    text = make_random_text("two megabytes", 360_000)[:2_000_000]
    rows = [
        (0, text),
        (1, f"{text[:32_700]}{'=' * 400}{text[33_100:]}"),
        (2, f"{'x' * 100_000}{text[100_000:]}"),
    ]
    assert_rows_equal(
        split_into_segments(make_corpus(spark, rows), vocabulary)
        .groupBy("doc_id")
        .count(),
        enumerate([62, 61, 59]),
    )
    assert_round_trip(spark, vocabulary, rows[1:])


def test_split_from_any_offset_resyncs_after_four_pretokens(vocabulary):
    for text in map("".join, product(["'", "s", "l", " ", "\n", "1", "!"], repeat=6)):
        expected_starts = set(accumulate(map(len, vocabulary.split(f"{text}'ll x"))))
        for offset in (1, 2):
            starts = list(
                accumulate(
                    map(len, vocabulary.split(f"{text[offset:]}'ll x")), initial=offset
                )
            )
            assert expected_starts.issuperset(starts[4:])


def test_split_matches_tiktoken_for_every_character(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s\n\n" for char in characters[offset::64])
        for offset in range(64)
    ]
    actual = vocabulary.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert all(
        ids == expected
        for ids, expected in zip(
            actual, make_reference_encoding().encode_ordinary_batch(texts)
        )
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, vocabulary):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    docs = spark.range(1, 3).selectExpr(
        "id AS doc_id", "repeat(string(X'6120FF62'), id * id * id) AS text"
    )
    expected = [
        (doc_id, make_reference_encoding().encode_ordinary("a \ufffdb" * doc_id**3))
        for doc_id in (1, 2)
    ]
    assert_rows_equal(
        encode_texts(docs, vocabulary, chunk_chars=12, overlap_chars=6), expected
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [
        (0, [64]),
        (1, []),
        (2, None),
        (3, [64, None]),
        (4, [-1]),
        (5, [50_256]),
        (6, [127]),
    ]
    decoded = frame(spark, rows, "n bigint, ids array<int>").select(
        "n", decode_ids("ids", vocabulary)
    )
    assert_rows_equal(
        decoded, list(enumerate([b"a", b"", None, None, None, None, b"\xc3"]))
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(make_corpus(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteVocabulary({b"a": 0})
