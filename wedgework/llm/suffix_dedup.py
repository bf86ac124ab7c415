"""Passage-level deduplication using a sparse suffix array.

A *window* is a sequence of ``min_words`` words, and a *seed* is a shorter n-gram. The seed with the smallest hash in
a window is its minimiser. It depends only on the window's words, so identical windows have it at the same offset, and
only suffixes that start at a minimiser are indexed: about one in sixteen. Suffixes with a unique seed are dropped.
The rest are sorted, and matches between adjacent suffixes are extended right and left, up to the bounds of the
windows that selected them. This finds every duplicate window, and the overlapping windows of a longer passage are
merged when they are removed.

Words are split on ASCII whitespace and compared without normalization. A window is removed only after its seed and
every surrounding word have been verified against the earlier window, each by a 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.llm.batches import (
    apply_arrow_udf,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from wedgework.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_doc_key,
    deduplicate_by_doc_key,
    to_utf8_bytes,
)
from wedgework.llm.shingles import rolling_hashes, word_hashes
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import materialize

MIN_WORDS = 50

# Seeds with more occurrences than this are salted into groups of about this size. Salts (``share``) start at 1.
_ROWS_PER_SALT = 512
_UNSALTED = 0
_GROUP_KEYS = ["seed", "share"]
_WORD_PATTERN = re.compile(rb"\S+")

_SEED_SCHEMA = f"{DOC_KEY_SCHEMA}, position int, seed bigint"
_SUFFIX_SCHEMA = f"{_SEED_SCHEMA}, share int, suffix binary, lead_in binary"
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, seed bigint, start int, stop int, wording bigint"
_TRIMMED_TEXT_TYPE = "struct<text: binary, spans: array<struct<start: int, stop: int>>>"


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, share_rows: int = _ROWS_PER_SALT
) -> DataFrame:
    """Remove from each ``text`` every passage of ``min_words`` or more words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Null ids sort
    last, and texts with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result.

    All rows and columns are preserved, and null, short or duplicate-free texts are unchanged. Two columns are added
    or replaced: ``removed_spans``, the ranges ``start <= word < stop`` in the original text, and ``n_removed_words``.
    The whitespace before a removed span separates the remaining text. Empty input yields no rows.
    """
    keyed_docs = with_doc_key(docs)
    spans = _find_duplicate_spans(
        keyed_docs.select(*DOC_KEY, to_utf8_bytes("doc.text").alias("text")),
        min_words,
        share_rows,
    )
    text_to_trim = F.when(F.col("spans").isNotNull(), to_utf8_bytes("doc.text"))
    trimmed = keyed_docs.join(spans, DOC_KEY, "left").select(
        "doc",
        with_pushdown_barrier(
            cut=apply_arrow_udf(
                _remove_spans_batch, _TRIMMED_TEXT_TYPE, text_to_trim, "spans"
            )
        ),
    )
    n_removed = F.aggregate(
        "cut.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    doc = (
        F.col("doc")
        .withField("text", F.coalesce(F.col("cut.text").cast("string"), "doc.text"))
        .withField("removed_spans", F.col("cut.spans"))
        .withField("n_removed_words", n_removed)
    )
    return trimmed.select(doc.alias("doc")).select("doc.*")


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, share_rows: int
) -> DataFrame:
    """Return `DOC_KEY` and ``spans`` for the documents that contain duplicate passages. The spans may overlap."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    candidates = deduplicate_by_doc_key(texts).join(
        _find_duplicate_seeds(texts, min_words, share_rows), DOC_KEY
    )
    suffixes = map_batches(
        candidates, partial(_extract_suffixes, min_words), _SUFFIX_SCHEMA
    )
    suffix_array = suffixes.repartition(*_GROUP_KEYS).sortWithinPartitions(
        *_GROUP_KEYS, "suffix"
    )
    matches = materialize(
        map_partitions(
            suffix_array, partial(_find_partition_matches, min_words), _MATCH_SCHEMA
        )
    )

    # For salted seeds, the first occurrences within each salt still need to be deduplicated across salts.
    occurrence_rank = F.row_number().over(
        Window.partitionBy("seed", "wording").orderBy(*DOC_KEY, "start")
    )
    cross_salt_duplicates = (
        matches.frame.where("wording IS NOT NULL")
        .withColumn("arrival", occurrence_rank)
        .where("arrival > 1")
    )
    duplicates = matches.frame.where("wording IS NULL").unionByName(
        cross_salt_duplicates.drop("arrival")
    )
    spans = materialize(
        duplicates.groupBy(*DOC_KEY).agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
    )
    matches.release()
    return spans.frame


def _find_duplicate_seeds(
    texts: DataFrame, min_words: int, share_rows: int
) -> DataFrame:
    """Return `DOC_KEY` and ``wanted``: the ``position`` and salt (``share``) of each minimiser with a repeated seed."""
    seeds = materialize(
        map_batches(texts, partial(_extract_seeds, min_words), _SEED_SCHEMA)
    )
    seed_counts = materialize(seeds.frame.groupBy("seed").count().where("count > 1"))
    n_salts = F.ceil(F.col("count") / share_rows)
    salt = F.when(
        n_salts > 1, F.pmod(F.xxhash64(*DOC_KEY, "position"), n_salts) + 1
    ).otherwise(_UNSALTED)
    occurrence = F.struct("position", salt.cast("int").alias("share"))
    duplicate_seeds = materialize(
        lookup_join(seeds, seed_counts, ["seed"])
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(occurrence).alias("wanted"))
    )
    seeds.release()
    seed_counts.release()
    return duplicate_seeds.frame


@dataclass(frozen=True)
class _Minimisers:
    """The minimisers of a batch. Positions index the concatenated words of all texts, which start at ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray
    place: np.ndarray
    seed: np.ndarray
    # The windows that selected a minimiser together cover the word range [start, stop).
    start: np.ndarray
    stop: np.ndarray


def _seed_length(min_words: int) -> int:
    return max(1, 2 * min_words // 5)


def _find_minimisers(texts: pa.Array, min_words: int) -> _Minimisers:
    hashes = [word_hashes(text.split()) for text in texts.to_pylist()]
    words = np.concatenate(hashes)
    offsets = lengths_to_offsets(map(len, hashes))
    seed_words = _seed_length(min_words)
    seeds = rolling_hashes(words, seed_words)

    # Pack the position into each hash's low 32 bits, so a window's minimum carries its position and the leftmost wins ties.
    minima = seeds >> np.uint64(32) << np.uint64(32) | np.arange(
        len(seeds), dtype=np.uint64
    )
    covered, n_seeds = 1, min_words - seed_words + 1
    while step := min(covered, n_seeds - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    window_starts = np.flatnonzero(np.arange(len(words)) + min_words <= text_ends)
    min_positions = minima[window_starts].astype(np.uint32).astype(np.int64)
    is_first = np.diff(min_positions, prepend=-1) != 0
    is_last = np.diff(min_positions, append=-1) != 0
    positions = min_positions[is_first]
    return _Minimisers(
        words,
        offsets,
        positions,
        seeds[positions].view(np.int64),
        window_starts[is_first],
        window_starts[is_last] + min_words,
    )


def _extract_seeds(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    minimisers = _find_minimisers(batch["text"], min_words)
    doc_idx = np.searchsorted(minimisers.offsets, minimisers.place, side="right") - 1
    position = (minimisers.place - minimisers.offsets[doc_idx]).astype(np.int32)
    return _append_columns(
        batch.select(DOC_KEY).take(doc_idx), position=position, seed=minimisers.seed
    )


def _extract_suffixes(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each minimiser in ``wanted``, return the words after its seed and the reversed left context (``lead_in``)."""
    minimisers = _find_minimisers(batch["text"], min_words)
    doc_idx = pc.list_parent_indices(batch["wanted"]).to_numpy()
    position, salt = batch["wanted"].flatten().flatten()
    seed_starts = minimisers.offsets[doc_idx] + position.to_numpy()
    minimiser_idx = np.searchsorted(minimisers.place, seed_starts)
    seed_ends = seed_starts + _seed_length(min_words)
    suffix = [
        minimisers.words[seed_end:stop].tobytes()
        for seed_end, stop in zip(seed_ends, minimisers.stop[minimiser_idx])
    ]
    left_context = [
        minimisers.words[start:seed_start][::-1].tobytes()
        for start, seed_start in zip(minimisers.start[minimiser_idx], seed_starts)
    ]
    keys = batch.select(DOC_KEY).take(doc_idx)
    return _append_columns(
        keys,
        position=position,
        seed=minimisers.seed[minimiser_idx],
        share=salt,
        suffix=suffix,
        lead_in=left_context,
    )


def _find_partition_matches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find matches in a sorted partition. Each batch's last group is buffered, as it may continue in the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        suffixes = pa.concat_batches([*buffered, batch])
        last_group_start = np.flatnonzero(_group_start_mask(suffixes))[-1]
        if last_group_start:
            yield from _compare_adjacent_suffixes(
                min_words, suffixes.slice(0, last_group_start)
            )
        buffered = [suffixes.slice(last_group_start)]
    for suffixes in buffered:
        yield from _compare_adjacent_suffixes(min_words, suffixes)


def _compare_adjacent_suffixes(
    min_words: int, suffixes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows, then first occurrences for salted seeds with their hash (``wording``)."""
    right, n_right = _to_word_matrix(suffixes["suffix"])
    left, n_left = _to_word_matrix(suffixes["lead_in"])
    group_starts = _group_start_mask(suffixes)
    left_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in (*_GROUP_KEYS, "lead_in")]
    ).to_numpy()
    corpus_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in (*DOC_KEY, "position")]
    ).to_numpy()
    right_lcp = _common_prefix_lengths(right, group_starts)
    left_lcp = _common_prefix_lengths(left[left_order], group_starts)

    # Column `shift` represents the window with that many context words to the left of its seed.
    shifts = np.arange(left.shape[1] + 1)
    n_context = min_words - _seed_length(min_words)
    is_valid_window = (shifts <= n_left[:, None]) & (
        n_context - shifts <= n_right[:, None]
    )
    is_duplicate = is_valid_window.copy()
    left_class = np.empty(len(suffixes), np.int64)
    for shift in shifts:
        # Suffixes that share a prefix are adjacent, so a shorter common prefix starts a new equivalence class.
        right_class, left_class[left_order] = np.cumsum(
            right_lcp < n_context - shift
        ), np.cumsum(left_lcp < shift)
        rows = corpus_order[is_valid_window[corpus_order, shift]]
        _, first_idx = np.unique(
            right_class[rows] << 32 | left_class[rows], return_index=True
        )
        is_duplicate[rows[first_idx], shift] = False

    rows = np.flatnonzero(is_duplicate.any(axis=1))
    min_shift = is_duplicate[rows].argmax(axis=1)
    max_shift = shifts[-1] - is_duplicate[rows, ::-1].argmax(axis=1)
    yield _build_span_batch(
        suffixes,
        rows,
        -max_shift,
        min_words - min_shift,
        pa.nulls(len(rows), pa.int64()),
    )

    salted_rows = np.flatnonzero(suffixes["share"].to_numpy() != _UNSALTED)
    context_hashes = rolling_hashes(
        np.hstack([left[salted_rows, ::-1], right[salted_rows]]), n_context
    ).view(np.int64)
    salted_idx, shift = np.nonzero(
        is_valid_window[salted_rows] & ~is_duplicate[salted_rows]
    )
    yield _build_span_batch(
        suffixes,
        salted_rows[salted_idx],
        -shift,
        min_words - shift,
        context_hashes[salted_idx, shifts[-1] - shift] ^ shift,
    )


def _group_start_mask(suffixes: pa.RecordBatch) -> np.ndarray:
    seed, salt = (suffixes[name].to_numpy() for name in _GROUP_KEYS)
    return np.concatenate([[True], (seed[1:] != seed[:-1]) | (salt[1:] != salt[:-1])])


def _to_word_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row of word hashes per value, and the word count of each row."""
    lengths = pc.binary_length(column).to_numpy() // 8
    matrix = np.zeros((len(column), lengths.max()), np.uint64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.frombuffer(
        b"".join(column.to_pylist()), np.uint64
    )
    return matrix, lengths


def _common_prefix_lengths(matrix: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 at the start of a group."""
    lcp = np.logical_and.accumulate(matrix == np.roll(matrix, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(group_starts, -1, lcp)


def _build_span_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    context_hash: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    position = suffixes["position"].to_numpy()[rows]
    start, stop = ((position + offset).astype(np.int32) for offset in (start, stop))
    return _append_columns(
        suffixes.select([*DOC_KEY, "seed"]).take(rows),
        start=start,
        stop=stop,
        wording=context_hash,
    )


def _append_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    results = [
        _remove_spans(text, doc_spans) if doc_spans else (None, [])
        for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    return pa.array(
        results, pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})
    )


def _remove_spans(
    text: bytes, spans: list[dict[str, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    word_starts = [
        *(match.start() for match in _WORD_PATTERN.finditer(text)),
        len(text),
    ]
    boundaries = [
        0,
        *(word_starts[word_idx] for span in merged for word_idx in span),
        len(text),
    ]
    trimmed = b"".join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
    return trimmed.rstrip() if boundaries[-2] == len(text) else trimmed, merged
