"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

A regex pre-tokenizes each text into *pieces*, and the bytes of each piece are merged into tokens by rank. Long
texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk may start mid-piece, but it
agrees with the previous chunk from their first shared piece boundary onward. Chunks are stitched together at these
*seams*, and the segment between two seams is encoded as a unit. If a piece spans an entire overlap, there is no
seam and only the adjacent chunks are merged. The token ids therefore always match those of the unchunked text.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Mapping
from functools import cache, cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.batches import apply_arrow_udf, lengths_to_offsets
from wedgework.llm.corpus import DOC_KEY, with_doc_key, to_utf8_bytes
from wedgework.llm.word_memory import WordTokenCache

# Pre-tokenization pattern of the 50k byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

# A piece always ends after a run of letters or numbers, and before whitespace that follows non-whitespace. From any
# start offset, pre-tokenization reaches such a boundary within this many pieces and is correct from there on.
_UNSTABLE_PIECES = 4

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
_DOCUMENT_COLUMNS = [*DOC_KEY, "doc_id", "n_rows"]


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ByteVocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its id. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = dict(ranks)
        self._too_new = _find_unsupported_characters()

    def __getstate__(self) -> dict[str, object]:
        """Exclude the word cache from pickling so that each task builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_memory"}

    @classmethod
    def from_file(cls, path: str | Path) -> ByteVocabulary:
        """Load a file with one base64-encoded token and its rank per line.

        The ranks are serialized with the task closure, so executors do not need access to the file.
        """
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into the same pieces as ``tiktoken``."""
        return _pretokenize(self._too_new, text)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode valid UTF-8 texts to token ids. Only uncached words are pre-tokenized and merged."""
        return self._memory.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    @cached_property
    def _memory(self) -> WordTokenCache:
        token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        return WordTokenCache(
            _BytePairEncoder(self._ranks, self._too_new).ids, token_lengths
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id, ids``. Other columns are ignored.

    Null or empty texts produce no ids. Strings that look like special tokens are encoded as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. Texts that fit in one chunk are encoded without a shuffle. Empty input
    produces no rows.
    """
    ids = apply_arrow_udf(
        vocabulary.encode, "array<int>", to_utf8_bytes(F.make_valid_utf8("text"))
    ).alias("ids")
    is_long = F.length(F.coalesce("text", F.lit(""))) > chunk_chars + overlap_chars
    segments = split_into_segments(
        docs.where(is_long), vocabulary, chunk_chars, overlap_chars
    )
    encoded_docs = (
        segments.withColumn("ids", ids)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.flatten(_collect_sorted("segment", "ids")).alias("ids"))
    )
    encoded_rows = encoded_docs.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select("doc_id", "ids")
    return docs.where(~is_long).select("doc_id", ids).unionByName(encoded_rows)


def split_into_segments(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Split each distinct document at its seams into independently encodable ``text``, numbered by ``segment``."""
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    trimmed = _trim_overlaps(
        _chunk_documents(docs, chunk_chars, overlap_chars),
        vocabulary,
        chunk_chars,
        overlap_chars,
    )
    return trimmed.groupBy(*_DOCUMENT_COLUMNS, "segment").agg(
        F.array_join(_collect_sorted("chunk", "text"), "").alias("text")
    )


def decode_ids(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode token ids to their concatenated bytes, or to null if the list is null or contains a null or unknown id.

    The result is binary because a slice of a text's ids may end in the middle of a multi-byte character.
    """
    return apply_arrow_udf(vocabulary.decode, "binary", ids)


class _BytePairEncoder:
    """Pre-tokenizes text and applies BPE merges to each piece in rank order."""

    def __init__(
        self, ranks: dict[bytes, int], unsupported_chars: frozenset[str]
    ) -> None:
        self._too_new = unsupported_chars
        self._matching = cache(
            partial(
                tiktoken.Encoding, "pieces", mergeable_ranks=ranks, special_tokens={}
            )
        )

    def ids(self, text: str) -> list[int]:
        """Encode a text to token ids, in a single call if NUL is absent and can be used to delimit the pieces."""
        pieces = _pretokenize(self._too_new, text)
        if "\0" in text:
            return [
                token
                for piece in pieces
                for token in self._matching(pat_str=r"(?s).+").encode_ordinary(piece)
            ]
        return self._matching(pat_str=r"[^\x00]+").encode_ordinary("\0".join(pieces))


def _pretokenize(unsupported_chars: frozenset[str], text: str) -> list[str]:
    if text.isascii() or unsupported_chars.isdisjoint(text):
        return _SPLIT_REGEX.findall(text)
    masked_pieces = _SPLIT_REGEX.findall(
        "".join("?" if char in unsupported_chars else char for char in text)
    )
    return [
        text[start:end]
        for start, end in pairwise(lengths_to_offsets(map(len, masked_pieces)))
    ]


def _find_unsupported_characters() -> frozenset[str]:
    """Return the characters that are alphanumeric in ``regex`` but not in ``tiktoken``'s older Unicode version."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alnum_chars).difference(
        probe.decode(probe.encode_ordinary(alnum_chars))
    )


def _chunk_documents(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split documents into numbered chunks distributed across tasks. ``n_rows`` counts each document's input rows."""
    chunk_array = apply_arrow_udf(
        partial(_split_into_chunks, chunk_chars, overlap_chars),
        "array<string>",
        to_utf8_bytes("doc.text"),
    )
    chunks = with_doc_key(docs).select(
        *DOC_KEY, "doc.doc_id", F.posexplode_outer(chunk_array).alias("chunk", "text")
    )
    return chunks.groupBy(chunks.columns).agg(F.count("*").alias("n_rows"))


def _trim_overlaps(
    chunks: DataFrame, vocabulary: ByteVocabulary, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Remove chunk overlaps. Chunks with no seam between them share a ``segment`` and land in the same partition."""
    find_boundaries = partial(
        _find_piece_boundaries, vocabulary, chunk_chars, overlap_chars
    )
    with_boundaries = chunks.withColumn(
        "edges",
        apply_arrow_udf(
            find_boundaries, "struct<head: array<int>, tail: array<int>>", "text"
        ),
    )
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("chunk")
    shared_boundaries = F.array_intersect(
        F.lag("edges.tail").over(doc_window), "edges.head"
    )
    with_seams = with_boundaries.withColumn(
        "seam", F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(shared_boundaries))
    )
    with_segments = with_seams.withColumns(
        {
            "segment": F.count("seam").over(doc_window),
            "begin": F.coalesce("seam", F.lit(0)),
        }
    )
    end = chunk_chars + F.lead("begin", default=overlap_chars).over(doc_window)
    trimmed = with_segments.withColumn(
        "text", F.substring("text", F.col("begin") + 1, end - F.col("begin"))
    )
    return trimmed.repartition(*DOC_KEY, "segment")


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, texts: pa.Array
) -> pa.Array:
    def chunk_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap_chars] for start in starts]

    return pa.array(
        [chunk_text(text.decode(errors="replace")) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _find_piece_boundaries(
    vocabulary: ByteVocabulary, chunk_chars: int, overlap_chars: int, chunks: pa.Array
) -> pa.Array:
    """Return the piece start offsets within the head and tail overlaps of each chunk.

    Tail offsets are guaranteed to be boundaries in the full text: the first few pieces and the last one are excluded
    because they may be chunking artifacts. Offsets after whitespace are also excluded, because how whitespace is
    split depends on what follows it.
    """
    boundaries = []
    for chunk in chunks.to_pylist():
        starts = lengths_to_offsets(map(len, vocabulary.split(chunk)))[:-1].astype(
            np.int32
        )
        stable_starts = starts[_UNSTABLE_PIECES:-1]
        tail = [
            start - chunk_chars
            for start in stable_starts[stable_starts >= chunk_chars]
            if not chunk[start - 1].isspace()
        ]
        boundaries.append((starts[starts < overlap_chars], tail))
    return pa.array(
        boundaries,
        pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}),
    )
