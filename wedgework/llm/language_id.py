"""Language identification using hyperdimensional computing.

Each letter maps to a random +1/-1 hypervector. A trigram is encoded by binding its letter vectors: each is rotated
by its position, and the three are multiplied elementwise. Text profiles and language prototypes bundle (sum) the
trigram vectors, weighting each by the square root of its count so that a few frequent trigrams do not
dominate. The predicted language is the one whose prototype has the highest cosine similarity to the text.

Weights are integers, so sums are exact and independent of partitioning.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.llm.batches import apply_arrow_udf, map_batches
from wedgework.llm.corpus import to_utf8_bytes

UNDETERMINED_LANGUAGE = "und"

# Bits per code point when a trigram is packed into one long.
_LETTER_BITS = 21
_SPACE_CODE_POINT = ord(" ")
# Square-root weights are quantized to this many steps per unit.
_WEIGHT_STEPS = 4
# Block dimensions (texts x trigrams) for summing profiles, independent of alphabet size.
_BLOCK_TEXTS = 1024
_BLOCK_TRIGRAMS = 512
# Characters per block when counting trigrams. Each character needs tens of bytes of working memory.
_BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class HypervectorSpace:
    """Seeded random letter vectors. Unrelated profiles have a cosine similarity of about ``1 / sqrt(dimensions)``."""

    dimensions: int = 2048
    seed: int = 0

    def letter(self, code_point: int) -> np.ndarray:
        """Return the hypervector for a code point."""
        random_bytes = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8 + 1
        )
        return (
            np.unpackbits(
                np.frombuffer(random_bytes, np.uint8), count=self.dimensions
            ).astype(np.int8)
            * 2
            - 1
        )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the hypervector for each packed trigram."""
        vectors = np.ones((len(trigrams), self.dimensions), np.int8)
        for shift in range(3):
            letters, inverse = np.unique(
                (trigrams >> shift * _LETTER_BITS) % (1 << _LETTER_BITS),
                return_inverse=True,
            )
            vectors *= np.roll(
                [self.letter(letter) for letter in letters], shift, axis=1
            )[inverse]
        return vectors

    def bundle(
        self, counts: _TrigramCounts, n_owners: int, dtype: type = np.float32
    ) -> np.ndarray:
        """Sum weighted trigram vectors into one profile per owner (a text or a language)."""
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts.count))
        profiles = np.zeros((n_owners, self.dimensions), dtype)
        for start in range(0, len(counts.trigrams), _BLOCK_TRIGRAMS):
            trigrams = counts.trigrams[start : start + _BLOCK_TRIGRAMS]
            entries = slice(
                *np.searchsorted(counts.index, [start, start + _BLOCK_TRIGRAMS])
            )
            owner_ids, rows = np.unique(counts.owner[entries], return_inverse=True)
            block = np.zeros((len(owner_ids), len(trigrams)), dtype)
            block[rows, counts.index[entries] - start] = weights[entries]
            profiles[owner_ids] += block @ self.bind(trigrams).astype(dtype)
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: sorted language labels and an L2-normalized prototype for each."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``lang_pred, score`` struct for each UTF-8 text."""
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _BLOCK_TEXTS):
            block = texts[start : start + _BLOCK_TEXTS].to_pylist()
            profiles = self.space.bundle(
                _count_trigrams(block, np.arange(len(block))), len(block)
            )
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = (
                _l2_normalize(profiles[nonzero_rows].astype(np.float64))
                @ self.prototypes.T
            )
            labels[start + nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1).round(9)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per distinct ``lang``, using the full ``text`` of each row.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows each count. Empty input yields a model with
    no languages. Prototypes are sent to every task, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), to_utf8_bytes("text").alias("text")
    )
    counts = map_batches(
        labelled, _count_language_trigrams, "lang string, trigram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    bundles = map_batches(
        totals, partial(_bundle_languages, space), "lang string, bundle array<double>"
    )
    sums = (
        bundles.select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )

    collected = sums.limit(max_languages * space.dimensions + 1).toArrow()
    if collected.num_rows > max_languages * space.dimensions:
        raise ValueError(f"lang has more than {max_languages} values")
    collected = collected.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = collected["value"].to_numpy().reshape(-1, space.dimensions)
    return LanguageProfiles(
        space, tuple(collected["lang"].unique().to_pylist()), _l2_normalize(prototypes)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1) to each row, based only on the full ``text``.

    Null texts and texts without letters get `UNDETERMINED_LANGUAGE` and score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Existing columns with these names are replaced. No shuffle is needed.
    """
    prediction = apply_arrow_udf(
        profiles.predict,
        "struct<lang_pred: string, score: double>",
        to_utf8_bytes("text"),
    )
    scored = docs.select(
        F.struct("*").alias("doc"), with_pushdown_barrier(verdict=prediction)
    )
    doc = (
        F.col("doc")
        .withField("lang_pred", F.col("verdict.lang_pred"))
        .withField("score", F.col("verdict.score"))
    )
    return scored.select(doc.alias("doc")).select("doc.*")


@dataclass(frozen=True)
class _TrigramCounts:
    """Sparse counts in COO format, sorted by ``index``: ``trigrams[index]`` occurs ``count`` times in ``owner``."""

    trigrams: np.ndarray
    index: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def _count_trigrams(texts: Sequence[bytes], owner_ids: np.ndarray) -> _TrigramCounts:
    """Count trigrams per owner. Long texts are sliced with a two-character overlap to bound memory without changing counts."""
    partial_counts = (
        _count_slice_trigrams(*zip(*block), len(texts))
        for block in _iter_slice_blocks(texts, owner_ids)
    )
    return reduce(partial(_merge_counts, len(texts)), partial_counts)


def _iter_slice_blocks(
    texts: Sequence[bytes], owner_ids: np.ndarray
) -> Iterator[list[tuple[str, int]]]:
    block, n_chars = [], 0
    for text, owner_id in zip(texts, owner_ids):
        padded = (b" %b " % text).decode(errors="replace")
        for start in range(0, max(len(padded) - 2, 1), _BLOCK_CHARS):
            text_slice = padded[start : start + _BLOCK_CHARS + 2]
            if block and n_chars + len(text_slice) > _BLOCK_CHARS:
                yield block
                block, n_chars = [], 0
            block.append((text_slice, owner_id))
            n_chars += len(text_slice)
    yield block


def _merge_counts(n_owners: int, *parts: _TrigramCounts) -> _TrigramCounts:
    index, trigrams = pd.factorize(
        np.concatenate([part.trigrams[part.index] for part in parts])
    )
    owner_ids = np.concatenate([part.owner for part in parts])
    counts = np.concatenate([part.count for part in parts])
    pair_keys, inverse = np.unique(index * n_owners + owner_ids, return_inverse=True)
    return _TrigramCounts(
        trigrams,
        *np.divmod(pair_keys, n_owners),
        np.bincount(inverse, counts).astype(np.int64),
    )


def _count_slice_trigrams(
    slices: Sequence[str], owner_ids: Sequence[int], n_owners: int
) -> _TrigramCounts:
    """Count the lowercased trigrams centred on each letter. A text may only be split at the start or end of the block."""
    code_points = np.frombuffer("".join(slices).encode("utf-32-le"), np.int32)
    symbol_map = np.zeros(code_points.max() + 1, np.int64)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code in np.flatnonzero(np.bincount(code_points)):
        category = unicodedata.category(chr(code))[0]
        symbol_map[code], is_letter[code] = (
            ord(chr(code).lower()[0]) if category in "LM" else _SPACE_CODE_POINT
        ), category == "L"

    symbols = symbol_map[code_points]
    centre_mask = is_letter[code_points[1:-1]]
    packed = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    index, trigrams = pd.factorize(packed[centre_mask])
    trigram_owner_ids = np.repeat(owner_ids, [len(text) for text in slices])[1:-1][
        centre_mask
    ]
    pair_keys, counts = np.unique(
        index * n_owners + trigram_owner_ids, return_counts=True
    )
    return _TrigramCounts(trigrams, *np.divmod(pair_keys, n_owners), counts)


def _count_language_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = batch["lang"].dictionary_encode()
    counts = _count_trigrams(batch["text"].to_pylist(), languages.indices.to_numpy())
    columns = [
        languages.dictionary.take(counts.owner),
        counts.trigrams[counts.index],
        counts.count,
    ]
    return pa.record_batch(columns, ["lang", "trigram", "count"])


def _bundle_languages(space: HypervectorSpace, batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by("trigram")
    languages = batch["lang"].dictionary_encode()
    trigrams, index = np.unique(batch["trigram"].to_numpy(), return_inverse=True)
    counts = _TrigramCounts(
        trigrams, index, languages.indices.to_numpy(), batch["count"].to_numpy()
    )
    bundles = space.bundle(counts, len(languages.dictionary), np.float64)
    return pa.record_batch({"lang": languages.dictionary, "bundle": list(bundles)})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
