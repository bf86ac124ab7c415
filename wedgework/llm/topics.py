"""Token counts and corpus-wide topic clustering with spherical k-means.

A document's *profile* is a feature vector: the square roots of the relative frequencies of its hashed token ids,
quantized to one byte each. Language and length would otherwise dominate the topic signal, so two per-language
directions (*trends*) are projected out: the mean profile and its elementwise square. Short texts are biased towards
the latter because they lack the rarer tokens.

Profiles, their sums and the centroids are integer-valued, so the topics do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.functions.draws import random_integer
from wedgework.llm.batches import apply_arrow_udf, map_batches
from wedgework.llm.corpus import to_utf8_bytes

# A tokenizer function that maps UTF-8 texts to lists of token ids.
EncodeFn = Callable[[pa.Array], pa.ListArray]

_BUCKET_BITS = 8
_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing: the 32-bit golden ratio constant spreads consecutive ids across buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# L2 norms that profiles and direction vectors are scaled to before rounding.
_PROFILE_NORM = 255
_DIRECTION_NORM = 1024


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model: two orthogonal ``trends`` for each of the ``languages``, and one centroid per topic."""

    languages: pa.Array
    trends: np.ndarray
    centroids: np.ndarray

    def topic(self, profile: Column | str = "profile", lang: str = "lang") -> Column:
        """Return the index of the nearest centroid, the lowest on ties. Texts without tokens get topic 0."""
        return apply_arrow_udf(self.nearest, "int", profile, F.col(lang).cast("string"))

    def nearest(self, profiles: pa.Array, languages: pa.Array) -> pa.Array:
        """Compute `topic` for one batch. Profiles in an unknown language are not detrended."""
        matrix = _to_profile_matrix(profiles).astype(float)
        lang_indices = pc.index_in(languages, self.languages).fill_null(-1)
        scores = matrix @ self.centroids.T * _DIRECTION_NORM**2
        for lang_index in set(lang_indices.unique().to_pylist()) - {-1}:
            mask = lang_indices.to_numpy() == lang_index
            trends = self.trends[lang_index]
            scores[mask] -= matrix[mask] @ trends.T @ (trends @ self.centroids.T)
        return pa.array(scores.argmax(axis=1), pa.int32())


def with_token_profiles(docs: DataFrame, encode: EncodeFn) -> DataFrame:
    """Add or replace ``n_tokens`` and ``profile``, tokenizing each full ``text`` once. Null is treated as empty."""
    token_stats = apply_arrow_udf(
        partial(_compute_profiles, encode),
        "n_tokens long, profile binary",
        to_utf8_bytes(F.make_valid_utf8("text")),
    )
    df = docs.select(
        F.struct("*").alias("doc"), with_pushdown_barrier(counted=token_stats)
    )
    doc = (
        F.col("doc")
        .withField("n_tokens", F.col("counted.n_tokens"))
        .withField("profile", F.col("counted.profile"))
    )
    return df.select(doc.alias("doc")).select("doc.*")


def fit_topic_model(
    profiles_df: DataFrame,
    n_topics: int,
    n_iterations: int = 5,
    seed: int = 0,
    max_languages: int = 1000,
) -> TopicModel:
    """Fit topics to the ``profile`` and ``lang`` columns of a materialized table, starting from a random assignment.

    Null is treated as its own language and duplicate rows each count. A model fitted on empty input assigns topic 0
    to everything. One sum per language and topic is collected to the driver, so inputs with more than
    ``max_languages`` languages are rejected.
    """
    if min(n_topics, n_iterations) < 1:
        raise ValueError("n_topics and passes must be positive")
    initial_topic = (
        random_integer(n_topics, seed, "topic", "profile").cast("int").alias("topic")
    )
    df = profiles_df.select(F.col("lang").cast("string"), "profile", initial_topic)
    model = None
    for _ in range(n_iterations):
        partial_sums = map_batches(
            df,
            partial(_sum_profiles, model),
            "lang string, topic int, sums array<bigint>",
        )
        exploded_df = partial_sums.select(
            "lang", "topic", F.posexplode("sums").alias("bucket", "sum")
        )
        sums = exploded_df.groupBy("lang", "topic", "bucket").agg(
            F.sum("sum").alias("sum")
        )
        bucket_sums = sums.limit(max_languages * n_topics * _BUCKETS + 1).toArrow()
        if len(bucket_sums["lang"].unique()) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        model = _build_topic_model(bucket_sums, n_topics)
    return model


def _compute_profiles(encode: EncodeFn, texts: pa.Array) -> pa.StructArray:
    ids = encode(texts)
    n_tokens = ids.value_lengths().to_numpy().astype(np.int64)
    buckets = ids.flatten().to_numpy().view(np.uint32) * _HASH_MULTIPLIER >> np.uint32(
        32 - _BUCKET_BITS
    )
    flat_indices = np.repeat(np.arange(len(ids)) * _BUCKETS, n_tokens) + buckets
    counts = np.bincount(flat_indices, minlength=len(ids) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    quantized = np.rint(
        _PROFILE_NORM * np.sqrt(counts / np.maximum(n_tokens, 1)[:, None])
    ).astype(np.uint8)
    profiles = pa.array([row.tobytes() for row in quantized], pa.binary())
    return pa.StructArray.from_arrays([n_tokens, profiles], ["n_tokens", "profile"])


def _sum_profiles(model: TopicModel | None, batch: pa.RecordBatch) -> pa.RecordBatch:
    topics = model.nearest(batch["profile"], batch["lang"]) if model else batch["topic"]
    languages = batch["lang"].dictionary_encode(null_encoding="encode")
    group_keys = (
        topics.to_numpy().astype(np.int64) * len(batch) + languages.indices.to_numpy()
    )
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    sums = [
        group.sum(axis=0, dtype=np.int64)
        for group in np.split(
            _to_profile_matrix(batch["profile"])[order], group_starts[1:]
        )
    ]
    first_indices = order[group_starts]
    return pa.record_batch(
        {
            "lang": batch["lang"].take(first_indices),
            "topic": topics.take(first_indices),
            "sums": sums,
        }
    )


def _build_topic_model(bucket_sums: pa.Table, n_topics: int) -> TopicModel:
    languages = bucket_sums["lang"].combine_chunks().unique().sort()
    sums = np.zeros((len(languages), n_topics, _BUCKETS))
    indices = (
        pc.index_in(bucket_sums["lang"], languages),
        bucket_sums["topic"],
        bucket_sums["bucket"],
    )
    sums[tuple(column.to_numpy() for column in indices)] = bucket_sums["sum"].to_numpy()
    means = _normalize_rows(sums.sum(axis=1))
    squares = _DIRECTION_NORM * means**2
    trends = np.stack(
        [
            means,
            _normalize_rows(
                squares - (squares * means).sum(axis=1, keepdims=True) * means
            ),
        ],
        axis=1,
    )
    centroids = _normalize_rows((sums - sums @ trends.mT @ trends).sum(axis=0))
    return TopicModel(
        languages,
        np.rint(_DIRECTION_NORM * trends),
        np.rint(_DIRECTION_NORM * centroids),
    )


def _to_profile_matrix(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(profiles.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, _BUCKETS)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows derive from integer sums, so a norm below 1 is rounding error and is not scaled up."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
