"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into d + 1 blocks, two fingerprints that differ in at most d bits match on at least one block. Distinct
fingerprints are therefore self-joined on their blocks, with the Hamming distance checked in the join. The same holds
for the remaining bits of the fingerprints in a bucket, so oversized buckets are split recursively until none remain.
No pair is missed, and the number of comparisons per fingerprint is bounded regardless of corpus size.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wedgework.llm.batches import apply_arrow_udf
from wedgework.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    deduplicate_by_doc_key,
    to_utf8_bytes,
)
from wedgework.llm.grouping import with_component_aggregates
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_BITS = 64
_BUCKET_KEYS = ["mask", "block"]
_MAX_BUCKET_ROWS = 256
_SHINGLES_PER_CHUNK = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text: a bit is set if it is set in more than half of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle is counted. A text shorter
    than a shingle forms a single shingle, and a null text or one with no words has fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words), "bigint", to_utf8_bytes(text)
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates. Other columns are ignored.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, where edges join fingerprints within
    Hamming distance ``max_distance``. It is null only if every id in the component is null. Texts with no words are
    linked like any other. Empty input yields no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.frame.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = with_component_aggregates(
        nodes.frame,
        find_near_duplicate_pairs(nodes.select("node"), max_distance),
        component_id=F.min("first_id"),
    )
    component_ids = materialize(components.select("node", "component_id"))
    return lookup_join(fingerprints, component_ids, ["node"]).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Ties between rows with the same id are broken by their values, not by input order. Empty
    input yields no rows.
    """
    keyed_docs = with_doc_key(docs)
    fingerprints = keyed_docs.select(
        F.array(*DOC_KEY).alias("key"), simhash("doc.text", shingle_words).alias("node")
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("key").alias("key")))
    components = with_component_aggregates(
        nodes.frame,
        find_near_duplicate_pairs(nodes.select("node"), max_distance),
        first_key=F.min("key"),
    )
    canonical_keys = (
        components.where("key = first_key")
        .select(F.col("key")[0], F.col("key")[1])
        .toDF(*DOC_KEY)
    )
    tiebreaker = F.to_json(F.col("doc").dropFields("text"))
    return (
        deduplicate_by_doc_key(keyed_docs, tiebreaker)
        .join(materialize(canonical_keys).frame, DOC_KEY)
        .select("doc.*")
    )


def find_near_duplicate_pairs(
    fingerprints: SizedFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = _MAX_BUCKET_ROWS,
) -> SizedFrame:
    """Return the pairs ``src < dst`` of distinct ``node`` fingerprints within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < _BITS - 1:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 2}")
    # Fingerprints that match on all but max_distance bits cannot be separated by further splitting.
    max_bucket_rows = max(max_bucket_rows, 1 << max_distance)
    pending, masks, levels = (
        fingerprints.select("node", F.lit(0).cast("long").alias("mask")),
        {0},
        [],
    )
    while not levels or pending.rows:
        child_masks = {
            mask: _extend_mask_by_block(mask, max_distance + 1) for mask in masks
        }
        bucketed = pending.derive(
            _assign_buckets(pending.frame, child_masks),
            pending.rows * (max_distance + 1),
        )
        oversized_buckets = materialize(
            bucketed.frame.groupBy(*_BUCKET_KEYS)
            .count()
            .where(F.col("count") > max_bucket_rows)
        )
        if not oversized_buckets.rows:
            levels.append(bucketed.frame)
            break
        levels.append(
            lookup_join(bucketed, oversized_buckets, _BUCKET_KEYS, "left_anti")
        )
        pending = materialize(
            lookup_join(
                bucketed, oversized_buckets, _BUCKET_KEYS, "left_semi"
            ).distinct()
        )
        masks = {
            row.mask
            for row in oversized_buckets.frame.select("mask").distinct().collect()
        }

    bucketed = reduce(DataFrame.unionByName, levels)
    candidate_pairs = bucketed.withColumnRenamed("node", "src").join(
        bucketed.withColumnRenamed("node", "dst"), _BUCKET_KEYS
    )
    is_near_duplicate = (F.col("src") < F.col("dst")) & (
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    )
    return materialize(
        candidate_pairs.where(is_near_duplicate).select("src", "dst").distinct()
    )


def _extend_mask_by_block(mask: int, n_blocks: int) -> list[int]:
    """Split the bits outside ``mask`` into blocks, and return one extended mask per block. Masks are signed longs."""
    free_bits = [
        -(1 << bit) if bit == _BITS - 1 else 1 << bit
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block::n_blocks]) for block in range(n_blocks)]


def _assign_buckets(
    fingerprints: DataFrame, child_masks: dict[int, list[int]]
) -> DataFrame:
    mask_lookup = F.map_from_arrays(
        F.lit(list(child_masks)).cast("array<long>"), F.lit(list(child_masks.values()))
    )
    exploded = fingerprints.select(
        "node", F.explode(mask_lookup[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("block", F.col("node").bitwiseAND(F.col("mask")))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
