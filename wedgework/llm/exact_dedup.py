"""Exact deduplication by tree-merging sorted digest runs, using only built-in Spark expressions.

Each partition reduces its texts to a *run*: one entry per distinct text, sorted by a 64-bit digest. Partitions then
exchange slices of their runs over several rounds. Partitions whose ids differ only in the current round's bits are
peers, and each receives the digests that match its id in those bits. The entries for a digest are therefore reduced
along a binomial tree rooted at the partition given by the digest's leading bits. Every partition is the root of one
such tree, and runs do not grow between rounds.

Merges are safe against digest collisions. Adjacent entries are combined only if their length and ``witness`` (the
SHA-256 of the text, or the text itself) also match. The merged entry keeps the smallest identifier and the total
count, so a text reaches each merge as one entry per peer, however many duplicates it has.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.llm.corpus import DOC_KEY, with_doc_key, deduplicate_by_doc_key
from wedgework.operators.joins import lookup_join, get_shuffle_partitions
from wedgework.storage.scratch import materialize

_TEXT_KEY = ["digest", "n_bytes", "witness"]


def as_written(text: Column) -> Column:
    """Return the text unchanged, so that only identical texts match."""
    return text


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, for ASCII case-insensitive matching."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class MergeTreeConfig:
    """Settings for the tree merge. They affect performance but not the result.

    ``ways`` is the fan-in of each merge and must be a power of two. With ``compare_texts``, the full text is used as
    the ``witness`` and is shuffled in every round. Otherwise each round shuffles about 80 bytes per distinct text.
    """

    ways: int = 4
    compare_texts: bool = False
    digest: Callable[[Column], Column] = F.xxhash64

    def __post_init__(self) -> None:
        if self.ways < 2 or self.ways.bit_count() != 1:
            raise ValueError("ways must be a power of two, and at least 2")

    def levels(self, entries: DataFrame) -> Iterator[DataFrame]:
        """Yield all runs before the first round and after each round. The last level has one entry per distinct text.

        Entries have the columns ``holder, digest, n_bytes, witness, identifier, copies``, where ``holder`` is the
        partition id.
        """
        n_bits = max(1, (get_shuffle_partitions(entries.sparkSession) - 1).bit_length())
        bits_per_round = self.ways.bit_length() - 1
        partition_id = F.col("holder")
        root_id = F.shiftrightunsigned("digest", 64 - n_bits).cast("int")
        runs = _merge_entries(
            entries.withColumn("holder", partition_id % (1 << n_bits))
        )
        yield runs
        for shift in reversed(range(0, n_bits, bits_per_round)):
            peer_id = partition_id.bitwiseXOR(
                partition_id.bitwiseXOR(root_id).bitwiseAND((self.ways - 1) << shift)
            )
            shuffled = runs.withColumn("holder", peer_id).repartitionById(
                1 << n_bits, "holder"
            )
            runs = _merge_entries(shuffled.sortWithinPartitions("holder", *_TEXT_KEY))
            yield runs


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = as_written,
    keep_largest: bool = False,
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Rows are grouped by their full text, of any length, after applying ``normalise``. Null text is treated as empty.
    Exactly one row per group is marked ``kept``, even if that row is itself duplicated: the one with the smallest
    ``doc_id``, or the largest with ``keep_largest``. A null id is kept only if the group has no non-null id.
    ``text_sha256`` is the hex digest of the normalised text. Other columns are ignored. Empty input returns no rows.
    """
    return _flag_duplicates(docs, normalise, keep_largest, tree).drop(*DOC_KEY)


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = as_written,
    keep_largest: bool = False,
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns.

    If rows share ``doc_id`` and ``text`` but differ in other columns, an arbitrary one is kept.
    """
    kept_keys = (
        _flag_duplicates(docs, normalise, keep_largest, tree)
        .where("kept")
        .select(*DOC_KEY)
    )
    return (
        deduplicate_by_doc_key(with_doc_key(docs))
        .join(kept_keys, DOC_KEY, "left_semi")
        .select("doc.*")
    )


def _flag_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column],
    keep_largest: bool,
    tree: MergeTreeConfig,
) -> DataFrame:
    text, doc_id = F.col("text"), F.col("doc_id")
    normalised = with_pushdown_barrier(
        text=normalise(F.coalesce("doc.text", F.lit("")))
    )
    sha256 = F.unhex(F.sha2(text, 256))
    # Materialize so that the non-deterministic holder and serial columns are the same in every task that reads them.
    hashed_docs = materialize(
        with_doc_key(docs)
        .select(*DOC_KEY, "doc.doc_id", normalised)
        .select(
            *DOC_KEY,
            doc_id,
            F.spark_partition_id().alias("holder"),
            F.monotonically_increasing_id().alias("serial"),
            tree.digest(text).cast("long").alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            (text.cast("binary") if tree.compare_texts else sha256).alias("witness"),
        )
    )

    # XOR with -1 (bitwise NOT) reverses the id order, and applying it again restores the id.
    order_mask = -1 if keep_largest else 0
    identifier = F.struct(
        doc_id.isNull().alias("is_null"),
        doc_id.bitwiseXOR(order_mask).alias("rank"),
        "serial",
    )
    entries = hashed_docs.frame.select(
        "holder", *_TEXT_KEY, identifier.alias("identifier"), F.lit(1).alias("copies")
    )
    *_, merged = tree.levels(entries)
    keep_columns = F.col("identifier.rank").bitwiseXOR(order_mask).alias(
        "keep_id"
    ), F.col("identifier.serial").alias("keep_serial")
    duplicate_groups = materialize(
        merged.where("copies > 1").select(*_TEXT_KEY, *keep_columns, "copies")
    )

    return lookup_join(hashed_docs, duplicate_groups, _TEXT_KEY, "left").select(
        *DOC_KEY,
        doc_id,
        F.coalesce("keep_id", doc_id).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_serial", "serial") == F.col("serial")).alias("kept"),
        (
            F.sha2("witness", 256) if tree.compare_texts else F.lower(F.hex("witness"))
        ).alias("text_sha256"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per partition and text. ``min`` over a struct runs as a single-pass sort aggregate."""
    return entries.groupBy("holder", *_TEXT_KEY).agg(
        F.min("identifier").alias("identifier"), F.sum("copies").alias("copies")
    )
