"""Skew-tolerant equi-joins.

A table whose measured size fits the broadcast budget is broadcast, so skew has no effect. Larger tables
use a shuffle join, with each hot key salted to spread its rows over many tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from wedgework.storage.scratch import SizedFrame, materialize

BROADCAST_BYTES = "spark.wedgework.broadcastBytes"
KEY_HASH_BYTES = "spark.wedgework.keyHashBytes"
MIN_HOT_KEY_ROWS = "spark.wedgework.minHotKeyRows"
_SPARK_BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"
_DEFAULTS = {
    BROADCAST_BYTES: 64 << 20,
    KEY_HASH_BYTES: 128 << 20,
    MIN_HOT_KEY_ROWS: 1000,
}

# Broadcast tables are built on a single thread, which is fast for up to this many rows.
_CHEAP_BROADCAST_ROWS = 500_000
# A larger broadcast must avoid shuffling at least this many times its own row count.
_BROADCAST_GAIN = 6
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
_PIECES_PER_PARTITION = 8
# Rows sampled per salt bucket during hot key detection: enough that no hot key is missed.
_SAMPLED_ROWS_PER_PIECE = 100
# Hash tables cannot spill, so a hash join replaces a sort only while the per-task build side is at most this size.
HASH_TABLE_BYTES = 64 << 20
# Number of narrow rows that a task can sort without spilling.
SORTED_ROWS_PER_TASK = 1_000_000

# A semi-join prefilter is worthwhile once the table has this many times as many rows as there are lookup keys.
_NARROWING_GAIN = 4
# Bytes used per key hash in a broadcast hash table.
_HASH_BYTES = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that keeps all cores busy, for stages where each extra task adds overhead."""
    return min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps all cores busy and lets each task sort or group its rows in memory."""
    return max(get_target_parallelism(spark), math.ceil(n_rows / SORTED_ROWS_PER_TASK))


def should_broadcast(table: SizedFrame, n_lookups: int | None = None) -> bool:
    """Return whether a table fits the broadcast budget and, if ``n_lookups`` is known, is worth broadcasting."""
    is_worthwhile = n_lookups is None or table.rows <= max(
        _CHEAP_BROADCAST_ROWS, n_lookups / _BROADCAST_GAIN
    )
    return is_worthwhile and table.bytes <= get_broadcast_budget(
        table.frame.sparkSession
    )


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes. Spark's own threshold applies if the session sets only that."""
    if (
        spark.conf.get(BROADCAST_BYTES, None) is None
        and spark.conf.get(_SPARK_BROADCAST_BYTES, None) is not None
    ):
        return _parse_byte_size(spark.conf.get(_SPARK_BROADCAST_BYTES))
    return _get_int_conf(spark, BROADCAST_BYTES)


def hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum number of rows, out of ``n_rows``, that a single key may send to one task.

    At most eight keys per shuffle partition can exceed this, regardless of data size, so the list of
    hot keys is always small enough to broadcast.
    """
    n_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(spark)
    return max(_get_int_conf(spark, MIN_HOT_KEY_ROWS), n_rows // n_buckets)


def find_hot_keys(
    counts: DataFrame, keys: Sequence[Column | str], count: Column, threshold: int
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``threshold``, with the number of salts each one needs."""
    return counts.where(count > threshold).select(
        *keys, F.ceil(count / threshold).alias("_salts")
    )


def sampled_hot_keys(rows: SizedFrame, on: Sequence[str]) -> list[DataFrame]:
    """Detect the hot keys of ``rows`` by sampling, for the ``hot`` argument of `sized_join`.

    The sample only affects how the join is partitioned, never its result.
    """
    threshold = hot_key_threshold(rows.frame.sparkSession, rows.rows)
    if rows.rows <= threshold:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_PIECE / threshold)
    counts = rows.frame.select(*on).sample(fraction, seed=0).groupBy(*on).count()
    hot_keys = materialize(
        find_hot_keys(counts, on, F.col("count") / fraction, threshold)
    )
    return [hot_keys.frame] if hot_keys.rows else []


def sized_join(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    n_rows: int | None = None,
    hot: Callable[[], Sequence[DataFrame]] = list,
    unique: bool = True,
) -> DataFrame:
    """Join ``rows`` (about ``n_rows`` of them) to ``table`` with an inner, left, left_semi or left_anti join.

    ``hot`` is called only for a shuffle join. It returns DataFrames from `find_hot_keys`, each covering
    some or all of the join columns ``on``. Each key uses the minimum salt count across those DataFrames.
    ``unique`` means that no key has more than a few rows in ``table``. Otherwise its hot keys are salted too.
    """
    if should_broadcast(table, n_rows):
        return rows.join(F.broadcast(table.frame), list(on), how)

    right, salt_columns = table.frame, []
    if left_hot_keys := hot():
        rows = _assign_salt(rows, left_hot_keys, "_salt")
        right = _explode_salts(right, left_hot_keys, "_salt")
        salt_columns.append("_salt")
    if not unique and (right_hot_keys := sampled_hot_keys(table, on)):
        rows = _explode_salts(rows, right_hot_keys, "_table_salt")
        right = _assign_salt(right, right_hot_keys, "_table_salt")
        salt_columns.append("_table_salt")
    if table.bytes <= HASH_TABLE_BYTES * get_shuffle_partitions(rows.sparkSession):
        right = right.hint("shuffle_hash")
    return rows.join(right, [*on, *salt_columns], how).drop(*salt_columns)


def lookup_join(
    rows: SizedFrame, table: SizedFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `sized_join` on rows that are cheap to rescan and whose hot keys are not known in advance."""
    if not should_broadcast(table, rows.rows):
        table = prefilter_by_keys(table, rows, on)
    return sized_join(
        rows.frame,
        table,
        on,
        how,
        n_rows=rows.rows,
        hot=partial(sampled_hot_keys, rows, on),
    )


def repartition_with_salting(rows: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them over several partitions."""
    n_partitions = get_shuffle_partitions(rows.frame.sparkSession)
    hot_keys = sampled_hot_keys(rows, keys)
    if not hot_keys:
        return rows.frame.repartition(n_partitions, *keys)
    return (
        _assign_salt(rows.frame, hot_keys, "_salt")
        .repartition(n_partitions, *keys, "_salt")
        .drop("_salt")
    )


def deduplicate_rows(rows: SizedFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows in partitions of bounded size. The input must be null-free and cheap to rescan.

    A plain ``distinct`` first holds each task's entire input in a hash table. This shuffles the rows up front instead,
    by the leading ``keys`` as in `repartition_with_salting`. Rows duplicated often enough to skew a partition are
    taken from the sample that detects them, and their duplicates are filtered out before the shuffle.
    """
    df, columns = rows.frame, rows.frame.columns
    if rows.rows <= SORTED_ROWS_PER_TASK:
        return df.distinct()
    hot_keys = sampled_hot_keys(rows, keys)
    hot_rows = (
        [hot_df.select(*columns) for hot_df in sampled_hot_keys(rows, columns)]
        if hot_keys
        else []
    )
    for hot_df in hot_rows:
        df = df.join(F.broadcast(hot_df), columns, "left_anti")
    if hot_keys:
        df = _assign_salt(df, hot_keys, "_salt")
        keys = [*keys, "_salt"]
    deduped = (
        df.repartition(estimate_num_partitions(df.sparkSession, rows.rows), *keys)
        .distinct()
        .select(*columns)
    )
    return reduce(
        DataFrame.unionByName, hot_rows, deduped.sortWithinPartitions(*columns)
    )


def should_prefilter(table: SizedFrame, n_keys: int) -> bool:
    """Return whether ``n_keys`` is small relative to the table and the key hashes fit their broadcast budget."""
    fits_budget = _HASH_BYTES * n_keys <= _get_int_conf(
        table.frame.sparkSession, KEY_HASH_BYTES
    )
    return fits_budget and table.rows >= _NARROWING_GAIN * n_keys


def prefilter_by_keys(
    table: SizedFrame, lookup_keys: SizedFrame, on: Sequence[str]
) -> SizedFrame:
    """Filter ``table`` to rows whose 64-bit key hash occurs in ``lookup_keys``, or keep all rows if not worthwhile.

    This semi-join saves a later join from shuffling a huge table when the other side is too wide to broadcast, or
    is the outer side.
    """
    if not should_prefilter(table, lookup_keys.rows):
        return table
    key_hash = F.xxhash64(
        *(F.col(name).cast(table.frame.schema[name].dataType) for name in on)
    )
    lookup_hashes = F.broadcast(lookup_keys.frame.select(key_hash.alias("_wanted")))
    return table.derive(
        table.frame.join(lookup_hashes, key_hash == F.col("_wanted"), "left_semi")
    )


def _assign_salt(
    rows: DataFrame, hot: Sequence[DataFrame], salt_column: str
) -> DataFrame:
    """Add a salt column, using a row hash rather than a random number so that task retries are deterministic.

    Fractional columns are excluded from the hash, because a recomputed floating-point sum may differ in its last bit.
    """
    atomic_types = {
        field.name: field.dataType
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    }
    hash_columns = [
        name
        for name, dtype in atomic_types.items()
        if not isinstance(dtype, FractionalType)
    ]
    return (
        _with_salt_counts(rows, hot)
        .withColumn(salt_column, F.pmod(F.xxhash64(*hash_columns), "_salts"))
        .drop("_salts")
    )


def _explode_salts(
    rows: DataFrame, hot: Sequence[DataFrame], salt_column: str
) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return (
        _with_salt_counts(rows, hot).withColumn(salt_column, salt_values).drop("_salts")
    )


def _with_salt_counts(frame: DataFrame, hot: Sequence[DataFrame]) -> DataFrame:
    columns, salt_counts = frame.columns, []
    for index, hot_keys in enumerate(hot):
        aliases = {name: f"_hot{index}_{name}" for name in hot_keys.columns}
        join_condition = [
            F.col(name).eqNullSafe(F.col(aliases[name]))
            for name in aliases
            if name != "_salts"
        ]
        frame = frame.join(
            F.broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
        )
        salt_counts.append(F.coalesce(aliases["_salts"], F.lit(1)))
    return frame.select(*columns, reduce(F.least, salt_counts).alias("_salts"))


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark config size string, such as ``-1``, ``256k`` or ``10MB``, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
