"""Ordered row ids and prefix sums, computed without shuffling any group of rows into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.storage.scratch import ScratchTable, materialize

# Spark samples sort keys to choose range partition bounds, so keys hold only a text prefix of this length.
SORT_PREFIX_CHARS = 64
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def text_sort_key(text: Column | str) -> Column:
    """Build a compact tie-breaking sort key: the first `SORT_PREFIX_CHARS` characters of the text, then its hash."""
    return F.struct(
        F.substring(text, 1, SORT_PREFIX_CHARS).alias("opening"),
        F.xxhash64(text).alias("hash"),
    )


def with_ordered_ids(
    rows: DataFrame, order_by: Sequence[Column | str], drop: Sequence[str] = ()
) -> ScratchTable:
    """Materialize the rows with a unique long ``place``, increasing in ``order_by`` and consecutive within each file.

    Ties are spread across tasks by source partition id. The columns in ``drop`` are not stored.
    """
    partitioned = rows.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    indexed = partitioned.sortWithinPartitions(*order_by).withColumn(
        "place", F.monotonically_increasing_id()
    )
    return materialize(indexed.drop("_source", *drop))


def with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``amounts``, ordered by ``order_by`` and grouped by the ``by`` columns.

    Each range partition is summed independently, and only the partition totals are accumulated per group. Null is
    treated as a regular value in ``by``. The rows are scanned twice.
    """
    segment_key = F.struct(F.shiftright("place", _ROW_BITS).alias("_range"), *by)
    indexed = with_ordered_ids(rows, [*by, *order_by]).frame.withColumn(
        "_stretch", segment_key
    )
    segment_totals = indexed.groupBy("_stretch").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )

    group_window = Window.partitionBy(*(f"_stretch.{name}" for name in by)).orderBy(
        "_stretch._range"
    )
    offsets = segment_totals.select(
        "_stretch",
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_{name}")
            for name in amounts
        ),
    )
    segment_window = Window.partitionBy("_stretch").orderBy("place")
    prefix_sums = {
        name: F.col(f"_{name}") + F.sum(amount).over(segment_window) - amount
        for name, amount in amounts.items()
    }
    return (
        indexed.join(offsets.hint("shuffle_hash"), "_stretch")
        .withColumns(prefix_sums)
        .select(*rows.columns, *amounts)
    )
