"""Explode rows into large integer ranges, distributed across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, without_codegen
from wedgework.functions.wedges import pair_count
from wedgework.operators.joins import get_shuffle_partitions

_DEFAULT_BLOCK_SIZE = 4096


def explode_range(
    df: DataFrame, count: Column, index_column: str, block: int = _DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Repeat each row with ``index_column`` set to ``0 .. count - 1``, dropping rows without a positive count.

    Each range is split into blocks of ``block`` indices, which are assigned round-robin to shards, at most one per
    partition. Only one row per shard is shuffled, and each task then explodes its own blocks, so even a single huge
    range keeps all tasks busy.
    """
    spark = df.sparkSession
    n_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    last_index = F.col("_count") - 1
    n_shards = F.least(integer_divide(last_index, block) + 1, F.lit(n_partitions))
    # Avoid a filter here: Catalyst could push it below the caller's checks and evaluate it on invalid rows.
    shard_id = F.explode(
        F.when(F.col("_count") > 0, F.sequence(F.lit(0), n_shards - 1))
    )
    shards = df.withColumn("_count", count.cast("long")).withColumn("_lane", shard_id)
    partition_id = (
        F.pmod(F.xxhash64(*df.columns), n_partitions) + F.col("_lane")
    ) % n_partitions
    block_start = F.col("_start")
    return (
        shards.repartitionById(n_partitions, partition_id.cast("int"))
        .withColumn(
            "_start",
            F.explode(
                without_codegen(
                    F.sequence(F.col("_lane") * block, last_index, n_shards * block)
                )
            ),
        )
        .withColumn(
            index_column,
            F.explode(
                F.sequence(block_start, F.least(block_start + (block - 1), last_index))
            ),
        )
        .drop("_count", "_lane", "_start")
    )


def repeat_rows(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Like `explode_range`, for large inputs where few rows have a large count. Only those rows are shuffled."""
    small_ranges = df.withColumn(
        index_column,
        F.explode(
            F.when(
                count.between(1, _DEFAULT_BLOCK_SIZE), F.sequence(F.lit(0), count - 1)
            )
        ),
    )
    return small_ranges.unionByName(
        explode_range(df.where(count > _DEFAULT_BLOCK_SIZE), count, index_column)
    )


def explode_tiles(df: DataFrame, n_bands: Column, block: int = 1) -> DataFrame:
    """Repeat each row for every ``0 <= low_band <= high_band < n_bands``, distributed as in `explode_range`.

    These are the tiles in the upper triangle, including the diagonal, of an ``n_bands`` by ``n_bands`` grid.
    """
    tile = F.col("tile")
    approx_high_band = F.floor((F.sqrt(8.0 * tile + 1) - 1) / 2)
    # The floating-point square root can be off by one for very large tile indices.
    correction = (pair_count(approx_high_band + 2) <= tile).cast("long") - (
        pair_count(approx_high_band + 1) > tile
    ).cast("long")
    return (
        explode_range(df, pair_count(n_bands + 1), "tile", block)
        .withColumn("high_band", approx_high_band + correction)
        .withColumn("low_band", tile - pair_count(F.col("high_band") + 1))
    )
