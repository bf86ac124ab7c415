"""Pair generation within groups, for operators whose output consists of such pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import ordered_pair, columns_except
from wedgework.operators.graph import collect_sorted_lists
from wedgework.operators.joins import lookup_join, sized_join
from wedgework.operators.ranges import explode_tiles
from wedgework.storage.scratch import materialize, measure

DEFAULT_PAGE_SIZE = 256


def generate_group_pairs(
    members: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return ``src < dst`` for every pair of distinct ``item`` values within a group.

    All other columns form the group key and must be non-null. Groups with more than ``page_size`` rows are split into
    pages, and page pairs are distributed across the cluster, so that no single task holds or explodes a large group.
    ``members`` must be cheap to rescan.
    """
    group_keys = columns_except(members, "item")
    large_groups = materialize(
        members.groupBy(*group_keys)
        .count()
        .where(F.col("count") > page_size)
        .select(*group_keys)
    )
    if not large_groups.rows:
        return _small_group_pairs(members, group_keys)
    sized_members = measure(members)
    small_pairs = _small_group_pairs(
        lookup_join(sized_members, large_groups, group_keys, "left_anti"), group_keys
    )
    return small_pairs.unionByName(
        _large_group_pairs(
            lookup_join(sized_members, large_groups, group_keys, "left_semi"),
            group_keys,
            page_size,
        )
    )


def _small_group_pairs(members: DataFrame, group_keys: list[str]) -> DataFrame:
    return (
        members.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_set("item").alias("items"))
        .withColumn("src", F.explode("items"))
        .select(*group_keys, "src", F.explode("items").alias("dst"))
        .where(F.col("src") < F.col("dst"))
    )


def _large_group_pairs(
    members: DataFrame, group_keys: list[str], page_size: int
) -> DataFrame:
    items = materialize(members.distinct())
    page_counts = materialize(
        items.frame.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / page_size).alias("n_pages")
        )
    )
    page = F.pmod(F.xxhash64("item"), "n_pages").alias("page")
    paged_items = lookup_join(items, page_counts, group_keys).select(
        *group_keys, page, "item"
    )
    pages = materialize(collect_sorted_lists(paged_items, [*group_keys, "page"]))

    tiles = explode_tiles(page_counts.frame, F.col("n_pages"))
    for side in ("low", "high"):
        side_pages = pages.select(
            *group_keys, F.col("page").alias(f"{side}_band"), F.col("item").alias(side)
        )
        tiles = sized_join(tiles, side_pages, [*group_keys, f"{side}_band"])
    return (
        tiles.withColumn("src", F.explode("low"))
        .withColumn("dst", F.explode("high"))
        .where((F.col("low_band") < F.col("high_band")) | (F.col("src") < F.col("dst")))
        .select(*group_keys, *ordered_pair("src", "dst"))
    )
