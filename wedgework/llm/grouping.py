"""Turn candidate buckets into connected components, splitting large buckets across tasks to avoid skew.

Items are the distinct values of a table, each identified by a bigint ``node`` id.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.operators.components import component_labels
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, materialize

TILE_KEY = ["low_page", "high_page"]


def assign_to_tiles(
    members: SizedFrame,
    bucket_key: Sequence[str],
    load: Column,
    settled: Column | None = None,
) -> DataFrame:
    """Replicate each member to every tile (`TILE_KEY`) in which it is compared with others in its bucket.

    Each bucket is hash-partitioned into pages, and ``load`` is the fraction of a page that one member occupies. A tile
    pairs a page with itself or with another page. Every pair of members is therefore compared in exactly one tile,
    except that pairs of two ``settled`` members are skipped.
    """
    settled = F.lit(False) if settled is None else settled
    n_open, n_settled = (
        F.ceil(total(F.when(condition, load))) for condition in (~settled, settled)
    )
    bucket_sizes = members.frame.groupBy(*bucket_key).agg(
        n_open.alias("n_open"),
        n_settled.alias("n_settled"),
        F.count("*").alias("n_members"),
    )
    page_counts = materialize(
        bucket_sizes.where("n_open > 0 AND n_members > 1").drop("n_members")
    )

    node_hash = F.xxhash64("node")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    page = F.when(settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_tiles = F.when(settled, n_open).otherwise(n_open + n_settled)
    return (
        lookup_join(members, page_counts, bucket_key)
        .withColumn("page", page)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_page": F.least("page", "partner"),
                "high_page": F.greatest("page", "partner"),
            }
        )
        .drop("n_open", "n_settled", "partner")
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high pages, and a mask of the pairs to compare."""
    page, low_page, high_page = (tile[name].to_numpy() for name in ("page", *TILE_KEY))
    left = np.flatnonzero(page == low_page)
    right = np.flatnonzero(page == high_page)
    return left, right, (left[:, None] < right) | (low_page[0] != high_page[0])


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given the links ``src, dst``.

    Linking each row to its root preserves connectivity with at most one link per row.
    """
    roots = np.arange(n_rows)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def with_component_aggregates(
    nodes: DataFrame, links: SizedFrame, **aggregations: Column
) -> DataFrame:
    """Add ``aggregations`` to ``nodes``, computed over each connected component of the links ``src, dst``."""
    if not links.rows:
        labelled = materialize(nodes.withColumn("label", F.col("node")))
    else:
        labels = component_labels(links).frame.withColumnRenamed("id", "node")
        labelled = materialize(
            nodes.join(labels, "node", "left").withColumn(
                "label", F.coalesce("label", "node")
            )
        )
    component_stats = labelled.frame.groupBy("label").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return lookup_join(labelled, materialize(component_stats), ["label"]).drop("label")
