"""Degrees, degree bins and wedge totals of simple edge tables.

These are plain aggregations. Partial aggregation runs before the shuffle, so a hub sends only one row per
task to its reducer, regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.functions.wedges import DEFAULT_BINNING, Binning, pair_count
from wedgework.storage.scratch import materialize


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``id, degree`` for every edge endpoint."""
    endpoints = edges.select(*by, F.explode(F.array("src", "dst")).alias("id"))
    return endpoints.groupBy(*by, "id").agg(F.count("*").alias("degree"))


def with_degree_bin(
    vertices: DataFrame, binning: Binning = DEFAULT_BINNING
) -> DataFrame:
    """Add a ``bin`` column derived from ``degree``."""
    return vertices.withColumn("bin", binning.bin_of(F.col("degree")))


def wedges_per_bin(binned_vertices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``bin, n_vertices, n_wedges`` for every non-empty bin, including bin 1, which has no wedges."""
    return binned_vertices.groupBy(*by, "bin").agg(
        F.count("*").alias("n_vertices"),
        total(pair_count(F.col("degree"))).alias("n_wedges"),
    )


def total_wedges(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `wedges_per_bin` to ``n_vertices, n_wedges`` per graph."""
    return bins.groupBy(*by).agg(
        total("n_vertices").alias("n_vertices"), total("n_wedges").alias("n_wedges")
    )


def with_total_wedges(bins: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append one totals row per graph, with a null ``bin``, to the output of `wedges_per_bin`."""
    bins = materialize(bins).frame
    return bins.unionByName(total_wedges(bins, by), allowMissingColumns=True)
