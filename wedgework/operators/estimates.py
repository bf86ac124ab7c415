"""Clustering and triangle estimates from a wedge sample stratified by degree bin.

Once degrees are computed, the cost scales with the sample budget and the number of bins, plus two edge scans.
A bin with no more wedges than the budget is counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import columns_except, total
from wedgework.functions.wedges import DEFAULT_DELTA, hoeffding_error
from wedgework.operators.closure import (
    flag_closed_wedges,
    tally_wedges,
    with_closed_end_bins,
)
from wedgework.operators.graph import Graph
from wedgework.operators.joins import sized_join
from wedgework.operators.sampling import (
    DEFAULT_BUDGET,
    DEFAULT_SEED,
    sample_wedges_with_count,
)
from wedgework.operators.small_graphs import CopartitionedGraphs, by_size
from wedgework.storage.scratch import materialize


def sample_wedge_tallies(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw one sample and return ``bin, n_wedges, q0, q1, q2, q3, n_samples`` for every bin with wedges.

    With a very small budget a bin may get no samples, in which case it has no row.
    """

    def sample_and_tally(graphs: Graph) -> DataFrame:
        # If the closure check needs a shuffle, leave out the endpoint bins and look them up afterwards.
        is_copartitioned = isinstance(graphs, CopartitionedGraphs)
        flagged_wedges = flag_closed_wedges(
            graphs,
            sample_wedges_with_count(
                graphs, budget, seed, with_end_bins=is_copartitioned
            ),
        )
        if is_copartitioned:
            return tally_wedges(flagged_wedges, graphs.by)
        return tally_wedges(
            with_closed_end_bins(graphs, flagged_wedges), graphs.by, F.col("copies")
        )

    tallies = by_size(graph, sample_and_tally)
    keys = [*graph.by, "bin"]
    weighted = sized_join(tallies, graph.bin_table.select(*keys, "n_wedges"), keys)
    return weighted.select(*keys, "n_wedges", *columns_except(tallies, *keys))


def closed_wedge_fraction() -> Column:
    """Return the fraction of sampled wedges that are closed, for a row of tallies."""
    return F.try_divide(F.col("n_samples") - F.col("q0"), "n_samples")


def with_error_bound(profile: DataFrame, delta: float = DEFAULT_DELTA) -> DataFrame:
    """Add ``error``, ``lower`` and ``upper``: a ``1 - delta`` confidence interval for ``clustering``.

    The bound depends only on ``n_samples``. It is not clipped to [0, 1], and is also reported for exact bins.
    """
    clustering = F.col("clustering")
    error = hoeffding_error(F.col("n_samples"), delta)
    return profile.withColumns(
        {"error": error, "lower": clustering - error, "upper": clustering + error}
    )


def approx_triangles_by_bin(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``bin, n_wedges, n_samples, clustering, triangles`` for every bin with wedges.

    ``triangles`` estimates the number of distinct triangles with a vertex in the bin. A triangle is counted in
    every bin that contains one of its vertices, so the column does not sum to the graph's total.
    """
    return _estimate_per_bin(sample_wedge_tallies(graph, budget, seed), graph.by)


def approx_clustering_by_bin(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``bin, clustering, n_samples``, where ``clustering`` is the fraction of sampled wedges that are closed."""
    return approx_triangles_by_bin(graph, budget, seed).select(
        *graph.by, "bin", "clustering", "n_samples"
    )


def approx_totals(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``n_wedges, n_samples, clustering, estimate, triangles`` for each graph.

    ``estimate`` is the estimated number of triangles and ``triangles`` its integer part. A graph without
    wedges has 0 triangles and null clustering. A bin with no samples is treated as having no closed wedges.
    """
    return _estimate_per_graph(
        graph, sample_wedge_tallies(graph, budget, seed)
    ).withColumn("triangles", F.floor("estimate"))


def approx_global_clustering(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``clustering``, the average of the per-bin coefficient estimates weighted by wedge count."""
    return approx_totals(graph, budget, seed).select(*graph.by, "clustering")


def approx_triangle_count(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``estimate, triangles``: the estimated number of triangles and its integer part."""
    return approx_totals(graph, budget, seed).select(*graph.by, "estimate", "triangles")


def profile_report(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all metrics from a single sample: ``bin, n_wedges, n_samples, clustering, triangles, error``.

    Bins are sorted in ascending order, followed by a totals row whose ``bin`` and ``error`` are null.
    """
    tallies = materialize(sample_wedge_tallies(graph, budget, seed)).frame
    bins = with_error_bound(_estimate_per_bin(tallies, graph.by)).drop("lower", "upper")
    totals = _estimate_per_graph(graph, tallies).withColumnRenamed(
        "estimate", "triangles"
    )
    return bins.unionByName(totals, allowMissingColumns=True).orderBy(
        *graph.by, F.asc_nulls_last("bin")
    )


def _estimate_per_bin(tallies: DataFrame, by: Sequence[str]) -> DataFrame:
    # A triangle with j vertices in a bin contributes j closed wedges to that bin.
    triangles = F.expr("n_wedges / n_samples * (q1 + q2 / 2 + q3 / 3) AS triangles")
    return tallies.select(
        *by,
        "bin",
        "n_wedges",
        "n_samples",
        closed_wedge_fraction().alias("clustering"),
        triangles,
    )


def _estimate_per_graph(graph: Graph, tallies: DataFrame) -> DataFrame:
    # The ratio is exactly 1 for a fully sampled bin, so exact counts stay exact. Summing as decimals avoids
    # floating-point rounding that would depend on the order of the bins.
    closed_in_bin = F.expr(
        "CAST(n_wedges / n_samples * (n_samples - q0) AS DECIMAL(38, 16)) AS closed"
    )
    total_closed = total("closed").cast("double")
    return (
        tallies.select(*graph.by, "n_samples", closed_in_bin)
        .unionByName(graph.bin_table.frame, allowMissingColumns=True)
        .groupBy(*graph.by)
        .agg(
            total("n_wedges").alias("n_wedges"),
            total("n_samples").alias("n_samples"),
            F.try_divide(total_closed, total("n_wedges")).alias("clustering"),
            (total_closed / 3).alias("estimate"),
        )
    )
