"""Uniform wedge sampling.

A *wedge* is a center vertex with an unordered pair of its neighbors. Sampling has three steps: assign each
center a quota, collect a randomly ordered pool of its neighbors, and draw that many distinct pairs from the pool.
The pool size depends on the quota rather than the degree, so the cost of a hub is bounded by its quota.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    value_or_raise,
    ordered_pair,
    columns_except,
    integer_divide,
    total,
)
from wedgework.functions.draws import (
    random_integer,
    random_bits,
    stochastic_round,
    uniform,
)
from wedgework.functions.wedges import pair_count
from wedgework.operators.graph import Graph, lists_in_place
from wedgework.operators.joins import (
    hot_key_threshold,
    find_hot_keys,
    prefilter_by_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from wedgework.storage.scratch import SizedFrame

DEFAULT_BUDGET = 10_000
DEFAULT_SEED = 123456

# Expected number of pooled neighbors per sampled wedge, which keeps the variance within 25% of that of
# sampling from all neighbors. The margin keeps the probability of an undersized pool below 1e-15.
_POOL_PER_SAMPLE = 8
_POOL_MARGIN = 32
# Maximum number of centers to broadcast so that their arcs can be downsampled before any shuffle.
_MAX_HEAVY_CENTERS = 500_000


def sample_wedge_centers(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Allocate ``budget`` samples per degree bin across the bin's vertices, in proportion to their wedge counts.

    Returns ``id, degree, bin, bin_wedges, n_samples, sampled`` for every vertex. A bin with at most ``budget``
    wedges is sampled in full. In other bins, fractional quotas are rounded stochastically.
    """
    if budget < 1:
        raise ValueError(f"the budget must be at least 1, got {budget}")
    bins, keys = graph.bin_table, [*graph.by, "bin"]
    skew_threshold = hot_key_threshold(graph.spark, graph.degree_table.rows)
    vertices = graph.join(
        graph.degrees,
        bins.select(*keys, F.col("n_wedges").alias("bin_wedges")),
        keys,
        hot=lambda: [
            find_hot_keys(bins.frame, keys, F.col("n_vertices"), skew_threshold)
        ],
    )
    wedges = pair_count(F.col("degree"))
    bin_wedges = F.col("bin_wedges")
    allocation = stochastic_round(
        F.try_divide(wedges, bin_wedges) * budget, seed, "quota", *graph.draw_keys, "id"
    )
    quota = (
        F.when(bin_wedges <= budget, wedges).otherwise(allocation).alias("n_samples")
    )
    centers = vertices.select(*graph.by, "id", "degree", "bin", "bin_wedges", quota)
    return centers.withColumn("sampled", F.col("n_samples") >= 1)


def sample_wedges(
    graph: Graph, budget: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``budget`` distinct wedges uniformly from each degree bin.

    Returns ``center, end_a, end_b`` with ``end_a < end_b``, and their degree bins ``bin, bin_a, bin_b``.
    """
    return sample_wedges_with_count(graph, budget, seed).frame


def sample_wedges_with_count(
    graph: Graph, budget: int, seed: int, *, with_end_bins: bool = True
) -> SizedFrame:
    """Return the result of `sample_wedges` with its row count, which is known before the wedges are drawn."""
    centers = sample_wedge_centers(graph, budget, seed).drop("bin_wedges", "sampled")
    wedges = draw_wedges(graph, centers, seed, with_end_bins=with_end_bins)
    end_bin_cols = ["bin_a", "bin_b"] if with_end_bins else []
    return wedges.select(*graph.by, "center", "end_a", "end_b", "bin", *end_bin_cols)


def draw_wedges(
    graph: Graph,
    centers: DataFrame,
    seed: int,
    *,
    per: Sequence[str] = (),
    distinct: bool = True,
    with_end_bins: bool = False,
) -> SizedFrame:
    """Draw ``n_samples`` wedges uniformly for each row of ``centers``, which must also have ``id`` and ``degree``.

    Returns the columns of ``centers``, with ``id`` renamed to ``center``, and ``end_a < end_b``. A vertex may have
    a few rows, distinguished by the ``per`` columns. If ``distinct`` is false, wedges are drawn with replacement.
    """
    sampled = centers.where(F.col("n_samples") > 0)
    n_pooled = total(F.least("degree", _pool_size()))
    centers = graph.store(
        sampled, n_samples=total("n_samples"), n_arcs=total("degree"), n_pooled=n_pooled
    )
    keys = [*graph.draw_keys, "id"]

    arcs = _sample_neighbor_pool(graph, centers, seed, per)
    pool_cols = [
        random_bits(seed, "order", *keys, "neighbor").alias("order"),
        F.col("neighbor").alias("pool"),
    ]
    if with_end_bins:
        arcs = graph.with_degrees(arcs, "neighbor")
        pool_cols.append(
            graph.binning.bin_of(F.col("neighbor_degree")).alias("pool_bins")
        )
    group_keys = ["id", *graph.by, *per]
    # The arcs are still partitioned by center, unless looking up the neighbors' bins required a shuffle.
    collect_lists = (
        graph.lists
        if with_end_bins and not graph.joins_in_place(graph.degree_table)
        else lists_in_place
    )
    pools = collect_lists(
        arcs.select(*centers.frame.columns, *pool_cols),
        group_keys,
        columns_except(centers.frame, *group_keys),
    )

    pairs = draw_index_pairs(pools, "pool", keys, seed, distinct)
    first = F.get("pool", "first")
    second = F.get("pool", "second")
    endpoint_cols = ordered_pair(first, second, ("end_a", "end_b"))
    if with_end_bins:
        first_bin = F.get("pool_bins", "first")
        second_bin = F.get("pool_bins", "second")
        endpoint_cols.append(
            F.when(first < second, first_bin).otherwise(second_bin).alias("bin_a")
        )
        endpoint_cols.append(
            F.when(first < second, second_bin).otherwise(first_bin).alias("bin_b")
        )
    wedges = pairs.select(*centers.frame.columns, *endpoint_cols).withColumnRenamed(
        "id", "center"
    )
    return centers.derive(wedges, centers.figures["n_samples"])


def draw_index_pairs(
    df: DataFrame, array_col: str, keys: Sequence[str], seed: int, distinct: bool = True
) -> DataFrame:
    """Repeat each row ``n_samples`` times, with a random pair of indices ``first, second`` into ``array_col``.

    ``n_samples`` must be positive. Distinct pairs use stratified sampling: all pairs are numbered and split into
    ``n_samples`` strata, and one is drawn from each. Strata may differ in size by one, so the array must be in
    random order for all pairs of its elements to be equally likely.
    """
    length = F.size(array_col).cast("long")
    n_pairs = pair_count(length)
    quota = F.col("n_samples")
    draw_index = F.col("draw")
    n_draws = value_or_raise(
        quota,
        n_pairs >= (quota if distinct else 1),
        "a pool is short of its quota; try another seed",
    )
    start, width = F.lit(0), n_pairs
    if distinct:
        base_width = integer_divide(n_pairs, quota)
        remainder = n_pairs % quota
        start = draw_index * base_width + F.least(draw_index, remainder)
        width = base_width + (draw_index < remainder).cast("long")
    draws = df.withColumn(
        "draw", F.explode(F.sequence(F.lit(0), n_draws - 1))
    ).withColumn("pair", start + random_integer(width, seed, "pair", *keys, "draw"))
    first, second = _unrank_pair(F.col("pair"), length)
    return draws.withColumns({"first": first, "second": second}).drop("draw", "pair")


def _pool_size() -> Column:
    return _POOL_PER_SAMPLE * F.col("n_samples") + _POOL_MARGIN


def _sample_neighbor_pool(
    graph: Graph, centers: SizedFrame, seed: int, per: Sequence[str]
) -> DataFrame:
    """Join each center to a random subset of its neighbors, large enough for its quota, partitioned by center.

    Only the vertex ids of each arc are shuffled. Even when there are too many centers to broadcast, only a few hold a
    large fraction of the arcs. Their arcs are downsampled first, to avoid shuffling hub edges that would be dropped.
    """
    keys = [*graph.by, "id"]
    random_value = uniform(seed, "pool", *graph.draw_keys, "id", "neighbor")
    sample_rate = _pool_size() / F.col("degree")
    n_rows = max(centers.figures["n_pooled"], centers.figures["n_samples"])
    if graph.joins_in_place(centers):
        return graph.regrouped(
            graph.arcs_of(centers).where(random_value < sample_rate),
            centers,
            [*keys, *per],
            n_rows,
        )

    n_arcs = 2 * graph.edge_table.rows
    is_hub = F.col("degree") > hot_key_threshold(graph.spark, n_arcs)
    is_heavy = is_hub | (
        F.col("degree") > centers.figures["n_arcs"] / _MAX_HEAVY_CENTERS
    )
    # Hubs that are not centers get a sampling rate of 0, so the join has no hot keys.
    hub_rates = graph.degree_table.frame.where(is_hub).select(
        *keys, F.lit(0.0).alias("share")
    )
    rates = (
        centers.frame.where(is_heavy)
        .select(*keys, sample_rate.alias("share"))
        .unionByName(hub_rates)
    )
    heavy_rates = (
        rates.groupBy(*keys).agg(F.max("share").alias("share")).where("share < 1")
    )
    arcs = (
        graph.arcs.join(F.broadcast(heavy_rates), keys, "left")
        .where(random_value < F.coalesce("share", F.lit(1)))
        .drop("share")
    )
    arcs = prefilter_by_keys(graph.edge_table.derive(arcs, n_arcs), centers, keys).frame
    n_partitions = max(
        get_shuffle_partitions(graph.spark),
        estimate_num_partitions(graph.spark, n_rows),
    )
    build_side = centers.frame.repartition(n_partitions, *keys).hint("shuffle_hash")
    return (
        arcs.repartition(n_partitions, *keys)
        .join(build_side, keys)
        .where(random_value < sample_rate)
    )


def _unrank_pair(rank: Column, length: Column) -> tuple[Column, Column]:
    """Convert a pair's rank to two array indices. Pairs are ordered by circular distance, then by start index."""
    start = rank % length
    distance = integer_divide(rank, length) + 1
    return start.cast("int"), ((start + distance) % length).cast("int")
