"""Link prediction scores for vertex pairs, based on their common neighbours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.operators.graph import Graph
from wedgework.operators.joins import (
    SORTED_ROWS_PER_TASK,
    lookup_join,
    get_shuffle_partitions,
)
from wedgework.operators.pairs import generate_group_pairs
from wedgework.storage.scratch import SizedFrame, materialize

# Just above one half, so that a single common neighbour of degree 2 is not enough.
DEFAULT_MIN_SCORE = 0.500000001

# Fraction of the minimum score that may come from neighbours excluded from candidate generation.
_DEFERRED_FRACTION = 0.25
# Safety margin on the pruning bounds, far larger than the rounding error of floating-point sums.
_SCORE_TOLERANCE = 1e-10


def common_neighbors(graph: Graph, pairs: SizedFrame) -> DataFrame:
    """Return ``src, dst, neighbor, neighbor_degree`` for every common neighbour of each of the distinct pairs.

    Only the lower-degree endpoint's neighbours are traversed, so pairing a vertex with a hub is cheap.
    A neighbour's frequency depends on the pairs rather than on its degree, so hot keys are detected by sampling.
    """
    src, dst = F.col("src"), F.col("dst")
    start_vertex = (
        F.when(F.col("src_degree") <= F.col("dst_degree"), src)
        .otherwise(dst)
        .alias("id")
    )
    oriented_pairs = pairs.derive(
        graph.with_degrees(pairs, "src", "dst").select(
            *graph.by, src, dst, start_vertex
        )
    )
    other_vertex = F.when(F.col("id") == src, dst).otherwise(src).alias("other")
    walks = graph.arcs_of(oriented_pairs, unique=False).select(
        *graph.by, src, dst, other_vertex, "neighbor"
    )
    edges = graph.edge_table.select(*graph.by, "src", "dst")
    shared_neighbors = graph.join_edges(
        walks, "other", "neighbor", edges, "inner"
    ).drop("other")
    return graph.with_degrees(materialize(shared_neighbors), "neighbor")


def link_scores(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Score distinct pairs ``src < dst``. An id that is not in the graph is treated as having no neighbours.

    Returns ``src, dst, src_degree, dst_degree, adjacent, common_neighbors, discounted, allocation,
    jaccard``. Over the common neighbours, ``discounted`` sums 1/ln(degree) (the Adamic-Adar index) and
    ``allocation`` sums 1/degree (the resource allocation index).
    """
    keys = [*graph.by, "src", "dst"]
    pair_table = materialize(pairs.select(*keys))
    pair_features = [
        graph.with_degrees(pair_table, "src", "dst", how="left"),
        lookup_join(
            pair_table, graph.edge_table.select(*keys), keys, "left_semi"
        ).withColumn("edge", F.lit(True)),
    ]
    features = common_neighbors(graph, pair_table)
    for feature_df in pair_features:
        features = features.unionByName(feature_df, allowMissingColumns=True)

    degree = F.col("neighbor_degree")
    union_size = F.col("src_degree") + F.col("dst_degree") - F.col("common_neighbors")
    return (
        features.groupBy(*keys)
        .agg(
            total("src_degree").alias("src_degree"),
            total("dst_degree").alias("dst_degree"),
            (F.count("edge") > 0).alias("adjacent"),
            F.count(degree).alias("common_neighbors"),
            total(1 / F.ln(degree)).alias("discounted"),
            total(1 / degree).alias("allocation"),
        )
        .withColumn("jaccard", F.try_divide("common_neighbors", union_size))
    )


def open_wedge_suggestions(
    graph: Graph, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return ``src, dst, common_neighbors, score`` for all non-adjacent pairs that score above ``min_score``.

    The score sums 1/degree over the pair's common neighbours. The result is complete and exact, even though
    wedges centred on hubs are never enumerated: see `_candidate_pairs`.
    """
    if min_score <= 0:
        raise ValueError(f"min_score must be positive, got {min_score}")
    keys = [*graph.by, "src", "dst"]
    candidates = _candidate_pairs(graph, min_score)
    edges = graph.edge_table.select(*keys)
    non_adjacent = graph.join_edges(
        candidates, "src", "dst", edges, "left_anti", edges.rows
    )
    return (
        common_neighbors(graph, materialize(non_adjacent))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("common_neighbors"),
            F.sum(1 / F.col("neighbor_degree")).alias("score"),
        )
        .where(F.col("score") > min_score)
    )


def _candidate_pairs(graph: Graph, min_score: float) -> DataFrame:
    """Use prefix filtering to generate a superset of the pairs that score above ``min_score``.

    Each vertex defers its highest-degree neighbours, bin by bin, while their weights 1/degree sum to at
    most a fixed fraction of the minimum score. The remaining neighbours form its prefix. All the weight a pair
    loses is deferred by one of its two endpoints, so the rest of its score must come from centres in both
    prefixes. A centre of degree d is in a vertex's prefix only if that vertex has on the order of d neighbours
    at least that large, so with m edges every prefix centre has degree O(sqrt(m)), and hubs are pruned.
    """
    max_deferred_weight = _DEFERRED_FRACTION * min_score
    degree = F.col("neighbor_degree")
    prefix_arcs = _select_prefix_arcs(
        graph, max_deferred_weight, min_score - _SCORE_TOLERANCE
    )
    inverted_index = materialize(
        prefix_arcs.select("neighbor", *graph.by, degree, F.col("id").alias("item"))
    )
    return (
        generate_group_pairs(inverted_index.frame)
        .groupBy(*graph.by, "src", "dst")
        .agg(F.sum(1 / degree).alias("kept_score"))
        .where(F.col("kept_score") > min_score - max_deferred_weight - _SCORE_TOLERANCE)
        .drop("kept_score")
    )


def _select_prefix_arcs(
    graph: Graph, max_deferred_weight: float, min_total_weight: float
) -> DataFrame:
    """Return the prefix arcs ``id, neighbor, neighbor_degree`` of vertices with total weight above ``min_total_weight``.

    Each vertex's arcs are summed and filtered in a single window. Hub arcs are first pre-aggregated per bin.
    """
    keys = [*graph.by, "id"]
    degree = F.col("neighbor_degree")
    columns = [*keys, "neighbor", "neighbor_degree"]
    weight_columns = {"bin": graph.binning.bin_of(degree), "weight": 1 / degree}

    def filter_center_arcs(arcs: DataFrame) -> DataFrame:
        return graph.with_degrees(arcs, "neighbor").where(degree >= 2).select(*columns)

    def filter_prefix(df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            "so_far": F.sum("weight").over(running_window),
            "best_score": F.sum("weight").over(full_window),
        }
        return df.withColumns(sums).where(
            (F.col("so_far") > max_deferred_weight)
            & (F.col("best_score") > min_total_weight)
        )

    def select_non_hub_prefix(arcs: DataFrame) -> DataFrame:
        n_partitions = max(
            get_shuffle_partitions(graph.spark),
            math.ceil(2 * graph.edge_table.rows / SORTED_ROWS_PER_TASK),
        )
        return filter_prefix(
            filter_center_arcs(arcs)
            .repartition(n_partitions, *keys)
            .withColumns(weight_columns)
        ).select(*columns)

    if not (hot_keys := graph.hubs("id")):
        return select_non_hub_prefix(graph.arcs)
    hubs = F.broadcast(hot_keys[0].select(*keys))
    hub_arcs = materialize(
        filter_center_arcs(graph.arcs.join(hubs, keys, "left_semi"))
    ).frame.withColumns(weight_columns)
    prefix_bins = filter_prefix(
        hub_arcs.groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))
    )
    bin_cutoffs = materialize(
        prefix_bins.groupBy(*keys).agg(F.max("bin").alias("last_kept_bin"))
    )
    hub_prefix = (
        hub_arcs.join(F.broadcast(bin_cutoffs.frame), keys)
        .where("bin <= last_kept_bin")
        .select(*columns)
    )
    return select_non_hub_prefix(graph.arcs.join(hubs, keys, "left_anti")).unionByName(
        hub_prefix
    )
