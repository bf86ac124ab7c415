"""Degree-preserving rewiring (configuration model), to measure how much clustering the degrees alone explain."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.functions.draws import random_integer, random_bits
from wedgework.functions.wedges import pair_count
from wedgework.operators.graph import Graph, collect_sorted_lists
from wedgework.operators.triangles import local_clustering
from wedgework.storage.scratch import materialize

REWIRING_SEED = 12345
DEFAULT_BUCKET_SIZE = 4096


def rewired_links(
    graph: Graph, seed: int = REWIRING_SEED, urn_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Pair all stubs (half-edges) uniformly at random into ``src, dst``. Self-loops and duplicates may occur."""
    graph.require_single("rewired_links")
    stubs = graph.arcs.select(
        random_bits(seed, "end", "id", "neighbor").alias("draw"), "id"
    )
    return pair_stubs_randomly(stubs, 2 * graph.edge_table.rows, seed, urn_size)


def pair_stubs_randomly(
    stubs: DataFrame, n_stubs: int, seed: int, urn_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Pair ``n_stubs`` rows, each with a vertex ``id`` and a random ``draw``, into ``src, dst`` edges.

    Stubs are randomly assigned to buckets of about ``urn_size`` rows and paired within each bucket. Leftovers from
    odd-sized buckets are reassigned in the next round; if ``n_stubs`` is odd, one stub stays unpaired. All stubs
    are treated symmetrically, so every pairing is equally likely, and no global sort is needed.
    """
    if urn_size < 2:
        raise ValueError(f"urn_size must be at least 2, got {urn_size}")
    links: list[DataFrame] = []
    while n_stubs > 1 or not links:
        bucket_id = random_integer(
            math.ceil(n_stubs / urn_size) or 1, seed, f"urn {len(links)}", "draw"
        )
        is_odd = F.size("id") % 2 == 1
        # Random values do not compress, so keep only each bucket's last draw, the only one the next round may need.
        grouped = collect_sorted_lists(
            stubs.withColumn("urn", bucket_id), ["urn"]
        ).select(F.element_at("draw", -1).alias("draw"), "id")
        buckets = materialize(grouped, n_odd=F.count_if(is_odd))
        dst_stubs = buckets.frame.select(
            "id", F.posexplode("id").alias("place", "dst")
        ).where("place % 2 = 1")
        links.append(
            dst_stubs.select(F.get("id", F.col("place") - 1).alias("src"), "dst")
        )
        stubs = buckets.frame.where(is_odd).select(
            "draw", F.element_at("id", -1).alias("id")
        )
        n_stubs = buckets.figures["n_odd"]
    return reduce(DataFrame.unionByName, links)


def shuffled_baseline(graph: Graph, seed: int = REWIRING_SEED) -> DataFrame:
    """Return ``bin, n_wedges, n_closed, shuffled_wedges, shuffled_closed, excess`` for every bin with wedges.

    The baseline is the simple graph built from `rewired_links`, with each vertex in its original degree bin.
    ``excess`` is the fraction of closed wedges minus that of the baseline, or null if the bin has no baseline wedges.
    """
    rewired = Graph.from_links(rewired_links(graph, seed))
    wedges = pair_count(F.col("degree"))
    closed = F.col("triangles")
    observed = local_clustering(graph).select(
        "id", "degree", wedges.alias("n_wedges"), closed.alias("n_closed")
    )
    baseline = local_clustering(rewired).select(
        "id", wedges.alias("shuffled_wedges"), closed.alias("shuffled_closed")
    )
    counts = (
        total(name).alias(name)
        for name in ("n_wedges", "n_closed", "shuffled_wedges", "shuffled_closed")
    )
    return (
        observed.where("degree >= 2")
        .join(baseline, "id", "left")
        .groupBy(graph.binning.bin_of(F.col("degree")).alias("bin"))
        .agg(*counts)
        .withColumn(
            "excess",
            F.expr(
                "n_closed / n_wedges - try_divide(shuffled_closed, shuffled_wedges)"
            ),
        )
    )
