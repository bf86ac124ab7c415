"""Adaptive sampling that increases the sample size until enough triangles are found.

It samples *forward wedges*: those whose center ranks below both endpoints by ``(degree, id)``. Every triangle has
exactly one, and almost none are centered on hubs, so their closure rate is high even when that of all wedges is
close to zero. The sampling rate can grow to 1, at which point every forward wedge is checked and the result is exact.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import ordered_pair, total
from wedgework.functions.draws import random_bits, stochastic_round
from wedgework.functions.wedges import DEFAULT_DELTA, pair_count
from wedgework.operators.closure import flag_closed_wedges
from wedgework.operators.graph import Graph
from wedgework.operators.joins import sized_join
from wedgework.operators.sampling import DEFAULT_SEED, draw_index_pairs
from wedgework.operators.triangles import corners_by_id
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize

# Each round oversamples the size estimated from the previous round, subject to a cap on growth per round.
_OVERSAMPLING_FACTOR = 1.25
_MAX_GROWTH_FACTOR = 32


def adaptive_triangle_estimate(
    graph: Graph,
    precision: float = 0.05,
    delta: float = DEFAULT_DELTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the triangle count to a given relative precision, as ``n_wedges, n_samples, estimate, lower, upper``.

    Increasingly large samples are drawn until the ``1 - delta`` confidence interval lies within ``precision`` of
    the estimate. ``n_samples`` is the total number of wedges examined across all rounds.
    """
    graph.require_single("adaptive_triangle_estimate")
    if not (0 < precision < 1 and 0 < delta < 1):
        raise ValueError(
            f"precision and delta must lie between 0 and 1, got {precision} and {delta}"
        )
    population = graph.forward_lists().figures["n_pairs"]
    n_examined, sample_size, n_found = 0, 0, 0
    for attempt in count(1):
        # Attempt i has failure probability delta / 2^i, so by the union bound the interval holds whichever is last.
        log_inv_delta = math.log(2 ** (attempt + 1) / delta)
        n_required = 2 * log_inv_delta * (1 + precision) / precision**2
        sample_size = min(
            _next_sample_size(sample_size, n_found, n_required), population
        )
        n_drawn, closed = _sample_closed_wedges(
            graph, sample_size / max(population, 1), seed + attempt
        )
        n_examined, n_found = n_examined + n_drawn, closed.rows
        closed.release()
        if n_found > n_required or sample_size == population:
            break

    # Only unsampled wedges are uncertain, so a full sample collapses the interval to the exact count.
    scale = population / max(sample_size, 1)
    n_unsampled = population - n_drawn
    interval = [
        min(max(n * scale, n_found), n_found + n_unsampled)
        for n in (n_found, *_chernoff_bounds(n_found, log_inv_delta))
    ]
    return graph.degree_table.frame.agg(
        total(pair_count(F.col("degree"))).alias("n_wedges"),
        F.lit(n_examined).cast("long").alias("n_samples"),
        *(
            F.lit(float(value)).alias(name)
            for name, value in zip(("estimate", "lower", "upper"), interval)
        ),
    )


def sample_triangles(
    graph: Graph, n_triangles: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``n_triangles`` distinct triangles (all, if fewer) as ``a, b, c, min_degree, max_degree``."""
    graph.require_single("sample_triangles")
    sort_key = random_bits(seed, "triangle", "a", "b", "c")
    sampled = (
        _sample_until_enough_triangles(graph, n_triangles, seed)
        .orderBy(sort_key, "a", "b", "c")
        .limit(n_triangles)
    )
    corners = SizedFrame(
        sampled.withColumn("id", F.explode(F.array("a", "b", "c"))), 3 * n_triangles
    )
    return (
        sized_join(graph.degree_table.frame, corners, ["id"], unique=False)
        .groupBy("a", "b", "c")
        .agg(F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"))
    )


def _sample_until_enough_triangles(
    graph: Graph, n_required: int, seed: int
) -> DataFrame:
    population = graph.forward_lists().figures["n_pairs"]
    sample_size, n_found = 0, 0
    while True:
        sample_size = min(
            _next_sample_size(sample_size, n_found, n_required), population
        )
        _, closed = _sample_closed_wedges(graph, sample_size / max(population, 1), seed)
        n_found = closed.rows
        if n_found >= n_required or sample_size == population:
            return closed.frame.select(*corners_by_id())
        closed.release()


def _next_sample_size(previous_size: float, n_found: int, n_required: float) -> float:
    """Estimate the sample size needed for ``n_required`` triangles, given ``n_found`` in the previous sample."""
    if not previous_size:
        return 4 * n_required
    return previous_size * min(
        _OVERSAMPLING_FACTOR * n_required / max(n_found, 1), _MAX_GROWTH_FACTOR
    )


def _chernoff_bounds(n_found: int, log_inv_delta: float) -> tuple[float, float]:
    """Bound the expected count given ``n_found``, with failure probability below exp(-log_inv_delta) on each side."""
    lower = (
        n_found
        + log_inv_delta / 2
        - math.sqrt(log_inv_delta**2 / 4 + 2 * log_inv_delta * n_found)
    )
    upper = (
        n_found
        + log_inv_delta
        + math.sqrt(log_inv_delta**2 + 2 * log_inv_delta * n_found)
    )
    return lower, upper


def _sample_closed_wedges(
    graph: Graph, rate: float, seed: int
) -> tuple[int, ScratchTable]:
    """Sample each forward wedge with probability ``rate``. Return the sample size and closed wedges as ``a, b, c``."""
    quota = stochastic_round(
        pair_count(F.size("neighbors")) * rate, seed, "forward quota", "id"
    )
    keyed_neighbors = F.transform(
        "neighbors",
        lambda neighbor: F.struct(
            random_bits(seed, "order", "id", neighbor), neighbor.alias("end")
        ),
    )
    centers = (
        graph.forward_lists()
        .frame.withColumn("n_samples", quota)
        .where(F.col("n_samples") > 0)
    )
    permuted = centers.select(
        "id", "n_samples", F.sort_array(keyed_neighbors)["end"].alias("pool")
    )
    pools = materialize(permuted, n_samples=total("n_samples"))
    endpoint_cols = ordered_pair(
        F.get("pool", "first"), F.get("pool", "second"), ("end_a", "end_b")
    )
    wedges = draw_index_pairs(pools.frame, "pool", ["id"], seed).select(
        "id", *endpoint_cols
    )
    flagged = flag_closed_wedges(
        graph, pools.derive(wedges, pools.figures["n_samples"])
    )
    closed = materialize(
        flagged.where("closed").select("id", "end_a", "end_b").toDF("a", "b", "c")
    )
    pools.release()
    return pools.figures["n_samples"], closed
