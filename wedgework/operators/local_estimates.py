"""Local clustering coefficient estimates, which weight all vertices equally regardless of wedge count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import value_or_raise
from wedgework.functions.draws import random_integer, uniform
from wedgework.functions.wedges import hoeffding_error, pair_count
from wedgework.operators.closure import flag_closed_wedges
from wedgework.operators.graph import Graph
from wedgework.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED, draw_wedges

# Oversampling to twice the required centres plus this margin yields too few with probability below 1e-40.
_SHORTLIST_MARGIN = 100


def estimate_local_clustering(
    graph: Graph, per_vertex: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``id, degree, n_samples, clustering, triangles`` estimates for every vertex of degree 2 or more.

    Samples ``per_vertex`` distinct wedges per vertex. If a vertex has no more than that, all of its wedges are
    checked and its result is exact.
    """
    n_wedges = pair_count(F.col("degree"))
    centers = graph.degree_table.frame.withColumn(
        "n_samples", F.least(n_wedges, F.lit(per_vertex))
    )
    sampled_wedges = draw_wedges(graph, centers, seed).select(
        *graph.by, "center", "end_a", "end_b"
    )
    wedges = flag_closed_wedges(graph, sampled_wedges, bundled=True)
    # Each centre's sample size is known exactly, so only the closed wedges need to be shuffled back by centre.
    closed_wedges = wedges.where("closed").select(
        *graph.by, F.col("center").alias("id"), "closed"
    )
    n_closed = F.count("closed")
    n_samples = F.max("n_samples")
    return (
        closed_wedges.unionByName(
            centers.where("n_samples > 0"), allowMissingColumns=True
        )
        .groupBy(*graph.by, "id")
        .agg(
            F.max("degree").alias("degree"),
            n_samples.alias("n_samples"),
            (n_closed / n_samples).alias("clustering"),
            (n_closed.cast("double") * pair_count(F.max("degree")) / n_samples).alias(
                "triangles"
            ),
        )
    )


def estimate_average_clustering(
    graph: Graph, n_samples: int = DEFAULT_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the mean local clustering coefficient and its 99% error bound.

    Returns ``n_centers, n_samples, avg_clustering, error``. Each sample is a uniformly random vertex of degree 2 or
    more with a uniformly random pair of its neighbours. Samples are independent, so both may repeat.
    """
    graph.require_single("estimate_average_clustering")
    n_centers = graph.degree_table.figures["n_centers"]
    wedges = draw_wedges(
        graph,
        _sample_centers_with_replacement(graph, n_samples, seed),
        seed,
        distinct=False,
    )
    is_complete = F.count("*") == (n_samples if n_centers else 0)
    return flag_closed_wedges(graph, wedges).agg(
        F.lit(n_centers).cast("long").alias("n_centers"),
        value_or_raise(
            F.count("*"),
            is_complete,
            "the shortlist of centres is too short; try another seed",
        ).alias("n_samples"),
        F.avg(F.col("closed").cast("int")).alias("avg_clustering"),
        hoeffding_error(F.count("*")).alias("error"),
    )


def _sample_centers_with_replacement(
    graph: Graph, n_samples: int, seed: int
) -> DataFrame:
    """Sample centres with replacement, without assigning a global index to every centre.

    Sampling integer indices gives the multiplicity of each sampled centre. These multiplicities are then assigned
    to the first centres in a random ordering. Neither window processes more than ``n_samples`` rows.
    """
    n_centers = max(graph.degree_table.figures["n_centers"], 1)
    center_index = random_integer(n_centers, seed, "center", "id")
    multiplicities = (
        graph.spark.range(n_samples)
        .groupBy(center_index.alias("number"))
        .agg(F.count("*").alias("n_samples"))
        .select(
            F.row_number().over(Window.orderBy("number")).alias("place"), "n_samples"
        )
    )
    sort_key = uniform(seed, "centers", "id")
    is_candidate = sort_key * n_centers < 2 * n_samples + _SHORTLIST_MARGIN
    centers = (
        graph.degree_table.frame.where((F.col("degree") >= 2) & is_candidate)
        .orderBy(sort_key, "id")
        .limit(n_samples)
    )
    ranked_centers = centers.withColumn(
        "place", F.row_number().over(Window.orderBy(sort_key, "id"))
    )
    return ranked_centers.join(multiplicities, "place").drop("place")
