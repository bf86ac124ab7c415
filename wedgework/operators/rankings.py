"""Vertex rankings and outlier detection based on triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.functions.text import trim_name
from wedgework.operators.edges import vertices
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import local_clustering
from wedgework.storage.scratch import materialize


def clustering_outliers(graph: Graph, per_side: int = 50) -> DataFrame:
    """Return the vertices farthest above (near-cliques) and below (near-stars) the graph's triangle power law.

    The power law is a least-squares fit of ln(1 + triangles) on ln(degree) over all vertices of degree 2 or
    more. Returns ``id, degree, triangles, slope, intercept, residual``, with ties broken by the smaller id.
    The result is empty if those vertices all have the same degree.
    """
    graph.require_single("clustering_outliers")
    x = F.ln("degree")
    y = F.ln(1 + F.col("triangles"))
    centers = materialize(
        local_clustering(graph).where(F.col("degree") >= 2).drop("clustering"),
        slope=F.regr_slope(y, x),
        intercept=F.regr_intercept(y, x),
        has_line=F.min("degree") < F.max("degree"),
    )
    slope, intercept = (
        F.lit(centers.figures[name]).cast("double") for name in ("slope", "intercept")
    )
    fitted = centers.frame.where(F.lit(bool(centers.figures["has_line"]))).withColumns(
        {
            "slope": slope,
            "intercept": intercept,
            "residual": y - (intercept + slope * x),
        }
    )
    high_outliers = fitted.orderBy(F.desc("residual"), "id").limit(per_side)
    low_outliers = fitted.orderBy("residual", "id").limit(per_side)
    return high_outliers.unionByName(low_outliers).distinct()


def top_named_vertices(
    named_links: DataFrame,
    limit: int = 100,
    src: str = "src_name",
    dst: str = "dst_name",
) -> DataFrame:
    """Return ``rank, name, degree, triangles, clustering`` for the top ``limit`` vertices by triangle count.

    Ties are broken by name in UTF-8 byte order. Triangles are counted on 64-bit hashes of the trimmed names,
    which are much cheaper to shuffle. If there is a hash collision, counting falls back to the names themselves.
    """
    trimmed = named_links.select(
        with_pushdown_barrier(src=trim_name(F.col(src)), dst=trim_name(F.col(dst)))
    ).dropna()
    hashed = vertices(trimmed).select(
        F.xxhash64("id").alias("id"), F.col("id").alias("name")
    )
    names_per_hash = F.count("*").over(Window.partitionBy("id"))
    name_lookup = materialize(
        hashed.withColumn("sharing", names_per_hash),
        collisions=F.count_if(F.col("sharing") > 1),
    )

    if name_lookup.figures["collisions"]:
        metrics = local_clustering(Graph.from_links(trimmed)).withColumnRenamed(
            "id", "name"
        )
    else:
        graph = Graph.from_links(
            trimmed.select(
                *(F.xxhash64(endpoint).alias(endpoint) for endpoint in ("src", "dst"))
            )
        )
        metrics = local_clustering(graph).join(name_lookup.frame, "id")

    sort_order = [F.desc("triangles"), F.asc("name")]
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("long").alias("rank")
    return (
        metrics.orderBy(*sort_order)
        .limit(limit)
        .select(rank, "name", "degree", "triangles", "clustering")
    )
