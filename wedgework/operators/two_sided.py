"""Clustering in bipartite graphs, such as customers and products. These have four-cycles but no triangles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import ordered_pair, explode_rows, total
from wedgework.functions.wedges import DEFAULT_BINNING, Binning
from wedgework.operators.four_vertices import vertex_four_cycles
from wedgework.operators.graph import Graph
from wedgework.operators.joins import sampled_hot_keys, sized_join
from wedgework.storage.scratch import SizedFrame, materialize


def build_bipartite_graph(
    links: DataFrame, sides: tuple[str, str]
) -> tuple[Graph, SizedFrame]:
    """Build the simple bipartite graph between the values of two columns, and an ``id, side, key`` vertex lookup table.

    Equal values on opposite sides are distinct vertices. Rows with a null and duplicate rows are dropped.
    """
    pairs = materialize(
        links.select(*sides).toDF("first", "second").dropna().distinct()
    )
    side_to_col = dict(zip(sides, pairs.frame.columns, strict=True))
    keys = pairs.frame.select(
        explode_rows(
            *(
                {"side": F.lit(side), "key": key_col}
                for side, key_col in side_to_col.items()
            )
        )
    ).distinct()
    vertices = materialize(
        keys.select(F.monotonically_increasing_id().alias("id"), "*")
    )
    edges = pairs.frame
    for side, key_col in side_to_col.items():
        id_lookup = vertices.where(F.col("side") == side).select(
            F.col("key").alias(key_col), F.col("id").alias(f"{key_col}_id")
        )
        edges = sized_join(
            edges, id_lookup, [key_col], hot=partial(sampled_hot_keys, pairs, [key_col])
        )
    return (
        Graph.from_edges(edges.select(*ordered_pair("first_id", "second_id"))),
        vertices,
    )


def bipartite_clustering_profile(
    links: DataFrame, sides: tuple[str, str], binning: Binning = DEFAULT_BINNING
) -> DataFrame:
    """Return ``side, bin, n_vertices, n_paths, n_closed, clustering`` for the non-empty degree bins of each side.

    A path has four distinct vertices and is counted in the bin of its first. It is closed if its last vertex is
    adjacent to its first. ``clustering`` is the fraction of paths that are closed, or null if there are no paths.
    Each side also has a totals row with a null bin.
    """
    graph, vertices = build_bipartite_graph(links, sides)
    vertex_metrics = (
        vertex_four_cycles(graph)
        .join(_count_three_edge_paths(graph), "id")
        .join(vertices.frame, "id")
    )
    rollup_bins = F.explode(
        F.array(binning.bin_of(F.col("degree")), F.lit(None))
    ).alias("bin")
    side_placeholders = links.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sides))).alias("side")
    )
    binned = vertex_metrics.select("side", rollup_bins, "paths", "cycles").unionByName(
        side_placeholders, allowMissingColumns=True
    )
    profile = binned.groupBy("side", "bin").agg(
        F.count("paths").alias("n_vertices"),
        total("paths").alias("n_paths"),
        (2 * total("cycles")).alias("n_closed"),
    )
    return profile.withColumn("clustering", F.try_divide("n_closed", "n_paths"))


def _count_three_edge_paths(graph: Graph) -> DataFrame:
    """Return ``id, paths``. In a triangle-free graph, every non-backtracking walk of three edges is a path."""
    two_hop_walks = (
        graph.with_degrees(graph.arcs, "neighbor")
        .groupBy("id")
        .agg(F.sum(F.col("neighbor_degree") - 1))
    )
    arcs = graph.attach(
        graph.arcs, materialize(two_hop_walks.toDF("id", "walks")), "neighbor"
    )
    return arcs.groupBy("id").agg(
        (F.sum("neighbor_walks") - F.count("*") * (F.count("*") - 1)).alias("paths")
    )
