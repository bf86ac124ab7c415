"""Job that generates a synthetic version of a real network using only its saved degree profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators.graph import Graph
from wedgework.plans.reports import Printer
from wedgework.sources.edge_files import load_graphs, write_edge_list
from wedgework.sources.generators import GENERATOR_SEED
from wedgework.sources.matched import (
    DEGREE_PROFILE_SCHEMA,
    compute_degree_profile,
    generate_matched_graph,
)
from wedgework.sources.profile_files import NULL_MARKER
from wedgework.storage.folders import get_overwrite_writer


def save_degree_profile(graph: Graph, path: str) -> None:
    """Write the degree profile as CSV, overwriting any previous one. It has no vertex ids, so it can be shared."""
    graph.require_single("save_degree_profile")
    get_overwrite_writer(compute_degree_profile(graph).orderBy("degree"), path).csv(
        path, header=True
    )


def imitate(
    spark: SparkSession,
    profile_path: str,
    edges_path: str,
    seed: int = GENERATOR_SEED,
    out: Printer = print,
) -> Graph:
    """Generate a graph matching a saved profile, write it as edge files, and return the graph loaded from them.

    Prints the target and generated profiles side by side, with one line per power-of-two degree bin.
    """
    target_profile = spark.read.schema(DEGREE_PROFILE_SCHEMA).csv(
        profile_path, header=True, mode="FAILFAST"
    )
    write_edge_list(generate_matched_graph(target_profile, seed).edges, edges_path)
    graph = Graph(load_graphs(spark, edges_path))

    comparison = _aggregate_by_log2_degree(target_profile, "wanted").join(
        _aggregate_by_log2_degree(compute_degree_profile(graph), "made"),
        "from_degree",
        "full",
    )
    out("\t".join(comparison.columns))
    for row in comparison.orderBy("from_degree").collect():
        out("\t".join(NULL_MARKER if value is None else str(value) for value in row))
    return graph


def _aggregate_by_log2_degree(profile: DataFrame, prefix: str) -> DataFrame:
    from_degree = F.expr("shiftleft(1L, length(bin(degree)) - 1) AS from_degree")
    mean_clustering = F.round(
        F.sum(F.col("n_vertices") * F.col("clustering")) / F.sum("n_vertices"), 4
    )
    n_vertices = F.sum("n_vertices").alias(f"{prefix}_vertices")
    return profile.groupBy(from_degree).agg(
        n_vertices, mean_clustering.alias(f"{prefix}_clustering")
    )
