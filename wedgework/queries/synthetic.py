"""Queries that generate synthetic graphs from specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.plans import imitation
from wedgework.queries.inputs import load_network
from wedgework.sources import generators
from wedgework.sources.tables import read_table
from wedgework.storage.scratch import new_scratch_path


def erdos_renyi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate Erdos-Renyi random graphs, ranging from dense to large and sparse."""
    return generators.erdos_renyi(read_table(spark, data_dir, "graph_specs"))


def complete_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate complete graphs, in which every wedge is closed."""
    return generators.complete_graph(read_table(spark, data_dir, "graph_specs"))


COMPLETE_GRAPH_SQL = """
    SELECT spec_id, unnest(range(dst)) AS src, dst
    FROM (SELECT spec_id, unnest(range(n_vertices)) AS dst FROM graph_specs WHERE family = 'full')"""


def star_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate star graphs, which have one hub, many wedges and no triangles."""
    return generators.star_graph(read_table(spark, data_dir, "graph_specs"))


STAR_GRAPH_SQL = """
    SELECT spec_id, 0::BIGINT AS src, unnest(range(1, n_vertices)) AS dst FROM graph_specs WHERE family = 'star'"""


def growing_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate growing random graphs, where each step adds a vertex and edges between uniformly sampled vertices."""
    return generators.growing_random(read_table(spark, data_dir, "graph_specs"))


def preferential_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate heavy-tailed graphs, where new vertices attach to existing ones in proportion to their degree."""
    return generators.preferential_attachment(
        read_table(spark, data_dir, "graph_specs")
    )


def forest_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate clustered graphs with the forest fire model, using both ``graph_specs`` and ``fire_specs``."""
    spec_columns = {"family": F.lit("forest_fire"), "edge_prob": F.col("burn_prob")}
    graph_spec_edges = generators.forest_fire(
        read_table(spark, data_dir, "graph_specs")
    )
    fire_spec_edges = generators.forest_fire(
        read_table(spark, data_dir, "fire_specs").withColumns(spec_columns),
        series="fire",
    )
    return graph_spec_edges.select(
        F.lit("graph_specs").alias("spec_table"), "*"
    ).unionByName(fire_spec_edges.withColumn("spec_table", F.lit("fire_specs")))


def profile_matched_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random graph matching the network's degrees and clustering.

    Both the degree profile and the generated edges are written to scratch storage and read back.
    """
    scratch_dir = new_scratch_path(spark, "imitation")
    imitation.save_degree_profile(
        load_network(spark, data_dir), f"{scratch_dir}/profile"
    )
    return imitation.imitate(
        spark, f"{scratch_dir}/profile", f"{scratch_dir}/edges"
    ).edges
