"""Queries on the degrees and neighborhoods of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators import degrees as degree_operators
from wedgework.operators import neighbors
from wedgework.queries.cleaning import simplify
from wedgework.queries.inputs import NETWORK_SQL, load_network, load_vertex_attributes
from wedgework.sources.tables import read_table


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each vertex."""
    return degree_operators.degrees(simplify(spark, data_dir))


DEGREES_SQL = f"{NETWORK_SQL} SELECT id, degree FROM degrees"


def degrees_with_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree and degree bin of each vertex."""
    return degree_operators.with_degree_bin(degrees(spark, data_dir))


DEGREES_WITH_BINS_SQL = f"{NETWORK_SQL} SELECT id, degree, bin FROM degrees"


def wedges_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices and wedges per degree bin and in total. These counts are the weights used by every estimate."""
    return degree_operators.with_total_wedges(_load_wedges_per_bin(spark, data_dir))


WEDGES_PER_BIN_SQL = f"""{NETWORK_SQL}
    SELECT bin, count(*) AS n_vertices, coalesce(sum(wedges), 0)::BIGINT AS n_wedges
    FROM degrees GROUP BY ROLLUP (bin)"""


def total_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of wedges in the network."""
    return degree_operators.total_wedges(_load_wedges_per_bin(spark, data_dir)).select(
        "n_wedges"
    )


TOTAL_WEDGES_SQL = (
    f"{NETWORK_SQL} SELECT coalesce(sum(wedges), 0)::BIGINT AS n_wedges FROM degrees"
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each degree's vertex count, tail shares of vertices and wedges, and average neighbor degree."""
    return neighbors.degree_distribution(load_network(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{NETWORK_SQL},
    neighborhoods AS (
        SELECT arcs.id, avg(degree) AS mean FROM arcs JOIN degrees ON degrees.id = neighbor GROUP BY ALL)
    SELECT degree, count(*) AS n_vertices,
           sum(count(*)) OVER tail / sum(count(*)) OVER () AS vertex_tail_share,
           sum(sum(wedges)) OVER tail / nullif(sum(sum(wedges)) OVER (), 0) AS wedge_tail_share,
           avg(mean) AS avg_neighbor_degree
    FROM degrees JOIN neighborhoods USING (id) GROUP BY degree WINDOW tail AS (ORDER BY degree DESC)"""


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the degree, bin and segment attribute of both endpoints."""
    return neighbors.edge_triplets(
        load_network(spark, data_dir),
        load_vertex_attributes(spark, data_dir).select("id", "segment"),
    )


EDGE_TRIPLETS_SQL = f"""{NETWORK_SQL},
    described AS (SELECT id, degree, bin, segment FROM degrees LEFT JOIN vertex_attrs ON vertex_id = id)
    SELECT src, dst, s.degree AS src_degree, s.bin AS src_bin, s.segment AS src_segment,
           d.degree AS dst_degree, d.bin AS dst_bin, d.segment AS dst_segment
    FROM edges JOIN described s ON s.id = src JOIN described d ON d.id = dst"""


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated adjacency lists, with neighbor degrees, for the center vertices in ``wedge_probes``."""
    centers = read_table(spark, data_dir, "wedge_probes").select(
        F.col("center").alias("id")
    )
    return neighbors.neighbor_lists(load_network(spark, data_dir), centers)


NEIGHBOR_LISTS_SQL = f"""{NETWORK_SQL},
    paged AS (
        SELECT arcs.id, neighbor, degree,
               (row_number() OVER (PARTITION BY arcs.id ORDER BY neighbor) - 1) // 1000 AS page
        FROM arcs JOIN degrees ON degrees.id = neighbor WHERE arcs.id IN (SELECT center FROM wedge_probes))
    SELECT id, page, list(neighbor ORDER BY neighbor) AS neighbor_ids,
           list(degree ORDER BY neighbor) AS neighbor_degrees
    FROM paged GROUP BY id, page"""


def _load_wedges_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_operators.wedges_per_bin(degrees_with_bins(spark, data_dir))
