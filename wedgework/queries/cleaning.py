"""Queries that clean and audit the raw links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import edges
from wedgework.queries.inputs import NETWORK_SQL, load_raw_links
from wedgework.sources.tables import read_table


def simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simple undirected graph on which all metrics are computed."""
    return edges.simplify(load_raw_links(spark, data_dir))


SIMPLIFY_SQL = f"{NETWORK_SQL} SELECT src, dst FROM edges"


def symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in both directions, so that it can be looked up by either endpoint."""
    return edges.symmetrize(read_table(spark, data_dir, "raw_edges"))


SYMMETRIZE_SQL = """
    WITH links AS (SELECT src, dst FROM raw_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
    SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links"""


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertex ids in the raw links."""
    return edges.vertices(read_table(spark, data_dir, "raw_edges"))


VERTICES_SQL = """
    SELECT id FROM (SELECT src AS id FROM raw_edges UNION SELECT dst FROM raw_edges) WHERE id IS NOT NULL"""


def reciprocal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that are present in both directions."""
    return edges.reciprocal_edges(read_table(spark, data_dir, "raw_edges"))


RECIPROCAL_EDGES_SQL = """
    SELECT src, dst FROM raw_edges WHERE src IS NOT NULL AND dst IS NOT NULL
    INTERSECT SELECT dst, src FROM raw_edges"""


def collapse_reciprocal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw links with one direction of every reciprocal pair dropped."""
    return edges.collapse_reciprocal(read_table(spark, data_dir, "raw_edges"))


COLLAPSE_RECIPROCAL_SQL = """
    SELECT src, dst FROM raw_edges link
    WHERE src <= dst
       OR src > dst AND NOT EXISTS (FROM raw_edges back WHERE back.src = link.dst AND back.dst = link.src)"""


def hash_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named links with each endpoint's name hashed to a stable 64-bit id."""
    return edges.hash_vertex_ids(read_table(spark, data_dir, "named_edges"))


HASH_VERTEX_IDS_SQL = r"""
    WITH digests AS (
        SELECT src_name, dst_name,
               [md5(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                FOR name IN [src_name, dst_name]] AS hex
        FROM named_edges),
    unsigned AS (
        SELECT *, [('0x' || h[15:16] || h[13:14] || h[11:12] || h[9:10] || h[7:8] || h[5:6] || h[3:4] || h[1:2])
                   ::UBIGINT::HUGEINT FOR h IN hex] AS ids
        FROM digests)
    SELECT src_name, dst_name, (ids[1] - (ids[1] >> 63 << 64))::BIGINT AS src,
           (ids[2] - (ids[2] >> 63 << 64))::BIGINT AS dst
    FROM unsigned"""


def edge_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning removes, by reason, and compute the reciprocity of the raw links."""
    return edges.audit_links(read_table(spark, data_dir, "raw_edges"))


EDGE_QUALITY_AUDIT_SQL = f"""{NETWORK_SQL},
    links AS (SELECT DISTINCT src, dst FROM raw_edges WHERE src <> dst)
    SELECT count(*) AS n_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_rows,
           count(*) FILTER (src = dst) AS n_self_loops,
           count(*) FILTER (src <> dst) - (SELECT count(*) FROM links) AS n_repeats,
           (SELECT count(*) FROM links up JOIN links down ON up.src = down.dst AND up.dst = down.src
            WHERE up.src < up.dst) AS n_reciprocal_pairs,
           (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM degrees) AS n_vertices,
           (SELECT count(*) FROM links) / (SELECT nullif(count(*), 0) FROM edges) - 1 AS reciprocity
    FROM raw_edges"""
