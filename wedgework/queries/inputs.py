"""Input graphs that the queries derive from a data directory, as DataFrames and as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.edges import simplify
from wedgework.operators.graph import Graph
from wedgework.sources.tables import TRIAL_KEYS, read_table
from wedgework.storage.scratch import SizedFrame, measure


def load_raw_links(spark: SparkSession, data_dir: str) -> SizedFrame:
    """Load the network's raw links together with their row count."""
    return measure(read_table(spark, data_dir, "raw_edges"))


def load_network(spark: SparkSession, data_dir: str) -> Graph:
    """Load the raw links as a simple graph."""
    return Graph.from_links(load_raw_links(spark, data_dir))


def load_trial_graphs(spark: SparkSession, data_dir: str) -> Graph:
    """Load the trial graphs, one per ``trial_id`` and ``family``."""
    return Graph.from_links(
        measure(read_table(spark, data_dir, "trial_edges")), by=TRIAL_KEYS
    )


def load_vertex_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vertex attributes as ``id, segment, is_spam``."""
    return read_table(spark, data_dir, "vertex_attrs").withColumnRenamed(
        "vertex_id", "id"
    )


def load_probe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct endpoint pairs of the wedges in ``wedge_probes``, with ``src < dst``."""
    return simplify(read_table(spark, data_dir, "wedge_probes"), "end_a", "end_b")


def graph_sql(
    links_table: str = "raw_edges", by: tuple[str, ...] = (), prefix: str = ""
) -> str:
    """Build the CTEs ``edges``, ``arcs``, ``degrees``, ``triples`` and ``measures`` for a table of links.

    They follow the mathematical definitions as directly as possible and are independent of the operators' algorithms.
    """
    keys = "".join(f"{key}, " for key in by)
    return f"""
    {prefix}edges AS (
        SELECT DISTINCT {keys} least(src, dst) AS src, greatest(src, dst) AS dst FROM {links_table} WHERE src <> dst),
    {prefix}arcs AS (
        SELECT {keys} src AS id, dst AS neighbor FROM {prefix}edges
        UNION ALL SELECT {keys} dst, src FROM {prefix}edges),
    {prefix}degrees AS (
        SELECT {keys} id, count(*) AS degree, degree * (degree - 1) // 2 AS wedges,
               CASE WHEN degree < 1000 THEN degree
                    ELSE 1000 + floor(ln(1 + (degree - 1000) / ln(2)))::BIGINT END AS bin
        FROM {prefix}arcs GROUP BY {keys} id),
    {prefix}triples AS (
        SELECT {keys} a, b, c
        FROM (SELECT {keys} src AS a, dst AS b FROM {prefix}edges)
        JOIN (SELECT {keys} src AS b, dst AS c FROM {prefix}edges) USING ({keys} b)
        SEMI JOIN (SELECT {keys} src AS a, dst AS c FROM {prefix}edges) USING ({keys} a, c)),
    {prefix}measures AS (
        SELECT {keys} id, degree, wedges, bin, coalesce(n, 0) AS triangles,
               coalesce(n, 0) / nullif(wedges, 0) AS clustering
        FROM {prefix}degrees
        LEFT JOIN (SELECT {keys} id, count(*) AS n
                   FROM (SELECT {keys} unnest([a, b, c]) AS id FROM {prefix}triples)
                   GROUP BY ALL) USING ({keys} id))"""


NETWORK_SQL = f"WITH RECURSIVE {graph_sql()}"
TRIAL_GRAPHS_SQL = f"WITH {graph_sql('trial_edges', TRIAL_KEYS)}"

PARSED_LINES_SQL = """
    line_fields AS (
        SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(9))) AS fields
        FROM edge_lines),
    parsed_lines AS (
        SELECT file_name, line_no, line, len(fields) AS n_fields,
               CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS src,
               CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS dst,
               src IS NOT NULL AND dst IS NOT NULL AS is_valid
        FROM line_fields)"""
