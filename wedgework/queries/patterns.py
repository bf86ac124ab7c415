"""Queries that count four-vertex subgraph patterns (motifs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import four_vertices
from wedgework.operators.joins import lookup_join
from wedgework.operators.two_sided import bipartite_clustering_profile
from wedgework.queries.inputs import NETWORK_SQL, load_network
from wedgework.sources.tables import read_table
from wedgework.storage.scratch import measure


def four_vertex_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each connected four-vertex pattern in the network, from stars to cliques."""
    return four_vertices.four_vertex_census(load_network(spark, data_dir))


FOUR_VERTEX_CENSUS_SQL = f"""{NETWORK_SQL},
    common AS (
        SELECT x.neighbor AS src, y.neighbor AS dst, count(*)::HUGEINT AS n
        FROM arcs x JOIN arcs y ON x.id = y.id AND x.neighbor < y.neighbor GROUP BY ALL),
    copies AS (SELECT
        (SELECT coalesce(sum(wedges::HUGEINT * (degree - 2) // 3), 0) FROM degrees) AS s,
        (SELECT coalesce(sum((x.degree - 1)::HUGEINT * (y.degree - 1)), 0) - 3 * (SELECT count(*) FROM triples)
         FROM edges JOIN degrees x ON x.id = src JOIN degrees y ON y.id = dst) AS p,
        (SELECT coalesce(sum(triangles::HUGEINT * (degree - 2)), 0) FROM measures) AS t,
        (SELECT coalesce(sum(n * (n - 1)), 0) // 4 FROM common) AS c,
        (SELECT coalesce(sum(n * (n - 1)), 0) // 2 FROM common SEMI JOIN edges USING (src, dst)) AS d,
        (SELECT count(*) FROM triples x JOIN triples y USING (a, b) JOIN edges ON src = x.c AND dst = y.c) AS k)
    SELECT unnest(['star', 'path', 'tailed_triangle', 'cycle', 'diamond', 'clique']) AS pattern,
           unnest([s - t + 2 * d - 4 * k, p - 2 * t - 4 * c + 6 * d - 12 * k, t - 4 * d + 12 * k, c - d + 3 * k,
                   d - 6 * k, k])::DECIMAL(38, 0) AS n_induced,
           unnest([s, p, t, c, d, k])::DECIMAL(38, 0) AS n_copies
    FROM copies"""


def customer_part_clustering_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four-cycle clustering for each side of the customer-part bipartite graph, per degree bin and overall."""
    orders = read_table(spark, data_dir, "orders").toDF("order_key", "customer")
    line_items = read_table(spark, data_dir, "lineitem").toDF("order_key", "part")
    return bipartite_clustering_profile(
        lookup_join(measure(line_items), measure(orders), ["order_key"]),
        ("customer", "part"),
    )


CUSTOMER_PART_CLUSTERING_PROFILE_SQL = """WITH
    purchases AS (
        SELECT DISTINCT o_custkey, l_partkey FROM orders JOIN lineitem ON o_orderkey = l_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL),
    arcs AS (
        SELECT 'customer' AS side, o_custkey AS id, l_partkey AS neighbor FROM purchases
        UNION ALL SELECT 'part', l_partkey, o_custkey FROM purchases),
    degrees AS (
        SELECT side, id, count(*) AS degree,
               CASE WHEN degree < 1000 THEN degree
                    ELSE 1000 + floor(ln(1 + (degree - 1000) / ln(2)))::BIGINT END AS bin
        FROM arcs GROUP BY side, id),
    two_steps AS (
        SELECT side, x.id, y.id AS third, count(*) AS n
        FROM arcs x JOIN arcs y USING (side, neighbor) WHERE x.id <> y.id GROUP BY ALL),
    paths AS (
        SELECT s.side, s.id, sum(n * (degree - 1)) AS started, sum(n * (n - 1)) AS closed
        FROM two_steps s JOIN degrees d ON d.side = s.side AND d.id = third GROUP BY ALL),
    vertices AS (SELECT side, bin, id, started, closed FROM degrees LEFT JOIN paths USING (side, id))
    SELECT side, bin, count(id) AS n_vertices, coalesce(sum(started), 0)::BIGINT AS n_paths,
           coalesce(sum(closed), 0)::BIGINT AS n_closed, n_closed / nullif(n_paths, 0) AS clustering
    FROM (FROM vertices UNION ALL BY NAME SELECT * EXCLUDE (bin) FROM vertices
          UNION ALL BY NAME SELECT unnest(['customer', 'part']) AS side)
    GROUP BY side, bin"""
