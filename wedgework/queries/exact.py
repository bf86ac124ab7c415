"""Queries that compute exact triangle counts and clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import census, clustering, rankings, triangles
from wedgework.plans.reports import store_triangles
from wedgework.queries.inputs import (
    NETWORK_SQL,
    TRIAL_GRAPHS_SQL,
    graph_sql,
    load_network,
    load_vertex_attributes,
    load_trial_graphs,
)
from wedgework.sources.tables import read_table
from wedgework.storage.scratch import new_scratch_path


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the network."""
    return triangles.triangle_count(load_network(spark, data_dir))


TRIANGLE_COUNT_SQL = f"{NETWORK_SQL} SELECT count(*) AS triangles FROM triples"


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each vertex."""
    return triangles.vertex_triangles(load_network(spark, data_dir))


VERTEX_TRIANGLES_SQL = f"{NETWORK_SQL} SELECT id, triangles FROM measures"


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree, triangle count and local clustering coefficient."""
    return triangles.local_clustering(load_network(spark, data_dir))


LOCAL_CLUSTERING_SQL = (
    f"{NETWORK_SQL} SELECT id, degree, triangles, clustering FROM measures"
)


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with one row per triangle for further analysis, and return it."""
    return store_triangles(
        load_network(spark, data_dir), new_scratch_path(spark, "triangles")
    )


LIST_TRIANGLES_SQL = f"{NETWORK_SQL} SELECT a, b, c FROM triples"


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's triangle count and the neighborhood overlap of its endpoints, as measures of tie strength."""
    return triangles.edge_support(load_network(spark, data_dir)).select(
        "src", "dst", "triangles", "overlap"
    )


EDGE_SUPPORT_SQL = f"""{NETWORK_SQL},
    sides AS (SELECT unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst, 1 AS one FROM triples),
    supports AS (SELECT src, dst, count(one) AS triangles FROM edges LEFT JOIN sides USING (src, dst) GROUP BY ALL)
    SELECT src, dst, triangles, triangles / nullif(s.degree + d.degree - 2 - triangles, 0) AS overlap
    FROM supports JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst"""


def exact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering per degree bin, both as a mean over vertices and weighted by wedge count."""
    return clustering.exact_profile(load_network(spark, data_dir)).drop(
        "n_vertices", "n_wedges"
    )


EXACT_PROFILE_SQL = f"""{NETWORK_SQL}
    SELECT bin, avg(clustering) AS avg_clustering, sum(triangles)::BIGINT AS triangle_incidences,
           sum(triangles) / nullif(sum(wedges), 0) AS clustering
    FROM measures GROUP BY bin"""


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's transitivity and mean local clustering."""
    return clustering.global_clustering(load_network(spark, data_dir))


GLOBAL_CLUSTERING_SQL = f"""{NETWORK_SQL}
    SELECT coalesce(sum(wedges), 0)::BIGINT AS n_wedges, coalesce(sum(triangles), 0)::BIGINT AS n_closed,
           n_closed / nullif(n_wedges, 0) AS clustering, avg(measures.clustering) AS avg_clustering
    FROM measures"""


def trial_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial graph's size, clustering and lift over a uniform random graph of equal density."""
    return clustering.graph_summary(load_trial_graphs(spark, data_dir))


TRIAL_GRAPH_SUMMARY_SQL = f"""{TRIAL_GRAPHS_SQL}
    SELECT trial_id, family, count(*) AS n_vertices, (sum(degree) // 2)::BIGINT AS n_edges,
           max(degree) AS max_degree, sum(wedges)::BIGINT AS n_wedges,
           (sum(m.triangles) // 3)::BIGINT AS triangles, sum(m.triangles) / nullif(n_wedges, 0) AS clustering,
           avg(m.clustering) AS avg_clustering, n_edges / (n_vertices * (n_vertices - 1) / 2) AS density,
           sum(m.triangles) / nullif(n_wedges, 0) / density AS clustering_lift
    FROM measures m GROUP BY trial_id, family"""


def segment_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vertex segment's cohesion by its internal edges, cut edges and internal triangles."""
    return clustering.segment_cohesion(
        load_network(spark, data_dir), load_vertex_attributes(spark, data_dir)
    )


SEGMENT_COHESION_SQL = f"""{NETWORK_SQL},
    members AS (SELECT id, degree, segment FROM degrees LEFT JOIN vertex_attrs ON vertex_id = id),
    inner_links AS (
        SELECT src, dst FROM edges JOIN members s ON s.id = src JOIN members d ON d.id = dst
        WHERE s.segment IS NOT DISTINCT FROM d.segment),
    {graph_sql("inner_links", prefix="inner_")}
    SELECT segment, count(*) AS n_vertices, (coalesce(sum(i.degree), 0) // 2)::BIGINT AS inner_edges,
           sum(members.degree - coalesce(i.degree, 0))::BIGINT AS cut_edges,
           coalesce(sum(wedges), 0)::BIGINT AS inner_wedges,
           (coalesce(sum(triangles), 0) // 3)::BIGINT AS inner_triangles,
           3 * inner_triangles / nullif(inner_wedges, 0) AS clustering
    FROM members LEFT JOIN inner_measures i USING (id) GROUP BY segment"""


def exact_triangles_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct triangles with a vertex in each degree bin: the ground truth for the per-bin estimate."""
    return census.exact_triangles_by_bin(load_network(spark, data_dir))


_CORNERS_SQL = "corners AS (FROM (SELECT a, b, c, unnest([a, b, c]) AS id FROM triples) JOIN degrees USING (id))"

EXACT_TRIANGLES_BY_BIN_SQL = f"""{NETWORK_SQL}, {_CORNERS_SQL},
    touches AS (SELECT a, b, c, bin, count(*) AS n FROM corners GROUP BY ALL)
    SELECT bin, count(*) FILTER (n = 1) AS with_one, count(*) FILTER (n = 2) AS with_two,
           count(*) FILTER (n = 3) AS with_three, count(n) AS triangles
    FROM (SELECT DISTINCT bin FROM degrees) LEFT JOIN touches USING (bin) GROUP BY bin"""


def triangle_degree_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per combination of degree bins, which shows their degree assortativity."""
    return census.triangle_degree_mix(load_network(spark, data_dir))


TRIANGLE_DEGREE_MIX_SQL = f"""{NETWORK_SQL}, {_CORNERS_SQL}
    SELECT bins[1] AS bin_low, bins[2] AS bin_mid, bins[3] AS bin_high, count(*) AS triangles,
           count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT list_sort(list(bin)) AS bins FROM corners GROUP BY a, b, c) GROUP BY bins"""


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by type, based on the direction and reciprocity of their three links."""
    return census.directed_triangle_census(read_table(spark, data_dir, "raw_edges"))


DIRECTED_TRIANGLE_CENSUS_SQL = f"""{NETWORK_SQL},
    links AS (SELECT DISTINCT src, dst, 1 AS one FROM raw_edges),
    ways AS (
        FROM (SELECT a, b, c, unnest([a, a, b, b, c, c]) AS src, unnest([b, c, a, c, a, b]) AS dst FROM triples)
        LEFT JOIN links USING (src, dst)
        LEFT JOIN (SELECT dst AS src, src AS dst, one AS back FROM links) USING (src, dst)),
    senders AS (SELECT a, b, c, src, count(one) AS sent, count(one + back) AS mutual FROM ways GROUP BY ALL),
    classified AS (
        SELECT a, CASE sum(mutual) // 2
                  WHEN 3 THEN 'three_mutual'
                  WHEN 2 THEN 'two_mutual'
                  WHEN 1 THEN ['receives_both', 'sends_and_receives', 'sends_both']
                              [1 + max(sent) FILTER (mutual = 0)]
                  ELSE if(max(sent) = 1, 'cycle', 'transitive') END AS kind
        FROM senders GROUP BY a, b, c)
    SELECT kind, count(a) AS triangles
    FROM (SELECT unnest({list(census.TRIANGLE_KINDS)}) AS kind) LEFT JOIN classified USING (kind) GROUP BY kind"""


def hub_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wedge counts, triangle counts and clustering with and without hubs, at three degree thresholds."""
    return census.hub_removal_effect(load_network(spark, data_dir))


HUB_REMOVAL_EFFECT_SQL = f"""{NETWORK_SQL},
    limits (degree_limit, bound) AS (VALUES (100, 100), (1000, 1000), (10000, 10000), (NULL, 1e30)),
    left_links AS (
        SELECT bound, src, dst FROM edges JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
        JOIN limits ON greatest(s.degree, d.degree) < bound),
    {graph_sql("left_links", ("bound",), "left_")}
    SELECT degree_limit::BIGINT AS degree_limit,
           (SELECT count(*) FROM degrees WHERE degree >= limits.bound) AS n_removed,
           (coalesce(sum(m.degree), 0) // 2)::BIGINT AS n_edges, coalesce(sum(wedges), 0)::BIGINT AS n_wedges,
           (coalesce(sum(m.triangles), 0) // 3)::BIGINT AS triangles,
           sum(m.triangles) / nullif(n_wedges, 0) AS clustering
    FROM limits LEFT JOIN left_measures m USING (bound) GROUP BY degree_limit, limits.bound"""


def clustering_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 and bottom 50 vertices by residual from a power-law fit of triangle count on degree."""
    return rankings.clustering_outliers(load_network(spark, data_dir))


CLUSTERING_OUTLIERS_SQL = f"""{NETWORK_SQL},
    fitted AS (
        SELECT id, degree, triangles, regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept,
               y - (intercept + slope * x) AS residual
        FROM (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM measures WHERE degree >= 2)
        QUALIFY min(degree) OVER () < max(degree) OVER ())
    FROM fitted
    QUALIFY row_number() OVER (ORDER BY residual DESC, id) <= 50 OR row_number() OVER (ORDER BY residual, id) <= 50"""


def top_named_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices of the ``named_edges`` network by triangle count."""
    return rankings.top_named_vertices(read_table(spark, data_dir, "named_edges"))


TOP_NAMED_VERTICES_SQL = rf"""
    WITH trimmed AS (
        SELECT regexp_replace(src_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src,
               regexp_replace(dst_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dst
        FROM named_edges),
    {graph_sql("trimmed")}
    SELECT row_number() OVER (ORDER BY triangles DESC, id) AS rank, id AS name, degree, triangles, clustering
    FROM measures QUALIFY rank <= 100"""
