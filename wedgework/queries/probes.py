"""Queries for wedge probes (submitted wedges) and link prediction from open wedges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import closure, estimates, link_prediction
from wedgework.queries.inputs import NETWORK_SQL, load_network, load_probe_pairs
from wedgework.sources.tables import read_table

_CHECKED_PROBES_SQL = f"""{NETWORK_SQL},
    checked AS (
        SELECT probe_id, center, end_a, end_b,
               end_a IS DISTINCT FROM end_b
               AND EXISTS (FROM arcs WHERE id = center AND neighbor = end_a)
               AND EXISTS (FROM arcs WHERE id = center AND neighbor = end_b) AS is_wedge,
               EXISTS (FROM arcs WHERE id = end_a AND neighbor = end_b) AS closed
        FROM wedge_probes),
    probed AS (
        SELECT c.bin, closed, 1 + (a.bin = c.bin)::INT + (b.bin = c.bin)::INT AS in_bin
        FROM (SELECT DISTINCT center, least(end_a, end_b) AS low, greatest(end_a, end_b) AS high, closed
              FROM checked WHERE is_wedge)
        JOIN degrees c ON c.id = center JOIN degrees a ON a.id = low JOIN degrees b ON b.id = high)"""


def check_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each probe is a wedge in the network and whether an edge closes it."""
    return closure.validate_probes(
        load_network(spark, data_dir), read_table(spark, data_dir, "wedge_probes")
    )


CHECK_CLOSURE_SQL = f"{_CHECKED_PROBES_SQL} FROM checked"


def tally_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probe wedges per degree bin: open, or closed with 1, 2 or 3 vertices in the bin."""
    probes = read_table(spark, data_dir, "wedge_probes")
    return closure.tally_wedges(
        closure.get_valid_probe_wedges(load_network(spark, data_dir), probes)
    )


TALLY_WEDGES_SQL = f"""{_CHECKED_PROBES_SQL}
    SELECT bin, count(*) FILTER (NOT closed) AS q0, count(*) FILTER (closed AND in_bin = 1) AS q1,
           count(*) FILTER (closed AND in_bin = 2) AS q2, count(*) FILTER (closed AND in_bin = 3) AS q3,
           count(*) AS n_samples
    FROM probed GROUP BY bin"""


def with_error_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure rate of the probe wedges in each bin, with a 99% confidence interval."""
    closure_rates = tally_wedges(spark, data_dir).select(
        "bin", "n_samples", estimates.closed_wedge_fraction().alias("clustering")
    )
    return estimates.with_error_bound(closure_rates)


WITH_ERROR_BOUND_SQL = f"""{_CHECKED_PROBES_SQL}
    SELECT bin, count(*) AS n_samples, avg(closed::INT) AS clustering, sqrt(ln(200) / (2 * n_samples)) AS error,
           clustering - error AS lower, clustering + error AS upper
    FROM probed GROUP BY bin"""


def probe_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common neighbours, Jaccard similarity and the Adamic-Adar index for probe endpoint pairs."""
    scores = link_prediction.link_scores(
        load_network(spark, data_dir), load_probe_pairs(spark, data_dir)
    )
    return scores.select(
        "src", "dst", "adjacent", "common_neighbors", "jaccard", "discounted"
    )


PROBE_LINK_SCORES_SQL = f"""{NETWORK_SQL},
    pairs AS (
        SELECT DISTINCT least(end_a, end_b) AS src, greatest(end_a, end_b) AS dst
        FROM wedge_probes WHERE end_a <> end_b),
    shared AS (
        SELECT src, dst, count(*) AS n, sum(1 / ln(degree)) AS weight
        FROM pairs JOIN arcs s ON s.id = src JOIN arcs d ON d.id = dst AND d.neighbor = s.neighbor
        JOIN degrees ON degrees.id = s.neighbor GROUP BY ALL)
    SELECT src, dst, (src, dst) IN (SELECT (src, dst) FROM edges) AS adjacent, coalesce(n, 0) AS common_neighbors,
           common_neighbors / nullif(coalesce(s.degree, 0) + coalesce(d.degree, 0) - common_neighbors, 0) AS jaccard,
           coalesce(weight, 0) AS discounted
    FROM pairs LEFT JOIN shared USING (src, dst)
    LEFT JOIN degrees s ON s.id = src LEFT JOIN degrees d ON d.id = dst"""


def open_wedge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing edges: all non-adjacent pairs whose resource allocation index exceeds the threshold."""
    return link_prediction.open_wedge_suggestions(load_network(spark, data_dir))


OPEN_WEDGE_SUGGESTIONS_SQL = f"""{NETWORK_SQL},
    scored AS (
        SELECT s.neighbor AS src, d.neighbor AS dst, count(*) AS common_neighbors, sum(1 / degree) AS score
        FROM degrees JOIN arcs s USING (id) JOIN arcs d USING (id)
        WHERE s.neighbor < d.neighbor GROUP BY ALL HAVING score > 0.500000001)
    FROM scored ANTI JOIN edges USING (src, dst)"""
