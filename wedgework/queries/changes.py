"""Incremental and streaming queries. The archived change feed or raw data is replayed in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.census import triangle_growth
from wedgework.operators.events import first_seen_edges
from wedgework.operators.graph import Graph
from wedgework.plans.maintenance import (
    merge_batch,
    store_graph,
    update_vertex_triangles,
)
from wedgework.queries.inputs import PARSED_LINES_SQL, graph_sql, load_raw_links
from wedgework.sources.tables import read_table
from wedgework.storage.scratch import new_scratch_path
from wedgework.streaming.change_feed import (
    DailyClusteringStream,
    VertexTriangleStream,
    WedgesPerBinStream,
)
from wedgework.streaming.file_ingest import EdgeFileStream
from wedgework.streaming.replay import split_by_arrival_time, split_by_hash, replay
from wedgework.streaming.sampled_edges import SampledTriangleStream

_EVENTS_SQL = f"""WITH {graph_sql(prefix="old_")},
    valid_events AS (
        SELECT event_id, event_ts, op, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM edge_events WHERE op IN ('add', 'remove') AND event_ts IS NOT NULL AND src <> dst),
    additions AS (SELECT event_ts::DATE AS day, src, dst FROM valid_events WHERE op = 'add'),
    deciding AS (
        FROM valid_events
        QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1),
    added AS (FROM deciding WHERE op = 'add'),
    merged AS (
        SELECT src, dst, event_id AS last_event_id FROM old_edges FULL JOIN deciding USING (src, dst)
        WHERE op IS DISTINCT FROM 'remove')"""


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches of edge additions and removals into the stored network and return its edges."""
    store = store_graph(
        load_raw_links(spark, data_dir), new_scratch_path(spark, "store")
    )
    for batch_id, batch in enumerate(_read_event_batches(spark, data_dir)):
        merge_batch(store, batch, str(batch_id))
    return store.edges()


MERGE_EDGE_CHANGES_SQL = f"{_EVENTS_SQL} FROM merged"


def incremental_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored triangle counts and return the affected vertices, with triangles gained and lost."""
    store = store_graph(
        load_raw_links(spark, data_dir), new_scratch_path(spark, "store")
    )
    return update_vertex_triangles(store, read_table(spark, data_dir, "edge_events"))


INCREMENTAL_VERTEX_TRIANGLES_SQL = f"""{_EVENTS_SQL}, {graph_sql("merged")},
    corners AS (
        SELECT unnest([a, b, c]) AS id, was, stays
        FROM (SELECT *, 1 AS was FROM old_triples) FULL JOIN (SELECT *, 1 AS stays FROM triples) USING (a, b, c))
    SELECT id, count(was) AS triangles_before, count(*) - count(was) AS gained, count(*) - count(stays) AS lost,
           count(stays) AS triangles_after
    FROM corners GROUP BY id HAVING gained + lost > 0"""


def triangle_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the network's new edges and new triangles per day, with running totals."""
    dated_edges = first_seen_edges(
        read_table(spark, data_dir, "raw_edges"),
        read_table(spark, data_dir, "edge_events"),
    )
    return triangle_growth(Graph.from_edges(dated_edges), "day")


TRIANGLE_GROWTH_BY_DAY_SQL = f"""{_EVENTS_SQL},
    arrivals AS (SELECT src, dst, min(day) AS day FROM additions ANTI JOIN old_edges USING (src, dst) GROUP BY ALL),
    grown AS (FROM old_edges UNION ALL SELECT src, dst FROM arrivals),
    {graph_sql("grown")},
    formed AS (
        SELECT max(day) AS day
        FROM (SELECT *, unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM triples)
        LEFT JOIN arrivals USING (src, dst) GROUP BY a, b, c)
    SELECT day, count(*) AS new_edges,
           (SELECT count(*) FROM formed WHERE formed.day = arrivals.day) AS new_triangles,
           (SELECT count(*) FROM old_edges) + sum(count(*)) OVER (ORDER BY day)::BIGINT AS total_edges,
           (SELECT count(*) FROM formed WHERE coalesce(formed.day <= arrivals.day, true)) AS total_triangles
    FROM arrivals GROUP BY day"""


def stream_wedges_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the network and return the vertex and wedge counts per degree bin."""
    job = WedgesPerBinStream(spark, new_scratch_path(spark, "stream"))
    job.load(load_raw_links(spark, data_dir))
    return replay(job, _read_event_batches(spark, data_dir))


STREAM_WEDGES_PER_BIN_SQL = f"""{_EVENTS_SQL}, {graph_sql("merged")}
    SELECT bin, count(*) AS n_vertices, sum(wedges)::BIGINT AS n_wedges FROM degrees GROUP BY bin"""


def stream_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into an empty graph and return each vertex's triangle count and clustering."""
    return replay(
        VertexTriangleStream(spark, new_scratch_path(spark, "stream")),
        _read_event_batches(spark, data_dir),
    )


STREAM_VERTEX_TRIANGLES_SQL = f"""{_EVENTS_SQL}, {graph_sql("added")}
    SELECT id, degree, triangles, clustering FROM measures"""


def stream_daily_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the triangle count and clustering of each day's added links, by event time."""
    return replay(
        DailyClusteringStream(spark, new_scratch_path(spark, "stream")),
        _read_event_batches(spark, data_dir),
    )


STREAM_DAILY_CLUSTERING_SQL = f"""{_EVENTS_SQL}, {graph_sql("additions", ("day",))}
    SELECT day, count(*) AS n_vertices, (sum(degree) // 2)::BIGINT AS n_edges, sum(wedges)::BIGINT AS n_wedges,
           (sum(m.triangles) // 3)::BIGINT AS triangles, sum(m.triangles) / nullif(n_wedges, 0) AS clustering
    FROM measures m GROUP BY day"""


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's triangle count in a single pass over its links, sampling a quarter of the edges."""
    batches = split_by_hash(read_table(spark, data_dir, "raw_edges"), "src", "dst")
    return replay(
        SampledTriangleStream(spark, new_scratch_path(spark, "stream")), batches
    )


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all edge files as a stream and return the deduplicated edges, with line and file counts per edge."""
    job = EdgeFileStream(spark, new_scratch_path(spark, "stream"), line_sep="\n")
    return replay(
        job, split_by_hash(read_table(spark, data_dir, "edge_lines"), "file_name")
    )


STREAM_EDGE_FILE_INGEST_SQL = f"""WITH {PARSED_LINES_SQL}
    SELECT least(p.src, p.dst) AS src, greatest(p.src, p.dst) AS dst, count(*) AS n_lines,
           count(DISTINCT file_name) AS n_files
    FROM parsed_lines p WHERE p.src <> p.dst GROUP BY ALL"""


def _read_event_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_arrival_time(read_table(spark, data_dir, "edge_events"))
