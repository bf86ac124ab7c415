"""Test stream recovery by injecting a failure between two commits of a micro-batch and resuming with a new job."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import ReferenceGraph
from tests.change_feed import expected_final_edges, random_events, valid_events
from tests.helpers import assert_rows_equal, frame, wheel
from wedgework.incremental.keyed_table import KeyedTable
from wedgework.streaming.change_feed import (
    DailyClusteringStream,
    VertexTriangleStream,
    WedgesPerBinStream,
)
from wedgework.streaming.file_ingest import EdgeFileStream
from wedgework.streaming.sampled_edges import SampledTriangleStream

EVENTS = random_events(3)


@pytest.fixture
def inbox(tmp_path):
    path = tmp_path / "inbox"
    path.mkdir()
    return path


@pytest.fixture
def interrupted(spark, tmp_path, inbox, monkeypatch):
    """Return a function that runs a job on the inbox, fails its write of version 1 of ``table_name``, and resumes it."""

    def run_with_failure(make_job, table_name, rows=()):
        job = make_job(spark, str(tmp_path / "store"))
        original_upsert = KeyedTable.upsert
        for batch_rows in filter(None, (rows[::2], rows[1::2])):
            job.deliver(frame(spark, batch_rows, job.schema).coalesce(1), str(inbox))

        def failing_upsert(self, batch):
            if self.path.endswith(table_name) and self.version == 0:
                raise OSError("simulated stop")
            return original_upsert(self, batch)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated stop"
        ):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            job.start(str(inbox), files_per_batch=1).awaitTermination()
        resumed_job = make_job(spark, job.path)
        resumed_job.start(str(inbox), files_per_batch=1).awaitTermination()
        return resumed_job

    return run_with_failure


def test_vertex_triangles(interrupted):
    job = interrupted(VertexTriangleStream, "vertex_triangles", EVENTS)
    assert_rows_equal(
        job.result(), ReferenceGraph(expected_final_edges([], EVENTS)).vertex_measures()
    )


def test_wedges_per_bin(spark, tmp_path, interrupted):
    WedgesPerBinStream(spark, str(tmp_path / "store")).load(frame(spark, wheel(20)))
    job = interrupted(WedgesPerBinStream, "bins", EVENTS)
    degree_counts = Counter(
        ReferenceGraph(expected_final_edges(wheel(20), EVENTS)).degree.values()
    )
    assert_rows_equal(
        job.result(), [(d, n, n * d * (d - 1) // 2) for d, n in degree_counts.items()]
    )


def test_late_events_update_totals_for_their_event_date(interrupted):
    edges_by_day = defaultdict(list)
    for event_time, _, op, edge in valid_events(EVENTS):
        if op == "add":
            edges_by_day[event_time.date()].append(edge)
    expected = []
    for day, graph in (
        (day, ReferenceGraph(edges)) for day, edges in edges_by_day.items()
    ):
        n_wedges = sum(graph.wedges.values())
        n_triangles = len(graph.triangles)
        expected.append(
            (
                day,
                len(graph.degree),
                len(graph.edges),
                n_wedges,
                n_triangles,
                3 * n_triangles / n_wedges,
            )
        )
    assert_rows_equal(
        interrupted(DailyClusteringStream, "totals", EVENTS).result(), expected
    )


def test_stores_only_sampled_edges_and_publishes_every_batch(spark, interrupted):
    edges = [
        edge for pair in combinations(range(40), 2) for edge in (pair, pair[::-1])
    ] + [(1, 1), (2, None)]
    job = interrupted(SampledTriangleStream, "degrees", edges)
    stored_edges = job.totals.store.table.history().select("src", "dst").collect()
    sampled_graph = ReferenceGraph(map(tuple, stored_edges))
    assert len(stored_edges) == pytest.approx(780 / 4, rel=0.25)
    assert_rows_equal(
        job.result(),
        [
            (
                len(stored_edges),
                len(sampled_graph.triangles),
                64 * len(sampled_graph.triangles),
            )
        ],
    )
    published = spark.read.json(f"{job.path}/estimates").select("batch", "kept_edges")
    assert_rows_equal(published, [(0, len(stored_edges)), (1, len(stored_edges))])


def test_edge_file_stream_quarantines_malformed_lines(spark, inbox, interrupted):
    # Synthetic input files with malformed lines.
    (inbox / "first.txt").write_text("src,dst\n1,2\n2, 1\n3,3\n")
    (inbox / "second.txt").write_text("1,2,extra\n-4,2\n5;6\n")
    job = interrupted(EdgeFileStream, "edges")
    assert_rows_equal(job.result(), [(1, 2, 3, 2), (-4, 2, 1, 1)])
    quarantined = spark.read.json(f"{job.path}/quarantine").select("file_name", "line")
    assert_rows_equal(quarantined, [("first.txt", "src,dst"), ("second.txt", "5;6")])


def test_polling_stream_starts_empty_and_counts_multipart_file_once(
    spark, tmp_path, inbox
):
    job = EdgeFileStream(spark, str(tmp_path / "store"))
    query = job.start(str(inbox), interval="100 milliseconds")
    try:
        for line in ("1,2", "2,1"):
            job.deliver(
                frame(spark, [("large.txt", line)], "file_name string, line string"),
                str(inbox),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    job.start(str(inbox)).awaitTermination()
    assert_rows_equal(job.result(), [(1, 2, 2, 1)])
