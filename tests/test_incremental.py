from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.brute_force import ReferenceGraph
from tests.change_feed import expected_final_edges, random_events, valid_events
from tests.helpers import assert_rows_equal, collect_plan_metrics, frame, wheel
from wedgework.incremental.keyed_table import BUCKET_ROWS_CONF, CounterTable, KeyedTable
from wedgework.incremental.views import VertexTrianglesView
from wedgework.plans.maintenance import (
    merge_batch,
    store_graph,
    update_vertex_triangles,
)
from wedgework.sources.tables import EVENT_SCHEMA
from wedgework.storage.folders import Folder
from wedgework.storage.scratch import materialize

ROW_SCHEMA = "key bigint, value bigint"


def test_upserts_replace_rows_and_all_versions_stay_readable(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint", "value bigint", rewrite_every=2
    )
    assert (table.version, table.read().collect()) == (-1, [])
    for batch in (
        [(1, 10), (2, 20)],
        [(2, 21), (3, 30)],
        [],
        [(1, None)],
        [(3, 31)],
        [(4, 40)],
    ):
        table.upsert(frame(spark, batch, ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, None, 3), (2, 21, 1), (3, 31, 4), (4, 40, 5)])
    assert_rows_equal(table.read(version=1), [(1, 10, 0), (2, 21, 1), (3, 30, 1)])
    assert len({path.rsplit("/", 2)[0] for path in table.history().inputFiles()}) == 3


def test_counter_table_accumulates_deltas(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path), "key bigint", "value bigint", rewrite_every=2
    )
    for batch in ([(1, 10), (2, 20)], [(2, 1)], [(2, -5), (3, 3)]):
        table.upsert(frame(spark, batch, ROW_SCHEMA))
    assert_rows_equal(table.read().drop("version"), [(1, 10), (2, 16), (3, 3)])
    assert_rows_equal(table.updated_in(2).frame, [(2, 16, -5), (3, 3, 3)])


def test_compaction_keeps_latest_version_rows_separate(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path), "key bigint", "value bigint", rewrite_every=2
    )
    for delta in (5, 1, -1):
        table.upsert(frame(spark, [(7, delta)], ROW_SCHEMA))
    assert_rows_equal(table.history().drop("bucket"), [(7, 6, 1), (7, -1, 2)])


def test_lookup_prunes_buckets_for_any_key_count(spark, tmp_path):
    df = spark.range(40_000).selectExpr("id AS key", "-id AS value")
    spark.conf.set(BUCKET_ROWS_CONF, 40_000 // 32)
    try:
        KeyedTable(spark, str(tmp_path), "key bigint", "value bigint").upsert(df)
    finally:
        spark.conf.unset(BUCKET_ROWS_CONF)
    reopened_table = KeyedTable(spark, str(tmp_path), "key bigint", "value bigint")
    bucket_df = reopened_table.history().where("bucket = 32 + 5")
    for n_keys in (1, 256, 257, 1000):
        metrics = collect_plan_metrics(
            reopened_table.find(materialize(bucket_df.select("key").limit(n_keys)))
        )
        # The lookup keys are scanned twice: once to compute their buckets and once for the join.
        assert (metrics.rows, metrics.rows_read) == (
            n_keys,
            bucket_df.count() + 2 * n_keys,
        )


def test_bucket_count_scales_with_size_and_lookup_reads_one_bucket_per_commit(
    spark, tmp_path
):
    table = CounterTable(
        spark, str(tmp_path), "key bigint", "value bigint", rewrite_every=3
    )
    spark.conf.set(BUCKET_ROWS_CONF, 1000)
    try:
        for n_rows in (4000, 10, 16_000, 10):
            table.upsert(spark.range(n_rows).selectExpr("id AS key", "1 AS value"))
    finally:
        spark.conf.unset(BUCKET_ROWS_CONF)
    assert [
        len(list(commit_dir.glob("bucket=*")))
        for commit_dir in sorted(tmp_path.glob("commit=*"))
    ] == [4, 1, 16, 1, 16]

    single_key_df = materialize(frame(spark, [(7,)], "key bigint"))
    for version, n_large_commits in enumerate([1, 1, 2, 1]):
        assert (
            collect_plan_metrics(table.find(single_key_df, version)).rows_read
            < 1150 * n_large_commits
        )
        assert_rows_equal(
            table.find(single_key_df, version), [(7, version + 1, version)]
        )
    all_rows_df = table.find(materialize(spark.range(20_000).toDF("key")), version=2)
    assert_rows_equal(
        all_rows_df.groupBy("value").count(), [(3, 10), (2, 3990), (1, 12_000)]
    )


def test_failed_upsert_preserves_last_committed_version(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "key bigint", "value bigint")
    table.upsert(frame(spark, [(1, 10)], ROW_SCHEMA))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).selectExpr(
                "id AS key", "if(id < 7, id, raise_error('stop')) AS value"
            )
        )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "add_marker")
        table.upsert(frame(spark, [(1, 11)], ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, 10, 0)])
    table.upsert(frame(spark, [(2, 20)], ROW_SCHEMA))
    assert_rows_equal(table.read(), [(1, 10, 0), (2, 20, 1)])


def test_concurrent_commit_conflict_fails_one_writer(spark, tmp_path, monkeypatch):
    slow_writer, fast_writer = (
        KeyedTable(spark, str(tmp_path), "key bigint", "value bigint") for _ in range(2)
    )

    def add_marker_after_concurrent_commit(folder, *marker_args):
        monkeypatch.undo()
        fast_writer.upsert(frame(spark, [(1, 10)], ROW_SCHEMA))
        folder.add_marker(*marker_args)

    monkeypatch.setattr(Folder, "add_marker", add_marker_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.upsert(frame(spark, [(1, 11)], ROW_SCHEMA))
    assert_rows_equal(slow_writer.read(), [(1, 10, 0)])


def test_merge_batch_is_order_independent_and_idempotent(spark, tmp_path):
    edges, events = wheel(9), random_events(1)
    store = store_graph(frame(spark, edges), str(tmp_path))
    for batch_id in (2, 0, 1, 0):
        version = merge_batch(
            store, frame(spark, events[batch_id::3], EVENT_SCHEMA), str(batch_id)
        )
    assert store.table.written_in(version).rows == 0
    assert_rows_equal(
        store.edges(),
        [(*edge, event) for edge, event in expected_final_edges(edges, events).items()],
    )
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == len(events) - len(
        valid_events(events)
    )


def test_triangle_counts_track_edge_inserts_and_deletes(spark, tmp_path, no_broadcast):
    edges = wheel(9) + [(-2, 1), (-2, 2), (1, 3)]
    events = random_events(2, count=90)
    before = ReferenceGraph(edges)
    after = ReferenceGraph(expected_final_edges(edges, events))
    added = Counter(
        vertex for triangle in after.triangles - before.triangles for vertex in triangle
    )
    removed = Counter(
        vertex for triangle in before.triangles - after.triangles for vertex in triangle
    )
    assert added and removed

    store = store_graph(frame(spark, edges), str(tmp_path))
    batch_df = frame(spark, events, EVENT_SCHEMA)
    expected = [
        (v, before.vertex_triangles[v], added[v], removed[v], after.vertex_triangles[v])
        for v in added + removed
    ]
    assert_rows_equal(update_vertex_triangles(store, batch_df), expected)
    assert_rows_equal(update_vertex_triangles(store, batch_df), [])
    assert_rows_equal(VertexTrianglesView(store).read(), after.vertex_measures())
