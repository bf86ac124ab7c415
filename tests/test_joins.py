from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    collect_plan_metrics,
    get_executed_plan,
    make_graph,
    largest_task_share,
    star,
)
from wedgework.operators import joins
from wedgework.operators.ranges import explode_range, explode_tiles
from wedgework.storage.scratch import SizedFrame, measure


@pytest.fixture
def skewed(spark):
    """Return a skewed table: a third of the rows have key 7, a third have a null key, and the rest have unique keys."""
    return measure(
        spark.range(3000).selectExpr(
            "id AS serial", "array(7, NULL, id)[CAST(id % 3 AS INT)] AS key"
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, skewed, how):
    table = measure(spark.range(1, 2000, 2).selectExpr("id AS key", "-id AS value"))
    salted_df = joins.lookup_join(skewed, table, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_rows_equal(salted_df, skewed.frame.join(table.frame, "key", how).collect())


def test_salting_distributes_hot_and_null_keys(
    spark, no_broadcast, no_coalescing, skewed
):
    table = measure(spark.range(3000).selectExpr("id AS key", "-id AS value"))
    join = partial(joins.sized_join, skewed.frame, table, ["key"], "left")
    assert largest_task_share(join()) > 1 / 3
    assert (
        largest_task_share(join(hot=partial(joins.sampled_hot_keys, skewed, ["key"])))
        < 1 / 4
    )


def test_join_handles_skew_on_both_sides(spark, no_broadcast, no_coalescing, skewed):
    table = measure(
        spark.range(90).selectExpr(
            "array(7, 5, id)[CAST(id % 3 AS INT)] AS key", "-id AS value"
        )
    )
    get_hot_keys = partial(joins.sampled_hot_keys, skewed, ["key"])
    joined_df = joins.sized_join(
        skewed.frame, table, ["key"], hot=get_hot_keys, unique=False
    )
    assert_rows_equal(joined_df, skewed.frame.join(table.frame, "key").collect())
    assert largest_task_share(joined_df.where("key = 5")) < 1 / 2


def test_degree_join_distributes_hub_rows_across_tasks(
    spark, no_broadcast, no_coalescing
):
    graph = make_graph(spark, star(4000))
    assert largest_task_share(graph.with_degrees(graph.edges, "src")) < 1 / 3


def test_only_tables_within_budget_are_broadcast(spark):
    table = measure(
        spark.range(10).selectExpr(
            "id", "repeat('x', 1000) AS name", "sequence(1L, 100) AS list"
        )
    )
    assert table.bytes >= 10 * (1000 + 800)
    assert joins.should_broadcast(table)
    assert not joins.should_broadcast(SizedFrame(table.frame, rows=10**9))
    assert not joins.should_broadcast(
        SizedFrame(table.frame, rows=10, payload_bytes=10**9)
    )


def test_broadcast_budget_uses_session_threshold_unless_overridden(spark, no_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    assert joins.get_broadcast_budget(spark) == 2048
    spark.conf.set(joins.BROADCAST_BYTES, "5000")
    try:
        assert joins.get_broadcast_budget(spark) == 5000
    finally:
        spark.conf.unset(joins.BROADCAST_BYTES)


def test_prefilter_keeps_matching_keys_without_shuffle(spark):
    table = measure(spark.range(100_000))
    lookup_keys = measure(
        spark.range(0, 100_000, 100).selectExpr("CAST(id AS INT) AS id")
    )
    filtered_df = joins.prefilter_by_keys(table, lookup_keys, ["id"]).frame
    assert collect_plan_metrics(filtered_df).shuffled_bytes == 0
    assert_rows_equal(filtered_df, lookup_keys.frame.collect())


def test_prefilter_is_skipped_when_key_hashes_exceed_budget(spark):
    table = SizedFrame(spark.range(10), rows=10**12)
    assert (
        joins.prefilter_by_keys(table, SizedFrame(spark.range(5), rows=10**9), ["id"])
        is table
    )


def test_lookup_join_with_wide_rows_avoids_shuffling_large_table(spark, no_broadcast):
    wide_rows = measure(
        spark.range(0, 200_000, 400).selectExpr("id", "repeat('x', 500) AS note")
    )
    table = measure(spark.range(200_000).selectExpr("id", "xxhash64(id) AS value"))
    prefiltered_df = joins.lookup_join(wide_rows, table, ["id"], "left")
    spark.conf.set(joins.KEY_HASH_BYTES, "3999")
    try:
        baseline_df = joins.lookup_join(wide_rows, table, ["id"], "left")
    finally:
        spark.conf.unset(joins.KEY_HASH_BYTES)
    assert (
        collect_plan_metrics(prefiltered_df).shuffled_bytes
        < collect_plan_metrics(baseline_df).shuffled_bytes / 20
    )
    assert_rows_equal(prefiltered_df, baseline_df.collect())


def test_explode_range_emits_each_index_once(spark):
    counts_df = spark.range(1).selectExpr(
        "explode(array(NULL, -1, 0, 1, 4, 5, 203)) AS n"
    )
    assert_rows_equal(
        explode_range(counts_df, F.col("n"), "i", block=4),
        [(n, i) for n in (1, 4, 5, 203) for i in range(n)],
    )


def test_explode_range_distributes_single_range_across_tasks(spark):
    assert largest_task_share(explode_range(spark.range(1), F.lit(10**6), "i")) < 0.14


def test_explode_range_generates_rows_lazily(spark):
    """A single partition of this range would exhaust the heap if materialized, yet the first rows return immediately."""
    assert len(explode_range(spark.range(1), F.lit(10**10), "i").take(3)) == 3


def test_tiles_cover_upper_triangle(spark):
    tiles_df = explode_tiles(spark.range(1), F.lit(40)).select("low_band", "high_band")
    assert_rows_equal(
        tiles_df, [(low, high) for high in range(40) for low in range(high + 1)]
    )
