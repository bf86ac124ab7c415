from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, largest_task_share
from wedgework.llm.ordering import with_prefix_sums


def test_prefix_sums_are_correct_for_groups_spanning_partitions(spark, no_coalescing):
    input_df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, NULL, id % 7) AS name", "-id AS key", "id % 5 AS amount"
    )
    result_df = with_prefix_sums(
        input_df, ["key"], ["name"], rank=F.lit(1), before=F.col("amount")
    )
    ranks, totals, expected = Counter(), Counter(), []
    for name, key, amount in sorted(input_df.collect(), key=lambda row: row.key):
        expected.append((name, key, amount, ranks[name], totals[name]))
        ranks[name] += 1
        totals[name] += amount
    assert_rows_equal(result_df, expected)


def test_duplicate_rows_are_spread_across_partitions_and_ranked_consecutively(
    spark, no_coalescing
):
    result_df = with_prefix_sums(
        spark.range(0, 4000, 1, 16).selectExpr("id DIV 4000 AS key"),
        ["key"],
        rank=F.lit(1),
    )
    assert_rows_equal(result_df, [(0, rank) for rank in range(4000)])
    assert largest_task_share(result_df) < 0.6
