import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, get_executed_plan, largest_task_share
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from wedgework.llm.exact_dedup import (
    MergeTreeConfig,
    ascii_lower,
    drop_exact_duplicates,
    find_exact_duplicates,
)

LONG_TEXT = EDGE_CASE_ROWS[-1][1]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "ONE"),
    (2, "Éa"),
    (3, "éa"),
    (4, "ÉA"),
    (5, LONG_TEXT.upper()),
    (6, f"{LONG_TEXT}!"),
]
ROWS += [
    (None, "one"),
    (None, "only null ids"),
    (None, "only null ids"),
    (7, "The least id"),
    (8, "The greatest id"),
]


def brute_force_duplicates(rows, normalise=bytes, select_keep_id=min):
    groups, results = defaultdict(list), []
    for doc_id, text in rows:
        groups[normalise((text or "").encode())].append(doc_id)
    for text, ids in groups.items():
        keep_id, digest = (
            select_keep_id((i for i in ids if i is not None), default=None),
            sha256(text).hexdigest(),
        )
        results += [
            (i, keep_id, len(ids), position == ids.index(keep_id), digest)
            for position, i in enumerate(ids)
        ]
    return results


def test_edge_cases_match_brute_force(spark):
    docs = make_corpus(spark, ROWS)
    assert_rows_equal(find_exact_duplicates(docs), brute_force_duplicates(ROWS))
    assert_rows_equal(
        find_exact_duplicates(docs, ascii_lower, keep_largest=True),
        brute_force_duplicates(ROWS, bytes.lower, max),
    )


@pytest.mark.parametrize(("ways", "compare_texts"), [(2, False), (16, True)])
def test_hash_collisions_do_not_merge_distinct_texts(
    spark, no_broadcast, ways, compare_texts
):
    rng = random.Random(ways)
    rows = [(doc_id, f"text {rng.randrange(100, 200)}") for doc_id in range(400)]
    tree = MergeTreeConfig(
        ways, compare_texts, digest=lambda text: F.xxhash64(F.right(text, F.lit(1)))
    )
    assert_rows_equal(
        find_exact_duplicates(make_corpus(spark, rows), tree=tree),
        brute_force_duplicates(rows),
    )


def test_each_merge_level_has_sorted_runs_and_halves_hot_key_rows(spark):
    text_expr = "if(id % 3 = 0, -1, id)"
    columns = (
        "spark_partition_id() AS holder",
        f"xxhash64({text_expr}) AS digest",
        "1 AS n_bytes",
        f"{text_expr} AS witness",
    )
    entries = spark.range(0, 2400, 1, 8).selectExpr(
        *columns, "struct(id) AS identifier", "1 AS copies"
    )
    _, *levels = MergeTreeConfig(ways=2).levels(entries)
    for level, n_hot in zip(levels, [4, 2, 1], strict=True):
        rows = level.withColumn("task", F.spark_partition_id()).collect()
        assert [(row.task, row.digest) for row in rows] == sorted(
            {(row.holder, row.digest) for row in rows}
        )
        assert max(Counter(row.task for row in rows).values()) < len(rows) / 6
        hot_key_rows = sorted(
            (row.identifier.id, row.copies) for row in rows if row.witness == -1
        )
        assert hot_key_rows == [
            (300 * partition_id, 800 // n_hot) for partition_id in range(n_hot)
        ]
    plan = get_executed_plan(levels[-1].select("*"))
    assert plan.count("Exchange") == 4 and "Python" not in plan and "Arrow" not in plan


def test_large_duplicate_group_does_not_skew_partitions(
    spark, no_broadcast, no_coalescing
):
    result = find_exact_duplicates(
        spark.range(6000).selectExpr(
            "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
        )
    )
    assert largest_task_share(result) < 1 / 4
    assert_rows_equal(
        result.groupBy("group_size", "kept").count(),
        [(1, True, 4000), (2000, True, 1), (2000, False, 1999)],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_corpus(spark, ROWS)
    deduped = drop_exact_duplicates(docs, ascii_lower)
    assert deduped.columns == docs.columns
    actual = [
        (row.doc_id, sha256((row.text or "").encode().lower()).hexdigest())
        for row in deduped.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (row[0], row[4])
            for row in brute_force_duplicates(ROWS, bytes.lower)
            if row[3]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).collect()
        == drop_exact_duplicates(make_corpus(spark, [])).collect()
        == []
    )


def test_merge_fan_in_must_be_power_of_two():
    with pytest.raises(ValueError, match="power of two"):
        MergeTreeConfig(ways=3)
