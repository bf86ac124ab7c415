"""Helpers for building small test inputs and comparing results."""

import math
import random
from itertools import combinations
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework import Graph
from wedgework.sources.tables import LINK_SCHEMA, SCHEMAS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

TINY_EDGES = [(1, 2), (2, 3), (3, 4), (2, 4), (1, 5), (6, 7), (7, 8)]
DIRTY_EDGES = [
    (1, 2),
    (2, 1),
    (1, 2),
    (3, 2),
    (1, 3),
    (0, 1),
    (1, 0),
    (4, 4),
    (5, None),
    (None, 1),
    (None, None),
]
DIAMOND_EDGES = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
EXTREME_ID_EDGES = list(combinations([LONG_MIN, LONG_MIN + 1, -1, 0, LONG_MAX], 2)) + [
    (LONG_MAX - 1, LONG_MAX)
]


def frame(spark, rows, schema=LINK_SCHEMA):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(2)


def make_graph(spark, links, **options):
    return Graph.from_links(frame(spark, links), **options)


def make_named_graphs(spark, links_by_name, **options):
    """Build multiple graphs in one table, keyed by the ``name`` column."""
    rows = [(name, *link) for name, links in links_by_name.items() for link in links]
    return Graph.from_links(
        frame(spark, rows, f"name string, {LINK_SCHEMA}"), by=["name"], **options
    )


def star(n_leaves, hub=0):
    return [(hub, leaf) for leaf in range(1, n_leaves + 1)]


def wheel(n_spokes):
    return star(n_spokes) + [
        (leaf, leaf % n_spokes + 1) for leaf in range(1, n_spokes + 1)
    ]


def make_clustered_edges(seed, n_vertices=60, n_groups=8):
    """Generate overlapping dense clusters and two hubs, including reversed, duplicate and invalid edges."""
    rng = random.Random(seed)
    ids = rng.sample(range(-5 * n_vertices, 5 * n_vertices), n_vertices)
    groups = [rng.sample(ids, rng.randint(2, 9)) for _ in range(n_groups)]
    links = [
        pair
        for group in groups
        for pair in combinations(group, 2)
        if rng.random() < 0.7
    ]
    links += [
        (hub, other)
        for hub, edge_prob in zip(ids, (0.7, 0.4))
        for other in ids
        if rng.random() < edge_prob
    ]
    return (
        links
        + [(dst, src) for src, dst in links[::4]]
        + links[::7]
        + [(ids[0], None), (None, None)]
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_rows_equal(actual, expected):
    """Assert that rows are equal ignoring order, with a float tolerance. ``actual`` is a DataFrame or a list of rows."""
    actual = _sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


class PlanMetrics(NamedTuple):
    rows: int
    rows_read: int
    shuffled_bytes: int


def collect_plan_metrics(df):
    """Execute a DataFrame and aggregate the metrics of its physical plan."""

    def sum_metric(node, target_type, metric_name):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan(), target_type, metric_name)
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan(), target_type, metric_name)
        value = (
            node.metrics().apply(metric_name).value() if node_type == target_type else 0
        )
        children = node.children()
        return value + sum(
            sum_metric(children.apply(i), target_type, metric_name)
            for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return PlanMetrics(
        plan.execute().count(),
        sum_metric(plan, "FileSourceScanExec", "numOutputRows"),
        sum_metric(plan, "ShuffleExchangeExec", "shuffleBytesWritten"),
    )


def _sort_rows(rows):
    def sort_key(row):
        return repr([v for v in row if not isinstance(v, float)]), [
            round(v, 7) for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
