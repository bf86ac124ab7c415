"""Check each query that has a reference SQL statement against DuckDB's result for that statement."""

import importlib
import inspect
import pkgutil

import pytest
from pyspark.sql import DataFrameWriter

import wedgework.queries
from tests.helpers import assert_rows_equal, connect_duckdb, get_executed_plan

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Python",
    "InPandas",
    "InArrow",
)
# These queries only exercise multi-degree bins or neighbor list pagination when a degree exceeds 1000.
HUB_SENSITIVE = {
    "degrees_with_bins",
    "wedges_per_bin",
    "neighbor_lists",
    "tally_wedges",
    "exact_profile",
    "exact_triangles_by_bin",
    "triangle_degree_mix",
}


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        wedgework.queries.__path__, "wedgework.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__annotations__["return"] == "DataFrame":
                yield pytest.param(query, sql, "data_dir", id=name)
                if name in HUB_SENSITIVE:
                    yield pytest.param(query, sql, "larger_dir", id=f"{name} with hubs")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plans of materialized intermediate tables, which do not appear in the final query plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize(("query", "sql", "tables"), list(discover_queries_with_sql()))
def test_query_matches_sql(spark, request, written_plans, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
    plans = [*written_plans, get_executed_plan(result)]
    assert not [node for node in FORBIDDEN_PLAN_NODES for plan in plans if node in plan]
