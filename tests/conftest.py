import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import collect_plan_metrics
from wedgework.operators.joins import MIN_HOT_KEY_ROWS
from wedgework.session import session_builder


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that query tests read",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("wedgework-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def larger_dir(data_dir):
    """Use at least sf0.01: sf0.001 has no vertex of degree 1000, few sampled bins and too few labels to score a model."""
    return data_dir.replace("sf0.001", "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Force small inputs onto the large-input code paths: shuffle joins and salted keys."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_HOT_KEY_ROWS: "4"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def record_costs(monkeypatch):
    """Return a function that starts recording the `PlanMetrics` of every subsequent Parquet write."""

    def start_recording():
        metrics = []
        original_write = DataFrameWriter.parquet

        def write_with_metrics(writer, *args, **options):
            metrics.append(collect_plan_metrics(writer._df))
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
        return metrics

    return start_recording
