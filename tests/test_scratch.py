import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from wedgework.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
)


def list_input_files(table):
    return [Path(urlparse(uri).path) for uri in table.frame.inputFiles()]


def test_materialize_collects_metrics_and_writes_to_shared_dir(spark):
    table = materialize(spark.range(10), highest=F.max("id"))
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or str(
        Path(tempfile.gettempdir()).resolve()
    )
    assert (table.rows, table.figures) == (10, {"highest": 9})
    assert all(
        path.is_relative_to(urlparse(shared_dir).path)
        for path in list_input_files(table)
    )


def test_materialize_does_not_change_checkpoint_dir(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    materialize(spark.range(1))
    assert spark.sparkContext.getCheckpointDir() == original_dir
    assert original_dir is None or spark.conf.get(CHECKPOINT_DIR_KEY, None)


def test_empty_table_preserves_columns(spark):
    table = materialize(spark.range(10).where("false"))
    assert (table.rows, table.frame.columns, table.frame.collect()) == (0, ["id"], [])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_files = list_input_files(materialize(spark.range(3)))
    with scratch_scope():
        inner_files = list_input_files(materialize(spark.range(3)))
        assert inner_files and all(path.exists() for path in inner_files)
    assert not any(path.exists() for path in inner_files)
    assert all(path.exists() for path in outer_files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
