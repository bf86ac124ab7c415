"""Helpers for running NumPy code on size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text processing uses tens of times the input size in memory, so Spark's default of 64 MiB is too large.
_DEFAULT_BATCH_BYTES = 2 << 20


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one Arrow array per column and returns an array of the same length.

    ``func`` is unpickled once per task, so anything it caches is reused across that task's batches.
    """

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    _set_default_batch_size(SparkSession.active())
    return F.arrow_udf(on_batch, return_type)(*columns)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def to_padded_matrix(lists: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)
