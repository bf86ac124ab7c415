"""Intermediate results, materialized as Parquet under the shared directory set by ``spark.checkpoint.dir``.

Materializing a table truncates lineage, survives executor loss and allows column pruning on read. Size statistics
are collected in the same pass and later used to decide which side of a join can be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import add
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from wedgework.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Most columns are sparse IDs, which Snappy compresses poorly.
_COMPRESSION = "zstd"
_WORD_BYTES = 8
# Maximum rows per Parquet page in sorted tables. Filters on the sort columns skip pages that cannot match.
_SORTED_PAGE_ROWS = 1024

# Maps each shared directory this process has used to its own scratch subdirectory.
_app_scratch_dirs: dict[str, str] = {}
_scoped_tables: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scoped_tables", default=None
)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and payload size (bytes in variable-length columns)."""

    frame: DataFrame
    rows: int
    payload_bytes: int = 0
    widest_payload: int = 0
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def bytes(self) -> int:
        """Estimated uncompressed size: one 8-byte word per value and one per row, plus the payload."""
        return (
            self.rows * _WORD_BYTES * (len(self.frame.columns) + 1) + self.payload_bytes
        )

    def derive(self, frame: DataFrame, max_rows: int | None = None) -> SizedFrame:
        """Propagate size bounds to a DataFrame derived from this table.

        Assumes at most one output row per input row, unless ``max_rows`` bounds the total row count.
        """
        if not _payload_columns(frame):
            return SizedFrame(frame, self.rows if max_rows is None else max_rows)
        if max_rows is None:
            return SizedFrame(frame, self.rows, self.payload_bytes, self.widest_payload)
        return SizedFrame(
            frame, max_rows, max_rows * self.widest_payload, self.widest_payload
        )

    def select(self, *columns: Column | str) -> SizedFrame:
        """Select columns, preserving the size bounds."""
        return self.derive(self.frame.select(*columns))

    def where(self, condition: Column) -> Self:
        """Filter rows, preserving the size bounds."""
        return replace(self, frame=self.frame.where(condition))


@dataclass(frozen=True, kw_only=True)
class ScratchTable(SizedFrame):
    """A temporary Parquet table written by `materialize`."""

    _path: str

    def release(self) -> None:
        """Delete the table's files. DataFrames that depend on it must not be evaluated afterwards."""
        Folder(self.frame.sparkSession, self._path).remove()


def materialize(
    frame: DataFrame, sorted_by: Sequence[str] = (), **figures: Column
) -> ScratchTable:
    """Write ``frame`` to a scratch table via `write_measured`, computing the aggregates in ``figures`` in one pass."""
    path = new_scratch_path(frame.sparkSession, "table")
    table = ScratchTable(
        **vars(write_measured(frame, path, sorted_by, **figures)), _path=path
    )
    if (scoped_tables := _scoped_tables.get()) is not None:
        scoped_tables.append(table)
    return table


def write_measured(
    frame: DataFrame,
    path: str,
    sorted_by: Sequence[str] = (),
    folders: Sequence[str] = (),
    **figures: Column,
) -> SizedFrame:
    """Write ``frame`` as Parquet to a new directory and return the table with the metrics observed during the write.

    The output is partitioned by the ``folders`` columns, and each file is sorted by the ``sorted_by`` columns.
    """
    observation = Observation()
    options = {"compression": _COMPRESSION}
    observed_df = frame.observe(observation, *_build_metric_columns(frame, figures))
    if sorted_by:
        observed_df = observed_df.sortWithinPartitions(*folders, *sorted_by)
        options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
    with transient_shuffles(frame.sparkSession):
        observed_df.write.options(**options).parquet(
            path, partitionBy=list(folders) or None
        )
    return _build_sized_frame(
        frame.sparkSession.read.schema(frame.schema).parquet(path),
        dict(observation.get),
    )


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as a write completes, unless the session already sets that option.

    By default, shuffle files stay on executor disks until the next garbage collection, although they are never reused.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all scratch tables written inside the block on exit.

    Long-running applications should wrap each unit of work in a scope and write or collect its results inside it.
    The result DataFrames, and any graph used inside the block, must not be used after it exits.
    """
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.release()


def measure(frame: DataFrame, **figures: Column) -> SizedFrame:
    """Compute size statistics without materializing, for a DataFrame that is cheap to rescan (e.g. a stored table)."""
    return _build_sized_frame(
        frame, frame.agg(*_build_metric_columns(frame, figures)).first().asDict()
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    shared_dir = _resolve_shared_dir(spark).rstrip("/")
    if shared_dir not in _app_scratch_dirs:
        app_dir = f"{shared_dir}/wedgework-{uuid.uuid4().hex}"
        folder = Folder(spark, app_dir)
        folder.create()
        folder.remove_on_exit()
        _app_scratch_dirs[shared_dir] = app_dir
    return f"{_app_scratch_dirs[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def _resolve_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    # Local mode runs on a single machine, so the system temp directory is shared.
    return Path(tempfile.gettempdir()).resolve().as_uri()


def _build_metric_columns(
    frame: DataFrame, figures: Mapping[str, Column]
) -> list[Column]:
    metrics = {"_rows": F.count("*"), **figures}
    if columns := _payload_columns(frame):
        payload = reduce(
            add,
            (
                F.greatest(_payload_bytes(column), F.lit(0)).cast("long")
                for column in columns
            ),
        )
        metrics |= {"_payload": F.sum(payload), "_widest": F.max(payload)}
    return [expr.alias(name) for name, expr in metrics.items()]


def _build_sized_frame(frame: DataFrame, metrics: dict[str, Any]) -> SizedFrame:
    return SizedFrame(
        frame,
        *(metrics.pop(name, 0) or 0 for name in ("_rows", "_payload", "_widest")),
        metrics,
    )


def _payload_columns(frame: DataFrame) -> list[StructField]:
    return [
        column
        for column in frame.schema
        if isinstance(column.dataType, StringType | BinaryType | ArrayType)
    ]


def _payload_bytes(column: StructField) -> Column:
    """Estimate the bytes a string, binary or array value uses beyond its fixed 8-byte slot in the row."""
    data_type = column.dataType
    value = F.col("`{}`".format(column.name.replace("`", "``")))
    if isinstance(data_type, StringType | BinaryType):
        return F.octet_length(value)
    array_bytes = (F.size(value).cast("long") + 2) * _WORD_BYTES
    if isinstance(data_type.elementType, StringType):
        return array_bytes + F.octet_length(F.array_join(value, ""))
    return array_bytes
