"""Read text files as DataFrames of lines with source file metadata.

A logical file is either a single file or a ``file_name=<name>`` partition directory of part files, which is how
a cluster writes large files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wedgework.functions.columns import columns_except
from wedgework.storage.folders import Folder
from wedgework.storage.scratch import materialize

_PARTITION_DIR_PREFIX = "file_name="
_SPLIT_KEYS = ["file_path", "start"]


@dataclass(frozen=True)
class TextFiles:
    """A file, directory tree or glob of text files. Without ``line_sep``, lines end at LF, CR or CRLF."""

    path: str
    line_sep: str | None = None

    @classmethod
    def of(cls, files: TextFiles | str) -> TextFiles:
        """Wrap a path string in `TextFiles`, or return an existing instance unchanged."""
        return cls(files) if isinstance(files, str) else files

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read ``file_path, line`` rows using ``spark.read`` or ``spark.readStream``."""
        text_df = reader.text(
            self.path, lineSep=self.line_sep, recursiveFileLookup=True
        )
        return text_df.select("_metadata.file_path", F.col("value").alias("line"))


def file_name() -> Column:
    """Extract the logical file name from ``file_path``: the partition value if present, otherwise the base name."""
    parent_dir = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
    # Decode twice: the name was escaped once as a partition value and again as part of the URI.
    partition_value = _url_decode(
        _url_decode(F.substr(parent_dir, F.lit(len(_PARTITION_DIR_PREFIX) + 1)))
    )
    base_name = _url_decode(F.substring_index("file_path", "/", -1))
    return (
        F.when(parent_dir.startswith(_PARTITION_DIR_PREFIX), partition_value)
        .otherwise(base_name)
        .alias("file_name")
    )


def restore_text_files(lines: DataFrame, path: str) -> TextFiles:
    """Append archived ``file_name, line`` rows to ``path``, partitioned by file name. Line order is not preserved."""
    # Any line may start a part file, where readers would strip a leading byte order mark and change how it parses.
    line = F.when(
        F.col("line").startswith("\ufeff"), F.concat(F.lit(" "), "line")
    ).otherwise(F.col("line"))
    lines.select("file_name", line.alias("line")).write.mode("append").partitionBy(
        "file_name"
    ).text(path)
    return TextFiles(path, line_sep="\n")


def read_ordered_lines(
    spark: SparkSession, path: str, partition_schema: str = ""
) -> DataFrame:
    """Read ``line_no, line`` rows. Within each file, line numbers start at 1 and increase but may have gaps.

    ``partition_schema`` declares the partition columns as DDL, e.g. ``trial_id bigint``; they come first in the
    output. Large files are read in splits, and each split's line numbers are shifted by its starting byte offset.
    """
    if partition_schema and Folder(spark, path).names() == ["_SUCCESS"]:
        # The table is empty, and the text reader only resolves partition columns from existing directories.
        return spark.read.schema(
            f"{partition_schema}, line_no bigint, line string"
        ).json(path)
    text_df = spark.read.schema(
        f"value string, {partition_schema}" if partition_schema else "value string"
    ).text(path)
    line_no = F.col("start") + F.row_number().over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    )
    return _add_split_metadata(text_df).select(
        *columns_except(text_df, "value"), line_no.alias("line_no"), "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path, line_no, line`` rows, numbered consecutively from 1 in each file.

    Lines are numbered within each file split, then offset by the line counts of the preceding splits.
    """
    lines = materialize(_add_split_metadata(spark.read.text(path))).frame
    cumulative_line_count = F.sum("length").over(
        Window.partitionBy("file_path").orderBy("start")
    )
    split_offsets = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(F.count("*").alias("length"), F.max("serial").alias("last"))
        .select(*_SPLIT_KEYS, (cumulative_line_count - F.col("last")).alias("shift"))
    )
    return lines.join(split_offsets, _SPLIT_KEYS).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def _add_split_metadata(text_df: DataFrame) -> DataFrame:
    metadata_columns = [
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("start"),
    ]
    return text_df.select(
        "*", *metadata_columns, F.monotonically_increasing_id().alias("serial")
    ).withColumnRenamed("value", "line")


def _url_decode(encoded: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
    )
