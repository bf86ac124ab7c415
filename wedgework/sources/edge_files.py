"""Read and write edge lists as headerless text, with one ``id,id`` line per link.

A line is valid if its first two fields, trimmed of spaces and tabs, are 64-bit integers. Extra fields are
ignored and quotes have no special meaning. All other lines are malformed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    value_or_raise,
    with_pushdown_barrier,
    ordered_pair,
    columns_except,
    total,
)
from wedgework.functions.text import split_leading_fields, name_id, parse_long
from wedgework.operators.edges import simplify
from wedgework.operators.ranges import repeat_rows
from wedgework.sources.tables import LINK_SCHEMA
from wedgework.sources.text_lines import TextFiles, file_name
from wedgework.storage.folders import Folder, get_overwrite_writer
from wedgework.storage.scratch import SizedFrame, materialize

_PADDING_CHARS = " \t"
_MALFORMED_LINE_MESSAGE = "a line is malformed in "


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class EdgeList:
    """Result of a load: the parsed links (``src, dst``) and the ``malformed`` lines (``file_name, line``)."""

    table: SizedFrame
    malformed: DataFrame
    n_lines: int
    n_malformed: int

    @property
    def links(self) -> DataFrame:
        """The parsed links as a DataFrame."""
        return self.table.frame


def parse_edge_lines(
    lines: DataFrame, sep: str = ",", named: bool = False
) -> DataFrame:
    """Parse ``line`` into ``src``, ``dst`` and ``valid`` columns. With ``named``, vertex names are hashed to ids."""
    src, dst = (
        name_id(field) if named else parse_long(field, _PADDING_CHARS)
        for field in split_leading_fields(F.col("line"), 2, sep)
    )
    parsed = lines.select("*", with_pushdown_barrier(src=src, dst=dst))
    return parsed.withColumn(
        "valid", F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def split_valid_and_malformed(
    lines: DataFrame,
    sep: str = ",",
    named: bool = False,
    strict: bool = False,
    simple: bool = False,
) -> EdgeList:
    """Parse ``file_path, line`` rows in one pass and split them into valid links and malformed lines.

    See `load_edge_list` for the options. Links keep any extra columns, which also act as grouping keys when
    ``simple`` deduplicates the edges.
    """
    is_valid = F.col("valid")
    n_lines = F.col("n_lines")
    error_message = F.concat(
        F.lit(_MALFORMED_LINE_MESSAGE), file_name(), F.lit(": '"), "line", F.lit("'")
    )
    malformed_columns = {
        name: F.when(~is_valid, F.col(name)) for name in ("file_path", "line")
    }
    line_count = (
        value_or_raise(F.lit(1), is_valid, error_message) if strict else F.lit(1)
    )
    parsed = parse_edge_lines(lines, sep, named).withColumns(
        {**malformed_columns, "n_lines": line_count}
    )
    if simple:
        group_keys = columns_except(lines, *malformed_columns)
        parsed = parsed.groupBy(
            *group_keys, *ordered_pair("src", "dst"), is_valid, *malformed_columns
        ).agg(F.sum(n_lines).alias("n_lines"))

    is_link = is_valid & (F.col("src") != F.col("dst")) if simple else is_valid
    n_malformed = total(F.when(~is_valid, n_lines))
    try:
        materialized = materialize(
            parsed,
            n_links=F.count_if(is_link),
            n_lines=total(n_lines),
            n_malformed=n_malformed,
        )
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(f"{_MALFORMED_LINE_MESSAGE}.*'", str(error)):
            raise MalformedLineError(match[0]) from error
        raise
    metrics = materialized.figures
    links = materialized.derive(
        materialized.frame.where(is_link).drop("valid", "n_lines", *malformed_columns),
        metrics["n_links"],
    )
    malformed = (
        repeat_rows(materialized.frame.where(~is_valid), n_lines, "copy")
        if simple
        else materialized.frame.where(~is_valid)
    )
    return EdgeList(
        links,
        malformed.select(file_name(), "line"),
        metrics["n_lines"],
        metrics["n_malformed"],
    )


def load_edge_list(
    spark: SparkSession,
    files: TextFiles | str,
    *,
    sep: str = ",",
    named: bool = False,
    strict: bool = False,
    quarantine: str | None = None,
    simple: bool = False,
) -> EdgeList:
    """Read edge files, separating out and counting malformed lines.

    If ``quarantine`` is set, that directory is overwritten with the malformed lines and their file names as JSON.
    With ``strict``, the load raises `MalformedLineError` as soon as any task hits a malformed line. With ``simple``,
    the same job also deduplicates undirected edges and drops self-loops.
    """
    edge_list = split_valid_and_malformed(
        TextFiles.of(files).lines(spark.read), sep, named, strict, simple
    )
    if quarantine:
        get_overwrite_writer(edge_list.malformed, quarantine).json(quarantine)
    return edge_list


def read_edge_list(
    spark: SparkSession, files: TextFiles | str, **options: str | bool | None
) -> DataFrame:
    """Return the raw ``src, dst`` of every valid line. See `load_edge_list` for the options."""
    return load_edge_list(spark, files, **options).links


def write_edge_list(
    edges: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with ``src,dst`` lines, using one partition directory per graph."""
    lines = edges.select(*partition_cols, F.concat_ws(",", "src", "dst").alias("line"))
    get_overwrite_writer(lines, path).partitionBy(*partition_cols).text(path)


def load_graphs(
    spark: SparkSession, path: str, partition_schema: str = ""
) -> SizedFrame:
    """Load the simple edges of graphs written by `write_edge_list`. Malformed lines raise `MalformedLineError`.

    ``partition_schema`` declares the partition columns as DDL, e.g. ``trial_id bigint, family string``.
    """
    if Folder(spark, path).names() == ["_SUCCESS"]:
        # The table is empty, and the text reader only resolves partition columns from existing directories.
        return SizedFrame(
            spark.read.schema(
                ", ".join(filter(None, [partition_schema, LINK_SCHEMA]))
            ).csv(path),
            0,
        )
    text_df = spark.read.schema(
        ", ".join(filter(None, ["line string", partition_schema]))
    ).text(path)
    # Empty-string partition values are read back as null. Graph keys are never null, so restore them.
    links = split_valid_and_malformed(
        text_df.select("*", "_metadata.file_path").fillna(""), strict=True
    ).table
    # Once the links are materialized and counted, they can be simplified in tasks of bounded size.
    return materialize(simplify(links, by=columns_except(text_df, "line")))


def validate_edge_files(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Build a per-file validation report from ``line_no, line`` rows.

    Each line is counted as valid, blank, missing a comma or having a bad id. ``n_extra_fields`` and ``n_self_loops``
    count valid lines only, and ``first_bad_line`` is null if the file would pass a strict load.
    """
    line, is_valid = F.col("line"), F.col("valid")
    has_comma = line.contains(",")
    is_blank = line.rlike(rf"\A[{_PADDING_CHARS}]*+\z")
    return (
        parse_edge_lines(lines)
        .groupBy(file_col)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(~has_comma & is_blank).alias("n_blank"),
            F.count_if(~has_comma & ~is_blank).alias("n_no_comma"),
            F.count_if(has_comma & ~is_valid).alias("n_bad_id"),
            F.count_if(is_valid & (F.substring_index(line, ",", 2) != line)).alias(
                "n_extra_fields"
            ),
            F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"),
            F.min(F.when(~is_valid, F.col("line_no"))).alias("first_bad_line"),
        )
    )
