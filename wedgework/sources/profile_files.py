"""Read and write clustering profiles as CSV files with a header and one line per degree bin.

Estimated profiles have bin, coefficient and error columns; exact profiles have bin and coefficient. Readers map
columns by position and ignore the header names.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier, columns_except
from wedgework.functions.text import (
    split_leading_fields,
    parse_finite_double,
    parse_long,
)
from wedgework.operators.joins import get_shuffle_partitions
from wedgework.sources.text_lines import read_ordered_lines
from wedgework.storage.folders import get_overwrite_writer
from wedgework.storage.scratch import materialize

log = logging.getLogger(__name__)

ESTIMATE, EXACT = "estimate", "exact"

# File format: the column headers for each profile kind, and the string that represents null.
HEADERS = {ESTIMATE: ("degree", "coeff", "error"), EXACT: ("deg", "avg(ccoef)")}
NULL_MARKER = "NA"


@dataclass(frozen=True)
class ParsedProfiles:
    """Parsed profile rows (``kind, line_no, bin, clustering, error``), with graphs keyed by the ``by`` columns."""

    lines: DataFrame
    by: Sequence[str]
    n_dropped: int

    def per_bin(self) -> DataFrame:
        """Return ``kind, bin, clustering, error``, keeping the last line for each bin even if its values are null."""
        last_values = (
            F.max_by(name, "line_no").alias(name) for name in ("clustering", "error")
        )
        return self.lines.groupBy(*self.by, "kind", "bin").agg(*last_values)


def split_by_kind(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a profile table into estimated and exact rows, keeping only the columns that apply to each."""
    kind = F.col("kind")
    return profiles.where(kind == ESTIMATE).drop("kind"), profiles.where(
        kind == EXACT
    ).drop("kind", "error")


def parse_profiles(lines: DataFrame) -> ParsedProfiles:
    """Parse ``kind, line_no, line`` rows, skipping headers and unknown kinds. Any other columns are graph keys.

    Lines whose bin is not an integer are dropped and counted. Other fields become null if they are missing
    or not finite numbers.
    """
    kind = F.col("kind")
    graph_keys = columns_except(lines, "kind", "line_no", "line")
    bin_field, coefficient, error = split_leading_fields(F.col("line"), 3)
    parsed_columns = with_pushdown_barrier(
        bin=parse_long(bin_field),
        clustering=parse_finite_double(coefficient),
        error=F.when(kind == ESTIMATE, parse_finite_double(error)),
    )
    data_lines = lines.where(kind.isin(ESTIMATE, EXACT) & (F.col("line_no") != 1))
    parsed = materialize(
        data_lines.select(*graph_keys, kind, "line_no", parsed_columns),
        n_kept=F.count("bin"),
    )
    n_dropped = parsed.rows - parsed.figures["n_kept"]
    if n_dropped:
        log.warning(
            "dropped %d of %d profile lines whose bin is not an integer",
            n_dropped,
            parsed.rows,
        )
    return ParsedProfiles(
        parsed.frame.where(F.col("bin").isNotNull()), graph_keys, n_dropped
    )


def read_profile_lines(
    spark: SparkSession, path: str, kind: str, partition_schema: str = ""
) -> DataFrame:
    """Read the lines of the profile files under ``path`` as input for `parse_profiles`.

    ``partition_schema`` declares the partition columns (graph keys) as DDL, e.g. ``trial_id bigint, family string``.
    """
    _validate_kind(kind)
    lines = read_ordered_lines(spark, path, partition_schema)
    # Empty-string partition values are read back as null. Graph keys are never null, so restore them.
    return lines.fillna("").withColumn("kind", F.lit(kind))


def read_profile(
    spark: SparkSession, path: str, kind: str, partition_schema: str = ""
) -> DataFrame:
    """Read ``bin, clustering`` (plus ``error`` for estimates) from files in the `write_profile` format."""
    estimate, exact = split_by_kind(
        parse_profiles(
            read_profile_lines(spark, path, kind, partition_schema)
        ).per_bin()
    )
    return estimate if kind == ESTIMATE else exact


def write_profile(
    profile: DataFrame,
    path: str,
    kind: str,
    by: Sequence[str] = (),
    coefficient: str = "clustering",
) -> None:
    """Overwrite ``path`` with one CSV file per graph, sorted by ascending bin.

    A profile has one row per degree bin, about a thousand at most, so a single task can write it.
    """
    _validate_kind(kind)
    repartitioned = (
        profile.repartition(get_shuffle_partitions(profile.sparkSession), *by)
        if by
        else profile.repartition(1)
    )
    columns = (
        F.col(name).alias(header)
        for name, header in zip(("bin", coefficient, "error"), HEADERS[kind])
    )
    output_df = repartitioned.sortWithinPartitions(*by, "bin").select(*by, *columns)
    get_overwrite_writer(output_df, path).partitionBy(*by).csv(
        path, header=True, nullValue=NULL_MARKER
    )


def _validate_kind(kind: str) -> None:
    if kind not in HEADERS:
        raise ValueError(f"kind must be one of {tuple(HEADERS)}, got {kind!r}")
