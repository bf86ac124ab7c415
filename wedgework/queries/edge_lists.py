"""Queries that read and write edge-list text files. The archived lines are restored as files first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators.edges import simplify
from wedgework.plans.accuracy import compare_profile_files
from wedgework.plans.reports import count_edge_files, estimate_edge_files
from wedgework.queries.inputs import (
    NETWORK_SQL,
    PARSED_LINES_SQL,
    graph_sql,
    load_raw_links,
)
from wedgework.sources import edge_files
from wedgework.sources.tables import read_table
from wedgework.sources.text_lines import TextFiles, restore_text_files
from wedgework.storage.scratch import new_scratch_path


def edge_file_estimate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return estimated clustering and triangle counts per degree bin, with error bounds and totals."""
    return estimate_edge_files(
        spark,
        _restore_edge_files(spark, data_dir),
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def edge_file_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return exact clustering and triangle counts per degree bin, with totals, and write a profile file."""
    profile_path = new_scratch_path(spark, "profile")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return count_edge_files(
        spark,
        _restore_edge_files(spark, data_dir),
        profile_path,
        quarantine=quarantine_path,
    )


EDGE_FILE_EXACT_REPORT_SQL = f"""WITH {PARSED_LINES_SQL}, {graph_sql("parsed_lines")}
    SELECT bin, count(*) AS n_vertices, avg(m.clustering) AS avg_clustering,
           sum(triangles) / nullif(sum(wedges), 0) AS clustering,
           coalesce(sum(triangles), 0)::BIGINT AS triangle_incidences,
           CASE WHEN bin IS NULL THEN triangle_incidences // 3 END AS total_triangles
    FROM measures m GROUP BY ROLLUP (bin)"""


def edge_file_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the estimated and exact profiles of the same files in separate jobs, then compare the saved profiles."""
    files = _restore_edge_files(spark, data_dir)
    estimate_path, exact_path, plot_path = (
        new_scratch_path(spark, name) for name in ("estimate", "exact", "plot")
    )
    estimate_edge_files(spark, files, estimate_path)
    count_edge_files(spark, files, exact_path)
    return compare_profile_files(spark, exact_path, estimate_path, plot_path)


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links parsed from all valid lines, and quarantine the malformed lines."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    return edge_files.read_edge_list(
        spark, _restore_edge_files(spark, data_dir), quarantine=quarantine_path
    )


READ_EDGE_LIST_SQL = (
    f"WITH {PARSED_LINES_SQL} SELECT src, dst FROM parsed_lines WHERE is_valid"
)


def validate_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation counts per edge file, showing whether and why a strict load would fail."""
    return edge_files.validate_edge_files(read_table(spark, data_dir, "edge_lines"))


VALIDATE_EDGE_FILES_SQL = f"""WITH {PARSED_LINES_SQL}
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_valid) AS n_valid,
           count(*) FILTER (trim(line, ' ' || chr(9)) = '') AS n_blank,
           count(*) FILTER (n_fields = 1) - n_blank AS n_no_comma,
           n_lines - n_valid - n_blank - n_no_comma AS n_bad_id,
           count(*) FILTER (is_valid AND n_fields > 2) AS n_extra_fields,
           count(*) FILTER (src = dst) AS n_self_loops, min(line_no) FILTER (NOT is_valid) AS first_bad_line
    FROM parsed_lines GROUP BY file_name"""


def write_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned network as edge-list files and return the lines read back from them."""
    path = new_scratch_path(spark, "edge-list")
    edge_files.write_edge_list(simplify(load_raw_links(spark, data_dir)), path)
    return TextFiles(path).lines(spark.read).select("line")


WRITE_EDGE_LIST_SQL = f"{NETWORK_SQL} SELECT src || ',' || dst AS line FROM edges"


def _restore_edge_files(spark: SparkSession, data_dir: str) -> TextFiles:
    return restore_text_files(
        read_table(spark, data_dir, "edge_lines"), new_scratch_path(spark, "edge-files")
    )
