"""Reporting jobs that read links from files or tables and print a clustering profile with graph totals.

A report has one row per degree bin, about a thousand at most, so it is safe to collect to the driver for printing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.operators.clustering import exact_report
from wedgework.operators.edges import hash_vertex_ids
from wedgework.operators.estimates import (
    approx_triangles_by_bin,
    profile_report,
    with_error_bound,
)
from wedgework.operators.graph import Graph
from wedgework.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from wedgework.operators.triangles import list_triangles
from wedgework.sources.baskets import cooccurrence_links
from wedgework.sources.edge_files import load_edge_list
from wedgework.sources.profile_files import ESTIMATE, EXACT, NULL_MARKER, write_profile
from wedgework.sources.text_lines import TextFiles
from wedgework.storage.folders import get_overwrite_writer

Printer = Callable[[str], object]


def estimate_edge_files(
    spark: SparkSession,
    files: TextFiles | str,
    profile_path: str | None = None,
    *,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
    out: Printer = print,
    **load_options: str | bool | None,
) -> DataFrame:
    """Print and return the `profile_report` of edge files, and write its bins as CSV if a path is given.

    ``load_options`` are passed to `load_edge_list`.
    """
    report = _report_estimates(
        _load_graph(spark, files, out, load_options), budget, seed, out
    )
    if profile_path:
        write_profile(report.where(F.col("bin").isNotNull()), profile_path, ESTIMATE)
    return report


def estimate_named_edges(
    named_links: DataFrame,
    *,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
    out: Printer = print,
) -> DataFrame:
    """Print and return the `profile_report` of a DataFrame with columns ``src_name, dst_name``."""
    return _report_estimates(
        Graph.from_links(hash_vertex_ids(named_links)), budget, seed, out
    )


def count_edge_files(
    spark: SparkSession,
    files: TextFiles | str,
    profile_path: str,
    *,
    out: Printer = print,
    **load_options: str | bool | None,
) -> DataFrame:
    """Print and return the `exact_report` of edge files, and write each bin's mean clustering as CSV."""
    report = exact_report(_load_graph(spark, files, out, load_options))
    write_profile(
        report.where(F.col("bin").isNotNull()),
        profile_path,
        EXACT,
        coefficient="avg_clustering",
    )
    *bin_rows, totals = report.collect()
    out(format_table(report.columns[:-1], [row[:-1] for row in bin_rows]))
    out(f"vertices: {totals.n_vertices}")
    out(f"mean local clustering: {_format_value(totals.avg_clustering)}")
    out(f"global clustering: {_format_value(totals.clustering)}")
    out(f"triangles: {totals.total_triangles}")
    return report


def basket_clustering_profile(
    line_items: DataFrame,
    basket_col: str,
    item_col: str,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the clustering profile of the graph that links items appearing in the same basket.

    The result has columns ``bin, n_wedges, n_samples, clustering, triangles, error``.
    """
    graph = Graph.from_links(cooccurrence_links(line_items, basket_col, item_col))
    return with_error_bound(approx_triangles_by_bin(graph, budget, seed)).drop(
        "lower", "upper"
    )


def store_triangles(graph: Graph, path: str) -> DataFrame:
    """Write all triangles as a Parquet table, overwriting ``path``, and return the stored table."""
    triangles = list_triangles(graph)
    get_overwrite_writer(triangles, path).parquet(path)
    return graph.spark.read.schema(triangles.schema).parquet(path)


def format_table(header: list[str], rows: list[tuple]) -> str:
    """Format a header and rows as a text table with right-aligned columns."""
    cells = [header, *([_format_value(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.rjust, row, widths)) for row in cells)


def _format_value(value: object) -> str:
    if value is None:
        return NULL_MARKER
    return f"{value:.10g}" if isinstance(value, float) else str(value)


def _load_graph(
    spark: SparkSession, files: TextFiles | str, out: Printer, load_options: dict
) -> Graph:
    load_result = load_edge_list(spark, files, simple=True, **load_options)
    out(f"lines: {load_result.n_lines}, of which malformed: {load_result.n_malformed}")
    return Graph(load_result.table)


def _report_estimates(graph: Graph, budget: int, seed: int, out: Printer) -> DataFrame:
    report = profile_report(graph, budget, seed)
    *bin_rows, totals = report.collect()
    out(format_table(report.columns, bin_rows))
    out(f"wedges: {totals.n_wedges}, of which sampled: {totals.n_samples}")
    out(f"estimated global clustering: {_format_value(totals.clustering)}")
    out(f"estimated triangles: {_format_value(totals.triangles)}")
    out(f"triangles: {int(totals.triangles)}")
    return report
