"""Cleaning and normalization of raw link tables.

A *link* is a raw, directed ``src, dst`` row that may be a duplicate, be a self-loop or have a null endpoint. An
*edge* is an unordered pair of distinct vertices, stored once with ``src < dst``. A table of edges is
*simple*. When a table holds multiple graphs, ``by`` lists the non-null key columns that identify each graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    with_pushdown_barrier,
    ordered_pair,
    columns_except,
    explode_rows,
    total,
)
from wedgework.functions.text import name_id
from wedgework.operators.joins import deduplicate_rows
from wedgework.operators.ranges import repeat_rows
from wedgework.storage.scratch import SizedFrame, measure


def simplify(
    links: DataFrame | SizedFrame,
    src: str = "src",
    dst: str = "dst",
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert links to a simple undirected graph, dropping duplicates, self-loops and null endpoints.

    Pass a stored table as a `SizedFrame` to keep a task's memory use independent of how much input it reads.
    """
    df = links.frame if isinstance(links, SizedFrame) else links
    pairs = df.where(F.col(src) != F.col(dst)).select(*by, *ordered_pair(src, dst))
    return (
        deduplicate_rows(links.derive(pairs), [*by, "src"])
        if isinstance(links, SizedFrame)
        else pairs.distinct()
    )


def symmetrize(links: DataFrame) -> DataFrame:
    """Return each link in both directions, without deduplicating. Links with a null endpoint are dropped."""
    both_directions = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return _drop_null_endpoints(links).select(
        *columns_except(links, "src", "dst"), both_directions
    )


def vertices(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every distinct non-null ``id``, including those in self-loops and in links with one null endpoint."""
    endpoints = links.select(*by, F.explode(F.array("src", "dst")).alias("id"))
    return endpoints.where(F.col("id").isNotNull()).distinct()


def hash_vertex_ids(
    named_links: DataFrame, src: str = "src_name", dst: str = "dst_name"
) -> DataFrame:
    """Hash two name columns into the 64-bit id columns ``src`` and ``dst``. A null name gets a null id."""
    passthrough_cols = columns_except(named_links, "src", "dst")
    return named_links.select(
        *passthrough_cols,
        with_pushdown_barrier(src=name_id(F.col(src)), dst=name_id(F.col(dst))),
    )


def link_directions(links: DataFrame) -> DataFrame:
    """Return one row per linked pair ``src <= dst``, with a flag for each link direction.

    ``upward`` marks a link from the smaller id to the larger and ``downward`` the reverse; a self-loop sets
    both. Partial aggregation removes duplicates before the shuffle, so repeated links add no shuffle cost.
    """
    return (
        _drop_null_endpoints(links)
        .groupBy(*ordered_pair("src", "dst"))
        .agg(
            F.bool_or(F.col("src") <= F.col("dst")).alias("upward"),
            F.bool_or(F.col("src") >= F.col("dst")).alias("downward"),
        )
    )


def reciprocal_edges(links: DataFrame) -> DataFrame:
    """Return the distinct links whose reverse also exists: both directions of each pair, and self-loops once."""
    mutual = link_directions(links).where(F.col("upward") & F.col("downward"))
    both_directions = explode_rows(
        {"src": "src", "dst": "dst", "distinct": F.lit(True)},
        {"src": "dst", "dst": "src", "distinct": F.col("src") != F.col("dst")},
    )
    return mutual.select(both_directions).where(F.col("distinct")).select("src", "dst")


def collapse_reciprocal(links: DataFrame) -> DataFrame:
    """Drop the ``src > dst`` rows of reciprocal pairs; keep all other rows with non-null endpoints unchanged.

    Each pair's rows are counted by direction and the retained rows are regenerated from the counts, avoiding a join.
    """
    src = F.col("src")
    dst = F.col("dst")
    n_upward = F.col("n_upward")
    pairs = (
        _drop_null_endpoints(links)
        .groupBy(*ordered_pair(src, dst))
        .agg(F.count_if(src <= dst).alias("n_upward"), F.count("*").alias("n_rows"))
    )
    upward = F.struct(src, dst, n_upward.alias("copies"))
    downward = F.struct(
        dst.alias("src"), src.alias("dst"), F.col("n_rows").alias("copies")
    )
    retained_links = pairs.select(
        F.when(n_upward > 0, upward).otherwise(downward).alias("link")
    ).select("link.*")
    return repeat_rows(retained_links, F.col("copies"), "copy").select(src, dst)


def audit_links(links: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows that `simplify` removes, by reason, and the fraction of mutual edges."""
    src, dst = F.col("src"), F.col("dst")
    row_counts = measure(
        links.select(src, dst),
        n_null_rows=F.count_if(src.isNull() | dst.isNull()),
        n_self_loops=F.count_if(src == dst),
    )
    n_links = row_counts.rows - sum(row_counts.figures.values())

    pairs = link_directions(links.where(src != dst))
    is_mutual = (F.col("upward") & F.col("downward")).alias("mutual")
    endpoints = pairs.select(
        is_mutual, F.posexplode(F.array(src, dst)).alias("side", "id")
    )
    is_lower_endpoint = F.col("side") == 0
    per_vertex = endpoints.groupBy("id").agg(
        F.count_if(is_lower_endpoint).alias("edges"),
        F.count_if(is_lower_endpoint & F.col("mutual")).alias("mutual"),
    )
    n_edges = total("edges")
    n_mutual = total("mutual")
    return per_vertex.agg(
        F.lit(row_counts.rows).cast("long").alias("n_rows"),
        *(
            F.lit(count).cast("long").alias(name)
            for name, count in row_counts.figures.items()
        ),
        (n_links - n_edges - n_mutual).alias("n_repeats"),
        n_mutual.alias("n_reciprocal_pairs"),
        n_edges.alias("n_edges"),
        F.count("*").alias("n_vertices"),
        F.try_divide(n_mutual, n_edges).alias("reciprocity"),
    )


def _drop_null_endpoints(links: DataFrame) -> DataFrame:
    return links.where("src IS NOT NULL AND dst IS NOT NULL")
