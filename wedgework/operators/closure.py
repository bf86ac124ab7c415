"""Wedge closure checks. A wedge is closed if an edge connects its two endpoints."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    ordered_pair,
    columns_except,
    explode_rows,
    total,
)
from wedgework.operators.graph import Graph
from wedgework.operators.joins import (
    HASH_TABLE_BYTES,
    lookup_join,
    prefilter_by_keys,
    should_prefilter,
    get_shuffle_partitions,
)
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize, measure


def flag_closed_wedges(
    graph: Graph, wedges: DataFrame | SizedFrame, *, bundled: bool = False
) -> DataFrame:
    """Add a ``closed`` flag to wedges of the graph, whose endpoints must satisfy ``end_a < end_b``.

    A sample is usually far smaller than the graph. In that case the edges are prefiltered by the sampled endpoints
    during the scan, so only a small fraction is shuffled. Use ``bundled`` for large samples partitioned by center,
    such as the output of `draw_wedges`: wedges that differ only in ``end_b`` are then shuffled as one row.
    """
    edges = _flagged_edges(graph, "closed")
    wedges = wedges if isinstance(wedges, SizedFrame) else materialize(wedges)
    needs_shuffle = not graph.joins_in_place(edges, wedges.rows)
    if needs_shuffle and should_prefilter(edges, wedges.rows):
        wedges = (
            wedges if isinstance(wedges, ScratchTable) else materialize(wedges.frame)
        )
        endpoints = wedges.select(
            *graph.by, F.col("end_a").alias("src"), F.col("end_b").alias("dst")
        )
        edges = prefilter_by_keys(edges, endpoints, [*graph.by, "src", "dst"])
    elif needs_shuffle and bundled:
        return _join_edges_by_endpoint(graph, wedges.frame, edges).withColumn(
            "closed", F.col("closed").isNotNull()
        )
    joined = graph.join_edges(
        wedges.frame, "end_a", "end_b", edges, "left", wedges.rows
    )
    return joined.withColumn("closed", F.col("closed").isNotNull())


def validate_probes(graph: Graph, probes: DataFrame) -> DataFrame:
    """Add ``is_wedge`` and ``closed`` to each distinct candidate wedge ``center, end_a, end_b``.

    ``is_wedge`` is true if the endpoints differ and are both adjacent to the center. ``closed`` is true if the
    endpoints are adjacent, regardless of the center. Null and unknown ids are not adjacent to any vertex.
    """
    sides = explode_rows(
        {"src": "center", "dst": "end_a", "is_leg": F.lit(True)},
        {"src": "center", "dst": "end_b", "is_leg": F.lit(True)},
        {"src": "end_a", "dst": "end_b", "is_leg": F.lit(False)},
    )
    pairs = probes.select("*", sides).select(
        *probes.columns, *ordered_pair("src", "dst"), "is_leg"
    )
    sized_probes = measure(probes)
    joined = lookup_join(
        sized_probes.derive(pairs, 3 * sized_probes.rows),
        _flagged_edges(graph, "adjacent"),
        [*graph.by, "src", "dst"],
        "left",
    )
    is_adjacent = F.col("adjacent").isNotNull()
    is_leg = F.col("is_leg")
    endpoints_differ = ~F.col("end_a").eqNullSafe(F.col("end_b"))
    return joined.groupBy(*probes.columns).agg(
        (F.bool_and(is_adjacent | ~is_leg) & endpoints_differ).alias("is_wedge"),
        F.bool_or(is_adjacent & ~is_leg).alias("closed"),
    )


def get_valid_probe_wedges(graph: Graph, probes: DataFrame) -> DataFrame:
    """Return the distinct probes that are valid wedges, with ``bin, bin_a, bin_b, closed`` for `tally_wedges`."""
    candidates = probes.where(
        F.col("center").isNotNull() & (F.col("end_a") != F.col("end_b"))
    )
    normalized = candidates.select(
        *graph.by, "center", *ordered_pair("end_a", "end_b", ("end_a", "end_b"))
    )
    wedges = materialize(
        validate_probes(graph, materialize(normalized.distinct()).frame).where(
            "is_wedge"
        )
    )
    bin_to_degree_col = {
        "bin": "center_degree",
        "bin_a": "end_a_degree",
        "bin_b": "end_b_degree",
    }
    return (
        graph.with_degrees(wedges, "center", "end_a", "end_b")
        .withColumns(
            {
                name: graph.binning.bin_of(F.col(degree_col))
                for name, degree_col in bin_to_degree_col.items()
            }
        )
        .select(*graph.by, "center", "end_a", "end_b", *bin_to_degree_col, "closed")
    )


def with_closed_end_bins(graph: Graph, flagged_wedges: DataFrame) -> DataFrame:
    """Return ``bin, closed, copies, bin_a, bin_b`` for `tally_wedges`, with endpoint bins for closed wedges only.

    Each row represents ``copies`` wedges. If the degree lookup needs a shuffle, the open wedges of each bin are
    pre-aggregated into one row.
    """
    endpoints = (
        F.when(F.col("closed"), F.col(end)).alias(end) for end in ("end_a", "end_b")
    )
    wedges = flagged_wedges.select(*graph.by, "bin", "closed", *endpoints)
    if graph.joins_in_place(graph.degree_table):
        wedges = wedges.withColumn("copies", F.lit(1))
    else:
        wedges = wedges.groupBy(*wedges.columns).agg(F.count("*").alias("copies"))
    bins = (
        graph.binning.bin_of(F.col(f"end_{end}_degree")).alias(f"bin_{end}")
        for end in "ab"
    )
    return graph.with_degrees(wedges, "end_a", "end_b", how="left").select(
        *graph.by, "bin", "closed", "copies", *bins
    )


def tally_wedges(
    flagged_wedges: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Per center bin, count open wedges (``q0``) and closed wedges with 1, 2 or 3 vertices in that bin.

    Each row counts as ``weight`` wedges.
    """
    classified = flagged_wedges.withColumn(
        "kind", F.expr("if(closed, 1 + int(bin_a = bin) + int(bin_b = bin), 0)")
    )
    counts = (
        total(F.when(F.col("kind") == kind, weight)).alias(f"q{kind}")
        for kind in range(4)
    )
    return classified.groupBy(*by, "bin").agg(
        *counts, total(F.lit(weight)).alias("n_samples")
    )


def _join_edges_by_endpoint(
    graph: Graph, wedges: DataFrame, edges: SizedFrame
) -> DataFrame:
    """Left-join wedges to their closing edges, partitioned by ``end_a``.

    To avoid skew, the pairs of a hub are spread across all partitions.
    """
    join_keys = [*graph.by, "end_a", "end_b"]
    # The hash table stores each pair twice: once as the key and once in the row.
    n_partitions = max(
        get_shuffle_partitions(graph.spark),
        math.ceil(2 * edges.bytes / HASH_TABLE_BYTES),
    )
    hubs = dict(zip(("end_a", "end_b"), graph.hubs("end_a", "end_b")))

    def with_partition_id(
        df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        columns = df.columns
        partition_key = F.xxhash64(*graph.by, "end_a")
        for end, hot_keys in hubs.items():
            df = df.join(
                F.broadcast(hot_keys.withColumnRenamed("_salts", f"_{end}_salts")),
                [*graph.by, end],
                "left",
            )
        if hubs:
            # Salt the wedges between two hubs across consecutive partitions, and replicate the edge to each one.
            n_salts = F.least(
                F.lit(n_partitions),
                *(F.coalesce(f"_{end}_salts", F.lit(1)) for end in hubs),
            )
            df = df.withColumn("_salt", salt_fn(n_salts))
            base_hash = F.when(F.col("_end_a_salts").isNull(), partition_key).otherwise(
                F.xxhash64(*join_keys)
            )
            partition_key = F.pmod(base_hash, n_partitions) + F.col("_salt")
        return df.select(
            *columns, F.pmod(partition_key, n_partitions).cast("int").alias("_task")
        )

    group_cols = columns_except(wedges, "end_b")
    salted_wedges = with_partition_id(
        wedges, lambda n_salts: F.pmod(F.xxhash64("center"), n_salts)
    )
    grouped_wedges = salted_wedges.groupBy(*group_cols, "_task").agg(
        F.collect_list("end_b").alias("end_b")
    )
    probe_side = grouped_wedges.repartitionById(n_partitions, "_task").withColumn(
        "end_b", F.explode("end_b")
    )
    renamed_edges = edges.frame.withColumnsRenamed({"src": "end_a", "dst": "end_b"})
    replicated_edges = with_partition_id(
        renamed_edges, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    build_side = replicated_edges.repartitionById(n_partitions, "_task").hint(
        "shuffle_hash"
    )
    return probe_side.join(build_side, ["_task", *join_keys], "left").drop("_task")


def _flagged_edges(graph: Graph, flag_col: str) -> SizedFrame:
    return graph.edge_table.select(*graph.by, "src", "dst", F.lit(True).alias(flag_col))
