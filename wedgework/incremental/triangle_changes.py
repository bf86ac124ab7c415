"""Compute the triangles added or removed by one version of an edge store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.incremental.edge_store import EdgeStore
from wedgework.incremental.keyed_table import CounterTable
from wedgework.operators.graph import Graph
from wedgework.operators.joins import (
    hot_key_threshold,
    find_hot_keys,
    sampled_hot_keys,
    should_broadcast,
    sized_join,
)
from wedgework.operators.triangles import list_triangles
from wedgework.storage.scratch import SizedFrame, materialize


def triangle_changes(
    store: EdgeStore, version: int, degrees: SizedFrame, arcs: CounterTable
) -> DataFrame:
    """Return one ``a, b, c, change`` row per triangle added (1) or removed (-1) in ``version``.

    ``degrees`` has ``id, degree, degree_change`` for the endpoints of the changed edges, and ``arcs`` stores every
    edge in both directions. Each changed edge is expanded to the neighbors of its lower-degree endpoint, and each
    resulting wedge is checked for a closing edge. Only those arcs are looked up, so a change at a high-degree
    vertex does not shuffle that vertex's other edges.
    """
    changes = store.changes(version)
    if version == 0:
        initial_graph = Graph(changes.select(*store.by, "src", "dst"), store.by)
        initial_graph.use_degrees(degrees.frame)
        return list_triangles(initial_graph).withColumn("change", F.lit(1))

    oriented_edges = materialize(_orient_by_degree(changes, degrees, store.by))
    wedges = materialize(
        _expand_neighbors(arcs, version, oriented_edges, degrees, store.by)
    )
    join_keys = arcs.keys
    # If the wedges are too large to broadcast, the arcs must be shuffled. One direction per edge is enough for that.
    needs_shuffle = not should_broadcast(wedges.select(*store.by, "c", "b"))
    endpoints = (
        (F.least("c", "b"), F.greatest("c", "b"))
        if needs_shuffle
        else (F.col("c"), F.col("b"))
    )
    wedges = wedges.select(
        "*", endpoints[0].alias("id"), endpoints[1].alias("neighbor")
    )
    lookup_keys = wedges.derive(wedges.frame.select(*join_keys).distinct())
    predicate = "id < neighbor" if needs_shuffle else "true"
    closing_arcs = wedges.derive(
        _lookup_existing_arcs(arcs, lookup_keys, version, predicate).toDF(
            *join_keys, "bc_change"
        )
    )
    candidates_df = sized_join(
        wedges.frame,
        closing_arcs,
        join_keys,
        n_rows=wedges.rows,
        hot=partial(sampled_hot_keys, wedges, join_keys),
    )

    # If another edge changed in the opposite direction, the triangle exists in neither version. If several edges
    # changed in the same direction, deduplicate by reporting only from the one opposite the smallest vertex id.
    def should_report(change_col: str, opposite_vertex: str) -> Column:
        return (F.col(change_col) == 0) | (
            (F.col(change_col) == F.col("change"))
            & (F.col("c") < F.col(opposite_vertex))
        )

    triangles_df = candidates_df.where(
        should_report("ac_change", "b") & should_report("bc_change", "a")
    )
    return triangles_df.select(*store.by, "a", "b", "c", "change")


def _orient_by_degree(
    changes: SizedFrame, degrees: SizedFrame, by: list[str]
) -> DataFrame:
    """Return ``a, b, change`` per changed edge, where ``a`` is the endpoint with the lower old plus new degree."""
    edges_df = changes.frame
    for endpoint in ("src", "dst"):
        degree_sum = (2 * F.col("degree") - F.col("degree_change")).alias(
            f"{endpoint}_size"
        )
        degree_sums = degrees.select(*by, F.col("id").alias(endpoint), degree_sum)
        edges_df = sized_join(
            edges_df,
            degree_sums,
            [*by, endpoint],
            hot=partial(sampled_hot_keys, changes, [*by, endpoint]),
        )
    src = F.col("src")
    dst = F.col("dst")
    src_first = F.col("src_size") <= F.col("dst_size")
    a = F.when(src_first, src).otherwise(dst)
    b = F.when(src_first, dst).otherwise(src)
    return edges_df.select(*by, a.alias("a"), b.alias("b"), "change")


def _expand_neighbors(
    arcs: CounterTable,
    version: int,
    edges: SizedFrame,
    degrees: SizedFrame,
    by: list[str],
) -> DataFrame:
    """Join each oriented edge ``a, b`` with every neighbor ``c`` of ``a`` other than ``b``."""
    join_keys = [*by, "a"]
    lookup_keys = edges.derive(
        edges.frame.select(*by, F.col("a").alias("id")).distinct()
    )
    neighbors_df = _lookup_existing_arcs(arcs, lookup_keys, version).toDF(
        *join_keys, "c", "ac_change"
    )

    def get_hot_keys() -> list[DataFrame]:
        threshold = hot_key_threshold(
            arcs.spark, degrees.frame.agg(total("degree")).first()[0]
        )
        return [
            find_hot_keys(
                degrees.frame, [*by, F.col("id").alias("a")], F.col("degree"), threshold
            )
        ]

    return sized_join(
        neighbors_df, edges, join_keys, hot=get_hot_keys, unique=False
    ).where(F.col("b") != F.col("c"))


def _lookup_existing_arcs(
    arcs: CounterTable, keys: SizedFrame, version: int, predicate: str = "true"
) -> DataFrame:
    """Return the arcs matching ``keys`` that exist in ``version`` or the previous one, with this version's ``change``."""
    change = total(F.when(F.col("version") == version, F.col("present"))).alias(
        "change"
    )
    history_df = arcs.history_of(keys, version).where(predicate)
    counts_df = history_df.groupBy(*arcs.keys).agg(
        F.sum("present").alias("present"), change
    )
    return counts_df.where("present > 0 OR change != 0").drop("present")
