"""Exact counts of connected four-vertex subgraph patterns.

A four-cycle is two wedges with the same endpoints. It is counted once, at its highest-ranked vertex and the opposite
vertex, so only rank-ordered wedges are generated: those whose highest-ranked vertex is an endpoint (``top``). The
number of such wedges per edge is bounded by its endpoints' forward neighbor counts, and wedges centered on hubs are
never generated. The census generates each wedge in the partition of its lower-ranked endpoint. There the wedges also
yield the triangles per edge and, with one more intersection per triangle, the cliques. All other pattern counts are
derived from those triangles and the degrees.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    with_pushdown_barrier,
    integer_divide,
    explode_rows,
    without_codegen,
    total,
)
from wedgework.functions.wedges import pair_count
from wedgework.operators.graph import Graph, collect_sorted_lists
from wedgework.operators.joins import (
    SORTED_ROWS_PER_TASK,
    prefilter_by_keys,
    should_broadcast,
    get_shuffle_partitions,
    sized_join,
    estimate_num_partitions,
)
from wedgework.storage.scratch import SizedFrame, materialize, measure

# For each pattern, the number of copies of it contained in each denser pattern. Ordered with the densest last.
COPIES_WITHIN = {
    "star": {"tailed_triangle": 1, "diamond": 2, "clique": 4},
    "path": {"tailed_triangle": 2, "cycle": 4, "diamond": 6, "clique": 12},
    "tailed_triangle": {"diamond": 4, "clique": 12},
    "cycle": {"diamond": 1, "clique": 3},
    "diamond": {"clique": 6},
    "clique": {},
}

_COUNT = "decimal(38, 0)"
# A vertex is the top endpoint of fewer than degree^2 wedges, so up to this degree its wedges fit in one task.
_BUNDLED_DEGREE = math.isqrt(SORTED_ROWS_PER_TASK)


def vertex_four_cycles(graph: Graph) -> DataFrame:
    """Return ``id, degree, cycles`` with the number of four-cycles through each vertex, including zero counts."""
    adjacency = graph.forward_lists("neighbor_degrees")
    n_batched = F.size(
        F.filter("neighbor_degrees", lambda degree: degree <= _BUNDLED_DEGREE)
    )
    partial_counts = _count_cycles_batched(
        graph, adjacency.frame.withColumn("n_tops", n_batched)
    )
    if graph.degree_table.figures["max_degree"] > _BUNDLED_DEGREE:
        partial_counts = partial_counts.unionByName(
            _count_cycles_by_wedge(
                graph, _rank_ordered_wedges(graph, adjacency, n_batched)
            )
        )
    partial_counts = partial_counts.unionByName(
        graph.degree_table.frame, allowMissingColumns=True
    )
    return partial_counts.groupBy(*graph.by, "id").agg(
        *(total(name).alias(name) for name in ("degree", "cycles"))
    )


def four_vertex_census(graph: Graph) -> DataFrame:
    """Return ``pattern, n_induced, n_copies`` for each graph and pattern in `COPIES_WITHIN`, exact up to 10^32.

    ``n_copies`` counts all subgraphs that match the pattern. ``n_induced`` counts only induced subgraphs, which have
    no additional edge among their four vertices.
    """
    excess_degrees = [
        (F.col(name) - 1).cast(_COUNT) for name in ("degree", "top_degree")
    ]
    triangles = F.col("triangles").cast(_COUNT)
    n_wedges = F.col("n_wedges").cast(_COUNT)
    # Summing these per-pair counts overcounts each pattern by its factor in `overcount_factors`.
    raw_counts = _count_wedges_per_pair(graph).select(
        *graph.by,
        sum(n * (n - 1) for n in excess_degrees).alias("star"),
        (excess_degrees[0] * excess_degrees[1] - triangles).alias("path"),
        (triangles * (excess_degrees[0] + excess_degrees[1] - 2)).alias(
            "tailed_triangle"
        ),
        (n_wedges * (n_wedges - 1)).alias("cycle"),
        (triangles * (triangles - 1)).alias("diamond"),
        F.col("cliques").cast(_COUNT).alias("clique"),
    )
    overcount_factors = {
        "star": 6,
        "path": 1,
        "tailed_triangle": 2,
        "cycle": 2,
        "diamond": 2,
        "clique": 1,
    }

    copies = raw_counts.groupBy(*graph.by).agg(
        *((total(name) / n).alias(name) for name, n in overcount_factors.items())
    )
    induced: dict[str, Column] = {}
    for name, supergraphs in reversed(COPIES_WITHIN.items()):
        induced[name] = F.col(name).cast(_COUNT) - sum(
            n * induced[supergraph] for supergraph, n in supergraphs.items()
        )
    rows = (
        {"pattern": F.lit(name), "n_induced": induced[name], "n_copies": name}
        for name in COPIES_WITHIN
    )
    return copies.select(*graph.by, explode_rows(*rows)).withColumn(
        "n_copies", F.col("n_copies").cast(_COUNT)
    )


def _count_cycles_batched(graph: Graph, adjacency: DataFrame) -> DataFrame:
    """Return ``id, cycles`` from the wedges whose ``top`` is among the center's first ``n_tops`` forward neighbors.

    The opposite endpoints are shuffled as one array per center and ``top``, and are only exploded into wedge rows
    after repartitioning by ``top``.
    """
    by = graph.by
    n_tops = F.col("n_tops").cast("long")
    adjacency = adjacency.where(n_tops > 0)
    wedges_per_center = n_tops * (F.col("degree") - F.size("neighbors")) + pair_count(
        n_tops
    )
    n_wedges = measure(
        adjacency.select(wedges_per_center.alias("n")), n_wedges=total("n")
    ).figures["n_wedges"]
    n_partitions = max(
        get_shuffle_partitions(graph.spark), math.ceil(n_wedges / SORTED_ROWS_PER_TASK)
    )

    tops = F.slice("neighbors", 1, F.col("n_tops"))
    backward_edges = adjacency.select(
        *by, F.col("id").alias("below"), F.explode(tops).alias("id")
    )
    centers = adjacency.join(
        collect_sorted_lists(backward_edges, ["id", *by]).hint("merge"),
        ["id", *by],
        "left",
    )
    opposites = F.concat(
        F.coalesce("below", F.array()), F.slice("neighbors", 1, F.col("place"))
    )
    n_other_wedges = F.count("*").over(Window.partitionBy("opposite", "top", *by)) - 1
    # Each of a cycle's two wedges contributes 1 to its center and 1/2 to each endpoint, so count in halves.
    contributions = [{"id": "id", "halves": 2 * F.col("n_others")}]
    contributions += [{"id": end, "halves": "n_others"} for end in ("top", "opposite")]
    return (
        centers.select("*", F.posexplode(tops).alias("place", "top"))
        .select(*by, "id", "top", opposites.alias("opposites"))
        .repartition(n_partitions, "top", *by)
        .select(*by, "id", "top", F.explode("opposites").alias("opposite"))
        .withColumn("n_others", n_other_wedges)
        .where("n_others > 0")
        .select(*by, explode_rows(*contributions))
        .groupBy(*by, "id")
        .agg(integer_divide(F.sum("halves"), 2).alias("cycles"))
    )


def _count_cycles_by_wedge(graph: Graph, wedges: SizedFrame) -> DataFrame:
    """Return ``id, cycles`` from the output of `_rank_ordered_wedges`.

    The wedges are partitioned by both endpoints, so ``top`` may be a hub.
    """
    endpoint_keys = [*graph.by, "top", "opposite"]
    cycle_pairs = materialize(
        wedges.frame.groupBy(*endpoint_keys)
        .agg(F.count("*").alias("n_wedges"))
        .where("n_wedges > 1")
    )
    if not should_broadcast(cycle_pairs):
        wedges = prefilter_by_keys(wedges, cycle_pairs, endpoint_keys)
    cycle_wedges = sized_join(
        wedges.frame,
        cycle_pairs,
        endpoint_keys,
        hot=partial(graph.hubs, "top", "opposite"),
    )
    center_counts = cycle_wedges.select(
        *graph.by, "id", (F.col("n_wedges") - 1).alias("cycles")
    )
    endpoint_id = F.explode(F.array("top", "opposite")).alias("id")
    endpoint_counts = cycle_pairs.frame.select(
        *graph.by, endpoint_id, pair_count(F.col("n_wedges")).alias("cycles")
    )
    return center_counts.unionByName(endpoint_counts)


def _rank_ordered_wedges(
    graph: Graph, adjacency: SizedFrame, n_skipped: Column
) -> SizedFrame:
    """Return the wedges ``id, top, opposite`` whose endpoint ``top`` outranks the center ``id`` and ``opposite``.

    The first ``n_skipped`` forward neighbors of each center are not used as ``top``.
    """
    offset_lists = adjacency.frame.withColumn("first_top", n_skipped + 1)
    n_neighbors = F.size("neighbors")
    edges = offset_lists.select(
        "*", F.posexplode(without_codegen("neighbors")).alias("place", "above")
    )
    higher_neighbor = F.explode(
        F.slice("neighbors", F.greatest(F.col("place") + 2, "first_top"), n_neighbors)
    ).alias("top")
    low_center_wedges = edges.select(
        *graph.by, "id", higher_neighbor, F.col("above").alias("opposite")
    )
    tops = offset_lists.select(
        *graph.by,
        "id",
        F.slice("neighbors", F.col("first_top"), n_neighbors).alias("neighbors"),
    )
    edges_with_tops = graph.attach(edges, adjacency.derive(tops), "above")
    mid_center_wedges = edges_with_tops.select(
        *graph.by, "above", F.explode("above_neighbors"), "id"
    ).toDF(*low_center_wedges.columns)
    max_rows = (
        adjacency.figures["n_pairs"]
        + graph.edge_table.rows * adjacency.figures["longest"]
    )
    return SizedFrame(low_center_wedges.unionByName(mid_center_wedges), max_rows)


def _count_wedges_per_pair(graph: Graph) -> DataFrame:
    """Return ``id, top, n_wedges`` for each forward edge and each other pair with two or more rank-ordered wedges.

    Edge rows also have ``degree, top_degree``, the edge's ``triangles``, and the ``cliques`` in which it connects
    the lowest-ranked vertex to the third-lowest.
    """
    keys = ["id", *graph.by]
    corners = F.col("corners")
    position = F.col("place")
    vertex_attrs = {
        name: F.first(name, True).over(Window.partitionBy(*keys))
        for name in ("degree", "neighbors")
    }
    common_neighbors = F.when(
        F.col("center").isNotNull(), F.array_intersect("tops", "neighbors")
    ).otherwise(F.array())
    wedge_groups = (
        _group_wedges_by_lower_end(graph)
        .withColumns(vertex_attrs)
        .select("*", with_pushdown_barrier(corners=common_neighbors))
    )
    # Position 0 is the edge to the center, followed by the closed wedges and then the remaining wedges.
    exploded_tops = F.posexplode(
        F.concat(F.array("center"), F.array_union(corners, "tops"))
    ).alias("place", "top")
    pairs = wedge_groups.select("*", exploded_tops).select(
        *keys,
        "top",
        F.when(position > 0, F.col("n_centers")).alias("n_wedges"),
        F.when(position == 0, F.col("degree")).alias("degree"),
        F.when(position == 0, F.col("center_degree")).alias("top_degree"),
        F.when(
            position <= F.size(corners), F.slice(corners, position + 1, F.size(corners))
        ).alias("corners"),
    )
    is_edge = F.col("top_degree").isNotNull()
    edge_corners = F.first(F.when(is_edge, corners), True).over(
        Window.partitionBy(*keys, "top")
    )
    return (
        pairs.where("top IS NOT NULL")
        .withColumn(
            "cliques",
            F.when(~is_edge, F.array_size(F.array_intersect(edge_corners, corners))),
        )
        .groupBy(*keys, "top")
        .agg(
            *(total(name).alias(name) for name in ("n_wedges", "cliques")),
            *(F.max(name).alias(name) for name in ("degree", "top_degree")),
            (total("n_wedges") + F.max(F.when(is_edge, F.size(corners)))).alias(
                "triangles"
            ),
        )
        .where(is_edge | (F.col("n_wedges") > 1))
    )


def _group_wedges_by_lower_end(graph: Graph) -> DataFrame:
    """Return the rank-ordered wedges as ``id, tops, n_centers``, partitioned by the lower-ranked endpoint ``id``.

    Each center that ranks above ``id`` has its own row, with ``center, center_degree``. One additional row holds the
    ``degree`` and the forward ``neighbors`` of ``id``.
    """
    keys = ["id", *graph.by]
    adjacency = graph.counting_lists()
    n_neighbors = F.size("neighbors")
    forward_edges = adjacency.frame.select(
        *keys, F.explode("neighbors").alias("center")
    )
    if graph.joins_in_place(graph.degree_table):
        joined = graph.attach(
            graph.with_degrees(forward_edges, "center"),
            adjacency.select(*keys, "neighbors"),
            "center",
            how="left",
        )
    else:
        joined = graph.attach(forward_edges, adjacency, "center")
    n_centers = F.lit(1).alias("n_centers")
    mid_center_wedges = joined.select(
        *keys,
        "center",
        "center_degree",
        F.nvl("center_neighbors", F.array()).alias("tops"),
        n_centers,
    )

    edges = adjacency.frame.select(
        *graph.by,
        "neighbors",
        F.posexplode(without_codegen("neighbors")).alias("place", "id"),
    )
    higher_neighbors = F.slice("neighbors", F.col("place") + 2, n_neighbors).alias(
        "tops"
    )
    low_center_wedges = edges.where(F.col("place") < n_neighbors - 1).select(
        *keys, higher_neighbors, n_centers
    )
    for hubs in graph.hubs("id"):
        # Few vertices outrank a hub, so pre-aggregating reduces its many wedges to a few rows.
        hub_wedges, non_hub_wedges = (
            low_center_wedges.join(F.broadcast(hubs), keys, how)
            for how in ("left_semi", "left_anti")
        )
        hub_counts = (
            hub_wedges.select(*keys, F.explode("tops").alias("top"))
            .groupBy(*keys, "top")
            .count()
        )
        low_center_wedges = non_hub_wedges.union(
            hub_counts.select(*keys, F.array("top"), "count")
        )

    rows_per_vertex = n_neighbors * (F.col("degree") - n_neighbors + 1) + pair_count(
        n_neighbors
    )
    n_rows = measure(
        adjacency.frame.select(rows_per_vertex.alias("n")), n_rows=total("n")
    ).figures["n_rows"]
    combined = mid_center_wedges.unionByName(low_center_wedges, True).unionByName(
        adjacency.frame.where(n_neighbors > 0), True
    )
    return combined.repartition(estimate_num_partitions(graph.spark, n_rows), *keys)
