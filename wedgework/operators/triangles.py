"""Exact triangle counting and listing.

Each triangle is found once, at the edge between its two lowest-ranked vertices, by intersecting the forward
adjacency lists of that edge's endpoints. Wedges are never emitted as rows, and those centered on hubs, which are
nearly all wedges of a skewed graph, are never examined. When only counts are needed, large dense graphs use
`bit_matrix` instead. The strategy is chosen separately for each graph in a table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    with_pushdown_barrier,
    ordered_pair,
    columns_except,
    integer_divide,
    explode_rows,
    without_codegen,
    total,
)
from wedgework.functions.wedges import local_clustering_coefficient
from wedgework.operators import bit_matrix
from wedgework.operators.graph import Graph
from wedgework.operators.joins import (
    HASH_TABLE_BYTES,
    get_target_parallelism,
    should_broadcast,
    get_shuffle_partitions,
)
from wedgework.operators.small_graphs import CopartitionedGraphs, by_size
from wedgework.storage.scratch import SizedFrame

# Shuffling this many list entries costs about as much as shuffling one more row.
_ENTRIES_PER_ROW = 32
# For lists up to this length, all exploded rows fit in memory at once.
_SHORT_LIST_THRESHOLD = 512
# A graph is dense if its lists hold more than this many pairs per edge. The work then far exceeds the input size.
_DENSE_PAIRS_PER_EDGE = 16
# A list uses the grid join if it has more than this many entries per column block.
_ENTRIES_PER_BLOCK = 4


def triangle_count(graph: Graph) -> DataFrame:
    """Return the number of ``triangles`` in each graph."""
    counts = _dispatch_by_density(
        graph, bit_matrix.shared_bits, partial(by_size, compute=_count_common_neighbors)
    )
    if graph.by:
        counts = counts.unionByName(
            graph.degree_table.frame.select(*graph.by), allowMissingColumns=True
        )
    return counts.groupBy(*graph.by).agg(total("triangles").alias("triangles"))


def local_clustering(graph: Graph) -> DataFrame:
    """Return ``id, degree, triangles, clustering`` for every vertex; ``clustering`` is null at degree 1."""
    return (
        _dispatch_by_density(
            graph,
            _vertex_counts_from_edges,
            partial(by_size, compute=_vertex_counts_from_lists),
        )
        .unionByName(graph.degree_table.frame, allowMissingColumns=True)
        .groupBy(*graph.by, "id")
        .agg(total("degree").alias("degree"), total("triangles").alias("triangles"))
        .withColumn(
            "clustering",
            local_clustering_coefficient(F.col("triangles"), F.col("degree")),
        )
    )


def vertex_triangles(graph: Graph) -> DataFrame:
    """Return the triangle count of every vertex as ``id, triangles``, including zero counts."""
    return local_clustering(graph).select(*graph.by, "id", "triangles")


def triangles_with_degrees(graph: Graph) -> DataFrame:
    """List each triangle once, as ``a, b, c, a_degree, b_degree, c_degree`` in ascending order of degree.

    The degrees are stored in the forward adjacency lists, so no additional join is needed.
    """
    degrees_col = "neighbor_degrees"
    b_degree = F.col(f"ab_{degrees_col}").alias("b_degree")
    c_degree = _third_corner_entry("b", degrees_col).alias("c_degree")
    return _enumerate_triangles(graph, degrees_col).select(
        *graph.by, "a", "b", "c", "a_degree", b_degree, c_degree
    )


def triangles_with_labels(graph: Graph) -> DataFrame:
    """List each triangle once, as ``a, b, c`` with ``ab_<label>``, ``ac_<label>`` and ``bc_<label>``.

    The labels are stored in the forward adjacency lists, so no additional join is needed.
    """
    label_cols = []
    for label in graph.labels:
        label_cols += [
            f"ab_{label}",
            *(
                _third_corner_entry(corner, label).alias(f"{corner}c_{label}")
                for corner in "ab"
            ),
        ]
    return _enumerate_triangles(graph, *graph.labels).select(
        *graph.by, "a", "b", "c", *label_cols
    )


def corners_by_id() -> list[Column]:
    """Return a triangle's ``a``, ``b`` and ``c`` columns, sorted so that ``a < b < c``."""
    middle = F.greatest(F.least("a", "b"), F.least(F.greatest("a", "b"), "c"))
    return [
        F.least("a", "b", "c").alias("a"),
        middle.alias("b"),
        F.greatest("a", "b", "c").alias("c"),
    ]


def list_triangles(graph: Graph) -> DataFrame:
    """List each triangle once, as vertex ids ``a < b < c``."""
    return _enumerate_triangles(graph).select(*graph.by, *corners_by_id())


def triangles_by_lowest_edge(graph: Graph) -> DataFrame:
    """Group triangles by their lowest-ranked edge ``a, b``, with the third vertices in ``corners`` in rank order."""
    return _join_adjacency_lists(graph).select(
        *graph.by, "a", "b", with_pushdown_barrier(corners=_third_corners())
    )


def edge_support(graph: Graph) -> DataFrame:
    """Return ``src, dst, src_degree, dst_degree, triangles, overlap`` for every edge.

    ``overlap`` is the Jaccard similarity of the two endpoints' other neighbors, or null if they have
    no other neighbors.
    """
    support = _dispatch_by_density(graph, _support_from_bit_matrix, _support_from_lists)
    union_size = F.col("src_degree") + F.col("dst_degree") - 2 - F.col("triangles")
    overlap = F.try_divide("triangles", union_size).alias("overlap")
    return support.select(
        *graph.by, "src", "dst", "src_degree", "dst_degree", "triangles", overlap
    )


def _dispatch_by_density(
    graph: Graph,
    dense_fn: Callable[[Graph], DataFrame],
    sparse_fn: Callable[[Graph], DataFrame],
) -> DataFrame:
    counts = (
        count_fn(subset)
        for count_fn, subset in zip(
            (dense_fn, sparse_fn), bit_matrix.split_by_density(graph)
        )
        if subset
    )
    return reduce(lambda left, right: left.unionByName(right), counts)


def _count_common_neighbors(graph: Graph) -> DataFrame:
    return _join_adjacency_lists(graph).select(
        *graph.by, F.size(_third_corners()).alias("triangles")
    )


def _vertex_counts_from_lists(graph: Graph) -> DataFrame:
    corners = F.concat(F.array("a", "b"), _third_corners()).alias("corners")
    # posexplode_outer keeps Catalyst from inferring a filter that would recompute the list intersection.
    exploded_corners = F.posexplode_outer("corners").alias("place", "id")
    n_triangles = F.when(F.col("place") < 2, F.size("corners") - 2).otherwise(1)
    return (
        _join_adjacency_lists(graph)
        .select(*graph.by, corners)
        .select("*", exploded_corners)
        .select(*graph.by, "id", n_triangles.alias("triangles"))
        .where(F.col("triangles") > 0)
    )


def _vertex_counts_from_edges(graph: Graph) -> DataFrame:
    """Sum edge triangle counts per vertex and halve them, since a triangle uses two edges at each of its vertices."""
    endpoints = bit_matrix.edge_triangles(graph).withColumn(
        "id", F.explode(F.array("src", "dst"))
    )
    return endpoints.groupBy(*graph.by, "id").agg(
        integer_divide(F.sum("triangles"), 2).alias("triangles")
    )


def _support_from_bit_matrix(graph: Graph) -> DataFrame:
    return _aggregate_edge_support(graph, bit_matrix.edge_triangles(graph))


def _support_from_lists(graph: Graph) -> DataFrame:
    """Compute edge support. If the degree table is too large to broadcast, read degrees from the joined lists."""
    if graph.joins_in_place(graph.degree_table):
        return _aggregate_edge_support(graph, _explode_triangle_edges(graph))
    pairs = _join_adjacency_lists(graph, every_edge=True)
    intersections = pairs.select(
        *graph.by,
        "a",
        "b",
        "a_degree",
        "b_degree",
        with_pushdown_barrier(corners=_third_corners()),
    )
    # Emit the edge (a, b) first, then the edges from a to each third vertex, then those from b.
    triangle_edges = intersections.select(
        "*",
        F.posexplode(F.concat(F.array("b"), "corners", "corners")).alias(
            "place", "other"
        ),
    )
    partial_counts = triangle_edges.select(
        *graph.by,
        *ordered_pair(F.expr("if(place <= size(corners), a, b)"), "other"),
        F.expr("if(place > 0, 0, if(a < b, a_degree, b_degree)) AS src_degree"),
        F.expr("if(place > 0, 0, if(a < b, b_degree, a_degree)) AS dst_degree"),
        F.expr("if(place > 0, 1, size(corners)) AS triangles"),
    )
    sums = (
        total(name).alias(name) for name in ("src_degree", "dst_degree", "triangles")
    )
    return partial_counts.groupBy(*graph.by, "src", "dst").agg(*sums)


def _aggregate_edge_support(graph: Graph, partial_counts: DataFrame) -> DataFrame:
    """Sum the ``src, dst, triangles`` rows for every edge, and attach the degrees of its endpoints."""
    support = (
        partial_counts.unionByName(
            graph.edges.select(*graph.by, "src", "dst"), allowMissingColumns=True
        )
        .groupBy(*graph.by, "src", "dst")
        .agg(total("triangles").alias("triangles"))
    )
    return graph.with_degrees(support, "src", "dst")


def _explode_triangle_edges(graph: Graph) -> DataFrame:
    exploded_edges = explode_rows(
        *({"src": src, "dst": dst} for src, dst in ("ab", "ac", "bc"))
    )
    triangle_edges = _enumerate_triangles(graph).select(*graph.by, exploded_edges)
    return triangle_edges.select(
        *graph.by, *ordered_pair("src", "dst"), F.lit(1).alias("triangles")
    )


def _enumerate_triangles(graph: Graph, *payload_cols: str) -> DataFrame:
    """Explode `_join_adjacency_lists` by third vertex ``c``. With ``payload_cols``, add its position in both lists."""
    pairs = _join_adjacency_lists(graph, *payload_cols)
    if not payload_cols:
        return pairs.withColumn("c", F.explode(_third_corners()))
    list_cols = ("a_neighbors", "b_neighbors")
    position_maps = (
        F.map_from_arrays(name, F.sequence(F.lit(1), F.size(name)))
        for name in list_cols
    )
    zipped = F.map_zip_with(
        *position_maps,
        lambda c, a_pos, b_pos: F.struct(
            c.alias("c"), a_pos.alias("a_place"), b_pos.alias("b_place")
        ),
    )
    return pairs.select("*", F.inline(F.map_values(zipped))).where(
        "a_place IS NOT NULL AND b_place IS NOT NULL"
    )


def _third_corner_entry(corner: str, payload_col: str) -> Column:
    """Look up the element for ``c`` in a payload array of the adjacency list of ``corner`` (``a`` or ``b``)."""
    return F.element_at(f"{corner}_{payload_col}", F.col(f"{corner}_place"))


def _join_adjacency_lists(
    graph: Graph, *payload_cols: str, every_edge: bool = False
) -> DataFrame:
    """Return one row per forward edge from ``a`` to ``b``, with each endpoint's neighbors that rank above ``b``.

    For each array in ``payload_cols`` the row also has ``a_<name>`` and ``b_<name>``, parallel to
    ``a_neighbors`` and ``b_neighbors``, and ``ab_<name>``, the value for the edge itself. The last entry of a
    list has no higher-ranked entries and is skipped, which removes most edges to hubs from the join. ``every_edge``
    keeps it and adds ``b_degree``, and requires that every vertex has a row in the adjacency lists.
    """
    adjacency = (
        graph.forward_lists(*payload_cols)
        if "neighbor_degrees" in payload_cols
        else graph.counting_lists(*payload_cols)
    )
    n_edges = graph.edge_table.rows
    a_lists = adjacency.frame.withColumn(
        "n_paired", F.size("neighbors") - (0 if every_edge else 1)
    )
    b_lists = (
        adjacency
        if every_edge
        else adjacency.select(*graph.by, "id", "neighbors", *payload_cols).where(
            F.size("neighbors") > 0
        )
    )
    shuffle_cost = n_edges + adjacency.figures["n_pairs"] // _ENTRIES_PER_ROW

    def join_by_edge(df: DataFrame) -> DataFrame:
        neighbors = (
            without_codegen("neighbors")
            if adjacency.figures["longest"] > _SHORT_LIST_THRESHOLD
            else F.col("neighbors")
        )
        return graph.attach(
            _explode_forward_edges(df, neighbors, graph.by, payload_cols),
            b_lists,
            "b",
            n_rows=shuffle_cost,
        )

    if (
        isinstance(graph, CopartitionedGraphs)
        or adjacency.figures["n_pairs"] <= _DENSE_PAIRS_PER_EDGE * n_edges
    ):
        return join_by_edge(a_lists)
    if should_broadcast(b_lists, shuffle_cost):
        return join_by_edge(
            a_lists.repartition(get_shuffle_partitions(graph.spark), "id", *graph.by)
        )
    n_partitions = math.ceil(get_target_parallelism(graph.spark) / graph.n_shares)
    n_col_blocks = max(
        math.isqrt(n_partitions),
        math.ceil(b_lists.bytes / graph.n_shares / HASH_TABLE_BYTES),
    )
    is_long = F.size("neighbors") > _ENTRIES_PER_BLOCK * n_col_blocks
    grid_joined = _join_lists_by_grid(
        a_lists.where(is_long),
        b_lists,
        graph,
        payload_cols,
        n_col_blocks,
        math.ceil(n_partitions / n_col_blocks),
    )
    return join_by_edge(a_lists.where(~is_long)).unionByName(grid_joined)


def _join_lists_by_grid(
    a_lists: DataFrame,
    b_lists: SizedFrame,
    graph: Graph,
    payload_cols: tuple[str, ...],
    n_col_blocks: int,
    n_row_blocks: int,
) -> DataFrame:
    """Join long lists on a 2D partition grid, replicating each list once per block instead of once per edge.

    The edge from a to b belongs to the partition at the row block of a and the column block of b. Both sides are
    repartitioned by that partition id, so the join itself needs no shuffle and lists are only sliced as it reads them.
    """
    graph_keys = graph.by
    n_partitions = graph.n_shares * n_row_blocks * n_col_blocks

    def get_partition_id(row_block: Column, col_block: Column) -> Column:
        return (
            (graph.share * n_row_blocks + row_block) * n_col_blocks + col_block
        ).cast("int")

    def replicate(df: DataFrame, n_copies: int, partition_id: Column) -> DataFrame:
        copies = df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        )
        return (
            copies.withColumn("task", partition_id)
            .drop("copy")
            .repartitionById(n_partitions, "task")
        )

    a_row_block = F.pmod(F.hash("id", *graph_keys), n_row_blocks)
    b_col_block = F.pmod(F.xxhash64("b", *graph_keys), n_col_blocks)
    value_cols = columns_except(b_lists.frame, *graph_keys, "id")
    b_renamed = b_lists.frame.withColumnsRenamed(
        {"id": "b"} | {name: f"b_{name}" for name in value_cols}
    )
    a_replicated = replicate(
        a_lists, n_col_blocks, get_partition_id(a_row_block, F.col("copy"))
    )
    edges = _explode_forward_edges(
        a_replicated, without_codegen("neighbors"), ["task", *graph_keys], payload_cols
    )
    local_edges = edges.where(b_col_block == F.col("task") % n_col_blocks)
    build_side = replicate(
        b_renamed, n_row_blocks, get_partition_id(F.col("copy"), b_col_block)
    ).hint("shuffle_hash")
    return local_edges.join(build_side, ["task", *graph_keys, "b"]).drop("task")


def _explode_forward_edges(
    adjacency: DataFrame,
    neighbors: Column,
    key_cols: list[str],
    payload_cols: tuple[str, ...],
) -> DataFrame:
    position = F.col("place")
    length = F.size("neighbors")
    return (
        adjacency.select("*", F.posexplode(neighbors).alias("place", "b"))
        .where(position < F.col("n_paired"))
        .select(
            *key_cols,
            F.col("id").alias("a"),
            F.col("degree").alias("a_degree"),
            "b",
            *(F.get(name, position).alias(f"ab_{name}") for name in payload_cols),
            *(
                F.slice(name, position + 2, length).alias(f"a_{name}")
                for name in ("neighbors", *payload_cols)
            ),
        )
    )


def _third_corners() -> Column:
    """Intersect the neighbor lists. Spark builds a hash set of the second, so the usually shorter list goes there."""
    return F.array_intersect("b_neighbors", "a_neighbors")
