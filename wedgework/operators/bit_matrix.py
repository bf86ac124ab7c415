"""Exact triangle counting for large, dense graphs using a bit-packed adjacency matrix.

Each vertex's row is split into *strips* of 2048 bits, stored as 64-bit words in long columns. An edge's triangle
count is the popcount of the bitwise AND of its endpoints' strips, so one instruction replaces up to 64 steps of
adjacency list intersection. Vertices are hashed into buckets (*lanes*), whose number depends on each graph's size.
Edges are joined with strips on a grid with one task per unordered pair of lanes, so each strip is replicated once
per lane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, total
from wedgework.functions.wedges import pair_count
from wedgework.operators.edges import symmetrize
from wedgework.operators.graph import HIGH_DEGREE_THRESHOLD, Graph
from wedgework.operators.joins import HASH_TABLE_BYTES, estimate_num_partitions
from wedgework.operators.small_graphs import SMALL_GRAPH_EDGES
from wedgework.storage.scratch import ScratchTable, materialize

_WORD_BITS = 64
_WORDS = [f"word{i}" for i in range(32)]
# Bitsets are cheaper when edges per vertex exceed this threshold and also exceed the vertex count divided by it.
# A graph too large for one task only needs the second condition, as its adjacency lists would be copied to many tasks.
_DENSE = HIGH_DEGREE_THRESHOLD


def is_dense(graph: Graph) -> bool:
    """Return whether bitsets are cheaper than adjacency lists for the graph, or for all graphs in a table combined."""
    n_vertices = graph.degree_table.rows
    return graph.edge_table.rows > max(
        min(n_vertices * _DENSE, SMALL_GRAPH_EDGES), n_vertices**2 / _DENSE
    )


def split_by_density(graph: Graph) -> tuple[Graph | None, Graph | None]:
    """Split a table's graphs into ``(dense, sparse)`` without copying edges. An empty side is None."""
    all_small = graph.edge_table.rows <= SMALL_GRAPH_EDGES
    if not graph.by or (
        all_small and graph.degree_table.figures["n_high_degrees"] <= _DENSE
    ):
        return (graph, None) if is_dense(graph) else (None, graph)

    n_vertices = F.col("_vertices")
    n_edges = F.col("_edges")
    edge_threshold = F.least(n_vertices * _DENSE, F.lit(SMALL_GRAPH_EDGES))
    return graph.split(n_edges > F.greatest(edge_threshold, n_vertices**2 / _DENSE))


def shared_bits(graph: Graph) -> DataFrame:
    """Return ``triangles`` per edge and strip of the upper triangular matrix. These sum to each graph's total."""
    return _intersect_strips(graph, _build_strips(graph, graph.edges)).select(
        *graph.by, "triangles"
    )


def edge_triangles(graph: Graph) -> DataFrame:
    """Return ``src, dst, triangles`` for every edge in at least one triangle, without enumerating triangles.

    This uses full matrix rows, so it costs about three times as much as `shared_bits`.
    """
    strip_counts = _intersect_strips(
        graph, _build_strips(graph, symmetrize(graph.edges))
    )
    # All strips of an edge are in the same partition, so this aggregation needs no shuffle.
    edge_counts = strip_counts.groupBy("task", *graph.by, "src", "dst").agg(
        F.sum("triangles").alias("triangles")
    )
    return edge_counts.where(F.col("triangles") > 0).drop("task")


def _intersect_strips(graph: Graph, strips: ScratchTable) -> DataFrame:
    group_cols = graph.by
    grids = _plan_task_grids(graph, strips)
    n_tasks = grids.figures["n_tasks"]
    n_lanes = F.col("n_lanes")

    def with_grid_columns(df: DataFrame) -> DataFrame:
        if group_cols:
            return df.join(F.broadcast(grids.frame), group_cols)
        return df.withColumns(
            {"n_lanes": F.lit(grids.figures["most_lanes"]), "task": F.lit(0)}
        )

    def hash_to_lane(vertex_col: str) -> Column:
        return F.pmod(F.xxhash64(vertex_col, *group_cols), n_lanes)

    def partition_by_lanes(df: DataFrame, *lanes: Column) -> DataFrame:
        task = F.col("task") + pair_count(F.greatest(*lanes) + 1) + F.least(*lanes)
        return (
            df.withColumn("task", task.cast("int"))
            .drop("n_lanes", "copy")
            .repartitionById(n_tasks, "task")
        )

    # Materialized columns are nullable, and a null check per word would double the join's generated code.
    non_null_strips = strips.frame.fillna(0, _WORDS)
    replicated_strips = with_grid_columns(non_null_strips).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_lanes - 1))
    )
    # The src and dst joins reuse the same shuffle.
    partitioned_strips = partition_by_lanes(
        replicated_strips, hash_to_lane("id"), F.col("copy")
    )

    def get_endpoint_strips(endpoint: str) -> DataFrame:
        return partitioned_strips.withColumnsRenamed(
            {"id": endpoint} | {word: f"{endpoint}_{word}" for word in _WORDS}
        ).hint("shuffle_hash")

    joined_df = (
        partition_by_lanes(
            with_grid_columns(graph.edges), hash_to_lane("src"), hash_to_lane("dst")
        )
        .join(get_endpoint_strips("dst"), ["task", *group_cols, "dst"])
        .join(get_endpoint_strips("src"), ["task", *group_cols, "src", "strip"])
    )
    n_common_neighbors = sum(
        F.bit_count(F.col(f"src_{word}").bitwiseAND(F.col(f"dst_{word}")))
        for word in _WORDS
    )
    return joined_df.select(
        "task", *group_cols, "src", "dst", n_common_neighbors.alias("triangles")
    )


def _plan_task_grids(graph: Graph, strips: ScratchTable) -> ScratchTable:
    """Compute ``n_lanes`` and the first ``task`` id of each graph's grid.

    The lane count is large enough to use the graph's share of all tasks and to fit two lanes' strips in a hash table.
    """
    n_vertices = F.col("_vertices")
    n_lanes = F.col("n_lanes")
    target_tasks = (
        F.col("_edges")
        / graph.edge_table.rows
        * estimate_num_partitions(graph.spark, graph.edge_table.rows)
    )
    n_strips = F.least(
        n_vertices * (n_vertices / (_WORD_BITS * len(_WORDS)) + 1), F.lit(strips.rows)
    )
    n_hash_tables = n_strips / strips.rows * strips.bytes / HASH_TABLE_BYTES
    required_lanes = F.greatest(
        F.round(F.sqrt(2 * target_tasks)), F.ceil(2 * n_hash_tables)
    ).cast("long")
    n_tasks = pair_count(n_lanes + 1)
    # The unpartitioned window is cheap because there is only one row per dense graph.
    first_task = (
        F.sum(n_tasks).over(Window.orderBy(*graph.by)) - n_tasks
        if graph.by
        else F.lit(0)
    )
    grids = graph.sizes.select(*graph.by, required_lanes.alias("n_lanes")).withColumn(
        "task", first_task
    )
    return materialize(grids, n_tasks=total(n_tasks), most_lanes=F.max(n_lanes))


def _build_strips(graph: Graph, cells: DataFrame) -> ScratchTable:
    """Pack ``src, dst`` cells into non-empty strips: ``id, strip`` and the words. Matrix columns are ordered by id."""
    sorted_vertices = graph.degree_table.frame.orderBy(*graph.by, "id")
    vertex_indices = materialize(
        sorted_vertices.select(
            *graph.by, "id", F.monotonically_increasing_id().alias("number")
        )
    )
    word_index = integer_divide(F.col("dst_number"), _WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        (F.col("dst_number") % _WORD_BITS).cast("int"),
    )
    word_aggs = (
        F.bit_or(F.when(F.col("word") == i, F.col("bit")).otherwise(0))
        for i in range(len(_WORDS))
    )
    return materialize(
        graph.attach(cells, vertex_indices, "dst")
        .withColumns(
            {
                "strip": integer_divide(word_index, len(_WORDS)),
                "word": word_index % len(_WORDS),
                "bit": bit_mask,
            }
        )
        .groupBy(*graph.by, F.col("src").alias("id"), "strip")
        .agg(*(expr.alias(name) for expr, name in zip(word_aggs, _WORDS)))
    )
