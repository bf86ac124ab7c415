"""Neighbourhood operators: edge endpoint attributes, adjacency lists and neighbour degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, explode_rows
from wedgework.functions.wedges import pair_count
from wedgework.operators.graph import Graph, collect_sorted_lists
from wedgework.operators.joins import get_shuffle_partitions
from wedgework.storage.scratch import SizedFrame, materialize

DEFAULT_PAGE_SIZE = 1000


def edge_triplets(graph: Graph, attributes: DataFrame | None = None) -> DataFrame:
    """Return every edge with the degree, bin and ``attributes`` of both endpoints, as ``src_*`` and ``dst_*``.

    ``attributes`` must have at most one row per ``id``. Vertices without a row get nulls.
    """
    vertices = graph.degrees
    if attributes is not None:
        vertices = vertices.join(attributes, [*graph.by, "id"], "left")
    endpoint_columns = [
        f"{end}_{name}"
        for end in ("src", "dst")
        for name in vertices.drop(*graph.by, "id").columns
    ]
    triplets = graph.attach(graph.edges, materialize(vertices), "src", "dst")
    return triplets.select(*graph.edges.columns, *endpoint_columns)


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``degree, n_vertices, vertex_tail_share, wedge_tail_share, avg_neighbor_degree`` per degree.

    The tail shares cover the vertices with this degree or higher. The cumulative window runs over
    one row per degree, and a graph with m edges has fewer than 2 sqrt(m) distinct degrees.
    """
    endpoint_degrees = explode_rows(
        {"degree": "src_degree", "neighbor_degree": "dst_degree"},
        {"degree": "dst_degree", "neighbor_degree": "src_degree"},
    )
    per_degree = (
        graph.with_degrees(graph.edges, "src", "dst")
        .select(*graph.by, endpoint_degrees)
        .groupBy(*graph.by, "degree")
        .agg(
            integer_divide(F.count("*"), F.col("degree")).alias("n_vertices"),
            F.avg("neighbor_degree").alias("avg_neighbor_degree"),
        )
    )
    graph_window = Window.partitionBy(*graph.by)
    tail_window = graph_window.orderBy(F.desc("degree"))
    counts = {
        "vertex": F.col("n_vertices"),
        "wedge": F.col("n_vertices") * pair_count(F.col("degree")),
    }
    tail_shares = [
        F.try_divide(
            F.sum(count).over(tail_window), F.sum(count).over(graph_window)
        ).alias(f"{name}_tail_share")
        for name, count in counts.items()
    ]
    return per_degree.select(
        *graph.by, "degree", "n_vertices", *tail_shares, "avg_neighbor_degree"
    )


def neighbor_lists(
    graph: Graph, centers: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return ``id, page, neighbor_ids, neighbor_degrees`` for the vertices whose ``id`` is in ``centers``.

    Neighbours are sorted by ascending id and split into pages of ``page_size``, numbered from 0. No task sorts
    or holds the whole neighbourhood of a hub.
    """
    keys = [*graph.by, "id"]
    center_degrees = graph.degree_table.frame.join(
        centers.select(*keys).distinct(), keys, "left_semi"
    )
    needs_paging = F.col("degree") > page_size
    center_table = materialize(center_degrees, n_paged=F.count_if(needs_paging))

    single_page_arcs = graph.arcs_of(
        center_table.derive(center_table.frame.where(~needs_paging).select(*keys))
    )
    entries = graph.with_degrees(single_page_arcs, "neighbor").withColumn(
        "page", F.lit(0).cast("long")
    )
    if center_table.figures["n_paged"]:
        paged_centers = center_table.derive(
            center_table.frame.where(needs_paging).select(*keys),
            center_table.figures["n_paged"],
        )
        paged_arcs = _index_neighbors(graph, paged_centers).withColumn(
            "page", integer_divide(F.col("place"), page_size)
        )
        entries = entries.unionByName(paged_arcs.select(*entries.columns))

    list_columns = [
        F.col("neighbor").alias("neighbor_ids"),
        F.col("neighbor_degree").alias("neighbor_degrees"),
    ]
    return collect_sorted_lists(
        entries.select(*keys, "page", *list_columns), ["id", *graph.by, "page"]
    )


def _index_neighbors(graph: Graph, centers: SizedFrame) -> DataFrame:
    """Return the arcs of ``centers`` with ``neighbor_degree`` and ``place``, the neighbour's 0-based index in id order.

    All vertices are range-partitioned by id into roughly equal ranges. Neighbours are numbered within each range,
    then offset by the centre's neighbour count in the preceding ranges.
    """
    partitioned = graph.degree_table.frame.repartitionByRange(
        get_shuffle_partitions(graph.spark), *graph.by, "id"
    )
    vertices = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    arcs = materialize(graph.attach(graph.arcs_of(centers), vertices, "neighbor")).frame

    keys = [*graph.by, "id"]
    range_keys = [*keys, "neighbor_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("neighbor_range")
    )
    offsets = (
        arcs.groupBy(*range_keys)
        .count()
        .select(*range_keys, (running_count - F.col("count")).alias("offset"))
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(*range_keys).orderBy("neighbor")) - 1
    )
    return arcs.join(offsets, range_keys).withColumn(
        "place", F.col("offset") + index_in_range
    )
