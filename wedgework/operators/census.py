"""Exact triangle breakdowns: by degree, by edge direction, by period and after hub removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, explode_rows, total
from wedgework.functions.wedges import pair_count, transitivity
from wedgework.operators.edges import link_directions
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import triangles_with_degrees, triangles_with_labels
from wedgework.storage.scratch import materialize

TRIANGLE_KINDS = (
    "cycle",
    "transitive",
    "sends_both",
    "receives_both",
    "sends_and_receives",
    "two_mutual",
    "three_mutual",
)
DEFAULT_DEGREE_LIMITS = (100, 1000, 10000)

_SORTED_BINS = ("bin_low", "bin_mid", "bin_high")


def triangle_degree_mix(graph: Graph) -> DataFrame:
    """Return ``bin_low, bin_mid, bin_high, triangles, share`` for each degree bin combination with triangles."""
    graph.require_single("triangle_degree_mix")
    counts = (
        _triangle_bins(graph)
        .groupBy(*_SORTED_BINS)
        .agg(F.count("*").alias("triangles"))
    )
    mix = materialize(counts, triangles=total("triangles"))
    return mix.frame.withColumn(
        "share", F.try_divide("triangles", F.lit(mix.figures["triangles"]))
    )


def exact_triangles_by_bin(graph: Graph) -> DataFrame:
    """Count the triangles with one, two or three vertices in each degree bin.

    Returns ``bin, with_one, with_two, with_three, triangles``.
    """
    low, mid, high = map(F.col, _SORTED_BINS)
    low_is_mid = (low == mid).cast("int")
    mid_is_high = (mid == high).cast("int")
    # To count a triangle once per bin, its first vertex in each bin carries the vertex count and the others carry 0.
    vertices_per_bin = explode_rows(
        {"bin": low, "corners": 1 + low_is_mid * (1 + mid_is_high)},
        {"bin": mid, "corners": (1 - low_is_mid) * (1 + mid_is_high)},
        {"bin": high, "corners": 1 - mid_is_high},
    )
    corners = F.col("corners")
    return (
        _triangle_bins(graph)
        .select(*graph.by, vertices_per_bin)
        .unionByName(graph.degrees.select(*graph.by, "bin"), allowMissingColumns=True)
        .groupBy(*graph.by, "bin")
        .agg(
            F.count_if(corners == 1).alias("with_one"),
            F.count_if(corners == 2).alias("with_two"),
            F.count_if(corners == 3).alias("with_three"),
            F.count_if(corners > 0).alias("triangles"),
        )
    )


def directed_triangle_census(links: DataFrame) -> DataFrame:
    """Return ``kind, triangles`` for each of the seven types of directed triangle in a raw link table.

    A triangle with no mutual pair is a ``cycle`` or ``transitive``. With one mutual pair, it is classified by the
    direction of the third vertex's links to that pair. The other two kinds have two or three mutual pairs.
    """
    # The flow is 1 if only the smaller id links to the larger, -1 for the reverse and 0 for both.
    flow = (F.col("upward").cast("int") - F.col("downward").cast("int")).alias("flow")
    edges = link_directions(links.where(F.col("src") != F.col("dst"))).select(
        "src", "dst", flow
    )

    # Relative to the traversal a -> b -> c -> a, each edge is forward (1), backward (-1) or mutual (0).
    ab, bc, ca = (
        F.when(F.col(start) < F.col(end), F.col(flow_col)).otherwise(-F.col(flow_col))
        for start, end, flow_col in (
            ("a", "b", "ab_flow"),
            ("b", "c", "bc_flow"),
            ("c", "a", "ac_flow"),
        )
    )
    patterns = (
        triangles_with_labels(Graph.from_edges(edges))
        .groupBy(F.array(ab, bc, ca).alias("sides"))
        .count()
    )

    n_mutual = F.size(F.filter("sides", lambda side: side == 0))
    mutual_position = F.array_position("sides", 0).cast("int")
    into_third, out_of_third = (
        F.get("sides", (mutual_position + offset) % 3) for offset in (0, 1)
    )
    kind = (
        F.when(n_mutual == 3, "three_mutual")
        .when(n_mutual == 2, "two_mutual")
        .when(F.array_min("sides") == F.array_max("sides"), "cycle")
        .when(n_mutual == 0, "transitive")
        .when(into_third == out_of_third, "sends_and_receives")
        .when(out_of_third == 1, "sends_both")
        .otherwise("receives_both")
    )
    all_kinds = links.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(TRIANGLE_KINDS))).alias("kind")
    )
    return (
        patterns.select(kind.alias("kind"), "count")
        .unionByName(all_kinds, allowMissingColumns=True)
        .groupBy("kind")
        .agg(total("count").alias("triangles"))
    )


def hub_removal_effect(
    graph: Graph, degree_limits: Sequence[int] = DEFAULT_DEGREE_LIMITS
) -> DataFrame:
    """For each degree limit, compute graph statistics after removing the vertices at or above that limit.

    Returns ``degree_limit, n_removed, n_edges, n_wedges, triangles, clustering``, plus a row with a null limit
    for the full graph. All limits share one pass over the edges and one over the triangles.
    """
    limits = [F.lit(limit).cast("long") for limit in (*degree_limits, None)]

    def build_limit_filters(degree_col: str) -> list[Column]:
        return [limit.isNull() | (F.col(degree_col) < limit) for limit in limits]

    vertices = (
        graph.with_degrees(graph.arcs, "neighbor")
        .groupBy(*graph.by, "id")
        .agg(
            F.count("*").alias("degree"),
            F.array(*map(F.count_if, build_limit_filters("neighbor_degree"))).alias(
                "left"
            ),
        )
    )
    triangles = triangles_with_degrees(graph).select(*graph.by, "c_degree")

    limit_stats = []
    for index, (keep_vertex, keep_triangle) in enumerate(
        zip(build_limit_filters("degree"), build_limit_filters("c_degree"))
    ):
        new_degree = F.when(keep_vertex, F.col("left")[index])
        stats = F.struct(
            limits[index].alias("degree_limit"),
            F.count_if(~keep_vertex).alias("n_removed"),
            integer_divide(total(new_degree), 2).alias("n_edges"),
            total(pair_count(new_degree)).alias("n_wedges"),
            F.count(F.when(keep_triangle, F.col("c_degree"))).alias("triangles"),
        )
        limit_stats.append(stats)
    return (
        vertices.unionByName(triangles, allowMissingColumns=True)
        .groupBy(*graph.by)
        .agg(F.array(*limit_stats).alias("outcomes"))
        .select(*graph.by, F.inline("outcomes"))
        .withColumn("clustering", transitivity(F.col("triangles"), F.col("n_wedges")))
    )


def triangle_growth(graph: Graph, period_col: str) -> DataFrame:
    """Count new and cumulative edges and triangles per period, as given by the edge label ``period_col``.

    Edges with a null label belong to the initial graph. A triangle is assigned to the period of its latest edge.
    The running totals are computed after aggregating to one row per period.
    """
    triangle_period = F.greatest(
        *(f"{side}_{period_col}" for side in ("ab", "ac", "bc"))
    ).alias(period_col)
    triangles = triangles_with_labels(graph).select(
        *graph.by, triangle_period, F.lit(True).alias("is_triangle")
    )
    edges = graph.edges.select(*graph.by, period_col, F.lit(False).alias("is_triangle"))
    is_triangle = F.col("is_triangle")
    cumulative_window = Window.partitionBy(*graph.by).orderBy(
        F.asc_nulls_first(period_col)
    )
    return (
        edges.unionByName(triangles)
        .groupBy(*graph.by, period_col)
        .agg(
            F.count_if(~is_triangle).alias("new_edges"),
            F.count_if(is_triangle).alias("new_triangles"),
        )
        .withColumns(
            {
                f"total_{name}": F.sum(f"new_{name}").over(cumulative_window)
                for name in ("edges", "triangles")
            }
        )
        .where(F.col(period_col).isNotNull())
    )


def _triangle_bins(graph: Graph) -> DataFrame:
    degrees = (F.col(f"{vertex}_degree") for vertex in "abc")
    bins = (
        graph.binning.bin_of(degree).alias(name)
        for degree, name in zip(degrees, _SORTED_BINS)
    )
    return triangles_with_degrees(graph).select(*graph.by, *bins)
