"""Generate random graphs that match a degree distribution and the mean local clustering per degree.

Vertices of similar degree are grouped into small, dense *blocks*, just large enough to reach their target triangle
count. Residual degrees are then filled by pairing stubs (half-edges) at random. This closes additional wedges,
mostly through hubs, so an initial graph is measured and the blocks are resized to compensate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, total
from wedgework.functions.draws import random_bits
from wedgework.functions.wedges import pair_count
from wedgework.operators.edges import simplify
from wedgework.operators.graph import Graph
from wedgework.operators.joins import prefilter_by_keys
from wedgework.operators.ranges import repeat_rows, explode_range
from wedgework.operators.rewiring import pair_stubs_randomly
from wedgework.operators.triangles import local_clustering
from wedgework.sources.generators import GENERATOR_SEED, erdos_renyi
from wedgework.storage.scratch import SizedFrame, materialize

DEGREE_PROFILE_SCHEMA = "degree bigint, n_vertices bigint, clustering double"

# Number of logarithmic bands per doubling of the degree. Vertices in the same band can share a block.
_BANDS_PER_OCTAVE = 4
# Total pairing rounds. Stubs that formed a self-loop or duplicate edge are retried in the next round.
_PAIRING_ROUNDS = 3
# Decimal sums are deterministic regardless of row order.
_SUM_DECIMAL_TYPE = "decimal(38, 20)"
_EDGE_COLUMNS = ["src", "dst"]


def compute_degree_profile(graph: Graph) -> DataFrame:
    """Return ``degree, n_vertices, clustering``: vertex count and mean local clustering (null for degree 1)."""
    mean_clustering = F.try_divide(
        F.sum("triangles") / F.count("*"), pair_count(F.col("degree"))
    )
    by_degree = local_clustering(graph).groupBy(*graph.by, "degree")
    return by_degree.agg(
        F.count("*").alias("n_vertices"), mean_clustering.alias("clustering")
    )


def generate_matched_graph(
    profile: DataFrame, seed: int = GENERATOR_SEED, corrections: int = 1
) -> Graph:
    """Generate a random graph matching a single profile from `compute_degree_profile`.

    Vertex ids start at 0 in degree order, and a few vertices may be missing. Hubs fall somewhat below their target
    degree because they sample duplicate neighbours. Each of the ``corrections`` generates and measures a full graph.
    The output is deterministic for a given profile and seed.
    """
    # A graph with m edges has fewer than 2 sqrt(m) distinct degrees, so a single-partition window is safe.
    first_id = F.sum("n_vertices").over(Window.orderBy("degree")) - F.col("n_vertices")
    degrees = materialize(profile.withColumn("first_id", first_id)).frame
    vertices = explode_range(degrees.drop("clustering"), F.col("n_vertices"), "number")
    target_degrees = vertices.select(
        (F.col("first_id") + F.col("number")).alias("id"), "degree"
    )

    bands = degrees.groupBy(_band()).agg(
        F.min("first_id").alias("first_id"),
        F.sum("n_vertices").alias("n_vertices"),
        _vertex_weighted_mean(
            F.try_divide(F.lit(1), pair_count(F.col("degree")))
        ).alias("clustering_per_triangle"),
        _vertex_weighted_mean(F.col("clustering")).alias("target"),
    )
    bands = bands.withColumn("aim", F.col("target"))
    graph = _fill_residual_degrees(
        _generate_random_blocks(bands, seed), target_degrees, seed
    )
    for _ in range(corrections):
        measured_clustering = (
            compute_degree_profile(graph)
            .groupBy(_band())
            .agg(_vertex_weighted_mean(F.col("clustering")).alias("reached"))
        )
        adjusted_target = F.col("aim") + F.coalesce(
            F.col("target") - F.col("reached"), F.lit(0)
        )
        bands = materialize(
            bands.join(measured_clustering, "band", "left")
            .withColumn("aim", adjusted_target)
            .drop("reached")
        ).frame
        graph = _fill_residual_degrees(
            _generate_random_blocks(bands, seed), target_degrees, seed
        )
    return graph


def _band() -> Column:
    return F.floor(_BANDS_PER_OCTAVE * F.log2(F.col("degree") + 0.5)).alias("band")


def _vertex_weighted_mean(value: Column) -> Column:
    return F.sum((F.col("n_vertices") * value).cast(_SUM_DECIMAL_TYPE)).cast(
        "double"
    ) / F.sum("n_vertices")


def _generate_random_blocks(bands: DataFrame, seed: int) -> Graph:
    """Generate Erdos-Renyi blocks sized to reach each band's target triangle count.

    In a block of s vertices with edge probability p, each vertex is in p^3 (s - 1)(s - 2) / 2 triangles on average.
    """
    target_triangles = F.col("aim") / F.col("clustering_per_triangle")
    n_vertices = F.col("n_vertices")
    n_blocks = F.col("n")
    min_block_size = F.ceil((3 + F.sqrt(1 + 8 * target_triangles)) / 2)
    block_counts = bands.where("aim > 0").withColumn(
        "n", F.greatest(integer_divide(n_vertices, min_block_size), F.lit(1))
    )
    blocks = explode_range(block_counts, n_blocks, "block")
    block_index = F.col("block")

    base_size = integer_divide(n_vertices, n_blocks)
    remainder = n_vertices % n_blocks
    block_size = base_size + (block_index < remainder).cast("long")
    block_specs = blocks.select(
        (
            F.col("first_id")
            + block_index * base_size
            + F.least(block_index, remainder)
        ).alias("spec_id"),
        F.lit("erdos_renyi").alias("family"),
        block_size.alias("n_vertices"),
        F.least(
            F.cbrt(F.try_divide(target_triangles, pair_count(block_size - 1))),
            F.lit(1.0),
        ).alias("edge_prob"),
    )
    edges = erdos_renyi(materialize(block_specs).frame, seed)
    return Graph.from_edges(
        edges.select(
            *(
                (F.col("spec_id") + F.col(endpoint)).alias(endpoint)
                for endpoint in ("src", "dst")
            )
        )
    )


def _fill_residual_degrees(
    graph: Graph, remaining_degrees: DataFrame, seed: int
) -> Graph:
    """Add edges by random stub pairing to bring each vertex closer to its target degree.

    Each round materializes and counts only its new edges, of which there are few after the first round.
    """
    edges = new_edges = graph.edge_table
    for round_index in range(_PAIRING_ROUNDS):
        degree_deltas = remaining_degrees.unionByName(
            Graph(new_edges).arcs.select("id", F.lit(-1).alias("degree"))
        )
        residuals = (
            degree_deltas.groupBy("id")
            .agg(F.sum("degree").alias("degree"))
            .where("degree > 0")
        )
        residuals = materialize(residuals, n_ends=total("degree"))
        remaining_degrees = residuals.frame
        n_stubs = residuals.figures["n_ends"]
        random_key = random_bits(seed, f"end {round_index}", "id", "end").alias("draw")
        links = pair_stubs_randomly(
            repeat_rows(remaining_degrees, F.col("degree"), "end").select(
                random_key, "id"
            ),
            n_stubs,
            seed,
        )
        candidates = SizedFrame(simplify(links), n_stubs // 2)
        new_edges = materialize(
            candidates.frame.join(
                prefilter_by_keys(edges, candidates, _EDGE_COLUMNS).frame,
                _EDGE_COLUMNS,
                "left_anti",
            )
        )
        edges = SizedFrame(
            edges.frame.unionByName(new_edges.frame), edges.rows + new_edges.rows
        )
    return Graph(edges)
