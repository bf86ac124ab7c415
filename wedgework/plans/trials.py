"""Accuracy trials on synthetic graphs.

Given only a size, generate one graph per family, compute its exact and estimated profiles, and check the error bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.columns import columns_except, explode_rows
from wedgework.functions.draws import random_integer, uniform
from wedgework.operators.comparison import sampled_coverage_summary
from wedgework.operators.graph import Graph
from wedgework.operators.sampling import DEFAULT_BUDGET, DEFAULT_SEED
from wedgework.plans.accuracy import accuracy_run
from wedgework.plans.reports import Printer, format_table
from wedgework.sources.generators import GENERATOR_SEED, graphs_by_family
from wedgework.sources.tables import TRIAL_KEYS
from wedgework.storage.scratch import materialize

# Below this size, the range of edges per step for preferential attachment is empty.
MIN_TRIAL_SIZE = 4


def get_trial_sizes(trial_edges: DataFrame) -> DataFrame:
    """Return ``trial_id, trial_size``: the number of distinct vertex ids per existing trial, across all families."""
    endpoints = trial_edges.select(
        "trial_id", F.explode(F.array("src", "dst")).alias("id")
    )
    return endpoints.groupBy("trial_id").agg(F.count_distinct("id").alias("trial_size"))


def build_trial_requests(sizes: DataFrame, seed: int = GENERATOR_SEED) -> DataFrame:
    """Build one graph request per family for each ``trial_id, trial_size`` row, with a random ``parameter``.

    Sizes that are null or below `MIN_TRIAL_SIZE` are skipped. A complete graph uses its parameter as its own small
    vertex count, because all its wedges are closed at any size. A star graph has no parameter.
    """
    size = F.col("trial_size").cast("long")
    family = F.col("family")
    parameter = F.col("parameter")
    trial_id = F.col("trial_id").cast("long")

    def sample_float(name: str, low: float, high: float) -> Column:
        return low + (high - low) * uniform(seed, name, trial_id)

    def sample_positive_int(name: str, max_value: Column | int) -> Column:
        return 1 + random_integer(max_value, seed, name, trial_id)

    # The sampling range of each family's parameter.
    parameter_by_family = {
        "erdos_renyi": sample_float("edge probability", 0, 0.1),
        "full": sample_positive_int("complete size", 99),
        "star": F.lit(None),
        "growing_random": sample_positive_int("uniform edges per step", 19),
        "barabasi": sample_positive_int(
            "attached edges per step", F.floor(F.sqrt(size)) - 1
        ),
        "forest_fire": sample_float("burning probability", 0.01, 0.3),
    }
    family_rows = explode_rows(
        *(
            {"family": F.lit(name), "parameter": value.cast("double")}
            for name, value in parameter_by_family.items()
        )
    )
    request_cols = {
        "spec_id": trial_id,
        "n_vertices": F.when(family == "full", parameter.cast("long")).otherwise(size),
        "edge_prob": F.when(family.isin("erdos_renyi", "forest_fire"), parameter),
        "edges_per_step": F.when(
            family.isin("growing_random", "barabasi"), parameter.cast("int")
        ),
    }
    return (
        sizes.where(size >= MIN_TRIAL_SIZE)
        .select("trial_id", "trial_size", family_rows)
        .withColumns(request_cols)
    )


def run_trials(
    sizes: DataFrame,
    results_path: str,
    budget: int = DEFAULT_BUDGET,
    seed: int = DEFAULT_SEED,
    graph_seed: int = GENERATOR_SEED,
    out: Printer = print,
) -> DataFrame:
    """Run `accuracy_run` on all graphs from `build_trial_requests`, adding their ``trial_size`` and ``parameter``.

    ``sizes`` has one row per ``trial_id``, and all trials run in the same Spark jobs. ``graph_seed`` seeds graph
    generation and ``seed`` seeds sampling. Prints each graph's family, size and parameter, followed by a coverage
    summary per family.
    """
    requests = materialize(build_trial_requests(sizes, graph_seed)).frame
    for row in requests.toLocalIterator():
        out(
            f"{row.family}: trial {row.trial_id}, {row.n_vertices} vertices, parameter {row.parameter}"
        )

    edges = graphs_by_family(requests, graph_seed).select(
        F.col("spec_id").alias("trial_id"), "family", "src", "dst"
    )
    bins = accuracy_run(Graph.from_edges(edges, TRIAL_KEYS), results_path, budget, seed)
    metadata = requests.select(*TRIAL_KEYS, "trial_size", "parameter")
    results = materialize(
        bins.join(metadata, list(TRIAL_KEYS)).select(
            *metadata.columns, *columns_except(bins, *TRIAL_KEYS)
        )
    )

    coverage_summary = sampled_coverage_summary(results.frame, "family", "trial_id")
    out(format_table(coverage_summary.columns, sorted(coverage_summary.collect())))
    return results.frame


def run_trial(
    spark: SparkSession, n_vertices: int, results_path: str, **options: int | Printer
) -> DataFrame:
    """Call `run_trials` for a single size, with ``trial_id`` 0."""
    if n_vertices < MIN_TRIAL_SIZE:
        raise ValueError(
            f"the graphs need at least {MIN_TRIAL_SIZE} vertices, got {n_vertices}"
        )
    sizes = (
        spark.range(1, numPartitions=1)
        .toDF("trial_id")
        .withColumn("trial_size", F.lit(n_vertices).cast("long"))
    )
    return run_trials(sizes, results_path, **options)
