"""Detect spam vertices, which have a high degree but few edges among their neighbors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, explode_rows
from wedgework.functions.wedges import local_clustering_coefficient
from wedgework.models.logistic import LogisticModel, TrainingResult, train
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import edge_support

DEFAULT_HOLD_OUT_EVERY = 5


def vertex_features(graph: Graph) -> DataFrame:
    """Return ``id, degree, triangles`` and structural features for every vertex. No value is null."""
    graph.require_single("vertex_features")
    endpoints = explode_rows(
        {"id": "src", "neighbor_degree": "dst_degree"},
        {"id": "dst", "neighbor_degree": "src_degree"},
    )
    # Each triangle at a vertex is counted on two of its incident edges.
    degree = F.count("*")
    triangles = F.sum("triangles") / 2
    clustering = F.coalesce(local_clustering_coefficient(triangles, degree), F.lit(0.0))
    return (
        edge_support(graph)
        .select("triangles", endpoints)
        .groupBy("id")
        .agg(
            degree.alias("degree"),
            integer_divide(F.sum("triangles"), 2).alias("triangles"),
            F.ln(degree).alias("log_degree"),
            (F.ln(degree) ** 2).alias("log_degree_squared"),
            F.log1p(triangles).alias("log_triangles"),
            clustering.alias("clustering"),
            (F.sqrt(clustering) * F.ln(degree)).alias("scaled_clustering"),
            F.log1p(F.count_if(F.col("triangles") == 0)).alias("log_bare_edges"),
            F.avg(F.ln("neighbor_degree")).alias("mean_log_neighbor_degree"),
        )
    )


def train_spam_model(
    graph: Graph, labels: DataFrame, hold_out_every: int = DEFAULT_HOLD_OUT_EVERY
) -> TrainingResult:
    """Train on ``id, label`` rows and score every vertex as ``id, label, held_out, score``.

    Vertices whose id is divisible by ``hold_out_every`` form the holdout set: their labels are used only for evaluation.
    """
    features = vertex_features(graph).drop("degree", "triangles")
    examples = features.join(labels.select("id", "label"), "id", "left")
    held_out = F.col("id") % hold_out_every == 0
    return train(examples.withColumn("held_out", held_out), features.drop("id").columns)


def score_vertices(graph: Graph, model: LogisticModel, *extra_cols: str) -> DataFrame:
    """Return ``id``, ``extra_cols`` from `vertex_features`, and the spam probability ``score``, for any graph."""
    return vertex_features(graph).select(
        "id", *extra_cols, model.score().alias("score")
    )
