"""Queries that train a model on the network, save it and use it for scoring.

Models are saved to scratch storage, which is deleted on application exit. The underlying jobs also accept a
persistent path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.models.logistic import TrainingResult
from wedgework.operators.events import ADD
from wedgework.operators.graph import Graph
from wedgework.plans import learning
from wedgework.plans.maintenance import store_graph
from wedgework.queries.inputs import (
    load_raw_links,
    load_network,
    load_probe_pairs,
    load_vertex_attributes,
)
from wedgework.sources.tables import read_table
from wedgework.storage.scratch import new_scratch_path


def spam_vertex_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vertex's spam probability with a model trained on structural features of the labelled vertices."""
    return _report_training(
        _train_spam(spark, data_dir, new_scratch_path(spark, "spam-model"))
    )


def rescore_spam_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edge events, rescore every vertex with the previously saved model and return old and new scores."""
    model_path = new_scratch_path(spark, "spam-model")
    old_scores = _train_spam(spark, data_dir, model_path).scored.select(
        "id", F.col("score").alias("old_score")
    )
    store = store_graph(
        load_raw_links(spark, data_dir), new_scratch_path(spark, "store")
    )
    store.merge(read_table(spark, data_dir, "edge_events"))
    new_scores = learning.score_spam(
        Graph.from_edges(store.edges().select("src", "dst")), model_path
    )
    return new_scores.join(old_scores, "id", "left").select(
        "id", "degree", "triangles", "old_score", "score"
    )


def wedge_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the change feed adds an edge between each probe's non-adjacent endpoints."""
    add_events = read_table(spark, data_dir, "edge_events").where(F.col("op") == ADD)
    model_path = new_scratch_path(spark, "closure-model")
    return _report_training(
        learning.train_closure(
            load_network(spark, data_dir),
            load_probe_pairs(spark, data_dir),
            add_events,
            model_path,
        )
    )


def vertex_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vertices into five structural roles by degree, triangle count and clustering coefficient."""
    return learning.train_roles(
        load_network(spark, data_dir), new_scratch_path(spark, "role-model")
    )


def _train_spam(spark: SparkSession, data_dir: str, model_path: str) -> TrainingResult:
    labels = load_vertex_attributes(spark, data_dir).withColumnRenamed(
        "is_spam", "label"
    )
    return learning.train_spam(load_network(spark, data_dir), labels, model_path)


def _report_training(result: TrainingResult) -> DataFrame:
    print(f"on held-out rows: {result.quality}")
    return result.scored
