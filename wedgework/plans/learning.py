"""Jobs that train and persist models, and jobs that score any graph with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wedgework.models import link_formation, roles, spam
from wedgework.models.logistic import LogisticModel, TrainingResult
from wedgework.operators.edges import simplify
from wedgework.operators.graph import Graph
from wedgework.operators.triangles import local_clustering


def train_spam(graph: Graph, labels: DataFrame, path: str) -> TrainingResult:
    """Train a spam classifier on ``id, label`` rows, and save the model and its holdout metrics under ``path``."""
    result = spam.train_spam_model(graph, labels)
    result.save(path)
    return result


def score_spam(graph: Graph, path: str) -> DataFrame:
    """Return ``id, degree, triangles, score`` for every vertex, using the `train_spam` model. No labels are read."""
    return spam.score_vertices(
        graph, LogisticModel.load(graph.spark, f"{path}/model"), "degree", "triangles"
    )


def train_closure(
    graph: Graph, pairs: DataFrame, later_links: DataFrame, path: str
) -> TrainingResult:
    """Train a model to predict which unlinked ``pairs`` appear in ``later_links``, and save it with its metrics."""
    result = link_formation.train_closure_model(
        graph, simplify(pairs), simplify(later_links)
    )
    result.save(path)
    return result


def score_closure(graph: Graph, pairs: DataFrame, path: str) -> DataFrame:
    """Return ``src, dst, score`` for the unlinked ``pairs``, using the model saved by `train_closure`."""
    return link_formation.score_pairs(
        graph, simplify(pairs), LogisticModel.load(graph.spark, f"{path}/model")
    )


def train_roles(graph: Graph, path: str) -> DataFrame:
    """Train a structural role model, save it under ``path``, and return ``id, degree, triangles, role``."""
    model, vertices = roles.learn_roles(graph)
    model.save(graph.spark, f"{path}/model")
    return vertices


def score_roles(graph: Graph, path: str) -> DataFrame:
    """Return ``id, degree, triangles, role`` for every vertex, using the model saved by `train_roles`."""
    model = roles.RoleModel.load(graph.spark, f"{path}/model")
    return local_clustering(graph).drop("clustering").withColumn("role", model.role())
