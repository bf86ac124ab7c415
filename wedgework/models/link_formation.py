"""Link prediction: estimate which open wedges will close into triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.models.logistic import LogisticModel, TrainingResult, train
from wedgework.operators.graph import Graph
from wedgework.operators.link_prediction import link_scores

DEFAULT_HOLD_OUT_EVERY = 5


def pair_features(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return ``src, dst`` and structural features for the distinct non-adjacent pairs with ``src < dst``."""
    graph.require_single("pair_features")
    degree_cols = ("src_degree", "dst_degree")
    return (
        link_scores(graph, pairs)
        .where(~F.col("adjacent"))
        .select(
            "src",
            "dst",
            F.log1p("common_neighbors").alias("log_common_neighbors"),
            F.log1p("discounted").alias("log_discounted"),
            F.sqrt(F.log1p("allocation")).alias("root_log_allocation"),
            F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"),
            F.log1p(F.least(*degree_cols)).alias("log_lower_degree"),
            F.log1p(F.greatest(*degree_cols)).alias("log_higher_degree"),
        )
    )


def train_closure_model(
    graph: Graph,
    pairs: DataFrame,
    future_edges: DataFrame,
    hold_out_every: int = DEFAULT_HOLD_OUT_EVERY,
) -> TrainingResult:
    """Train a model on an earlier graph snapshot to predict which non-adjacent ``pairs`` appear in ``future_edges``.

    ``future_edges`` must be a simple edge list. The scored rows are ``src, dst, label, held_out, score``. Pairs whose
    ``dst`` is divisible by ``hold_out_every`` form the holdout set: their labels are used only for evaluation.
    """
    features = pair_features(graph, pairs)
    positives = future_edges.select("src", "dst", F.lit(True).alias("label"))
    examples = features.join(positives, ["src", "dst"], "left").withColumns(
        {
            "label": F.col("label").isNotNull(),
            "held_out": F.col("dst") % hold_out_every == 0,
        }
    )
    return train(examples, features.drop("src", "dst").columns)


def score_pairs(graph: Graph, pairs: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``src, dst, score``, the link probability that a trained model predicts for each non-adjacent pair."""
    return pair_features(graph, pairs).select(
        "src", "dst", model.score().alias("score")
    )
