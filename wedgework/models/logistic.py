"""Logistic regression models, fitted with MLlib, saved as plain weights and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.models.saving import JsonPersistenceMixin
from wedgework.storage.scratch import materialize

# L2 penalty, divided by the training row count. It only matters for tiny or separable training sets.
_REGULARIZATION_ROWS = 1.0
# Round weights to this many decimals to remove floating-point noise caused by summation order.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel(JsonPersistenceMixin):
    """Models the log-odds of a label as a weighted sum of named feature columns."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the predicted probability of the positive class.

        Features are cast to single precision to remove floating-point noise caused by summation order.
        """
        terms = (
            F.col(name).cast("float").cast("double") * weight
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class EvaluationMetrics(JsonPersistenceMixin):
    """Model metrics on the labelled holdout set. ``auc`` is None unless both classes are present."""

    n_rows: int
    true_share: float | None
    mean_score: float | None
    auc: float | None


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its holdout metrics, and all input rows with their ``score``."""

    model: LogisticModel
    quality: EvaluationMetrics
    scored: DataFrame

    def save(self, path: str) -> None:
        """Write the ``model`` and ``quality`` directories under ``path``."""
        self.model.save(self.scored.sparkSession, f"{path}/model")
        self.quality.save(self.scored.sparkSession, f"{path}/quality")


def train(examples: DataFrame, feature_cols: Sequence[str]) -> TrainingResult:
    """Fit on the rows that have a ``label`` and are not ``held_out``, then score all rows."""
    label = F.col("label")
    held_out = F.col("held_out")
    materialized = materialize(
        examples,
        n_true=F.count_if(~held_out & label),
        n_false=F.count_if(~held_out & ~label),
    )
    has_label = label.isNotNull()
    model = _fit(
        materialized.frame.where(has_label & ~held_out),
        feature_cols,
        **materialized.figures,
    )
    scored_df = materialized.frame.withColumn("score", model.score()).drop(
        *feature_cols
    )
    return TrainingResult(
        model, _evaluate(scored_df.where(has_label & held_out)), scored_df
    )


def _fit(
    rows: DataFrame, feature_cols: Sequence[str], n_true: int, n_false: int
) -> LogisticModel:
    if not (n_true and n_false):
        return LogisticModel(math.log((n_true + 1) / (n_false + 1)), {})
    vectors = rows.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col("label").cast("double"),
    )
    glm_model = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION_ROWS / (n_true + n_false)
    ).fit(vectors)
    weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in glm_model.coefficients.toArray()
    )
    return LogisticModel(
        round(glm_model.intercept, _WEIGHT_DECIMALS), dict(zip(feature_cols, weights))
    )


def _evaluate(scored_df: DataFrame) -> EvaluationMetrics:
    predictions = scored_df.select("score", F.col("label").cast("double"))
    n_rows, positive_rate, mean_score = predictions.agg(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(predictions) if n_rows and 0 < positive_rate < 1 else None
    return EvaluationMetrics(n_rows, positive_rate, mean_score, auc)
