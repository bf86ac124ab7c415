"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Each target is a marginal distribution over one column. Tokens are counted per *cell*, a combination of those
columns' values, and iterative proportional fitting (raking) adjusts a weight per cell until all marginals match.
This changes the joint distribution as little as possible. The weight is a document's sampling probability.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.functions.draws import uniform

# Raking has converged when every value's token count is within this fraction of the budget from its target.
_TARGET_TOLERANCE = 1e-9
# Raking has stalled when a sweep changes no weight by more than this. Weights above _MAX_WEIGHT have no further effect.
_STALL_TOLERANCE = 1e-13
_MAX_WEIGHT = 1e10


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to the corpus shares raised to ``exponent``: 1 keeps them, 0 makes them uniform."""

    exponent: float


# A mapping gives the weight of each value, keyed by its string form (None for nulls). Omitted values have weight 0.
Target = Mapping[str | None, float] | TemperedTarget


class UnmetTargetsWarning(UserWarning):
    """The corpus cannot meet the target shares at the requested sample size."""


class RakingConvergenceWarning(UnmetTargetsWarning):
    """Raking reached the maximum number of sweeps before converging."""


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``cells`` has ``cell`` (the values of ``dimensions`` in order), ``tokens`` and ``probability``.

    ``gap`` is the largest difference between a value's expected tokens and its target, as a fraction of the budget,
    after ``sweeps`` iterations.
    """

    dimensions: tuple[str, ...]
    cells: pa.Table
    gap: float
    sweeps: int


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    tokens: Column,
    token_share: float,
    max_cells: int = 250_000,
    max_sweeps: int = 10_000,
) -> Mixture:
    """Fit sampling probabilities that keep ``token_share`` of all ``tokens`` and match ``targets`` for each column.

    Null is treated as a regular value. Null and negative token counts become 0, and the weight of a value with no
    tokens is redistributed to the others. Probabilities are capped at 1: a value with too few tokens is kept in full,
    and an `UnmetTargetsWarning` reports the gap. If raking is cut off by ``max_sweeps``, a `RakingConvergenceWarning`
    is issued instead, however close it came. Empty input yields no cells.

    Spark aggregates the rows. Only the cells are raked on the driver, so more than ``max_cells`` raises an error.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a target, and a token_share above 0 and up to 1"
        )
    doc_tokens = docs.select(
        _cell_key(targets).alias("cell"),
        F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    cells = (
        doc_tokens.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .orderBy("cell")
        .limit(max_cells + 1)
        .toArrow()
    )
    if cells.num_rows > max_cells:
        raise ValueError(
            f"{', '.join(targets)} make more than {max_cells} cells; pool their rare values"
        )

    cell_tokens = cells["tokens"].to_numpy().astype(float)
    cell_keys = cells["cell"].to_pylist()
    budget = token_share * cell_tokens.sum()
    marginals = [
        _compute_marginal([key[i] for key in cell_keys], cell_tokens, target, budget)
        for i, target in enumerate(targets.values())
    ]
    for sweeps, probabilities in enumerate(
        _rake(cell_tokens, marginals, token_share), 1
    ):
        residuals = (
            np.bincount(codes, cell_tokens * probabilities, len(target_tokens))
            - target_tokens
            for codes, target_tokens in marginals
        )
        gap = (
            float(max(np.abs(residual).max() for residual in residuals) / budget)
            if budget
            else 0.0
        )
        if gap <= _TARGET_TOLERANCE or sweeps >= max_sweeps:
            break
    if gap > _TARGET_TOLERANCE:
        warning_cls = (
            RakingConvergenceWarning if sweeps >= max_sweeps else UnmetTargetsWarning
        )
        warnings.warn(
            warning_cls(f"after {sweeps} sweeps a share is {gap:.2g} off its target"),
            stacklevel=2,
        )
    return Mixture(
        tuple(targets),
        cells.append_column("probability", pa.array(probabilities)),
        gap,
        sweeps,
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample each row with its cell's probability, and add or replace the ``probability`` column.

    Sampling hashes ``doc_id`` and ``text``, so it is deterministic across runs and duplicate rows. Rows whose
    cell is not in the mixture are dropped. No shuffle is required.
    """
    cell_probabilities = docs.sparkSession.createDataFrame(
        mixture.cells.select(["cell", "probability"])
    )
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        with_pushdown_barrier(cell=_cell_key(mixture.dimensions)),
    )
    draw = uniform(seed, "mixture", "doc.doc_id", "doc.text")
    sampled = keyed_docs.join(F.broadcast(cell_probabilities), "cell").where(
        draw < F.col("probability")
    )
    return sampled.select(
        F.col("doc").withField("probability", F.col("probability")).alias("doc")
    ).select("doc.*")


def _cell_key(dimensions: Sequence[str] | Mapping[str, Target]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in dimensions))


def _compute_marginal(
    cell_values: list[str | None],
    cell_tokens: np.ndarray,
    target: Target,
    budget: float,
) -> tuple[np.ndarray, ...]:
    """Return the integer code of each cell's value in one dimension, and the target token count per value."""
    value_to_code = {
        value: code for code, value in enumerate(dict.fromkeys(cell_values))
    }
    codes = np.array([value_to_code[value] for value in cell_values], np.int64)
    available_tokens = np.bincount(codes, cell_tokens, len(value_to_code))
    if isinstance(target, TemperedTarget):
        weights = np.maximum(available_tokens, 1) ** target.exponent
    elif all(0 <= weight < math.inf for weight in target.values()):
        weights = np.array([target.get(value, 0.0) for value in value_to_code])
    else:
        raise ValueError("target weights must be finite and not negative")
    weights = np.where(available_tokens > 0, weights, 0.0)
    return codes, budget * weights / (weights.sum() or 1)


def _rake(
    cell_tokens: np.ndarray,
    marginals: Sequence[tuple[np.ndarray, ...]],
    initial_weight: float,
) -> Iterator[np.ndarray]:
    """Yield the probabilities after each sweep over the marginals, until the weights stop changing.

    A sweep rescales the weights to each marginal in turn. Weights may exceed 1, but are clipped to 1 as probabilities.
    """
    weights = np.full(len(cell_tokens), initial_weight, float)
    prev_weights = None
    while prev_weights is None or not np.allclose(
        weights, prev_weights, rtol=_STALL_TOLERANCE, atol=_STALL_TOLERANCE
    ):
        prev_weights = weights
        for codes, target_tokens in reversed(marginals):
            expected_tokens = np.bincount(
                codes, cell_tokens * np.minimum(weights, 1), len(target_tokens)
            )
            factors = np.divide(
                target_tokens,
                expected_tokens,
                out=np.zeros(len(target_tokens)),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        yield np.minimum(weights, 1)
