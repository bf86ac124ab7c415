"""Discover structural roles, such as leaves, brokers and clique members, with k-means on degree and triangle count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.wedges import local_clustering_coefficient
from wedgework.models.saving import JsonPersistenceMixin
from wedgework.operators.graph import Graph
from wedgework.operators.ranges import repeat_rows
from wedgework.operators.sampling import DEFAULT_SEED
from wedgework.operators.triangles import local_clustering
from wedgework.storage.scratch import SizedFrame, materialize

_POINTS_PER_TASK = 50_000
_MIN_TASKS = 2
# High-weight points are split into replicas, averaging about this many per point.
_PIECES_PER_POINT = 10
_MAX_ITERATIONS = 1000
# Round parameters to this many decimals to remove floating-point noise caused by summation order.
_DECIMALS = 8


@dataclass(frozen=True)
class RoleModel(JsonPersistenceMixin):
    """Scaling parameters for ln(degree), ln(1 + triangles) and local clustering, plus each role's scaled centroid."""

    means: Sequence[float]
    deviations: Sequence[float]
    role_means: Sequence[Sequence[float]] = ((0.0, 0.0, 0.0),)

    def scaled_features(self) -> list[Column]:
        """Return standardised features derived from ``degree`` and ``triangles``. Zero-variance features become 0."""
        feature_stats = zip(_feature_columns(), self.means, self.deviations)
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in feature_stats
        ]

    def role(self) -> Column:
        """Return the index of the role with the nearest centroid."""
        features = self.scaled_features()
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.role_means
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def learn_roles(
    graph: Graph, n_roles: int = 5, n_starts: int = 4, seed: int = DEFAULT_SEED
) -> tuple[RoleModel, DataFrame]:
    """Fit a role model and return it with ``id, degree, triangles, role`` for every vertex.

    Roles are numbered by ascending mean degree. Vertices with the same degree and triangle count are aggregated into
    one weighted point, so k-means runs on a table far smaller than the graph. The best of ``n_starts`` fits is kept.
    """
    graph.require_single("learn_roles")
    vertices = materialize(
        local_clustering(graph).drop("clustering"),
        means=F.struct(*map(F.avg, _feature_columns())),
        deviations=F.struct(*map(F.stddev_pop, _feature_columns())),
    )
    model = RoleModel(
        _round_values(vertices.figures["means"]),
        _round_values(vertices.figures["deviations"]),
    )
    points = materialize(vertices.frame.groupBy("degree", "triangles").count())
    if points.rows > 1:
        vectors = _build_weighted_vectors(points, vertices.rows, model)
        centroids = _fit_best_centroids(
            vectors, min(n_roles, points.rows), range(seed, seed + n_starts)
        )
        model = replace(model, role_means=centroids)
    return model, vertices.frame.withColumn("role", model.role())


def _build_weighted_vectors(
    points: SizedFrame, n_vertices: int, model: RoleModel
) -> DataFrame:
    """Return ``features, weight`` rows whose weights sum to 1.

    K-means initialization ignores weights, so high-weight points are split into replicas of similar weight. It is
    also sensitive to partitioning and row order, so both are made deterministic.
    """
    weight = F.col("count") / n_vertices
    n_replicas = F.ceil(weight * (_PIECES_PER_POINT * points.rows))
    features = array_to_vector(F.array(*model.scaled_features()))
    return (
        repeat_rows(points.frame, n_replicas, "piece")
        .repartition(
            max(_MIN_TASKS, points.rows // _POINTS_PER_TASK),
            "degree",
            "triangles",
            "piece",
        )
        .sortWithinPartitions("degree", "triangles")
        .select(features.alias("features"), (weight / n_replicas).alias("weight"))
    )


def _fit_best_centroids(
    vectors: DataFrame, k: int, seeds: Sequence[int]
) -> list[list[float]]:
    """Fit once per seed and return the lowest-cost centroids. Each fit is many small jobs, so they run concurrently."""

    @inheritable_thread_target(vectors.sparkSession)
    def fit(seed: int) -> tuple[list[float], list[list[float]]]:
        model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=_MAX_ITERATIONS).fit(
            vectors
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means has not converged in {_MAX_ITERATIONS} iterations; try another seed"
            )
        return _round_values([model.summary.trainingCost]), sorted(
            map(_round_values, model.clusterCenters())
        )

    with ThreadPoolExecutor(len(seeds)) as pool:
        _, centroids = min(pool.map(fit, seeds))
    return centroids


def _feature_columns() -> list[Column]:
    degree = F.col("degree")
    triangles = F.col("triangles")
    return [
        F.ln(degree),
        F.log1p(triangles),
        F.coalesce(local_clustering_coefficient(triangles, degree), F.lit(0.0)),
    ]


def _round_values(values: Iterable[float | None]) -> list[float]:
    return [round(float(value or 0), _DECIMALS) for value in values]
