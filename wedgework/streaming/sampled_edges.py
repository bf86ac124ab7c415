"""Single-pass triangle count estimation over a stream of links, storing only a sample of the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.draws import random_integer
from wedgework.incremental.edge_store import EdgeStore
from wedgework.incremental.views import GraphTotalsView
from wedgework.operators.edges import simplify
from wedgework.operators.sampling import DEFAULT_SEED
from wedgework.sources.tables import LINK_SCHEMA
from wedgework.storage.folders import get_overwrite_writer
from wedgework.streaming.job import StreamJob


class SampledTriangleStream(StreamJob):
    """Maintains ``kept_edges, kept_triangles, estimate``, sampling edges with probability ``1 / keep_one_in``.

    Edges are sampled by a hash of their endpoints, so duplicates, direction and restarts do not affect the sample.
    A triangle is sampled only if all three of its edges are, so the estimate is the sampled triangle count times
    ``keep_one_in ** 3``. After each batch, the current result is written as JSON to ``estimates/batch=<number>``.
    """

    schema = LINK_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keep_one_in: int = 4,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(spark, path)
        self.totals = GraphTotalsView(EdgeStore(spark, path))
        self._keep_one_in = keep_one_in
        self._seed = seed

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sampled = (
            random_integer(self._keep_one_in, self._seed, "retain", "src", "dst") == 0
        )
        self.totals.store.insert(simplify(batch_df).where(is_sampled))
        self.totals.refresh()
        output_path = f"{self.path}/estimates/batch={batch_id}"
        get_overwrite_writer(self.result(), output_path).json(output_path)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            F.col("n_edges").alias("kept_edges"),
            F.col("triangles").alias("kept_triangles"),
            (F.col("triangles") * self._keep_one_in**3).alias("estimate"),
        )
