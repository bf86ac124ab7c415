"""Streaming jobs that consume a change feed of edge additions and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.incremental.edge_store import EdgeStore
from wedgework.incremental.views import (
    GraphTotalsView,
    VertexTrianglesView,
    IncrementalView,
    WedgesPerBinView,
)
from wedgework.operators.edges import simplify
from wedgework.operators.events import get_additions_with_day
from wedgework.sources.tables import EVENT_SCHEMA
from wedgework.storage.scratch import SizedFrame
from wedgework.streaming.job import StreamJob


class ViewStream(StreamJob):
    """Merges each micro-batch of change events into a view's edge store, then refreshes the view."""

    schema = EVENT_SCHEMA

    def __init__(self, view: IncrementalView) -> None:
        super().__init__(view.store.spark, view.store.path)
        self.view = view

    def load(self, links: DataFrame | SizedFrame) -> None:
        """Load an initial graph snapshot. Change events take precedence, whether they arrive before or after it."""
        self.view.store.insert(simplify(links, by=self.view.store.by))
        self.view.refresh()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.view.store.merge(batch_df)
        self.view.refresh()

    def result(self) -> DataFrame:
        return self.view.read()


class WedgesPerBinStream(ViewStream):
    """Maintains vertex degrees, and ``bin, n_vertices, n_wedges`` for each non-empty bin."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(WedgesPerBinView(EdgeStore(spark, path)))


class VertexTriangleStream(ViewStream):
    """Maintains ``id, degree, triangles, clustering`` for each vertex."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(VertexTrianglesView(EdgeStore(spark, path)))


class DailyClusteringStream(ViewStream):
    """Maintains ``day, n_vertices, n_edges, n_wedges, triangles, clustering`` for the links added each day.

    Days are based on event time, so late data updates previously written days. Removals are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(GraphTotalsView(EdgeStore(spark, path, by="day date")))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.view.store.insert(get_additions_with_day(batch_df).distinct())
        self.view.refresh()
