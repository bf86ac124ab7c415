"""Batch jobs that maintain a stored graph and its triangle counts."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame

from wedgework.incremental.edge_store import EdgeStore
from wedgework.incremental.views import VertexTrianglesView
from wedgework.operators.edges import simplify
from wedgework.operators.events import rejected_events
from wedgework.storage.folders import get_overwrite_writer
from wedgework.storage.scratch import SizedFrame


def store_graph(links: DataFrame | SizedFrame, path: str) -> EdgeStore:
    """Convert raw links to a simple graph and load it into the edge store at ``path``."""
    edges = simplify(links)
    store = EdgeStore(edges.sparkSession, path)
    store.insert(edges)
    return store


def merge_batch(store: EdgeStore, events: DataFrame, batch_name: str) -> int:
    """Merge a batch of change events and return the new version. The merge is idempotent.

    Invalid events are written, with the rejection reason, to ``rejected/batch=<batch_name>`` under the store's path.
    """
    rejected_path = f"{store.path}/rejected/batch={quote(batch_name, safe='')}"
    get_overwrite_writer(rejected_events(events), rejected_path).parquet(rejected_path)
    return store.merge(events)


def update_vertex_triangles(store: EdgeStore, events: DataFrame) -> DataFrame:
    """Merge change events, upsert the stored triangle counts, and return the vertices whose triangles changed.

    The counts are computed first if the store has none yet. The result has columns ``id, triangles_before, gained,
    lost, triangles_after``.
    """
    triangles_view = VertexTrianglesView(store)
    triangles_view.refresh()
    version = store.merge(events)
    triangles_view.refresh()
    return triangles_view.affected(version)
