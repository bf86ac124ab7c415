"""Incrementally maintained materialized views over an edge store.

A view shares its store's version numbers, and `IncrementalView.refresh` applies any versions that are still
pending. If a job fails between merging edges and updating a view, nothing is lost or double-counted:
the next refresh resumes from the view's last committed version.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, explode_rows, total
from wedgework.functions.wedges import (
    DEFAULT_BINNING,
    Binning,
    local_clustering_coefficient,
    pair_count,
    transitivity,
)
from wedgework.incremental.edge_store import EdgeStore
from wedgework.incremental.keyed_table import CounterTable
from wedgework.incremental.triangle_changes import triangle_changes
from wedgework.operators.edges import symmetrize
from wedgework.storage.scratch import SizedFrame, scratch_scope


class IncrementalView(ABC):
    """Base class for views backed by a counter table that is incremented once per store version."""

    def __init__(self, store: EdgeStore, table: CounterTable) -> None:
        self.store = store
        self.table = table

    def refresh(self, version: int | None = None) -> None:
        """Update the view to the given store version, defaulting to the latest."""
        target_version = self.store.table.version if version is None else version
        for pending_version in range(self.table.version + 1, target_version + 1):
            with scratch_scope():
                self.table.upsert(self._increments(pending_version))

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current rows."""

    @abstractmethod
    def _increments(self, version: int) -> DataFrame | SizedFrame:
        """Return one row per affected key, with the delta that ``version`` adds to each counter."""


class DegreesView(IncrementalView):
    """View of ``id, degree`` for every vertex with at least one edge. The other views build on this one."""

    def __init__(self, store: EdgeStore) -> None:
        super().__init__(store, store.counters("degrees", "id bigint", "degree"))

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("degree") > 0).drop("version")

    def updated_in(self, version: int) -> SizedFrame:
        """Return ``id, degree, degree_change`` for the endpoints of the edges changed in ``version``."""
        self.refresh(version)
        return self.table.updated_in(version)

    def _increments(self, version: int) -> DataFrame:
        endpoints_df = self.store.changes(version).frame.withColumn(
            "id", F.explode(F.array("src", "dst"))
        )
        return endpoints_df.groupBy(*self.table.keys).agg(
            F.sum("change").alias("degree")
        )


class AdjacencyView(IncrementalView):
    """View of ``id, neighbor`` with every edge in both directions, so that a vertex's neighbors are colocated."""

    def __init__(self, store: EdgeStore) -> None:
        super().__init__(
            store, store.counters("arcs", "id bigint, neighbor bigint", "present")
        )

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("present") > 0).select(*self.table.keys)

    def triangle_changes(self, version: int, degrees: SizedFrame) -> DataFrame:
        """Return the triangles added or removed in ``version``, given its `DegreesView.updated_in` rows."""
        self.refresh(version)
        return triangle_changes(self.store, version, degrees, self.table)

    def _increments(self, version: int) -> SizedFrame:
        changes = self.store.changes(version)
        arcs_df = symmetrize(changes.frame).withColumnsRenamed(
            {"src": "id", "dst": "neighbor", "change": "present"}
        )
        return changes.derive(arcs_df, 2 * changes.rows)


class WedgesPerBinView(IncrementalView):
    """View of ``bin, n_vertices, n_wedges`` for every non-empty degree bin."""

    def __init__(self, store: EdgeStore, binning: Binning = DEFAULT_BINNING) -> None:
        super().__init__(
            store, store.counters("bins", "bin bigint", "n_vertices", "n_wedges")
        )
        self._binning = binning

    def read(self) -> DataFrame:
        return self.table.read().where(F.col("n_vertices") > 0).drop("version")

    def _increments(self, version: int) -> DataFrame:
        degree, sign = F.col("degree"), F.col("sign")
        retraction = {"degree": degree - F.col("degree_change"), "sign": F.lit(-1)}
        addition = {"degree": degree, "sign": F.lit(1)}
        return (
            DegreesView(self.store)
            .updated_in(version)
            .frame.select(*self.store.by, explode_rows(retraction, addition))
            .where(degree > 0)
            .groupBy(*self.store.by, self._binning.bin_of(degree).alias("bin"))
            .agg(
                F.sum(sign).alias("n_vertices"),
                F.sum(sign * pair_count(degree)).alias("n_wedges"),
            )
        )


class VertexTrianglesView(IncrementalView):
    """View of ``id, degree, triangles, clustering`` for every vertex with at least one edge."""

    def __init__(self, store: EdgeStore) -> None:
        super().__init__(
            store,
            store.counters(
                "vertex_triangles", "id bigint", "degree", "triangles", "lost"
            ),
        )

    def read(self) -> DataFrame:
        degree = F.col("degree")
        triangles = F.col("triangles")
        clustering = local_clustering_coefficient(triangles, degree).alias("clustering")
        return (
            self.table.read()
            .where(degree > 0)
            .select(*self.table.keys, degree, triangles, clustering)
        )

    def affected(self, version: int) -> DataFrame:
        """Return ``id, triangles_before, gained, lost, triangles_after`` for vertices whose triangles changed."""
        triangles_after = F.col("triangles")
        change = F.col("triangles_change")
        lost = F.col("lost_change")
        affected_df = self.table.updated_in(version).frame.where(
            (change != 0) | (lost > 0)
        )
        return affected_df.select(
            *self.table.keys,
            (triangles_after - change).alias("triangles_before"),
            (change + lost).alias("gained"),
            lost.alias("lost"),
            triangles_after.alias("triangles_after"),
        )

    def _increments(self, version: int) -> DataFrame:
        keys = self.table.keys
        degrees = DegreesView(self.store).updated_in(version)
        vertex_changes_df = (
            AdjacencyView(self.store)
            .triangle_changes(version, degrees)
            .withColumn("id", F.explode(F.array(*"abc")))
        )
        return (
            vertex_changes_df.select(*keys, "change")
            .unionByName(degrees.frame, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                total("degree_change").alias("degree"),
                total("change").alias("triangles"),
                F.count_if(F.col("change") < 0).alias("lost"),
            )
        )


class GraphTotalsView(IncrementalView):
    """View of ``n_vertices, n_edges, n_wedges, triangles, clustering`` for each graph."""

    def __init__(self, store: EdgeStore) -> None:
        super().__init__(
            store,
            store.counters(
                "totals", "", "n_vertices", "n_edges", "n_wedges", "triangles"
            ),
        )

    def read(self) -> DataFrame:
        clustering = transitivity(F.col("triangles"), F.col("n_wedges"))
        return self.table.read().drop("version").withColumn("clustering", clustering)

    def _increments(self, version: int) -> DataFrame:
        degrees = DegreesView(self.store).updated_in(version)
        new_degree = F.col("degree")
        old_degree = F.col("degree") - F.col("degree_change")
        return (
            AdjacencyView(self.store)
            .triangle_changes(version, degrees)
            .unionByName(degrees.frame, allowMissingColumns=True)
            .groupBy(*self.store.by)
            .agg(
                (F.count_if(new_degree > 0) - F.count_if(old_degree > 0)).alias(
                    "n_vertices"
                ),
                integer_divide(total("degree_change"), 2).alias("n_edges"),
                total(pair_count(new_degree) - pair_count(old_degree)).alias(
                    "n_wedges"
                ),
                total("change").alias("triangles"),
            )
        )
