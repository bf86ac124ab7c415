"""Co-partitioning for tables of many graphs, most of which are much smaller than a partition.

Such graphs have many more wedges than edges. Each graph's edges and vertices are sent to a single *home* partition, so
its wedges are generated, checked and counted without a shuffle. Larger graphs stay distributed across all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.operators.graph import Graph, lists_in_place
from wedgework.operators.joins import get_target_parallelism
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize

# Maximum number of edges in a co-partitioned graph, and in a partition on average.
SMALL_GRAPH_EDGES = 500_000
# Graphs that fill more than this fraction of a partition are assigned round-robin, because hashing could cause skew.
_SIZABLE_SHARE = 1 / 16
_HOME = "_home"


def by_size(graph: Graph, compute: Callable[[Graph], DataFrame]) -> DataFrame:
    """Apply ``compute`` separately to small graphs (as `CopartitionedGraphs`) and large ones, and union the results."""
    if not graph.by:
        return compute(graph)
    all_small = graph.edge_table.rows <= SMALL_GRAPH_EDGES
    large, small = (
        (None, graph) if all_small else graph.split(F.col("_edges") > SMALL_GRAPH_EDGES)
    )
    if not small:
        return compute(large)
    small_result = compute(CopartitionedGraphs(small)).drop(_HOME)
    return small_result.unionByName(compute(large)) if large else small_result


class CopartitionedGraphs(Graph):
    """Graphs whose tables are all co-partitioned, so that joins and aggregations need no further shuffle.

    The partition id is the first ``by`` column. It is excluded from ``draw_keys``, so samples do not depend on it.
    """

    def __init__(self, graphs: Graph) -> None:
        n_edges = graphs.edge_table.rows
        round_robin_threshold = _SIZABLE_SHARE * SMALL_GRAPH_EDGES
        self._graphs = graphs
        self._n_homes = max(
            get_target_parallelism(graphs.spark), math.ceil(n_edges / SMALL_GRAPH_EDGES)
        )
        self._turns: ScratchTable | None = None
        if n_edges > round_robin_threshold:
            largest_first = graphs.sizes.where(
                F.col("_edges") > round_robin_threshold
            ).orderBy(F.desc("_edges"))
            self._turns = materialize(
                largest_first.select(
                    *graphs.by, F.monotonically_increasing_id().alias(_HOME)
                )
            )
        super().__init__(
            self._housed(graphs.edge_table), [_HOME, *graphs.by], graphs.binning
        )
        self.draw_keys = graphs.draw_keys
        self.degree_table = self._housed(graphs.degree_table)

    @cached_property
    def bin_table(self) -> ScratchTable:
        """The degree bins, co-partitioned with their graphs."""
        return self._housed(self._graphs.bin_table)

    def store(self, frame: DataFrame, **figures: Column) -> ScratchTable:
        """Materialize ``frame`` as a scratch table whose partitioning is restored on read."""
        stored = materialize(frame, **figures)
        return replace(stored, frame=stored.frame.repartitionById(self._n_homes, _HOME))

    def join(
        self,
        rows: DataFrame,
        table: SizedFrame,
        on: Sequence[str],
        how: str = "inner",
        **options: Any,
    ) -> DataFrame:
        """Hash join within each partition. Partition size is bounded, so the build side fits and no key is hot."""
        return rows.join(table.frame.hint("shuffle_hash"), list(on), how)

    def joins_in_place(self, table: SizedFrame, n_rows: int | None = None) -> bool:
        """Return True, since co-partitioned joins never shuffle rows."""
        return True

    def lists(
        self, rows: DataFrame, keys: Sequence[str], shared: Sequence[str] = ()
    ) -> DataFrame:
        """Collect lists within each partition."""
        return lists_in_place(rows, keys, shared)

    def regrouped(
        self, rows: DataFrame, table: SizedFrame, on: Sequence[str], n_rows: int
    ) -> DataFrame:
        """Return ``rows`` unchanged, since rows with the same key are already in the same partition."""
        return rows

    def _housed(self, table: SizedFrame) -> SizedFrame:
        rows = table.frame
        partition_key = F.xxhash64(*self._graphs.by)
        if self._turns and self._turns.rows:
            rows = rows.join(F.broadcast(self._turns.frame), self._graphs.by, "left")
            partition_key = F.coalesce(_HOME, partition_key)
        assigned = rows.withColumn(
            _HOME, F.pmod(partition_key, self._n_homes).cast("int")
        )
        return replace(table, frame=assigned.repartitionById(self._n_homes, _HOME))
