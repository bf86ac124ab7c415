"""A simple graph and the cached derived tables shared by its metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import (
    ordered_pair,
    columns_except,
    integer_divide,
    total,
)
from wedgework.functions.wedges import DEFAULT_BINNING, Binning, pair_count
from wedgework.operators.degrees import degrees, wedges_per_bin, with_degree_bin
from wedgework.operators.edges import simplify, symmetrize
from wedgework.operators.joins import (
    hot_key_threshold,
    find_hot_keys,
    lookup_join,
    prefilter_by_keys,
    sampled_hot_keys,
    should_broadcast,
    sized_join,
    estimate_num_partitions,
)
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize, measure

# Vertices with more neighbours than this count as high-degree. A dense graph has many of them.
HIGH_DEGREE_THRESHOLD = 256
# Candidate degree thresholds up to which `Graph.counting_lists` may rank vertices by id alone.
_RANK_THRESHOLDS = (8, 12, 16, 24, 32, 48, 64)


class Graph:
    """A simple graph, or a collection of graphs keyed by the non-null columns ``by``.

    Operators work per graph and return the ``by`` columns first. Edge columns other than ``by``, ``src``
    and ``dst`` are *labels*, which triangle listings report for all three edges.

    Degrees, bins and forward adjacency lists are computed lazily and cached as scratch tables. They are
    removed when the application ends, or at the end of the enclosing `scratch_scope`.
    """

    def __init__(
        self,
        edges: SizedFrame,
        by: Sequence[str] = (),
        binning: Binning = DEFAULT_BINNING,
    ) -> None:
        self.edge_table = edges
        self.by = list(by)
        self.draw_keys = list(by)
        # Number of equal-sized shards the graphs can be assigned to without splitting one. Each gets its own grid.
        self.n_shares = 1
        self.binning = binning
        self.labels = columns_except(edges.frame, *by, "src", "dst")
        self.spark = edges.frame.sparkSession
        self._forward_lists: dict[tuple[str, ...], ScratchTable] = {}
        self._counting_lists: dict[tuple[str, ...], ScratchTable] = {}

    @classmethod
    def from_links(
        cls,
        links: DataFrame | SizedFrame,
        src: str = "src",
        dst: str = "dst",
        by: Sequence[str] = (),
        binning: Binning = DEFAULT_BINNING,
    ) -> Self:
        """Build a graph from raw links, which may be directed or contain duplicates, self-loops and null endpoints."""
        return cls.from_edges(simplify(links, src, dst, by), by, binning)

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        by: Sequence[str] = (),
        binning: Binning = DEFAULT_BINNING,
    ) -> Self:
        """Build a graph from edges that are already deduplicated and satisfy ``src < dst``."""
        return cls(materialize(edges), by, binning)

    def relabeled(self, edges: DataFrame) -> Self:
        """Return a copy with new labels, reusing the degrees. ``edges`` must contain exactly this graph's edges."""
        graph = self.from_edges(edges, self.by, self.binning)
        graph.degree_table = self.degree_table
        return graph

    def use_degrees(self, stored_degrees: DataFrame) -> None:
        """Read ``id, degree`` from a stored table instead of recomputing the degrees."""
        self.degree_table = measure(
            stored_degrees.select(*self.by, "id", "degree"), **_degree_stat_columns()
        )

    def require_single(self, operation: str) -> None:
        """Raise ``ValueError`` if ``by`` is set, because ``operation`` only supports a single graph."""
        if self.by:
            raise ValueError(
                f"{operation} takes a single graph, not one for each of {self.by}"
            )

    @property
    def key_schema(self) -> str:
        """The columns ``by`` with their types, as in ``trial_id bigint, family string``."""
        return ", ".join(
            f"{name} {dtype}" for name, dtype in self.edges.select(*self.by).dtypes
        )

    @property
    def edges(self) -> DataFrame:
        """``src, dst`` and the labels, with ``src < dst``."""
        return self.edge_table.frame

    @property
    def arcs(self) -> DataFrame:
        """``id, neighbor`` and the labels, with every edge listed in both directions."""
        return symmetrize(self.edges).withColumnsRenamed(
            {"src": "id", "dst": "neighbor"}
        )

    @property
    def degrees(self) -> DataFrame:
        """``id, degree, bin`` for every vertex."""
        return with_degree_bin(self.degree_table.frame, self.binning)

    @cached_property
    def degree_table(self) -> SizedFrame:
        """``id, degree``, with the statistics ``max_degree``, ``n_high_degrees`` and ``n_centers`` (wedge centres)."""
        return materialize(degrees(self.edges, self.by), **_degree_stat_columns())

    @cached_property
    def bin_table(self) -> ScratchTable:
        """``bin, n_vertices, n_wedges`` for every non-empty bin."""
        return materialize(wedges_per_bin(self.degrees, self.by))

    @property
    def sizes(self) -> DataFrame:
        """``_vertices, _edges``: the vertex and edge counts of each graph."""
        counts = F.count("*").alias("_vertices"), integer_divide(
            F.sum("degree"), 2
        ).alias("_edges")
        return self.degree_table.frame.groupBy(*self.by).agg(*counts)

    def split(self, condition: Column) -> tuple[Graph | None, Graph | None]:
        """Split into graphs whose `sizes` match ``condition`` and the rest. Either may be None. No edges are copied."""
        degree_table = self.degree_table
        stats = {
            "n_vertices": total("_vertices"),
            "n_edges": total("_edges"),
            "largest": F.max("_edges"),
        }
        matched_sizes = materialize(self.sizes.where(condition), **stats)
        n_vertices = matched_sizes.figures["n_vertices"]
        n_edges = matched_sizes.figures["n_edges"]
        if not n_vertices:
            return None, self

        def build_subset(how: str, vertex_count: int, edge_count: int) -> Graph:
            def filter_table(table: SizedFrame, n_rows: int) -> SizedFrame:
                return table.derive(
                    lookup_join(table, matched_sizes.select(*self.by), self.by, how),
                    n_rows,
                )

            subset = Graph(
                filter_table(self.edge_table, edge_count), self.by, self.binning
            )
            # The statistics of the full degree table are upper bounds for those of any subset.
            subset.degree_table = replace(
                filter_table(degree_table, vertex_count), figures=degree_table.figures
            )
            return subset

        n_unmatched = degree_table.rows - n_vertices
        matched = (
            build_subset("left_semi", n_vertices, n_edges) if n_unmatched else self
        )
        matched.n_shares = n_edges // matched_sizes.figures["largest"]
        return matched, (
            build_subset("left_anti", n_unmatched, self.edge_table.rows - n_edges)
            if n_unmatched
            else None
        )

    @property
    def share(self) -> Column:
        """The shard index of a row's graph, from 0 to ``n_shares - 1``."""
        return F.pmod(F.xxhash64(F.lit("share"), *self.by), self.n_shares)

    def store(self, df: DataFrame, **stats: Column) -> ScratchTable:
        """Materialize a table that has the ``by`` columns and will be joined with other tables of this graph."""
        return materialize(df, **stats)

    def join(
        self,
        rows: DataFrame,
        table: SizedFrame,
        on: Sequence[str],
        how: str = "inner",
        **options: Any,
    ) -> DataFrame:
        """Join two tables of this graph using `sized_join`."""
        return sized_join(rows, table, on, how, **options)

    def joins_in_place(self, table: SizedFrame, n_rows: int | None = None) -> bool:
        """Return whether `join` can join about ``n_rows`` rows to ``table`` without shuffling them."""
        return should_broadcast(table, n_rows)

    def lists(
        self, rows: DataFrame, keys: Sequence[str], shared: Sequence[str] = ()
    ) -> DataFrame:
        """Apply `collect_sorted_lists` to rows of this graph."""
        return collect_sorted_lists(rows, keys, shared)

    def regrouped(
        self, rows: DataFrame, table: SizedFrame, on: Sequence[str], n_rows: int
    ) -> DataFrame:
        """Repartition the result of a shuffle-free `join` with ``table`` by the join key ``on``, sized for ``n_rows``.

        The table's non-key columns are dropped before the shuffle and joined back afterwards to reduce shuffle size.
        """
        pruned = rows.drop(*columns_except(table.frame, *on))
        return self.join(
            pruned.repartition(estimate_num_partitions(self.spark, n_rows), *on),
            table,
            on,
        )

    def forward_lists(self, *extra_columns: str) -> ScratchTable:
        """Return each vertex's higher-ranked neighbours in rank order, where rank is ``(degree, id)``.

        The columns are ``id``, ``degree``, the array ``neighbors`` and a parallel array for each of
        ``extra_columns``, which may name labels and ``neighbor_degrees``. A list of length n requires n vertices of
        degree at least n, so with m edges no list is longer than sqrt(2m), and hubs have the shortest lists. The
        statistics are ``n_pairs`` (total pairs within lists) and ``longest`` (maximum list length).
        """
        if extra_columns not in self._forward_lists:
            arcs = self._forward_arcs(self.with_degrees(self.edges, "src", "dst"))
            self._forward_lists[extra_columns] = self._store_lists(
                self.lists(arcs, ["id", *self.by], ["degree"]), extra_columns
            )
        return self._forward_lists[extra_columns]

    def counting_lists(self, *labels: str) -> ScratchTable:
        """Return a variant of `forward_lists` for counts and listings that do not depend on the vertex ranking.

        If the degree table is too large to broadcast, only the higher degrees are broadcast, and all other vertices
        rank below those, ordered by id. The edges are then shuffled once instead of three times, and list length is
        bounded by sqrt(2m) or the highest omitted degree. In that case every vertex has a row, even with an empty list.
        """
        if self.joins_in_place(self.degree_table):
            return self.forward_lists(*labels)
        if labels not in self._counting_lists:
            edges_with_degrees = self.attach(
                self.edges, self._ranking_degrees(), "src", "dst", how="left"
            )
            arcs = self._forward_arcs(
                edges_with_degrees.fillna(0, ["src_degree", "dst_degree"])
            )
            entries = arcs.select(
                *self.by,
                "id",
                F.col("neighbor_degrees").alias("_rank"),
                "neighbors",
                *labels,
            )
            # Encode each vertex's own degree as a negative rank so that it sorts first in its list.
            heads = self.degree_table.frame.select(
                *self.by, "id", (-F.col("degree")).alias("_rank")
            )
            lists = self.lists(
                entries.unionByName(heads, allowMissingColumns=True), ["id", *self.by]
            )
            tails = {
                name: F.slice(name, 2, F.size(name)) for name in ("neighbors", *labels)
            }
            lists = lists.withColumns({"degree": -F.get("_rank", 0), **tails})
            self._counting_lists[labels] = self._store_lists(lists, labels)
        return self._counting_lists[labels]

    def hubs(self, *vertex_columns: str) -> list[DataFrame]:
        """Return the vertices whose degree makes them hot join keys, as one DataFrame per name in ``vertex_columns``."""
        threshold = hot_key_threshold(self.spark, 2 * self.edge_table.rows)
        if self.degree_table.figures["max_degree"] <= threshold:
            return []
        join_keys = ([*self.by, F.col("id").alias(column)] for column in vertex_columns)
        return [
            find_hot_keys(self.degree_table.frame, key, F.col("degree"), threshold)
            for key in join_keys
        ]

    def attach(
        self,
        rows: DataFrame | SizedFrame,
        table: SizedFrame,
        *vertex_columns: str,
        how: str = "inner",
        n_rows: int | None = None,
    ) -> DataFrame:
        """Join each of ``vertex_columns`` to a table keyed by ``id``, adding ``<vertex_column>_<column>`` columns.

        For a plain DataFrame, the hot keys are assumed to be the hubs. Pass rows from outside the graph as a
        `SizedFrame` so that their hot keys are detected by sampling.
        """
        value_columns = columns_except(table.frame, *self.by, "id")
        joined = rows.frame if isinstance(rows, SizedFrame) else rows
        for column in vertex_columns:
            renamed = [
                F.col("id").alias(column),
                *(F.col(name).alias(f"{column}_{name}") for name in value_columns),
            ]
            lookup_table = table.select(*self.by, *renamed)
            on = [*self.by, column]
            get_hot_keys = (
                partial(sampled_hot_keys, rows, on)
                if isinstance(rows, SizedFrame)
                else partial(self.hubs, column)
            )
            joined = self.join(
                joined, lookup_table, on, how, n_rows=n_rows, hot=get_hot_keys
            )
        return joined

    def with_degrees(
        self, rows: DataFrame | SizedFrame, *vertex_columns: str, how: str = "inner"
    ) -> DataFrame:
        """Add a ``<vertex_column>_degree`` column for each of ``vertex_columns``."""
        return self.attach(rows, self.degree_table, *vertex_columns, how=how)

    def arcs_of(
        self, table: SizedFrame, *, among: DataFrame | None = None, unique: bool = True
    ) -> DataFrame:
        """Join ``table`` to the arcs on ``id``, repeating each row once per ``neighbor`` of that vertex.

        ``among`` restricts the join to a subset of `arcs`.
        """
        on = [*self.by, "id"]
        arcs = self.edge_table.derive(
            self.arcs if among is None else among, 2 * self.edge_table.rows
        )
        if not self.joins_in_place(table):
            arcs = prefilter_by_keys(arcs, table, on)
        return self.join(
            arcs.frame, table, on, hot=partial(self.hubs, "id"), unique=unique
        )

    def join_edges(
        self,
        rows: DataFrame,
        first_column: str,
        second_column: str,
        edges: SizedFrame,
        how: str,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Join about ``n_rows`` rows to ``edges`` on the unordered vertex pair ``first_column``, ``second_column``.

        Rows should be wedges or walks of this graph. Each pair then occurs about once per common
        neighbour, so only a pair of two hubs can be a hot key.
        """
        pair_columns = ("_low", "_high")
        keyed_rows = rows.select(
            "*", *ordered_pair(first_column, second_column, pair_columns)
        )
        keyed_edges = edges.derive(
            edges.frame.withColumnsRenamed(
                {"src": pair_columns[0], "dst": pair_columns[1]}
            )
        )
        joined = self.join(
            keyed_rows,
            keyed_edges,
            [*self.by, *pair_columns],
            how,
            n_rows=n_rows,
            hot=partial(self.hubs, *pair_columns),
        )
        return joined.drop(*pair_columns)

    def _ranking_degrees(self) -> SizedFrame:
        """Filter the degree table by the lowest threshold that makes it broadcastable, or return it all if none does."""
        table = self.degree_table
        for threshold in _RANK_THRESHOLDS:
            filtered = table.derive(
                table.frame.where(F.col("degree") > threshold),
                table.figures[f"n_above_{threshold}"],
            )
            if should_broadcast(filtered):
                return filtered
        return table

    def _store_lists(
        self, lists: DataFrame, extra_columns: Sequence[str]
    ) -> ScratchTable:
        return self.store(
            lists.select(*self.by, "id", "degree", "neighbors", *extra_columns),
            n_pairs=total(pair_count(F.size("neighbors"))),
            longest=F.coalesce(F.max(F.size("neighbors")), F.lit(0)),
        )

    def _forward_arcs(self, edges: DataFrame) -> DataFrame:
        return edges.select(
            *self.by,
            F.expr("if(src_degree <= dst_degree, src, dst) AS id"),
            *ordered_pair("src_degree", "dst_degree", ("degree", "neighbor_degrees")),
            F.expr("if(src_degree <= dst_degree, dst, src) AS neighbors"),
            *self.labels,
        )


def _degree_stat_columns() -> dict[str, Column]:
    return {
        "max_degree": F.expr("coalesce(max(degree), 0)"),
        "n_high_degrees": F.expr(f"count_if(degree > {HIGH_DEGREE_THRESHOLD})"),
        "n_centers": F.expr("count_if(degree >= 2)"),
        **{
            f"n_above_{threshold}": F.expr(f"count_if(degree > {threshold})")
            for threshold in _RANK_THRESHOLDS
        },
    }


def collect_sorted_lists(
    rows: DataFrame, keys: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys``, keep the ``shared`` columns and collect all others into parallel sorted arrays.

    The caller must ensure that group sizes are bounded, and should list the most selective key first. Rows are
    repartitioned before grouping, because partial aggregation would add a sort without reducing the shuffle.
    """
    return lists_in_place(rows.repartition(*keys), keys, shared)


def lists_in_place(
    rows: DataFrame, keys: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Like `collect_sorted_lists`, for rows that are already partitioned by a subset of ``keys``."""
    value_columns = columns_except(rows, *keys, *shared)
    entries = F.sort_array(F.collect_list(F.struct(*value_columns))).alias("_entries")
    lists = rows.groupBy(*keys).agg(
        entries, *(F.first(name).alias(name) for name in shared)
    )
    return lists.select(
        *keys, *shared, *(F.col("_entries")[name].alias(name) for name in value_columns)
    )
