"""Connected components by iterative graph contraction.

In each iteration every vertex points to its first neighbor in a new random order, and vertices whose pointers
lead to the same vertex are merged. A star collapses in one iteration and a path shrinks to under a third, so the
number of iterations is logarithmic in the graph size, regardless of diameter, and each runs on a smaller graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.draws import random_bits
from wedgework.operators.edges import simplify, symmetrize
from wedgework.operators.joins import lookup_join, sampled_hot_keys, sized_join
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize


def connected_components(edges: SizedFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``id, component`` for every edge endpoint, where ``component`` is the smallest reachable id."""
    labels = component_labels(edges, by)
    keys = [*by, "label"]
    component_ids = materialize(
        labels.frame.groupBy(*keys).agg(F.min("id").alias("component"))
    )
    return lookup_join(labels, component_ids, keys).select(*by, "id", "component")


def find_reachable_vertices(
    edges: SizedFrame, sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``id`` values of ``sources`` and of all vertices reachable from them."""
    labels = component_labels(edges, by)
    keys = [*by, "label"]
    source_labels = materialize(
        labels.frame.join(sources, [*by, "id"], "left_semi").select(*keys).distinct()
    )
    reachable = lookup_join(labels, source_labels, keys, "left_semi")
    return reachable.select(*by, "id").unionByName(sources.select(*by, "id")).distinct()


def component_labels(edges: SizedFrame, by: Sequence[str] = ()) -> SizedFrame:
    """Return ``id, label`` for every edge endpoint, where ``label`` is an arbitrary vertex id of its component.

    ``edges`` must be cheap to rescan. It may contain duplicates and edges in either direction.
    """
    levels: list[ScratchTable] = []
    remaining = edges
    while not levels or remaining.rows:
        levels.append(_contract_neighbors(remaining, by, seed=len(levels)))
        contracted = materialize(
            simplify(_relabel(remaining, levels[-1], by, "src", "dst"), by=by)
        )
        if remaining is not edges:
            remaining.release()
        remaining = contracted
    remaining.release()

    # Compose the label mappings from smallest to largest, so the full vertex table is joined only once.
    labels = levels.pop()
    for level in reversed(levels):
        labels = level.derive(_relabel(level, labels, by, "label"))
    return materialize(labels.frame)


def _contract_neighbors(
    edges: SizedFrame, by: Sequence[str], seed: int
) -> ScratchTable:
    """Return ``id, label``, where ``label`` is the vertex two or three hops away that is first in the random order.

    Every pointer chain ends in a cycle of two vertices, and this rule picks the same one regardless of where the
    chain enters the cycle.
    """
    random_rank = partial(random_bits, seed, "contraction")
    arcs = symmetrize(edges.frame.select(*by, "src", "dst"))
    first_neighbor = F.min_by("dst", random_rank("dst")).alias("label")
    pointers = materialize(
        arcs.groupBy(*by, F.col("src").alias("id")).agg(first_neighbor)
    )

    two_hops = _relabel(
        pointers.select("*", F.col("label").alias("onward")), pointers, by, "onward"
    )
    min_rank_label = F.when(
        random_rank("onward") < random_rank("label"), F.col("onward")
    ).otherwise(F.col("label"))
    shortcuts = pointers.derive(two_hops.withColumn("label", min_rank_label))
    labels = materialize(_relabel(pointers, shortcuts, by, "label"))
    pointers.release()
    return labels


def _relabel(
    table: SizedFrame, labels: SizedFrame, by: Sequence[str], *columns: str
) -> DataFrame:
    """Replace the vertex id in each of ``columns`` with its label, if it has one.

    The original values are kept until all joins are done, because salting cannot split rows that have become identical.
    """
    joined = table.frame
    new_names = {column: f"new_{column}" for column in columns}
    for column, new_name in new_names.items():
        join_keys = [*by, column]
        lookup = labels.select(
            *by, F.col("id").alias(column), F.col("label").alias(new_name)
        )
        get_hot_keys = partial(sampled_hot_keys, table, join_keys)
        joined = sized_join(
            joined,
            lookup,
            join_keys,
            "left",
            n_rows=len(columns) * table.rows,
            hot=get_hot_keys,
        )
    replacements = {
        column: F.coalesce(new_name, column) for column, new_name in new_names.items()
    }
    return joined.withColumns(replacements).drop(*new_names.values())
