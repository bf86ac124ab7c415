"""Hard negative mining: find rows with a different label that score just below an anchor's positives.

Vectors are quantized to integers, so scores are exact and reproducible across machines. Candidates are sorted by label
and `bearing`, then split into equal-sized chunks regardless of label skew, and each chunk is indexed as a `CoverTree`.
Each tree therefore holds large parts of a few clusters, however many the table has, and can prune each cluster as a
whole. The trees are materialized once. Each task searches one tree group (``grove``) for one ``block`` of anchors,
using the results from earlier trees to prune later ones. A task emits only its top-k rows per score window.

The forest is searched in two passes. The first finds positives in the tree groups that contain the anchor's label. The
second finds negatives in all tree groups, within a score window below each positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide
from wedgework.llm.batches import to_padded_matrix
from wedgework.llm.cover_tree import MAX_SCORE, NO_SCORE, CoverTree, SearchState
from wedgework.llm.ordering import with_prefix_sums
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, materialize

# Maximum numbers of anchors and score windows in one tree search batch.
_ANCHORS_AT_ONCE, _WINDOWS_AT_ONCE = 512, 4096
# Slice length and maximum number of slices for the `bearing` sort key, which has one digit per slice.
_SLICE_COMPONENTS, _BEARING_SLICES = 8, 16

_NODE_ARRAYS = ("centre", "radius", "first_child")
_TREE_SCHEMA = (
    "grove bigint, ids array<bigint>, labels array<string>, vectors array<array<bigint>>, "
    "centre array<bigint>, radius array<double>, first_child array<bigint>"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting positives and negatives. Each vector component x is quantized to ``floor(scale * x)``.

    Each anchor gets up to ``n_positives`` positives. Each positive gets up to ``n_negatives`` negatives that score
    between ``least_percent`` and ``most_percent`` of its score, so a positive that scores below zero gets none.
    """

    n_positives: int = 5
    n_negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256


@dataclass(frozen=True)
class ForestConfig:
    """Settings for partitioning the search. They affect performance but not the result.

    Each tree holds ``tree_rows`` candidates, and each ball holds more than ``leaf_rows``. A task searches up to
    ``grove_trees`` trees for ``block_anchors`` anchors. The defaults use about 0.6 MB of task memory per dimension.
    """

    tree_rows: int = 2048
    leaf_rows: int = 16
    grove_trees: int = 16
    block_anchors: int = 8192


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Mine hard negatives for the ``is_anchor`` rows of a ``vec_id, embedding, label`` table.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Scores are inner products
    with the anchor, ranked in descending order with ties broken by the smaller id. Positives have the anchor's label
    and a different id. Negatives have a different label, and ``rank`` numbers them from 1. The result is identical to
    a brute-force comparison of every anchor with every row.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Scaled components and
    scores are clamped to the 64-bit range. Shorter or empty vectors are zero-padded. Duplicate rows count separately,
    other columns are ignored, and empty input returns no rows.
    """
    if min(mining.n_positives, mining.n_negatives, *vars(forest).values()) < 1:
        raise ValueError(
            "the numbers of positives and negatives and the sizes of the forest must be positive"
        )
    candidates = _rank_candidates(vectors, is_anchor, mining.scale)

    # Use smaller tree groups if there would otherwise be fewer tasks than cores.
    n_tree_searches = math.ceil(candidates.rows / forest.tree_rows) * math.ceil(
        candidates.figures["anchors"] / forest.block_anchors
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    rows_per_group = forest.tree_rows * min(
        max(n_tree_searches // n_cores, 1), forest.grove_trees
    )
    assigned = candidates.frame.withColumn(
        "grove", integer_divide(F.col("row"), rows_per_group)
    )
    chunks = assigned.select(
        integer_divide(F.col("row"), forest.tree_rows).alias("tree"),
        "grove",
        "vec_id",
        "label",
        "vector",
    )
    leaf_rows = forest.leaf_rows
    trees = materialize(
        chunks.groupBy("tree").applyInArrow(
            lambda chunk: _build_tree(leaf_rows, chunk), _TREE_SCHEMA
        )
    ).frame

    label_ranges = materialize(
        assigned.groupBy("label").agg(
            F.min("grove").alias("first"), F.max("grove").alias("last")
        )
    )
    block = integer_divide(F.col("anchor"), forest.block_anchors).alias("block")
    anchors = materialize(
        candidates.frame.where("is_anchor").select(
            "anchor", block, "vec_id", "label", "vector"
        )
    )
    candidates.release()

    unbounded_windows = F.array(_score_window(F.lit(-MAX_SCORE), F.lit(MAX_SCORE)))
    positive_queries = lookup_join(anchors, label_ranges, ["label"]).withColumn(
        "windows", unbounded_windows
    )
    positives = _top_k_in_windows(
        trees, positive_queries, mining.n_positives, same_label=True
    )
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "found_id", "score"))
    ).alias("positives")
    anchor_positives = materialize(
        anchors.frame.join(positives.groupBy("anchor").agg(sorted_positives), "anchor")
    ).frame

    negative_windows = F.transform(
        "positives", lambda positive: _negative_score_window(positive.score, mining)
    )
    negative_queries = anchor_positives.withColumns(
        {
            "first": F.lit(0),
            "last": F.lit((candidates.rows - 1) // rows_per_group),
            "windows": negative_windows,
        }
    )
    negatives = _top_k_in_windows(
        trees, negative_queries, mining.n_negatives, same_label=False
    )
    positive = F.col("positives")[F.col("window")]
    return negatives.join(
        anchor_positives.select("anchor", "vec_id", "positives"), "anchor"
    ).select(
        F.col("vec_id").alias("anchor_id"),
        positive.found_id.alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        positive.score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def bearing(vector: Column | str) -> Column:
    """Return a locality-sensitive sort key for vector direction, built by concatenating the argmax of each slice."""
    starts = range(1, _BEARING_SLICES * _SLICE_COMPONENTS, _SLICE_COMPONENTS)
    slices = (F.slice(vector, start, _SLICE_COMPONENTS) for start in starts)
    return F.concat_ws(
        "",
        *(F.array_position(subvector, F.array_max(subvector)) for subvector in slices),
    )


def _rank_candidates(vectors: DataFrame, is_anchor: Column, scale: int) -> SizedFrame:
    """Return the valid rows with a quantized ``vector`` and sort-order indices: ``row`` overall, ``anchor`` among anchors."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_rows = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.transform(
            "embedding", lambda value: F.floor(value.cast("double") * scale)
        ).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    sort_keys = ["label", "bearing", "vec_id"]
    increments = {"row": F.lit(1), "anchor": F.col("is_anchor").cast("int")}
    ranked = with_prefix_sums(
        valid_rows.withColumn("bearing", bearing("vector")), sort_keys, **increments
    )
    return materialize(ranked.drop("bearing"), anchors=F.count_if("is_anchor"))


def _score_window(low: Column, high: Column) -> Column:
    low, high = (
        F.greatest(F.least(bound, F.lit(MAX_SCORE)), F.lit(-MAX_SCORE)).cast("long")
        for bound in (low, high)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def _negative_score_window(score: Column, mining: MiningConfig) -> Column:
    """Return the integer range between the configured percentages of ``score``. Decimals avoid rounding and overflow."""
    one_percent = score.cast("decimal(20, 0)") / 100
    return _score_window(
        F.ceil(one_percent * mining.least_percent),
        F.floor(one_percent * mining.most_percent),
    )


def _top_k_in_windows(
    trees: DataFrame, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows per score window as ``anchor, window, found_id, score, rank``.

    Each anchor searches the tree groups ``first`` through ``last``.
    """
    group_id = F.explode(F.sequence(F.col("first").cast("long"), "last")).alias("grove")
    queries = anchors.select(
        "block", group_id, "anchor", "vec_id", "label", "vector", "windows"
    )
    block_ranges = anchors.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    block_trees = trees.join(
        block_ranges.select(F.col("block").alias("visitor"), group_id), "grove"
    )
    cogrouped = queries.groupBy("block", "grove").cogroup(
        block_trees.groupBy("visitor", "grove")
    )
    local_top_k = cogrouped.applyInArrow(
        lambda block, tree_group: _search_tree_group(k, same_label, block, tree_group),
        "anchor bigint, window int, found_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    )
    return local_top_k.withColumn("rank", rank).where(F.col("rank") <= k)


def _build_tree(leaf_rows: int, chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("vec_id").combine_chunks()
    ids, labels, vectors = (
        chunk[name].chunk(0) for name in ("vec_id", "label", "vector")
    )
    tree = CoverTree.build(
        ids.to_numpy(), to_padded_matrix(vectors, _widest(vectors), np.int64), leaf_rows
    )
    arrays = {"ids": ids, "labels": labels, "vectors": vectors} | {
        name: getattr(tree, name) for name in _NODE_ARRAYS
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"grove": chunk["grove"][:1], **list_columns})


def _search_tree_group(
    k: int, same_label: bool, block: pa.Table, tree_group: pa.Table
) -> pa.Table:
    output_fields = {
        "anchor": pa.int64(),
        "window": pa.int32(),
        "found_id": pa.int64(),
        "score": pa.int64(),
    }
    if not len(block):
        return pa.schema(output_fields).empty_table()
    windows = block["windows"].combine_chunks()
    labels = block["label"].combine_chunks().dictionary_encode()
    anchor_idx = pc.list_parent_indices(windows).to_numpy()
    low, high = (bound.to_numpy() for bound in windows.flatten().flatten())
    width = max(
        _widest(block["vector"]), _widest(pc.list_flatten(tree_group["vectors"]))
    )
    vectors = to_padded_matrix(block["vector"].combine_chunks(), width, np.int64)
    anchor_ids = block["vec_id"].to_numpy()

    batch_size = min(
        _ANCHORS_AT_ONCE * math.ceil(len(anchor_idx) / len(block)), _WINDOWS_AT_ONCE
    )
    batches = np.split(
        np.arange(len(anchor_idx)), range(batch_size, len(anchor_idx), batch_size)
    )
    searches = [
        SearchState.start(vectors[anchor_idx[batch]], low[batch], high[batch], k)
        for batch in batches
    ]
    for tree_idx in range(len(tree_group)):
        ids, *node_arrays = (
            tree_group[name][tree_idx].values.to_numpy()
            for name in ("ids", *_NODE_ARRAYS)
        )
        tree = CoverTree(
            ids,
            to_padded_matrix(tree_group["vectors"][tree_idx].values, width, np.int64),
            *node_arrays,
        )
        point_labels = (
            pc.index_in(tree_group["labels"][tree_idx].values, labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        for batch, search in zip(batches, searches):
            query_labels, query_ids = (
                labels.indices.to_numpy()[anchor_idx[batch]],
                anchor_ids[anchor_idx[batch]],
            )

            def is_eligible(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
                labels_match = query_labels[queries, None] == point_labels[points]
                return (
                    labels_match & (query_ids[queries, None] != ids[points])
                    if same_label
                    else ~labels_match
                )

            tree.descend(search, is_eligible)

    scores = np.vstack([state.scores for state in searches])
    found_ids = np.vstack([state.ids for state in searches])
    query_idx, rank_idx = np.nonzero(scores != NO_SCORE)
    window_idx = query_idx - np.searchsorted(anchor_idx, anchor_idx[query_idx])
    columns = (
        block["anchor"].to_numpy()[anchor_idx[query_idx]],
        window_idx,
        found_ids[query_idx, rank_idx],
        scores[query_idx, rank_idx],
    )
    return pa.table(list(columns), schema=pa.schema(output_fields))


def _widest(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()
