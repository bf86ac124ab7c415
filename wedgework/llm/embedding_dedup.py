"""Near-duplicate detection for embeddings using spherical k-means cells.

Identical vectors are deduplicated first, and each distinct vector is assigned to a few cells of a `CellIndex`. Vectors
in a cell are compared with blocked matrix multiplication, and large cells are split into tiles to spread them across
tasks. A pair that shares several cells is counted only in the lowest-numbered one. Pairs within a core are counted
without being compared, so runtime and shuffle size scale linearly with the number of rows and probes, even when one
dense cluster makes up much of the table.

Only a vector's *sketch*, an int8-quantized copy, is shuffled to all of its cells. The full vector is sent only to
tiles where the sketch has a candidate match. This prefilter allows for the worst-case quantization error, so it never
drops a link.

Every link outside a core is verified in double precision, so none falls below the threshold. Pairs that share no cell
are missed, and `measure_link_recall` measures how often that happens. Both that function and an exhaustive index use
the *full-scan cell*, an extra cell in which a subset of the vectors is compared with all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import total
from wedgework.llm.batches import apply_arrow_udf
from wedgework.llm.cell_index import (
    BLOCK_VALUES,
    NO_CELL,
    FLOAT32_TOLERANCE,
    CellIndex,
    to_scaled_matrix,
)
from wedgework.llm.corpus import CONTENT_KEY, content_key
from wedgework.llm.grouping import (
    TILE_KEY,
    find_component_roots,
    assign_to_tiles,
    with_component_aggregates,
)
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize

DEFAULT_COSINE_THRESHOLD = 0.9

_BUCKET_KEY = ["cell", "dimensions"]
_CORE_KEY = ["core", "dimensions"]
# The full-scan cell has the highest id, so it counts only pairs that share no other cell.
_FULL_SCAN_CELL = (1 << 31) - 1
# Number of rows on each side of a pairwise comparison block.
_BLOCK_ROWS = 512
# Magnitude of a sketch's largest component after quantization.
_SKETCH_RANGE = 127


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``. Other columns are ignored.

    ``n_links`` counts the other rows found with cosine similarity of at least ``threshold``, including duplicate rows.
    ``component_id`` is the smallest id in the row's component, and is null only if all ids in it are null. Rows with
    that id are marked ``kept``. Vectors that are null, empty or all zeros, or contain a null or non-finite value, are
    never linked, and neither are vectors of different dimensions. Empty input returns no rows.
    """
    nodes = _deduplicate_vectors(vectors, threshold, first_id=F.min("vec_id"))
    matches = _compare_within_cells(
        nodes, index.place(nodes, threshold), threshold, index
    )
    links = materialize(
        matches.frame.where("node != root")
        .select("node", "root")
        .toDF("src", "dst")
        .distinct()
    )
    link_counts = matches.frame.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.frame.select(
        "node", "copies", "first_id", *content_key("embedding")
    ).join(link_counts, "node", "left")
    node_stats = node_stats.withColumn(
        "n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    )
    components = with_component_aggregates(
        node_stats, links, component_id=F.min("first_id")
    )
    component_lookup = materialize(
        components.select(*CONTENT_KEY, "n_links", "component_id")
    )
    nodes.release()

    valid_rows = materialize(
        vectors.where(_is_valid_embedding()).select("vec_id", *content_key("embedding"))
    )
    invalid_rows = vectors.where(~_is_valid_embedding()).selectExpr(
        "vec_id", "0 AS n_links", "vec_id AS component_id"
    )
    result = (
        lookup_join(valid_rows, component_lookup, CONTENT_KEY)
        .select(invalid_rows.columns)
        .unionByName(invalid_rows)
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def measure_link_recall(
    vectors: DataFrame,
    is_query: Column,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Measure index recall by comparing the ``is_query`` rows with all rows, at a cost of O(queries * rows).

    Returns one row with ``n_links``, the true number of links from queries to rows with a different vector;
    ``n_found``, how many of those `group_similar_embeddings` finds; and their ratio ``recall``, which is null when
    there are no links.
    """
    nodes = _deduplicate_vectors(vectors, threshold, n_queries=F.count_if(is_query))
    matches = _compare_within_cells(
        nodes, index.place(nodes, threshold), threshold, index
    ).frame
    unassigned = nodes.frame.withColumns(
        {"cells": F.lit([NO_CELL]), "core": F.lit(NO_CELL)}
    )
    unassigned = unassigned.withColumn("settled", F.col("n_queries") == 0)
    ground_truth = _compare_within_cells(
        nodes, unassigned, threshold, replace(index, exhaustive=True)
    ).frame

    combined = ground_truth.unionByName(
        matches.withColumnRenamed("n_links", "n_found"), allowMissingColumns=True
    )
    query_links = combined.join(
        nodes.frame.where("n_queries > 0").select("node", "n_queries"), "node"
    )
    totals = query_links.agg(
        *(
            total(F.col(name) * F.col("n_queries")).alias(name)
            for name in ("n_links", "n_found")
        )
    )
    return totals.withColumn("recall", F.try_divide("n_found", "n_links"))


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def _deduplicate_vectors(
    vectors: DataFrame, threshold: float, **aggregations: Column
) -> ScratchTable:
    """Return one ``node`` per distinct valid vector, with its row count ``copies`` and the given ``aggregations``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and up to 1")
    agg_columns = (expr.alias(name) for name, expr in aggregations.items())
    distinct = (
        vectors.where(_is_valid_embedding())
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), *agg_columns)
    )
    return materialize(
        distinct.withColumn("node", F.monotonically_increasing_id()),
        width=F.max(F.size("embedding")),
    )


def _compare_within_cells(
    nodes: SizedFrame, cell_assignments: DataFrame, threshold: float, index: CellIndex
) -> SizedFrame:
    """Return ``node, n_links, root`` per tile and core: a node's linked row count and its local component root."""
    sketch = apply_arrow_udf(_quantize_embeddings, "binary", "embedding")
    dimensions = F.size("embedding").alias("dimensions")
    sketch_df = cell_assignments.select(
        "node", "copies", dimensions, "cells", "settled", "core", sketch.alias("sketch")
    )
    sketches = materialize(sketch_df, n_in_cores=F.count_if(F.col("core") != NO_CELL))

    candidates = _find_candidate_assignments(sketches, threshold, index)
    tiles = candidates.frame.join(
        nodes.frame.select("node", "embedding", "copies"), "node"
    ).groupBy(*_BUCKET_KEY, *TILE_KEY)
    links = tiles.applyInArrow(
        lambda tile: _compare_tile(threshold, tile),
        "node bigint, n_links bigint, root bigint",
    )
    matches = materialize(
        links.union(_count_links_in_cores(sketches))
        if sketches.figures["n_in_cores"]
        else links
    )
    sketches.release()
    candidates.release()
    return matches


def _count_links_in_cores(sketches: SizedFrame) -> DataFrame:
    core_members = sketches.select("node", "copies", *_CORE_KEY).where(
        F.col("core") != NO_CELL
    )
    cores = materialize(
        core_members.frame.groupBy(*_CORE_KEY).agg(
            F.sum("copies").alias("n_rows"), F.min("node").alias("root")
        )
    )
    return lookup_join(core_members, cores, _CORE_KEY).select(
        "node", F.col("n_rows") - F.col("copies"), "root"
    )


def _find_candidate_assignments(
    sketches: SizedFrame, threshold: float, index: CellIndex
) -> ScratchTable:
    """Return each ``node`` and its ``cells`` once for every tile in which it passes the sketch prefilter.

    Members of a cell's largest core are not paired with each other.
    """
    cells = F.array_remove(
        F.array_append("cells", _FULL_SCAN_CELL if index.exhaustive else NO_CELL),
        NO_CELL,
    )
    exploded = sketches.frame.drop("copies").withColumn("cell", F.explode(cells))
    members = sketches.derive(
        exploded, sketches.rows * (index.probes_for(sketches.rows) + 1)
    )
    in_main_core = F.lit(False)
    if sketches.figures["n_in_cores"]:
        core_sizes = (
            exploded.where(F.col("core") != NO_CELL)
            .groupBy(*_BUCKET_KEY, "core")
            .count()
        )
        main_cores = materialize(
            core_sizes.groupBy(*_BUCKET_KEY).agg(
                F.max_by("core", "count").alias("main_core")
            )
        )
        members = members.derive(lookup_join(members, main_cores, _BUCKET_KEY, "left"))
        in_main_core = F.col("core").eqNullSafe(F.col("main_core"))

    is_full_scan = F.col("cell") == _FULL_SCAN_CELL
    cell_load = F.lit(1 / index.page_rows)
    full_scan_load = F.greatest(
        F.lit(1 / index.sweep_rows),
        F.least(F.col("dimensions") / BLOCK_VALUES, cell_load),
    )
    load = F.when(is_full_scan, full_scan_load).otherwise(cell_load)
    is_settled = F.when(is_full_scan, F.col("settled")).otherwise(in_main_core)
    assignments = assign_to_tiles(members, _BUCKET_KEY, load, is_settled).drop(
        "settled", "main_core"
    )
    tiles = assignments.groupBy(*_BUCKET_KEY, *TILE_KEY)
    schema = assignments.drop("sketch").schema
    return materialize(
        tiles.applyInArrow(lambda tile: _prefilter_tile(threshold, tile), schema)
    )


def _quantize_embeddings(embeddings: pa.ListArray) -> pa.Array:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = to_scaled_matrix(embeddings, lengths.max())
    quantized = np.rint(
        _SKETCH_RANGE * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return pa.array(
        [row[:length].tobytes() for row, length in zip(quantized, lengths)], pa.binary()
    )


def _prefilter_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Keep the rows whose sketches have a candidate match in this tile.

    Quantization changes each component by at most 0.5, which bounds the angle between a vector and its sketch.
    """
    sketches = (
        np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8)
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    angle_errors = np.arcsin(
        np.minimum(
            math.sqrt(sketches.shape[1]) / 2 / np.linalg.norm(sketches, axis=1), 1
        )
    )
    is_candidate = np.zeros(len(tile), bool)
    for left, right, is_match in _iter_similar_blocks(
        tile, sketches, threshold - 2 * angle_errors.max() - FLOAT32_TOLERANCE
    ):
        is_candidate[left[is_match.any(axis=1)]] = is_candidate[
            right[is_match.any(axis=0)]
        ] = True
    return tile.drop_columns("sketch").filter(is_candidate)


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    matrix = to_scaled_matrix(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    node_ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_match in _iter_similar_blocks(tile, matrix, threshold):
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        src, dst = np.nonzero(is_match & (roots[left, None] != roots[right]))
        roots = find_component_roots(roots[left[src]], roots[right[dst]], len(tile))[
            roots
        ]
    return pa.table(
        {"node": node_ids, "n_links": n_links, "root": node_ids[roots]}
    ).filter(n_links > 0)


def _iter_similar_blocks(
    tile: pa.Table, matrix: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's left and right row indices, and a mask of this tile's pairs that reach ``min_cosine``."""
    cell, low_page, high_page = (tile[name][0].as_py() for name in ("cell", *TILE_KEY))
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    is_lower_cell = (cells != NO_CELL) & (cells < cell)
    core = tile["core"].to_numpy()
    norms = np.linalg.norm(matrix, axis=1)
    sides = (
        np.flatnonzero(tile["page"].to_numpy() == page)
        for page in (low_page, high_page)
    )
    for left, right in product(
        *(np.split(side, range(_BLOCK_ROWS, len(side), _BLOCK_ROWS)) for side in sides)
    ):
        if low_page == high_page and left[0] > right[0]:
            continue
        is_match = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        is_match &= (core[left, None] != core[right]) | (core[right] == NO_CELL)
        if low_page == high_page:
            is_match &= left[:, None] < right
        left_mask = is_match.any(axis=1)
        right_mask = is_match.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        is_match = is_match[left_mask].compress(right_mask, axis=1)
        for left_cells, is_lower in zip(cells[left].T, is_lower_cell[left].T):
            for right_cells in cells[right].T.copy():
                is_match[is_lower] &= left_cells[is_lower, None] != right_cells
        if is_match.any():
            yield left, right, is_match
