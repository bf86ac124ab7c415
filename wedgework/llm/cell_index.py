"""Spherical k-means cell index for embeddings, with a second level when a single level would give oversized cells.

Two vectors *match* if their cosine similarity reaches the threshold. Each vector is assigned to the cell of its
nearest centroid and to every cell whose boundary is within half the maximum match distance, so matching vectors share
a cell. If more than ``probes`` cells qualify, only the nearest are used and the vector may miss a match. All other
vectors are marked ``settled``.

A cell's *core* is the set of vectors within half the maximum match angle of its centroid. Any two vectors in the same
core are guaranteed to match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier
from wedgework.functions.draws import uniform
from wedgework.llm.batches import apply_arrow_udf, to_padded_matrix
from wedgework.operators.joins import lookup_join
from wedgework.storage.scratch import SizedFrame, materialize

NO_CELL = -1
# Maximum number of vector components, or vector-centroid similarities, processed at once.
BLOCK_VALUES = 1 << 21
# Upper bound on the float32 rounding error of a cosine similarity.
FLOAT32_TOLERANCE = 1e-3

# Two-level cell ids must fit in 31 bits.
_MAX_CELLS = 1 << 15
_ASSIGNMENT_SCHEMA = "cells array<int>, cosines array<float>, settled boolean"


@dataclass(frozen=True)
class CellIndex:
    """Configures and performs the assignment of vectors to cells.

    The cell count is chosen so that each cell has about ``cell_rows`` members. If it exceeds ``max_cells``, that many
    coarse cells are created and each is subdivided with its own centroids. Centroids are fitted for ``iterations``
    iterations on ``sample_per_cell`` distinct vectors per cell, capped at about ``sample_values`` components in total,
    and centroids that match each other are deduplicated. Every vector is then assigned, and the members of a cell are
    compared in pages of ``page_rows``.

    With more cells, matching vectors are more likely to be separated by a cell boundary. To maintain recall at any
    scale, one probe is added to ``probes`` for each doubling of the cell count from ``probed_cells`` onward.

    An ``exhaustive`` index finds every match by also comparing each unsettled vector with all other vectors, in pages
    of up to ``sweep_rows``. This takes quadratic time unless the vectors form tight clusters.
    """

    probes: int = 5
    cell_rows: int = 768
    page_rows: int = 1024
    max_cells: int = 16_384
    sample_per_cell: int = 64
    sample_values: int = 1 << 24
    iterations: int = 10
    seed: int = 0
    exhaustive: bool = False
    sweep_rows: int = 8192
    probed_cells: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.max_cells <= _MAX_CELLS:
            raise ValueError(f"max_cells must be from 1 to {_MAX_CELLS}")

    def probes_for(self, n_vectors: int) -> int:
        """Return the maximum number of cells per vector for a table of ``n_vectors`` distinct vectors."""
        return (
            self.probes
            + (
                n_vectors * self.probes // (2 * self.cell_rows * self.probed_cells)
            ).bit_length()
        )

    def place(self, nodes: SizedFrame, threshold: float) -> DataFrame:
        """Add ``cells``, ``settled`` and ``core`` columns to ``node, embedding`` rows. `NO_CELL` means unassigned.

        Vectors must be distinct, finite and non-zero, and ``nodes.figures["width"]`` must be their maximum dimension.
        """
        return replace(self, probes=self.probes_for(nodes.rows))._place(
            nodes, threshold
        )

    def _place(self, nodes: SizedFrame, threshold: float) -> DataFrame:
        dim = nodes.figures["width"] or 1
        n_cells = math.ceil(nodes.rows * self.probes / self.cell_rows)
        sample_size = max(
            1,
            min(
                min(n_cells, self.max_cells) * self.sample_per_cell,
                self.sample_values // dim,
            ),
        )
        sample_key = uniform(self.seed, "centroids", "embedding")
        oversampled = nodes.frame.where(sample_key * nodes.rows <= 2 * sample_size + 64)
        sample = (
            oversampled.orderBy(sample_key)
            .limit(sample_size)
            .select("embedding")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        centroids = self._centroids(
            sample, dim, min(n_cells, self.max_cells), threshold
        )

        assignment = apply_arrow_udf(
            partial(self._places, centroids, threshold), _ASSIGNMENT_SCHEMA, "embedding"
        )
        nearest = F.array_max(F.arrays_zip("place.cosines", "place.cells"))
        in_core = (
            nearest["cosines"] >= math.sqrt((1 + threshold) / 2) + FLOAT32_TOLERANCE
        )
        core = F.when(in_core, nearest["cells"]).otherwise(NO_CELL).alias("core")
        assigned = nodes.frame.select("*", with_pushdown_barrier(place=assignment))
        assigned = assigned.select(
            *nodes.frame.columns, "place.cells", "place.settled", core
        )
        if n_cells <= self.max_cells:
            return assigned
        coarse = materialize(assigned)
        fine = self._divided(
            coarse.select("node", "embedding", "cells", "settled"), dim, threshold
        )
        return coarse.frame.drop("cells", "settled").join(fine, "node")

    def _divided(self, coarse: SizedFrame, dim: int, threshold: float) -> DataFrame:
        """Subdivide each coarse cell using centroids fitted to a sample of its members.

        Each vector keeps the nearest subcells across all of its coarse cells.
        """
        exploded = coarse.frame.withColumn(
            "cell", F.explode(F.array_remove("cells", NO_CELL))
        ).drop("cells")
        cell_size = F.count("*")
        sample_key = uniform(self.seed, "parts", "embedding")
        n_subcells = F.least(F.ceil(cell_size / self.cell_rows), F.lit(self.max_cells))
        sample_size = F.least(
            n_subcells * self.sample_per_cell, F.lit(self.sample_values // dim)
        )
        cell_params = materialize(
            exploded.groupBy("cell").agg(
                n_subcells.alias("n_parts"),
                F.greatest(sample_size / cell_size, F.min(sample_key)).alias(
                    "sampled_share"
                ),
                F.ceil(cell_size * dim / BLOCK_VALUES).alias("n_pages"),
            )
        )
        members = lookup_join(
            coarse.derive(exploded, coarse.rows * self.probes), cell_params, ["cell"]
        )

        def fit_centroids(sample: pa.Table) -> pa.Table:
            shuffled = sample.sort_by("draw")["embedding"].combine_chunks()
            centroids = self._centroids(
                shuffled, dim, sample["n_parts"][0].as_py(), threshold
            )
            return sample.select(["cell", "n_pages"])[:1].append_column(
                "centroids", pa.array([centroids.tobytes()])
            )

        def assign_subcells(page: pa.Table, model: pa.Table) -> pa.Table:
            centroids = np.frombuffer(
                model["centroids"][0].as_py(), np.float32
            ).reshape(-1, dim)
            cell_offset = model["whole"][0].as_py() * self.max_cells
            assignments = self._places(
                centroids, threshold, page["embedding"].combine_chunks(), cell_offset
            )
            return page.select(["node", "settled"]).append_column("place", assignments)

        samples = (
            members.withColumn("draw", sample_key)
            .where("draw <= sampled_share")
            .groupBy("cell")
        )
        models = samples.applyInArrow(
            fit_centroids, "cell int, n_pages bigint, centroids binary"
        )
        replicated_models = models.selectExpr(
            "cell AS whole", "centroids", "explode(sequence(0, n_pages - 1)) AS copy"
        )
        paged = members.withColumn("page", F.pmod(F.xxhash64("node"), "n_pages"))
        cogrouped = paged.groupBy("cell", "page").cogroup(
            replicated_models.groupBy("whole", "copy")
        )
        assigned = cogrouped.applyInArrow(
            assign_subcells,
            f"node bigint, settled boolean, place struct<{_ASSIGNMENT_SCHEMA}>",
        )

        candidates = F.flatten(
            F.collect_list(F.arrays_zip("place.cosines", "place.cells"))
        ).alias("offers")
        node_candidates = assigned.groupBy("node").agg(
            candidates, F.every(F.expr("settled AND place.settled")).alias("settled")
        )
        cells = F.sort_array("offers", asc=False)["cells"]
        settled = F.col("settled") & (
            F.size(F.array_remove(cells, NO_CELL)) <= self.probes
        )
        return node_candidates.select(
            "node",
            F.slice(cells, 1, self.probes).alias("cells"),
            settled.alias("settled"),
        )

    def _centroids(
        self, sample: pa.ListArray, dim: int, n_cells: int, threshold: float
    ) -> np.ndarray:
        """Fit centroids and drop any that match an earlier one, so that no cell boundary splits a dense cluster."""
        centroids = spherical_k_means(
            _to_unit_vectors(sample, dim), n_cells, self.iterations
        )
        keep_mask = np.ones(len(centroids), bool)
        for i, centroid in enumerate(centroids):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
        return centroids[keep_mask]

    def _places(
        self,
        centroids: np.ndarray,
        threshold: float,
        embeddings: pa.ListArray,
        cell_offset: int = 0,
    ) -> pa.StructArray:
        """Assign each embedding to its nearest cell and to cells whose boundary is within ``margin``, up to ``probes``.

        Matching unit vectors are at most ``2 * margin`` apart, so if a boundary separates them, at least one is
        within ``margin`` of it.
        """
        points = _to_unit_vectors(embeddings, centroids.shape[1])
        margin = math.sqrt((1 - threshold) / 2)
        n_probes = min(self.probes, len(centroids))
        block_size = BLOCK_VALUES // len(centroids) + 1
        cells = np.full((len(points), self.probes), NO_CELL, np.int32)
        settled = np.empty(len(points), bool)
        similarities = np.full(cells.shape, -np.inf, np.float32)
        for rows in (
            slice(start, start + block_size)
            for start in range(0, len(points), block_size)
        ):
            cosines = points[rows] @ centroids.T
            centroid_distances = np.sqrt(
                2
                + FLOAT32_TOLERANCE
                - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T
            )
            in_margin = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= margin * centroid_distances + FLOAT32_TOLERANCE
            )
            cosines[~in_margin] = -np.inf
            nearest = np.argpartition(cosines, -n_probes, axis=1)[:, -n_probes:]
            similarities[rows, :n_probes] = np.take_along_axis(cosines, nearest, axis=1)
            cells[rows, :n_probes] = np.where(
                np.take_along_axis(in_margin, nearest, axis=1),
                cell_offset + nearest,
                NO_CELL,
            )
            settled[rows] = in_margin.sum(axis=1) <= n_probes
        offsets = np.arange(len(points) + 1) * self.probes
        list_arrays = (
            pa.ListArray.from_arrays(offsets, matrix.ravel())
            for matrix in (cells, similarities)
        )
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(settled)], ["cells", "cosines", "settled"]
        )


def spherical_k_means(points: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Fit unit centroids to shuffled, L2-normalized ``points``. An empty cluster keeps its previous centroid."""
    centroids = points[:n_cells].copy()
    block_size = BLOCK_VALUES // max(len(centroids), 1) + 1
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for block in (
            points[start : start + block_size]
            for start in range(0, len(points), block_size)
        ):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = _l2_normalize(sums[non_empty])
    return centroids


def to_scaled_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, with each row scaled by a power of two so that squaring cannot overflow."""
    matrix = to_padded_matrix(embeddings, dim, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    points = np.empty((len(embeddings), dim), np.float32)
    block_size = BLOCK_VALUES // dim + 1
    for start in range(0, len(embeddings), block_size):
        points[start : start + block_size] = _l2_normalize(
            to_scaled_matrix(embeddings[start : start + block_size], dim)
        )
    return points


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
