"""MinHash fingerprinting and near-duplicate clustering with locality-sensitive hashing (LSH).

Each text is represented as a set of five-word shingles, split on ASCII whitespace with A-Z lowercased. Shorter texts
form a single shingle, so null, empty and blank texts are all equivalent. The signature stores 16 bits of the minimum
shingle hash under each of many universal hash functions. The probability that two signatures match at a given
position is the Jaccard similarity of their shingle sets.

Texts that match on a full signature band are candidate pairs, and are linked if their exact similarity meets the
threshold. Each text is first compared with its bucket's pivot, which resolves a cluster of near-duplicates in linear
time. Texts not connected to the pivot are then compared with the whole bucket, in tiles. Most candidates only share
a passage and are pruned using set sizes and parity bitmaps (see `jaccard`), without fetching their texts.
Every candidate pair is therefore verified, already connected, or provably below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import with_pushdown_barrier, total
from wedgework.llm import jaccard
from wedgework.llm.batches import apply_arrow_udf
from wedgework.llm.corpus import (
    CONTENT_KEY,
    DOC_KEY,
    content_key,
    with_doc_key,
    deduplicate_by_doc_key,
    to_utf8_bytes,
)
from wedgework.llm.grouping import (
    TILE_KEY,
    find_component_roots,
    assign_to_tiles,
    split_tile,
    with_component_aggregates,
)
from wedgework.llm.shingles import rolling_hashes, word_hashes
from wedgework.operators.joins import lookup_join, prefilter_by_keys
from wedgework.storage.scratch import SizedFrame, ScratchTable, materialize

DEFAULT_JACCARD_THRESHOLD = 0.8

_SIGNATURE_DTYPE = np.dtype(">u2")
_BLOCK_SHINGLES = 512
# Buckets are split into pages, limited by row count and by bytes of text.
_PAGE_ROWS = 512
_PAGE_BYTES = 4 << 20
_ASSIGNMENT_COLUMNS = ["bucket", *TILE_KEY, "page", "node", "part"]
_SKETCH_COLUMNS = ["n_shingles", "bitmap"]


@dataclass(frozen=True)
class MinHasher:
    """A MinHash function family with LSH banding. The defaults miss one pair in 20,000 at similarity 0.8."""

    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    seed: int = 0

    def signature(self, text: Column | str) -> Column:
        """Return the MinHash signature of the full text, with two bytes per hash function."""
        return apply_arrow_udf(self._signatures, "binary", to_utf8_bytes(text))

    def summary(self, text: Column | str) -> Column:
        """Return a struct of the text's ``signature``, distinct shingle count ``n_shingles`` and parity ``bitmap``."""
        return apply_arrow_udf(
            self._summaries,
            "struct<signature: binary, n_shingles: long, bitmap: binary>",
            to_utf8_bytes(text),
        )

    def bands(self, signature: Column | str) -> Column:
        """Return an array with one LSH bucket key per signature band."""
        width = self.band_size * _SIGNATURE_DTYPE.itemsize
        band_slices = (
            F.substring(signature, band * width + 1, width)
            for band in range(self.n_bands)
        )
        return F.array(
            *(
                F.xxhash64(F.lit(band), band_slice)
                for band, band_slice in enumerate(band_slices)
            )
        )

    def jaccard(self, first: Column | str, second: Column | str) -> Column:
        """Return the exact Jaccard similarity of two texts."""
        return apply_arrow_udf(
            self._jaccards, "double", to_utf8_bytes(first), to_utf8_bytes(second)
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        words = text.lower().split()
        hashes = np.sort(
            rolling_hashes(word_hashes(words), min(self.shingle_words, len(words)))
        )
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _signed(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute signatures with multiply-add-shift hashing: the high half of 64-bit ``a * x + b`` for 32-bit ``x``.

        Minimum values tend to have leading zeros, so each is rehashed before its top bits are taken.
        """
        n_functions = self.n_bands * self.band_size
        random_bytes = hashlib.shake_128(f"minhash:{self.seed}".encode()).digest(
            16 * n_functions
        )
        a, b = np.frombuffer(random_bytes, "<u8").reshape(2, n_functions, 1)
        min_hashes = np.full(
            (len(shingle_sets), n_functions), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _BLOCK_SHINGLES):
                permuted = a * (
                    shingles[start : start + _BLOCK_SHINGLES] >> np.uint64(32)
                )
                permuted += b
                np.minimum(row, permuted.min(axis=1), out=row)
        signatures = (
            rolling_hashes(min_hashes, 1)
            >> np.uint64(64 - 8 * _SIGNATURE_DTYPE.itemsize)
        ).astype(_SIGNATURE_DTYPE)
        return pa.array([row.tobytes() for row in signatures], pa.binary())

    def _signatures(self, texts: pa.Array) -> pa.Array:
        return self._signed([self.shingles(text) for text in texts.to_pylist()])

    def _summaries(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = [self.shingles(text) for text in texts.to_pylist()]
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        bitmaps = pa.array(map(jaccard.parity_bitmap, shingle_sets), pa.binary())
        return pa.StructArray.from_arrays(
            [self._signed(shingle_sets), sizes, bitmaps],
            ["signature", *_SKETCH_COLUMNS],
        )

    def _jaccards(self, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        cached_shingles = cache(self.shingles)
        pairs = zip(firsts.to_pylist(), seconds.to_pylist())
        return pa.array(
            [jaccard.similarity(*map(cached_shingles, pair)) for pair in pairs],
            pa.float64(),
        )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching signature positions. Return null if either input is null."""
    return apply_arrow_udf(_estimate_jaccard_batch, "double", first, second)


def fingerprint_documents(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    page_rows: int = _PAGE_ROWS,
) -> ScratchTable:
    """Return ``doc_id``, the text's `CONTENT_KEY`, ``signature`` and ``class_id`` for every row, including duplicates.

    ``class_id`` is the minimum ``doc_id`` in the row's connected component of verified links, and is null only if all those
    IDs are null. Each text's signature is computed once. Other columns are ignored, and empty input returns no rows.
    """
    texts = _DistinctTexts.of(docs, hasher, threshold, page_rows)
    classes = materialize(
        texts.with_classes().select(*CONTENT_KEY, "signature", "class_id")
    )
    texts.nodes.release()
    keyed_docs = materialize(docs.select("doc_id", *content_key(to_utf8_bytes("text"))))
    fingerprints = materialize(
        lookup_join(keyed_docs, classes, CONTENT_KEY).select(
            "doc_id", *classes.frame.columns
        )
    )
    classes.release()
    keyed_docs.release()
    return fingerprints


def find_near_duplicate_classes(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
    page_rows: int = _PAGE_ROWS,
) -> DataFrame:
    """Return the ``doc_id, class_id`` columns of `fingerprint_documents`."""
    return fingerprint_documents(docs, hasher, threshold, page_rows).frame.select(
        "doc_id", "class_id"
    )


def link_recall(
    docs: DataFrame,
    is_query: Column,
    hasher: MinHasher = MinHasher(),
    threshold: float = DEFAULT_JACCARD_THRESHOLD,
) -> DataFrame:
    """Measure LSH recall by comparing the rows matching ``is_query`` with all rows. The cost is O(queries * rows).

    Return one row: ``n_links`` counts pairs of distinct texts that meet the threshold and include a query,
    ``n_found`` counts those assigned to the same class, and ``recall`` is their ratio, or null if there are no links.
    """
    texts = _DistinctTexts.of(docs, hasher, threshold, _PAGE_ROWS)
    queries = (
        docs.where(is_query)
        .select(*content_key(to_utf8_bytes("text")), F.lit(True).alias("is_query"))
        .distinct()
    )
    flagged = texts.with_classes().join(queries, CONTENT_KEY, "left")
    members = materialize(
        flagged.selectExpr(
            "0 AS bucket", "node", "node AS part", "n_bytes", "is_query", "root"
        )
    )
    assignments = assign_to_tiles(
        members, ["bucket"], texts.load, settled=F.isnull("is_query")
    ).select(*_ASSIGNMENT_COLUMNS, "root")
    counts = texts.verify_tiles(
        assignments, _count_links, "n_links bigint, n_found bigint"
    ).frame
    totals = counts.agg(*(total(name).alias(name) for name in counts.columns))
    return totals.withColumn("recall", F.try_divide("n_found", "n_links"))


@dataclass(frozen=True)
class _DistinctTexts:
    """A corpus with one graph ``node`` per distinct text, holding its MinHash summary, size and first document key."""

    documents: SizedFrame
    nodes: ScratchTable
    hasher: MinHasher
    threshold: float
    # Fraction of a page's capacity that each text uses.
    load: Column

    @classmethod
    def of(
        cls, docs: DataFrame, hasher: MinHasher, threshold: float, page_rows: int
    ) -> _DistinctTexts:
        """Compute signatures and deduplicate by content key, without shuffling the texts."""
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and up to 1")
        keyed_docs = with_doc_key(docs).select(*DOC_KEY, "doc.doc_id", "doc.text")
        n_bytes = F.octet_length(to_utf8_bytes("text"))
        summary = with_pushdown_barrier(summary=hasher.summary("text"))
        hashed = keyed_docs.select(
            *DOC_KEY,
            "doc_id",
            *content_key(to_utf8_bytes("text")),
            n_bytes.alias("n_bytes"),
            summary,
        )
        deduplicated = hashed.groupBy(*CONTENT_KEY, "n_bytes", "summary").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        with_node_ids = deduplicated.select(
            "*", "first.*", "summary.*", F.monotonically_increasing_id().alias("node")
        )
        nodes = materialize(
            with_node_ids.drop("first", "summary"), n_documents=total("copies")
        )
        load = F.greatest(
            F.lit(1 / page_rows), F.least(F.col("n_bytes") / _PAGE_BYTES, F.lit(1))
        )
        return cls(
            SizedFrame(keyed_docs, nodes.figures["n_documents"]),
            nodes,
            hasher,
            threshold,
            load,
        )

    def with_classes(self) -> DataFrame:
        """Return the nodes with their ``class_id`` and ``root``, the minimum node ID in the class."""
        members = self._members_of_shared_buckets()
        nodes = self.nodes.frame
        candidates = nodes.select("node", "first_id", "n_bytes").join(
            members.frame.select("node").distinct(), "node"
        )
        pivot_links = self._links_to_pivots(members)
        parts = materialize(
            with_component_aggregates(
                candidates, pivot_links, part=F.min("node"), part_id=F.min("first_id")
            )
        )
        cross_part_links = self._links_between_parts(
            members, parts.select("node", "part", "n_bytes")
        )
        members.release()

        part_roots = parts.frame.where("node = part")
        merged = with_component_aggregates(
            part_roots, cross_part_links, class_id=F.min("part_id"), root=F.min("node")
        )
        node_classes = lookup_join(
            parts.select("node", "part"),
            materialize(merged.select("part", "class_id", "root")),
            ["part"],
        )
        singleton_defaults = {
            "class_id": F.coalesce("class_id", "first_id"),
            "root": F.coalesce("root", "node"),
        }
        return nodes.join(node_classes.drop("part"), "node", "left").withColumns(
            singleton_defaults
        )

    def verify_tiles(
        self, assignments: DataFrame, aggregate_fn: Callable[..., pa.Table], schema: str
    ) -> ScratchTable:
        """Call ``aggregate_fn`` with each tile and its links' row indices. Only cross-part links are guaranteed to be found.

        Texts are fetched only for assignments that may have such a link according to the bitmap upper bound.
        """
        hasher, threshold = self.hasher, self.threshold
        sketch_tiles = assignments.join(
            self.nodes.frame.select("node", *_SKETCH_COLUMNS), "node"
        ).groupBy("bucket", *TILE_KEY)
        candidates = materialize(
            sketch_tiles.applyInArrow(
                lambda tile: _filter_candidate_assignments(threshold, tile),
                assignments.schema,
            )
        )
        texts = self._texts_of(candidates.frame)
        tiles = candidates.frame.join(texts.frame, "node").groupBy("bucket", *TILE_KEY)
        result = materialize(
            tiles.applyInArrow(
                lambda tile: aggregate_fn(tile, *_find_links(hasher, threshold, tile)),
                schema,
            )
        )
        candidates.release()
        texts.release()
        return result

    def _members_of_shared_buckets(self) -> ScratchTable:
        """Return ``bucket, node, pivot`` for multi-node buckets. The pivot is the earliest text, so a cluster's bands tend to share it."""
        members = self.nodes.frame.withColumn(
            "bucket", F.explode(self.hasher.bands("signature"))
        )
        buckets = members.groupBy("bucket").agg(
            F.min_by("node", "doc_rank").alias("pivot"), F.count("*").alias("n")
        )
        shared_buckets = materialize(buckets.where("n > 1").drop("n"))
        memberships = SizedFrame(
            members.select("bucket", "node"), self.nodes.rows * self.hasher.n_bands
        )
        return materialize(
            lookup_join(
                prefilter_by_keys(memberships, shared_buckets, ["bucket"]),
                shared_buckets,
                ["bucket"],
            )
        )

    def _links_to_pivots(self, members: SizedFrame) -> SizedFrame:
        """Return verified ``src, dst`` links between bucket members and their pivots."""
        pairs = materialize(
            members.frame.where("node != pivot").select("pivot", "node").distinct()
        )
        upper_bound = apply_arrow_udf(
            _compute_pair_bounds,
            "double",
            "n_shingles",
            "pivot_n_shingles",
            "bitmap",
            "pivot_bitmap",
        )
        with_sketches = _join_node_and_pivot(
            pairs, self.nodes.select("node", *_SKETCH_COLUMNS)
        )
        candidates = materialize(
            with_sketches.where(upper_bound >= self.threshold).select("pivot", "node")
        )

        texts = self._texts_of(
            candidates.frame.select(F.explode(F.array("pivot", "node")).alias("node"))
        )
        verified = _join_node_and_pivot(candidates, texts).where(
            self.hasher.jaccard("text", "pivot_text") >= self.threshold
        )
        links = materialize(verified.select("pivot", "node").toDF("src", "dst"))
        texts.release()
        return links

    def _links_between_parts(
        self, members: SizedFrame, parts: SizedFrame
    ) -> SizedFrame:
        """Return links between parts (the components formed by pivot links). Pivots were already compared, so they are skipped."""
        non_pivots = members.where(F.col("node") != F.col("pivot"))
        with_parts = materialize(
            _join_node_and_pivot(non_pivots, parts).drop("pivot", "pivot_n_bytes")
        )
        assignments = assign_to_tiles(
            with_parts,
            ["bucket"],
            self.load,
            settled=F.col("part") == F.col("pivot_part"),
        )
        links = self.verify_tiles(
            assignments.select(*_ASSIGNMENT_COLUMNS),
            _build_spanning_links,
            "src bigint, dst bigint",
        )
        with_parts.release()
        return links

    def _texts_of(self, node_ids: DataFrame) -> ScratchTable:
        keys = materialize(
            self.nodes.frame.join(node_ids.select("node").distinct(), "node").select(
                "node", *DOC_KEY
            )
        )
        documents = prefilter_by_keys(self.documents, keys, DOC_KEY).frame
        return materialize(
            deduplicate_by_doc_key(documents)
            .join(keys.frame, DOC_KEY)
            .select("node", "text")
        )


def _join_node_and_pivot(pairs: SizedFrame, table: SizedFrame) -> DataFrame:
    """Join ``table`` on ``node``, then again as ``pivot_<column>`` on ``pivot``, which may be a skewed join key."""
    pivot_columns = (
        "pivot" if name == "node" else f"pivot_{name}" for name in table.frame.columns
    )
    return lookup_join(
        pairs, table.derive(table.frame.toDF(*pivot_columns)), ["pivot"]
    ).join(table.frame, "node")


def _compute_pair_bounds(
    sizes: pa.Array, other_sizes: pa.Array, bitmaps: pa.Array, other_bitmaps: pa.Array
) -> pa.Array:
    sketches = (
        np.concatenate([sizes, other_sizes]),
        bitmaps.to_pylist() + other_bitmaps.to_pylist(),
    )
    return pa.array(
        jaccard.similarity_upper_bounds(
            *sketches, *np.arange(2 * len(sizes)).reshape(2, -1)
        )
    )


def _filter_candidate_assignments(threshold: float, tile: pa.Table) -> pa.Table:
    """Keep the assignments whose similarity upper bound with a row from another part meets the threshold."""
    (left_idx, right_idx, pair_mask), part = split_tile(tile), tile["part"].to_numpy()
    rows, columns = np.nonzero(pair_mask & (part[left_idx, None] != part[right_idx]))
    pairs = np.array([left_idx[rows], right_idx[columns]])
    upper_bounds = jaccard.similarity_upper_bounds(
        tile["n_shingles"].to_numpy(), tile["bitmap"].to_pylist(), *pairs
    )
    return tile.drop_columns(_SKETCH_COLUMNS).take(
        np.unique(pairs[:, upper_bounds >= threshold])
    )


def _find_links(
    hasher: MinHasher, threshold: float, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    left_idx, right_idx, pair_mask = split_tile(tile)
    shingle_sets = [
        hasher.shingles(text or b"")
        for text in tile["text"].cast(pa.binary()).to_pylist()
    ]
    rows, columns = np.nonzero(
        pair_mask
        & (
            jaccard.pairwise_similarities(shingle_sets, left_idx, right_idx)
            >= threshold
        )
    )
    return left_idx[rows], right_idx[columns]


def _build_spanning_links(
    tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> pa.Table:
    part = tile["part"].to_numpy()
    root_part = part[find_component_roots(first, second, len(tile))]
    return pa.table(
        {"src": root_part[part != root_part], "dst": part[part != root_part]}
    )


def _count_links(tile: pa.Table, first: np.ndarray, second: np.ndarray) -> pa.Table:
    root = tile["root"].to_numpy()
    return pa.table(
        {
            "n_links": [len(first)],
            "n_found": [np.count_nonzero(root[first] == root[second])],
        }
    )


def _estimate_jaccard_batch(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def compute_match_fraction(first: bytes, second: bytes) -> float:
        is_equal = np.frombuffer(first, _SIGNATURE_DTYPE) == np.frombuffer(
            second, _SIGNATURE_DTYPE
        )
        return np.count_nonzero(is_equal) / len(is_equal)

    pairs = zip(firsts.to_pylist(), seconds.to_pylist())
    return pa.array(
        [compute_match_fraction(*pair) if all(pair) else None for pair in pairs],
        pa.float64(),
    )
