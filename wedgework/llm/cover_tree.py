"""Cover tree for exact maximum inner product search within a score window.

Each point is augmented with one extra component so that its norm equals the maximum norm, and queries are padded with
a zero. This preserves all scores and puts every point on the same sphere, where a ball corresponds to a cone. The
score of a ball's centre and its covering radius then give lower and upper bounds on the scores of all its points.

A ball at level i contains points within 2^i of its centre. Its children are balls at the next lower level whose
centres are more than 2^(i-1) apart, and one child shares the parent's centre. A leaf is a single point.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import itemgetter

import numpy as np

NO_SCORE, MAX_SCORE = -(2**63), 2**63 - 1
# Scoring dtypes, fastest first, each mapped to a limit below which it represents every integer exactly.
_EXACT_INTEGER_LIMITS = {np.float32: 2.0**23, np.float64: 2.0**52, np.int64: 2.0**62}
# Safety margin that exceeds the floating-point error of an angle or cosine.
_TOLERANCE = 1e-5
# Maximum number of (query, child) pairs in one traversal batch.
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchState:
    """A batch of queries and their current top-k results.

    Each query is a score window ``low <= score <= high`` for one of the integer ``vectors``, and ``owner`` maps it to
    the index of that vector. ``scores`` and ``ids`` have one row per query, sorted by descending score and then
    ascending id, and padded with `NO_SCORE`.
    """

    vectors: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def start(
        cls, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> SearchState:
        """Initialise a top-``k`` search. Consecutive queries with the same vector share its inner products."""
        is_new = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
        return cls(
            vectors[is_new],
            np.cumsum(is_new) - 1,
            low,
            high,
            *np.full((2, len(vectors), k), NO_SCORE),
        )

    def floor(self, queries: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter each query's top k."""
        return np.maximum(self.low[queries], self.scores[queries, -1])

    def owners_of(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group sorted queries by vector. Return the vector indices, group start offsets and each query's group."""
        owner = self.owner[queries]
        is_first = np.concatenate([[True], owner[1:] != owner[:-1]])
        return owner[is_first], np.flatnonzero(is_first), is_first.cumsum() - 1

    def within_reach(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the score ranges that overlap the overall span of each vector's windows.

        ``starts`` holds the offset of each vector's first query in ``queries``.
        """
        span_min = np.minimum.reduceat(self.floor(queries), starts).astype(upper.dtype)
        span_max = np.maximum.reduceat(self.high[queries], starts).astype(lower.dtype)
        return (upper >= span_min[:, None]) & (lower <= span_max[:, None])

    def offer(
        self,
        queries: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Merge the eligible entries of an exact score matrix into the top k. Its columns are ordered by ``ids``."""
        is_candidate = (
            is_eligible
            & (scores >= self.floor(queries)[:, None])
            & (scores <= self.high[queries, None])
        )
        has_candidates = is_candidate.any(axis=1)
        if not has_candidates.any():
            return
        queries = queries[has_candidates]
        scores = np.where(
            is_candidate[has_candidates], scores[has_candidates], NO_SCORE
        )
        rows = np.arange(len(queries))
        k = self.ids.shape[1]
        best_scores = [self.scores[queries]]
        best_ids = [self.ids[queries]]
        for _ in range(min(k, len(ids))):
            best_columns = scores.argmax(axis=1)
            best_scores.append(scores[rows, best_columns])
            best_ids.append(ids[best_columns])
            scores[rows, best_columns] = NO_SCORE
        scores = np.column_stack(best_scores)
        ids = np.column_stack(best_ids)
        order = rows[:, None], np.lexsort((ids, ~scores))[:, :k]
        self.scores[queries], self.ids[queries] = scores[order], ids[order]


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree over integer ``points`` sorted by ``ids``. Node 0 is the root.

    Node n is the ball of ``radius[n]`` around point ``centre[n]``. Its children are the nodes from ``first_child[n]``
    up to but excluding ``first_child[n + 1]``, sorted by centre.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> CoverTree:
        """Build a tree, skipping levels at which a ball does not split.

        A ball with at most ``leaf_rows`` points is not worth traversing, so its points become leaves of its parent.
        """
        distances = _lifted_pairwise_distances(points.astype(float))
        nodes, radii, first_child = [(0, np.arange(len(points)))], [], []
        for centre, members in nodes:
            radii.append(distances[centre, members].max())
            first_child.append(len(nodes))
            if radii[-1] and len(members) > leaf_rows:
                cover = _build_ball_cover(
                    distances,
                    centre,
                    members,
                    2.0 ** (math.frexp(math.nextafter(radii[-1], 0))[1] - 1),
                )
                children = (
                    (
                        [(child, subset)]
                        if len(subset) > leaf_rows
                        else _make_leaves(subset)
                    )
                    for child, subset in cover
                )
                nodes += sorted(chain.from_iterable(children), key=itemgetter(0))
            elif len(members) > 1 or len(nodes) == 1:
                nodes += _make_leaves(members)
        centres = np.array([centre for centre, _ in nodes])
        return cls(
            ids, points, centres, np.array(radii), np.array([*first_child, len(nodes)])
        )

    def descend(
        self,
        search: SearchState,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> int:
        """Update ``search`` with points that pass ``pair_filter(queries, points)``. Return the number of scores computed.

        Each query expands nodes best-first, pruning those whose bounds miss its window or cannot improve its top k.
        Queries advance in lockstep and expand twice as many nodes each round, so queries that expand the same node
        share one matrix multiplication.
        """
        max_scores = np.linalg.norm(search.vectors, axis=1) * self._longest
        exact_dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if max_scores.max() < limit
            ),
            np.int64,
        )
        vectors = search.vectors.astype(exact_dtype)
        points = self.points.astype(exact_dtype)
        is_leaf = np.diff(self.first_child) == 0

        def prune_nodes(
            queries: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            """Return the (query, node) pairs that may contain a result, with an upper bound on each pair's score."""
            owners, starts, groups = search.owners_of(queries)
            lower, upper = _compute_score_bounds(
                vectors[owners],
                max_scores[owners],
                points[self.centre[nodes]],
                self._cone_angles[nodes],
            )
            in_range = search.within_reach(queries, starts, lower, upper).any(axis=1)[
                groups
            ]
            queries = queries[in_range]
            groups = groups[in_range]
            upper = np.minimum(upper[groups], search.high[queries, None])
            rows, columns = np.nonzero(
                (lower[groups] <= upper) & (upper >= search.floor(queries)[:, None])
            )
            return queries[rows], nodes[columns], upper[rows, columns]

        def score_leaves(queries: np.ndarray, leaves: np.ndarray) -> None:
            owners, starts, groups = search.owners_of(queries)
            scores = _compute_exact_scores(vectors[owners], points[leaves])
            in_range = search.within_reach(queries, starts, scores, scores)
            rows = in_range.any(axis=1)[groups]
            columns = in_range.any(axis=0)
            active_queries = queries[rows]
            candidates = leaves[columns]
            scores = scores.compress(columns, axis=1).astype(np.int64)[groups[rows]]
            search.offer(
                active_queries,
                self.ids[candidates],
                scores,
                pair_filter(active_queries, candidates),
            )

        query, node, upper_bound = prune_nodes(
            np.arange(len(search.owner)), np.zeros(1, int)
        )
        n_to_expand, n_scored = 1, len(vectors)
        while (active := np.flatnonzero(upper_bound >= search.floor(query))).size:
            active = active[np.lexsort((-upper_bound[active], query[active]))]
            is_selected = (
                np.arange(len(active)) - np.searchsorted(query[active], query[active])
                < n_to_expand
            )
            selected = active[is_selected]
            deferred = active[~is_selected]
            frontier = [(query[deferred], node[deferred], upper_bound[deferred])]
            for queries, children in self._visits(query[selected], node[selected]):
                if (leaves := children[is_leaf[children]]).size:
                    score_leaves(queries, self.centre[leaves])
                if (internal_nodes := children[~is_leaf[children]]).size:
                    frontier.append(prune_nodes(queries, internal_nodes))
                n_scored += len(search.owners_of(queries)[0]) * len(children)
            query, node, upper_bound = map(np.concatenate, zip(*frontier))
            n_to_expand = min(2 * n_to_expand, len(self.centre))
        return n_scored

    def _visits(
        self, query: np.ndarray, node: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group queries by node and yield ``(queries, children)`` batches of bounded size, preserving query order."""
        by_node = np.argsort(node, kind="stable")
        for group in np.split(by_node, np.flatnonzero(np.diff(node[by_node])) + 1):
            children = np.arange(*self.first_child[node[group[0]] :][:2])
            batch_size = math.ceil(_PAIRS_PER_BATCH / len(children))
            for start in range(0, len(group), batch_size):
                yield query[group[start : start + batch_size]], children

    @cached_property
    def _longest(self) -> float:
        return np.linalg.norm(self.points, axis=1).max()

    @cached_property
    def _cone_angles(self) -> np.ndarray:
        return (
            2 * np.arcsin(np.minimum(self.radius / (2 * max(self._longest, 1)), 1))
            + _TOLERANCE
        )


def _lifted_pairwise_distances(points: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", points, points)
    lifted = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    distances = lifted @ (-2 * lifted.T)
    distances += 2 * squared_norms.max()
    np.fill_diagonal(distances, 0)
    return np.sqrt(distances.clip(min=0, out=distances), out=distances)


def _build_ball_cover(
    distances: np.ndarray, first_centre: int, members: np.ndarray, radius: float
) -> list[tuple[int, np.ndarray]]:
    """Cover ``members`` with balls whose centres are more than ``radius`` apart, using farthest-first traversal.

    Each member is assigned to its nearest centre, which is within ``radius``.
    """
    min_distances = np.full(len(members), np.inf)
    nearest = np.empty_like(members)
    centre = first_centre
    while min_distances.max() > radius:
        centre_distances = distances[centre, members]
        nearest[centre_distances < min_distances] = centre
        centre = members[
            np.minimum(min_distances, centre_distances, out=min_distances).argmax()
        ]
    order = np.argsort(nearest, kind="stable")
    centres, starts = np.unique(nearest[order], return_index=True)
    return list(zip(centres, np.split(members[order], starts[1:])))


def _make_leaves(members: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return list(zip(members, members[:, None]))


def _compute_exact_scores(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Only pairs that may overflow use Python integers, clamped to +/- `MAX_SCORE`."""
    scores = vectors @ points.T
    if scores.dtype == np.int64:
        may_overflow = (
            np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(points, axis=1))
            >= _EXACT_INTEGER_LIMITS[np.int64]
        )
        for row in np.flatnonzero(may_overflow.any(axis=1)):
            bigint_scores = points[may_overflow[row]].astype(object) @ vectors[
                row
            ].astype(object)
            scores[row, may_overflow[row]] = bigint_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _compute_score_bounds(
    vectors: np.ndarray,
    max_scores: np.ndarray,
    centres: np.ndarray,
    cone_angles: np.ndarray,
) -> list[np.ndarray]:
    """Return lower and upper score bounds for each cone. ``max_scores`` is each vector's score at an angle of zero."""
    max_scores = np.maximum(max_scores, 1)[:, None]
    angle = np.arccos((vectors / max_scores @ centres.T).clip(-1, 1))
    min_cosine = np.cos(np.minimum(angle + cone_angles, np.pi))
    max_cosine = np.cos(np.maximum(angle - cone_angles, 0))
    return [
        (max_scores * cosine).clip(-MAX_SCORE, MAX_SCORE)
        for cosine in (min_cosine - _TOLERANCE, max_cosine + _TOLERANCE)
    ]
