import math
from collections import Counter, defaultdict
from itertools import combinations, permutations
from statistics import fmean

import pytest

from tests.brute_force import ReferenceGraph, bin_of
from tests.helpers import (
    EXTREME_ID_EDGES,
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    make_clustered_edges,
    frame,
    make_graph,
    make_named_graphs,
)
from wedgework import Graph
from wedgework.functions.wedges import Binning
from wedgework.operators.four_vertices import (
    COPIES_WITHIN,
    four_vertex_census,
    vertex_four_cycles,
)
from wedgework.operators.two_sided import bipartite_clustering_profile

PATTERN_BY_DEGREES = dict(
    zip(["1113", "1122", "1223", "2222", "2233", "3333"], COPIES_WITHIN)
)
EDGES_BY_GRAPH = {
    "clustered": make_clustered_edges(1, 28),
    "extreme": EXTREME_ID_EDGES,
    "edge": [(1, 2)],
}


def brute_force_motifs(graph):
    """Yield ``(pattern, vertices, is_induced)`` for every edge subset that forms a four-vertex motif."""
    for vertices in combinations(sorted(graph.degree), 4):
        induced_edges = [
            pair for pair in combinations(vertices, 2) if pair in graph.edges
        ]
        for edges in (
            edges for size in range(3, 7) for edges in combinations(induced_edges, size)
        ):
            degrees = "".join(
                sorted(
                    str(sum(vertex in edge for edge in edges)) for vertex in vertices
                )
            )
            if degrees in PATTERN_BY_DEGREES:
                yield PATTERN_BY_DEGREES[degrees], vertices, len(edges) == len(
                    induced_edges
                )


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_motif_and_cycle_counts_match_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    expected_census, expected_cycles = [], []
    for name, reference in zip(
        EDGES_BY_GRAPH, map(ReferenceGraph, EDGES_BY_GRAPH.values())
    ):
        motifs = list(brute_force_motifs(reference))
        counts = Counter((pattern, is_induced) for pattern, _, is_induced in motifs)
        expected_census += [
            (
                name,
                pattern,
                counts[pattern, True],
                counts[pattern, True] + counts[pattern, False],
            )
            for pattern in COPIES_WITHIN
        ]
        cycles_per_vertex = Counter(
            vertex
            for pattern, vertices, _ in motifs
            if pattern == "cycle"
            for vertex in vertices
        )
        expected_cycles += [
            (name, vertex, degree, cycles_per_vertex[vertex])
            for vertex, degree in reference.degree.items()
        ]
    graphs = make_named_graphs(spark, EDGES_BY_GRAPH)
    assert_rows_equal(four_vertex_census(graphs), expected_census)
    assert_rows_equal(vertex_four_cycles(graphs), expected_cycles)


def test_star_count_beyond_long_range_does_not_overflow(spark):
    n_leaves = 4_000_000
    star_graph = Graph.from_edges(
        spark.range(1, n_leaves + 1).selectExpr("0L AS src", "id AS dst")
    )
    n_stars = math.comb(n_leaves, 3)
    assert n_stars > LONG_MAX
    assert_rows_equal(
        four_vertex_census(star_graph).where("n_copies > 0"),
        [("star", n_stars, n_stars)],
    )


def test_bipartite_profile_counts_every_path(spark):
    edges = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, LONG_MIN),
        (LONG_MAX, 1),
        (LONG_MAX, LONG_MIN),
        (9, 9),
    ]
    reference = ReferenceGraph(
        (("reader", reader), ("book", book)) for reader, book in edges
    )
    flags_by_group = defaultdict(list)
    for vertex, degree in reference.degree.items():
        candidate_paths = (
            (vertex, *rest)
            for rest in permutations(reference.degree.keys() - {vertex}, 3)
        )
        closed_flags = [
            reference.adjacent(path[3], vertex)
            for path in candidate_paths
            if all(map(reference.adjacent, path, path[1:]))
        ]
        for bin_ in (bin_of(degree, tau=2), None):
            flags_by_group[vertex[0], bin_].append(closed_flags)
    expected = []
    for group_key, flags_per_vertex in flags_by_group.items():
        path_flags = sum(flags_per_vertex, [])
        expected.append(
            (
                *group_key,
                len(flags_per_vertex),
                len(path_flags),
                sum(path_flags),
                fmean(path_flags) if path_flags else None,
            )
        )
    edges_df = frame(
        spark, [*edges, (3, None), (None, 1)], "reader bigint, book bigint"
    )
    assert_rows_equal(
        bipartite_clustering_profile(edges_df, ("reader", "book"), Binning(tau=2)),
        expected,
    )


def test_empty_graph_returns_zero_counts(spark):
    assert_rows_equal(
        four_vertex_census(make_graph(spark, [])),
        [(pattern, 0, 0) for pattern in COPIES_WITHIN],
    )
    profile_df = bipartite_clustering_profile(frame(spark, []), ("src", "dst"))
    assert_rows_equal(
        profile_df, [(side, None, 0, 0, 0, None) for side in ("src", "dst")]
    )
