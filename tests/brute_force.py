"""Brute-force, pure-Python reference implementations of graph metrics, used as ground truth in tests."""

import math
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations


def bin_of(degree, tau=1000):
    return (
        degree
        if degree < tau
        else tau + math.floor(math.log(1 + (degree - tau) / math.log(2)))
    )


def hoeffding_bound(n_samples):
    return math.sqrt(math.log(200) / (2 * n_samples))


def area_under_curve(scores, labels):
    positives = Counter(score for score, label in zip(scores, labels) if label)
    negatives = Counter(score for score, label in zip(scores, labels) if not label)
    concordant_pairs, negatives_below = 0, 0
    for score in sorted({*scores}):
        concordant_pairs += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    return concordant_pairs / (positives.total() * negatives.total())


class ReferenceGraph:
    def __init__(self, links):
        self.edges = {
            (min(link), max(link))
            for link in links
            if None not in link and link[0] != link[1]
        }
        neighbors = defaultdict(set)
        for src, dst in self.edges:
            neighbors[src].add(dst)
            neighbors[dst].add(src)
        self.neighbors = dict(neighbors)
        self.degree = {vertex: len(adjacent) for vertex, adjacent in neighbors.items()}
        self.wedges = {
            vertex: math.comb(degree, 2) for vertex, degree in self.degree.items()
        }
        self.bin = {vertex: bin_of(degree) for vertex, degree in self.degree.items()}

    def adjacent(self, u, v):
        return v in self.neighbors.get(u, ())

    def common(self, u, v):
        return self.neighbors.get(u, set()) & self.neighbors.get(v, set())

    @cached_property
    def triangles(self):
        return {(a, b, c) for a, b in self.edges for c in self.common(a, b) if c > b}

    @cached_property
    def vertex_triangles(self):
        return Counter(vertex for triangle in self.triangles for vertex in triangle)

    def clustering(self, vertex):
        return (
            self.vertex_triangles[vertex] / self.wedges[vertex]
            if self.wedges[vertex]
            else None
        )

    def vertex_measures(self):
        return [
            (v, degree, self.vertex_triangles[v], self.clustering(v))
            for v, degree in self.degree.items()
        ]

    @cached_property
    def profile(self):
        """Map each degree bin with wedges to its wedge count, closed-wedge fraction and incident triangle count."""
        wedges, closed = Counter(), Counter()
        for vertex, bin_ in self.bin.items():
            wedges[bin_] += self.wedges[vertex]
            closed[bin_] += self.vertex_triangles[vertex]
        bin_triangles = Counter(
            bin_
            for triangle in self.triangles
            for bin_ in {self.bin[v] for v in triangle}
        )
        return {
            bin_: (n, closed[bin_] / n, bin_triangles[bin_])
            for bin_, n in wedges.items()
            if n
        }

    def components(self):
        component = {}
        for start in sorted(self.neighbors):
            frontier = [start]
            while frontier:
                vertex = frontier.pop()
                if vertex not in component:
                    component[vertex] = start
                    frontier.extend(self.neighbors[vertex])
        return component

    def cores(self):
        core_numbers, remaining, k = {}, set(self.neighbors), 0
        while remaining:
            peeled = {
                vertex
                for vertex in remaining
                if len(self.neighbors[vertex] & remaining) <= k
            }
            core_numbers.update(dict.fromkeys(peeled, k))
            remaining -= peeled
            k += not peeled
        return core_numbers

    def truss(self, k):
        graph = self
        while True:
            support = {edge: len(graph.common(*edge)) for edge in graph.edges}
            supported_edges = [
                edge for edge, count in support.items() if count >= k - 2
            ]
            if len(supported_edges) == len(support):
                return support
            graph = ReferenceGraph(supported_edges)

    def triangle_communities(self):
        triangle_edges = (
            list(combinations(triangle, 2)) for triangle in self.triangles
        )
        community = ReferenceGraph(
            [(first, other) for first, *others in triangle_edges for other in others]
        ).components()
        sizes = Counter(community.values())
        return [
            (*edge, *community_id, sizes[community_id])
            for edge, community_id in community.items()
        ]
