from itertools import combinations

from tests.brute_force import ReferenceGraph
from tests.helpers import (
    assert_rows_equal,
    make_clustered_edges,
    collect_plan_metrics,
    make_named_graphs,
    star,
    wheel,
)
from wedgework.operators import small_graphs
from wedgework.operators.closure import flag_closed_wedges, tally_wedges
from wedgework.operators.estimates import sample_wedge_tallies
from wedgework.operators.sampling import sample_wedges
from wedgework.operators.triangles import vertex_triangles


def test_small_graph_wedges_are_not_shuffled(spark, no_broadcast):
    edges = [pair for pair in combinations(range(40), 2) if sum(pair) % 7]
    tallies = sample_wedge_tallies(
        make_named_graphs(spark, {f"graph {i}": edges for i in range(20)})
    )
    shuffled_bytes = collect_plan_metrics(tallies).shuffled_bytes
    n_wedges = sum(row.n_samples for row in tallies.collect())
    assert n_wedges > 200_000 and shuffled_bytes < 3 * n_wedges


def test_small_and_large_graph_code_paths_give_same_results(spark, monkeypatch):
    monkeypatch.setattr(small_graphs, "SMALL_GRAPH_EDGES", 320)
    edges_by_name = {
        "large": wheel(200),
        "sizable": make_clustered_edges(1),
        "tiny": wheel(5),
        "star": star(9),
    }
    graphs = make_named_graphs(spark, edges_by_name)
    distributed_tallies = tally_wedges(
        flag_closed_wedges(graphs, sample_wedges(graphs, budget=20)), graphs.by
    )
    assert_rows_equal(
        sample_wedge_tallies(graphs, budget=20).drop("n_wedges"),
        distributed_tallies.collect(),
    )

    references = {name: ReferenceGraph(edges) for name, edges in edges_by_name.items()}
    expected = [
        (name, v, sum(v in t for t in reference.triangles))
        for name, reference in references.items()
        for v in reference.degree
    ]
    assert_rows_equal(vertex_triangles(graphs), expected)
