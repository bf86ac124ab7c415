from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force import ReferenceGraph
from tests.helpers import make_clustered_edges, connect_duckdb, frame
from wedgework.cli import main
from wedgework.queries.synthetic import profile_matched_graph
from wedgework.sources.matched import DEGREE_PROFILE_SCHEMA, generate_matched_graph


def clustering_by_doublings(graph):
    coefficients_by_bin = defaultdict(list)
    for vertex, n_wedges in graph.wedges.items():
        if n_wedges:
            coefficients_by_bin[graph.degree[vertex].bit_length()].append(
                graph.vertex_triangles[vertex] / n_wedges
            )
    return {
        bin_: fmean(values)
        for bin_, values in coefficients_by_bin.items()
        if len(values) >= 200
    }


def test_synthetic_graph_matches_source_degrees_and_clustering(spark, larger_dir):
    source = ReferenceGraph(
        connect_duckdb(larger_dir).sql("SELECT src, dst FROM raw_edges").fetchall()
    )
    edges = profile_matched_graph(spark, larger_dir).collect()
    generated = ReferenceGraph(edges)
    assert (
        len(edges) == len(generated.edges) == pytest.approx(len(source.edges), rel=0.1)
    )
    assert all(0 <= src < dst < len(source.degree) for src, dst in edges)

    degrees = [np.sort(list(graph.degree.values())) for graph in (source, generated)]
    assert 0.4 <= degrees[1][-1] / degrees[0][-1] <= 1
    cdfs = [
        np.searchsorted(sequence, np.arange(degrees[0][-1] + 2)) / len(sequence)
        for sequence in degrees
    ]
    assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.05
    expected, actual = map(clustering_by_doublings, (source, generated))
    assert len(expected.keys() & actual.keys()) >= 3
    assert all(
        abs(expected[bin_] - actual[bin_]) <= 0.06
        for bin_ in expected.keys() & actual.keys()
    )


def test_output_is_invariant_to_vertex_ids_and_edge_order(spark, tmp_path, capsys):
    edges = sorted(ReferenceGraph(make_clustered_edges(3)).edges)
    results = []
    for lines in (
        [f"{src},{dst}" for src, dst in edges],
        [f"{-7 * dst},{-7 * src}" for src, dst in reversed(edges)],
    ):
        (tmp_path / "links.txt").write_text("\n".join(lines))
        assert (
            main(["describe", str(tmp_path / "links.txt"), str(tmp_path / "profile")])
            == 0
        )
        assert (
            main(["imitate", str(tmp_path / "profile"), str(tmp_path / "edges")]) == 0
        )
        results.append(
            sorted(
                line
                for file in tmp_path.glob("edges/part-*")
                for line in file.read_text().split()
            )
        )
    assert results[0] == results[1] != []
    assert capsys.readouterr().out.split()[:3] == [
        "from_degree",
        "wanted_vertices",
        "wanted_clustering",
    ]


def test_empty_profile_generates_no_edges(spark):
    assert (
        generate_matched_graph(frame(spark, [], DEGREE_PROFILE_SCHEMA)).edges.collect()
        == []
    )
