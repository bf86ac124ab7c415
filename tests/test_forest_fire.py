import math
import random
from collections import defaultdict

import pytest

from tests.helpers import connect_duckdb, frame
from wedgework.queries import synthetic


def group_burned_by_vertex(edges_df):
    burned_by_vertex = defaultdict(list)
    table = edges_df.toArrow()
    for src, dst in zip(table["src"].to_pylist(), table["dst"].to_pylist()):
        burned_by_vertex[dst].append(src)
    return burned_by_vertex


def simulate_reference_fire(ambassador, adjacency, burn_prob, rng):
    burned = [ambassador]
    for current in burned:
        unburned = [
            vertex for vertex in adjacency.get(current, ()) if vertex not in burned
        ]
        while unburned and rng.random() < burn_prob:
            burned.append(unburned.pop(rng.randrange(len(unburned))))
    return burned


def summarize_fire(burned, adjacency):
    """Return the fire size, the count burned beyond one hop, and the ranks (oldest first) of the ambassador's burned neighbors."""
    neighbors = sorted(adjacency.get(max(burned), ()))
    burned_neighbor_ranks = [
        ("link", rank) for rank, vertex in enumerate(neighbors) if vertex in burned
    ]
    return [
        ("size", len(burned)),
        ("beyond", len(burned) - 1 - len(burned_neighbor_ranks)),
        *burned_neighbor_ranks,
    ]


def test_query_generates_edges_for_every_valid_spec_in_both_tables(spark, data_dir):
    edges_df = synthetic.forest_fire(spark, data_dir)
    assert edges_df.dtypes == [
        ("spec_table", "string"),
        ("spec_id", "bigint"),
        ("src", "bigint"),
        ("dst", "bigint"),
    ]
    expected = connect_duckdb(data_dir).sql("""
        SELECT spec_table, spec_id, unnest(range(1, n_vertices))
        FROM (SELECT 'graph_specs' AS spec_table, spec_id, n_vertices, edge_prob AS p
              FROM graph_specs WHERE family = 'forest_fire'
              UNION ALL SELECT 'fire_specs', spec_id, n_vertices, burn_prob FROM fire_specs)
        WHERE p >= 0 AND p < 1""")
    rows = edges_df.collect()
    assert len(set(rows)) == len(rows) and all(0 <= row.src < row.dst for row in rows)
    assert {(row.spec_table, row.spec_id, row.dst) for row in rows} == set(
        expected.fetchall()
    )
