"""Schemas and a reader for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINK_SCHEMA = "src bigint, dst bigint"
EVENT_SCHEMA = f"event_id bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, op string, {LINK_SCHEMA}"
SPEC_SCHEMA = "spec_id bigint, family string, n_vertices bigint, edge_prob double, edges_per_step int"

# Composite key that identifies a trial graph.
TRIAL_KEYS = ("trial_id", "family")

SCHEMAS = {
    "raw_edges": LINK_SCHEMA,
    "edge_events": EVENT_SCHEMA,
    "edge_lines": "file_name string, line_no bigint, line string",
    "named_edges": "src_name string, dst_name string",
    "vertex_attrs": "vertex_id bigint, segment string, is_spam boolean",
    "wedge_probes": "probe_id bigint, center bigint, end_a bigint, end_b bigint",
    "trial_edges": f"trial_id bigint, family string, {LINK_SCHEMA}",
    "graph_specs": SPEC_SCHEMA,
    "fire_specs": "spec_id bigint, n_vertices bigint, burn_prob double",
    "profile_lines": "trial_id bigint, family string, kind string, line_no bigint, line string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
