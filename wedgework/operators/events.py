"""Processing of an edge change feed with the schema ``event_id, event_ts, received_ts, op, src, dst``.

Events may be late, out of order or duplicated. For each vertex pair, the valid event with the highest
``(event_ts, event_id)`` determines whether the edge exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.columns import ordered_pair

ADD, REMOVE = "add", "remove"


def rejection_reason() -> Column:
    """Return the reason an event fails validation, or null if it is valid."""
    return (
        F.when(F.col("op").isNull() | ~F.col("op").isin(ADD, REMOVE), "unknown_op")
        .when(F.col("event_ts").isNull(), "no_event_time")
        .when(F.col("src").isNull() | F.col("dst").isNull(), "null_end")
        .when(F.col("src") == F.col("dst"), "self_loop")
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Return the invalid events, with a ``reason`` column."""
    return events.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def get_latest_edge_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid event for each vertex pair as ``src, dst, event_ts, event_id, present``."""
    edge_state = F.struct("event_ts", "event_id", (F.col("op") == ADD).alias("present"))
    return (
        events.where(rejection_reason().isNull())
        .groupBy(*by, *ordered_pair("src", "dst"))
        .agg(F.max(edge_state).alias("last"))
        .select(*by, "src", "dst", "last.*")
    )


def get_additions_with_day(events: DataFrame) -> DataFrame:
    """Return ``day, src, dst`` for each valid add event. ``day`` is the date part of ``event_ts`` as recorded."""
    additions = events.where(rejection_reason().isNull() & (F.col("op") == ADD))
    return additions.select(
        F.col("event_ts").cast("date").alias("day"), *ordered_pair("src", "dst")
    )


def first_seen_edges(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``src, dst, day`` per edge, where ``day`` is when it was first added, or null if it is in ``links``."""
    initial_edges = links.where(F.col("src") != F.col("dst")).select(
        *ordered_pair("src", "dst")
    )
    first_day = F.when(F.count("day") == F.count("*"), F.min("day")).alias("day")
    occurrences = initial_edges.unionByName(
        get_additions_with_day(events), allowMissingColumns=True
    )
    return occurrences.groupBy("src", "dst").agg(first_day)
