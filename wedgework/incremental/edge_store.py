"""Persistent storage for a simple graph, updated by merging batches of edge additions and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework.incremental.keyed_table import CounterTable, KeyedTable
from wedgework.operators.events import get_latest_edge_events
from wedgework.operators.joins import sized_join
from wedgework.storage.scratch import SizedFrame, materialize


class EdgeStore:
    """Versioned edge table for one graph, or for several partitioned by the columns in the DDL string ``by``.

    Each vertex pair stores its latest event, including tombstones for removed edges, and only a newer event
    overwrites it. Merging is therefore idempotent and independent of batch order and boundaries. Each row also
    records its ``change``: 1 if its version added the edge, -1 if it removed it, and 0 otherwise.
    """

    def __init__(self, spark: SparkSession, path: str, by: str = "") -> None:
        self.spark = spark
        self.path = path
        self.by = StructType.fromDDL(by).names if by else []
        self._by_schema = by
        self._counters: dict[str, CounterTable] = {}
        value_ddl = (
            "present boolean, event_ts timestamp_ntz, event_id bigint, change bigint"
        )
        self.table = KeyedTable(
            spark,
            f"{path}/edges",
            self._keys("src bigint, dst bigint"),
            value_ddl,
            folders=self.by,
        )

    def counters(self, name: str, key_ddl: str, *counter_cols: str) -> CounterTable:
        """Return a counter table under the store's path, keyed by graph and by the columns in ``key_ddl``."""
        if name not in self._counters:
            path = f"{self.path}/{name}"
            value_ddl = ", ".join(f"{counter} bigint" for counter in counter_cols)
            partition_cols = self.by if key_ddl else []
            self._counters[name] = CounterTable(
                self.spark, path, self._keys(key_ddl), value_ddl, folders=partition_cols
            )
        return self._counters[name]

    def edges(self) -> DataFrame:
        """Return ``src, dst, last_event_id`` for the current edges. Edges added by `insert` have a null event id."""
        present_df = self.table.read().where("present")
        return present_df.select(
            *self.table.keys, F.col("event_id").alias("last_event_id")
        )

    def changes(self, version: int) -> SizedFrame:
        """Return ``src, dst, change`` for the edges added or removed in ``version``."""
        return (
            self.table.written_in(version)
            .where(F.col("change") != 0)
            .select(*self.table.keys, "change")
        )

    def insert(self, edges: DataFrame) -> int:
        """Insert simple-graph ``edges``, skipping pairs already in the store. Any change event takes precedence."""
        null_event_cols = {
            "event_ts": F.lit(None).cast("timestamp_ntz"),
            "event_id": F.lit(None).cast("long"),
        }
        return self._propose(
            edges.select(*self.table.keys).withColumns(
                {"present": F.lit(True), **null_event_cols}
            )
        )

    def merge(self, events: DataFrame) -> int:
        """Apply the valid change events in a batch and return the new version."""
        return self._propose(get_latest_edge_events(events, self.by))

    def _keys(self, key_ddl: str) -> str:
        return ", ".join(filter(None, [self._by_schema, key_ddl]))

    def _propose(self, updates_df: DataFrame) -> int:
        present = F.col("present").cast("long")
        if self.table.version < 0:
            return self.table.upsert(updates_df.withColumn("change", present))

        updates = materialize(updates_df)
        keys = self.table.keys
        event_order = F.struct("event_ts", "event_id")
        existing_df = self.table.find(updates).select(
            *keys, present.alias("was_present"), event_order.alias("decided_by")
        )
        accepted_df = sized_join(
            updates.frame, updates.derive(existing_df), keys, "left"
        ).where(F.col("decided_by").isNull() | (event_order > F.col("decided_by")))
        change = present - F.coalesce("was_present", F.lit(0))
        version = self.table.upsert(accepted_df.withColumn("change", change))
        updates.release()
        return version
