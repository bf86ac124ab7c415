"""Streaming ingestion of edge-list text files into a deduplicated, undirected edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wedgework.functions.columns import ordered_pair
from wedgework.incremental.keyed_table import CounterTable
from wedgework.sources.edge_files import split_valid_and_malformed
from wedgework.sources.tables import LINK_SCHEMA
from wedgework.sources.text_lines import TextFiles, file_name, restore_text_files
from wedgework.storage.folders import get_overwrite_writer
from wedgework.streaming.job import StreamJob


class EdgeFileStream(StreamJob):
    """Maintains ``src, dst, n_lines, n_files``: each edge with the number of lines and files it appears in.

    Malformed lines are written to ``quarantine/batch=<number>``. See `TextFiles` for ``line_sep``.
    Lines are also counted per edge and file name, so a file split across batches is counted only once.
    Batch n writes version n of both tables, which is how retried batches are detected.
    """

    def __init__(
        self, spark: SparkSession, path: str, line_sep: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self._line_sep = line_sep
        self.sightings = CounterTable(
            spark,
            f"{path}/sightings",
            f"{LINK_SCHEMA}, file_name string",
            "n_lines bigint",
        )
        self.edges = CounterTable(
            spark, f"{path}/edges", LINK_SCHEMA, "n_lines bigint, n_files bigint"
        )

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        restore_text_files(df, input_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sightings.version < batch_id:
            parsed = split_valid_and_malformed(batch_df.select("*", file_name()))
            quarantine_path = f"{self.path}/quarantine/batch={batch_id}"
            get_overwrite_writer(parsed.malformed, quarantine_path).json(
                quarantine_path
            )
            line_counts = (
                parsed.links.where(F.col("src") != F.col("dst"))
                .groupBy(*ordered_pair("src", "dst"), "file_name")
                .agg(F.count("*").alias("n_lines"))
            )
            self.sightings.upsert(line_counts)
        if self.edges.version < batch_id:
            is_new_in_file = F.col("n_lines") == F.col("n_lines_change")
            increments = (
                self.sightings.updated_in(batch_id)
                .frame.groupBy("src", "dst")
                .agg(
                    F.sum("n_lines_change").alias("n_lines"),
                    F.count_if(is_new_in_file).alias("n_files"),
                )
            )
            self.edges.upsert(increments)

    def result(self) -> DataFrame:
        return self.edges.read().drop("version")

    def _read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return TextFiles(input_dir, self._line_sep).lines(reader)
