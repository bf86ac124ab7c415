"""Base class for streaming jobs: a file source, checkpointing and idempotent micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wedgework.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that updates the tables under ``path`` as files arrive in an input directory.

    The checkpoint is stored alongside the tables, so a new job with the same ``path`` resumes from it.
    State is kept in those tables rather than in a state store: a triangle spans three keys, a high-degree vertex's
    neighbours would not fit in one key's state, and no watermark applies because late data is never dropped.
    """

    # Schema of the input Parquet files.
    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. It triggers every ``interval`` (e.g. ``1 minute``) if set, or else stops once caught up."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._read(reader, input_dir)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append ``df`` to ``input_dir`` in the job's input format."""
        df.write.mode("append").parquet(input_dir)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def _read(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return reader.schema(self.schema).parquet(input_dir)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, batch_id)
