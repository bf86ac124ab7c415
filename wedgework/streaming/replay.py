"""Replay an archived table as a sequence of batches to backfill or test an incremental job."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.storage.scratch import new_scratch_path
from wedgework.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# Relative error of the quantiles used as batch boundaries. It only affects how evenly the batches are sized.
_QUANTILE_ERROR = 0.01


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Write each batch to an input directory that ``job`` streams from, and return the job's final result.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    input_dir = new_scratch_path(job.spark, "inbox")
    for batch_df in batches:
        job.deliver(batch_df, input_dir)
        job.start(input_dir).awaitTermination()
    return job.result()


def split_by_arrival_time(
    events: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split a change feed into ``num_batches`` consecutive ``received_ts`` ranges with similar row counts."""
    arrival_ms = F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "received_ts"
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    cutoffs = events.select(arrival_ms.alias("arrival")).approxQuantile(
        "arrival", probabilities, _QUANTILE_ERROR
    )
    return _split_by_batch_index(
        events,
        sum(((arrival_ms > ms).cast("int") for ms in cutoffs), F.lit(0)),
        num_batches,
    )


def split_by_hash(
    df: DataFrame, *columns: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split a table that has no arrival time into ``num_batches`` batches by hashing ``columns``."""
    return _split_by_batch_index(
        df, F.pmod(F.xxhash64(*columns), num_batches), num_batches
    )


def _split_by_batch_index(
    df: DataFrame, batch_index: Column, num_batches: int
) -> list[DataFrame]:
    return [df.where(batch_index == index) for index in range(num_batches)]
