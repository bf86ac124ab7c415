"""Store token ids as Parquet files that support selective reads by training jobs.

A token dataset is a directory with two tables. ``shards`` has one file per ``doc_id`` range and one row per
document: ``doc_id, shard, offset, n_tokens`` and the ``ids`` array. Row groups and pages are small and pages are
indexed, so a filter on ``doc_id`` or ``offset`` reads few pages, and a query without ``ids`` reads no tokens.
``manifest`` has one row per shard, including its offset in the global token stream. It is written last, so its
presence marks the dataset as complete.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework.functions.columns import integer_divide, total
from wedgework.llm.batches import apply_arrow_udf, map_partitions
from wedgework.llm.corpus import to_utf8_bytes
from wedgework.llm.ordering import text_sort_key, with_prefix_sums
from wedgework.llm.word_encoder import WordEncoder
from wedgework.operators.joins import sized_join
from wedgework.storage.scratch import materialize, measure, transient_shuffles

SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"

_DOCUMENT_COLUMNS = ("doc_id", "start", "n_tokens", "ids")


@dataclass(frozen=True)
class TokenLayout:
    """Storage layout of a token dataset. A shard covers up to ``shard_text_bytes`` of text, plus one document.

    Every task receives a short boundary key per shard, so inputs that need more than ``max_shards`` are rejected.

    ``encoding`` applies to the token ids: ``dictionary``, whose bit width depends on the ids in use, or ``delta``.
    The other columns increase from row to row and are always delta-encoded.
    """

    encoding: str = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    max_shards: int = 1 << 21

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: WordEncoder,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new dataset in ascending ``doc_id`` order.

    Null or empty text yields only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows are not deduplicated.
    Null ids sort last, and rows with the same id are ordered by `text_sort_key`. Other columns are ignored. Empty
    input produces an empty dataset, and an existing dataset is never overwritten.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_df = _partition_into_shards(texts, layout).select(
        "doc_id", to_utf8_bytes(F.make_valid_utf8("text")).alias("text")
    )
    shards = map_partitions(
        sorted_df, partial(_encode_shard, encoder, end_id), SHARD_SCHEMA
    )
    with transient_shuffles(spark):
        shards.write.options(**options).parquet(f"{path}/shards")

    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a token dataset: one row per shard, with schema `MANIFEST_SCHEMA`."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document, where ``start`` is its global token offset."""
    return _read_with_global_offsets(spark, path).select(*_DOCUMENT_COLUMNS)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the rows of `read_tokens` sliced to global offsets ``start <= i < stop``, using page pruning."""
    df = _read_with_global_offsets(spark, path)
    slice_start = F.greatest("start", F.lit(start))
    slice_length = (
        F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    )

    # Locate the range from the metadata columns first, to get bounds that can be pushed down to the page indexes.
    shard, offset = F.col("shard"), F.col("offset")
    first, last = (
        df.where(slice_length > 0)
        .agg(F.min(F.struct(shard, offset)), F.max(F.struct(shard, offset)))
        .first()
    )
    if first is None:
        return df.select(*_DOCUMENT_COLUMNS).limit(0)
    df = df.where(shard.between(first.shard, last.shard))
    df = df.where((shard > first.shard) | (offset >= first.offset))
    df = df.where((shard < last.shard) | (offset <= last.offset))
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    return df.withColumns(
        {"start": slice_start, "n_tokens": slice_length, "ids": ids}
    ).select(*_DOCUMENT_COLUMNS)


def ids_checksum(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a document's token ids, serialized as little-endian 32-bit integers."""
    return apply_arrow_udf(_compute_checksums, "bigint", ids)


def _partition_into_shards(texts: DataFrame, layout: TokenLayout) -> DataFrame:
    """Range-partition the texts into one sorted partition per shard.

    A shard ends with the document whose cumulative byte count crosses a multiple of the target size. Boundaries are
    computed from keys and sizes alone, so the texts are shuffled only once.
    """
    keyed_df = texts.withColumn("key", _sort_key())
    sizes = materialize(
        keyed_df.select("key", (F.octet_length("text") + 1).alias("size")),
        n_bytes=total("size"),
    )
    n_bytes = sizes.figures["n_bytes"]
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(layout.shard_text_bytes, n_bytes // n_cores + 1)
    if n_bytes // target_bytes >= layout.max_shards:
        raise ValueError(
            f"the texts fill more than {layout.max_shards} shards; raise shard_text_bytes"
        )

    offsets_df = with_prefix_sums(sizes.frame, ["key"], before=F.col("size"))
    offset = F.col("before")
    boundaries = offsets_df.where(
        integer_divide(offset + F.col("size"), target_bytes)
        > integer_divide(offset, target_bytes)
    )
    last_keys = sorted(boundaries.select("key").toArrow()["key"].unique().to_pylist())
    sizes.release()
    shard = apply_arrow_udf(partial(_assign_shard_ids, last_keys), "int", "key")
    return (
        keyed_df.withColumn("shard", shard)
        .repartitionById(len(last_keys) + 1, "shard")
        .sortWithinPartitions("key")
    )


def _sort_key() -> Column:
    """Build a binary sort key from id and text. A source partition id suffix lets duplicate rows span shards."""

    def to_sortable_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseXOR(-(2**63))), 16, "0")

    id_key = F.coalesce(to_sortable_hex(F.col("doc_id")), F.lit("null"))
    text_key = text_sort_key("text")
    return to_utf8_bytes(
        F.concat(
            id_key,
            text_key.opening,
            F.lit("\0"),
            to_sortable_hex(text_key.hash),
            F.hex(F.spark_partition_id()),
        )
    )


def _assign_shard_ids(last_keys: list[bytes], keys: pa.Array) -> pa.Array:
    return pa.array(
        [bisect_left(last_keys, key) for key in keys.to_pylist()], pa.int32()
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_with_global_offsets(spark: SparkSession, path: str) -> DataFrame:
    shard_offsets = measure(read_manifest(spark, path).select("shard", "start"))
    return sized_join(_read_shards(spark, path), shard_offsets, ["shard"]).withColumn(
        "start", F.expr("start + offset")
    )


def _encode_shard(
    encoder: WordEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        tokens_written += len(ids)


def _compute_checksums(lists: pa.ListArray) -> pa.Array:
    ids = lists.values.to_numpy().astype("<u4")
    bounds = pairwise(lists.offsets.to_pylist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
