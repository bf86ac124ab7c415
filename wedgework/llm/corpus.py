"""Helpers for reading corpus tables and building document and content keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Non-null composite key for a document. Rows with the same doc_id and text are the same document.
DOC_KEY = ["doc_rank", "doc_digest"]
DOC_KEY_SCHEMA = "doc_rank bigint, doc_digest bigint"
# Two hashes that identify a text or vector. At 128 bits, collisions are negligible even for trillions of values.
CONTENT_KEY = ["content_a", "content_b"]

_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``conversations`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns and the original row, nested in a ``doc`` struct to avoid column name collisions.

    The key sorts by ``doc_id`` with nulls last, then by a hash of the text.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)).alias(
            "doc_rank"
        ),
        F.xxhash64(F.isnull("doc_id"), "text").alias("doc_digest"),
        F.struct("*").alias("doc"),
    )


def deduplicate_by_doc_key(
    keyed_df: DataFrame, order_by: Column | None = None
) -> DataFrame:
    """Keep one row per document: the first by ``order_by``, or an arbitrary row if it is omitted.

    Duplicates are partially removed map-side, before the shuffle.
    """
    window = Window.partitionBy(*DOC_KEY).orderBy(
        F.col(DOC_KEY[0]) if order_by is None else order_by
    )
    return (
        keyed_df.withColumn("repeat", F.row_number().over(window))
        .where("repeat = 1")
        .drop("repeat")
    )


def content_key(value: Column | str) -> list[Column]:
    """Return the `CONTENT_KEY` hash columns for a value."""
    return [F.xxhash64(F.lit(name), value).alias(name) for name in CONTENT_KEY]
