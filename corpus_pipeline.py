"""Corpus pipeline from raw documents to token ids: language ID, near-duplicate and passage dedup, mixing, tokenization.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in the cluster's shared storage and read back, so losing an executor never recomputes an earlier stage.

Every stage processes full texts of any length, drops all columns except `DOCUMENT_COLUMNS`, and returns an empty table
for empty input. A null id is treated as a regular id and sorts last wherever ids are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import byte_bpe, language_id, simhash, suffix_dedup
from wedgework.llm.corpus import read_table
from wedgework.llm.queries import sample_standard_mixture, load_standard_vocabulary
from wedgework.storage.folders import Folder
from wedgework.storage.scratch import new_scratch_path, scratch_scope, write_measured

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# About three times the chance-level cosine similarity between a text and an unrelated language.
MIN_LANGUAGE_SCORE = 0.07


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled documents and set ``lang`` to each text's predicted language.

    Texts that are null, contain no letters or match no profile are dropped. If the corpus has no labels, there are
    no profiles, so every text containing a letter is kept unchanged. Ties go to the language that sorts first.
    Each copy of a duplicate row counts in training and is kept or dropped individually.
    """
    docs, profiles = docs.select(DOCUMENT_COLUMNS), language_id.fit_language_profiles(
        docs
    )
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = language_id.identify_languages(docs, profiles).where(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2 (3-word shingles).

    Duplicate rows collapse to one row, as do all texts without words. Ties on id are broken by the column values.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, dropping documents that lose every word.

    Duplicate rows count as one document: all copies are kept and edited identically. Texts that share an id are
    ordered by hash. Null and empty texts pass through unchanged.
    """
    deduped = suffix_dedup.remove_duplicate_passages(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.col("n_removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        deduped.where(is_unchanged | (F.col("text") != ""))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and learned topics.

    Null is treated as a regular source or language. Duplicate rows all count, and are kept or dropped together. A null
    or empty text has no tokens and is sampled like any other text with the same source, language and topic.
    """
    return sample_standard_mixture(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` for every row, including duplicates. A null or empty text has no token ids."""
    return byte_bpe.encode_texts(docs, load_standard_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the final stage's output.

    If ``output`` is set, each stage is saved to a new subdirectory named after it. Otherwise each stage writes a
    scratch table that is deleted once the next one is written; the last is kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        scratch_path = None if output else new_scratch_path(spark, name)
        with scratch_scope():
            docs = write_measured(
                stage(spark, docs, sf_dir), scratch_path or f"{output}/{name}"
            ).frame
        if previous_path:
            Folder(spark, previous_path).remove()
        previous_path = scratch_path
    return docs
