"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import (
    byte_bpe,
    chat,
    conversation_repair,
    embedding_dedup,
    exact_dedup,
    hard_negatives,
    language_id,
    license_scan,
    minhash,
    mixing,
    simhash,
    suffix_dedup,
    token_files,
    topics,
)
from wedgework.llm.corpus import read_table
from wedgework.llm.license_templates import BASE_TEMPLATES
from wedgework.llm.word_encoder import WordEncoder
from wedgework.storage.scratch import materialize, new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Searches and recall audits use the ids divisible by this as queries against all rows.
QUERY_SAMPLE_INTERVAL = 100

# The standard mixture keeps half of the tokens, and flattens the source distribution most and the topic one least.
MIXTURE_SHARE = 0.5
MIXTURE_TARGETS = {
    "source": mixing.TemperedTarget(0.5),
    "lang": mixing.TemperedTarget(0.7),
    "topic": mixing.TemperedTarget(0.9),
}
N_TOPICS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fixed quarter is ``held_out`` from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    profiles = language_id.fit_language_profiles(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report the removed spans."""
    return suffix_dedup.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and of the decoded bytes."""
    vocabulary = load_standard_vocabulary()
    return byte_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the standard mixture, with ``topic``, ``probability`` and ``n_tokens``."""
    return sample_standard_mixture(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash signature and the smallest id in its near-duplicate cluster."""
    fingerprints = minhash.fingerprint_documents(
        read_table(spark, data_dir, "documents")
    )
    return fingerprints.frame.select("doc_id", "signature", "class_id")


# Reference SQL for the ``n_links`` column of `fingerprint_recall`.
SIMILAR_TEXT_PAIRS_SQL = r"""
WITH texts AS (
    SELECT min(doc_id) AS id, bool_or(doc_id % 100 = 0) AS is_query, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents GROUP BY coalesce(text, '')
), sets AS (
    SELECT id, is_query,
        list_distinct([hash(words[i:i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM texts
), members AS (
    SELECT id, is_query, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.id FROM members a JOIN members b USING (shingle)
    WHERE a.is_query AND (NOT b.is_query OR a.id < b.id)
    GROUP BY a.id, b.id, a.size, b.size HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
)
SELECT count(*) AS n_links FROM links
"""


def fingerprint_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the `document_fingerprints` clusters on the true links of every hundredth document."""
    return minhash.link_recall(
        read_table(spark, data_dir, "documents"),
        F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine similarity of 0.9 or more), its group, and whether it is kept."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


# Reference SQL for the ``n_links`` column of `embedding_recall`.
CLOSE_VECTOR_PAIRS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
)
SELECT count(*) AS n_links FROM usable a JOIN usable b ON a.vec_id % 100 = 0 AND a.vector != b.vector
WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
"""


def embedding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of `embedding_duplicates` on the true links of every hundredth embedding."""
    return embedding_dedup.measure_link_recall(
        read_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0,
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, splitting long conversations into parts."""
    return chat.format_conversations(
        chat.turns_to_events(read_table(spark, data_dir, "conversations"))
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = WordEncoder.from_file(byte_bpe.resolve_tokenizer_file(TOKENIZER_FILE))
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), path, encoder, EOS_TOKEN_ID
    )
    return (
        token_files.read_tokens(spark, path)
        .withColumn("ids_crc32", token_files.ids_checksum("ids"))
        .drop("ids")
    )


# Reference SQL for the columns of `document_licenses` that can be computed without templates.
BASE_LICENSE_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, [
        CASE
            WHEN words[i:i + 3] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
        END FOR i IN range(1, len(words))
    ] AS labels
    FROM split
), placed AS (
    SELECT *, [i - 1 FOR i IN range(1, n_words) IF labels[i] IS NOT NULL] AS starts FROM labelled
)
SELECT doc_id, n_words, len(starts) AS n_base, list_min(starts) AS first_word, list_max(starts) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions one of the four base licenses, and the labels of all matching templates."""
    scans = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match.label.isin([template.label for template in BASE_TEMPLATES]),
    )
    return scans.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


EXACT_COPIES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in a group is marked as kept."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        docs, exact_dedup.ascii_lower, keep_largest=True
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations and the minimum-cost edits that make its roles alternate."""
    return conversation_repair.repair_conversations(
        read_table(spark, data_dir, "conversations")
    ).report


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the top five positives of every hundredth embedding, each with the five hardest negatives just below it."""
    is_anchor = F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0
    return hard_negatives.mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), is_anchor
    )


def load_standard_vocabulary() -> byte_bpe.ByteVocabulary:
    """Load the 50k byte-level vocabulary from TOKENIZER_DIR."""
    return byte_bpe.ByteVocabulary.from_file(
        byte_bpe.resolve_tokenizer_file(RANKS_FILE)
    )


def with_tokens_and_topics(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, using the standard vocabulary, and a learned ``topic``. Each text is encoded once.

    Existing columns with these names are replaced, and any ``profile`` column is dropped.
    """
    profiled = materialize(
        topics.with_token_profiles(docs, load_standard_vocabulary().encode)
    ).frame
    return profiled.withColumn(
        "topic", topics.fit_topic_model(profiled, N_TOPICS).topic()
    ).drop("profile")


def sample_standard_mixture(docs: DataFrame) -> DataFrame:
    """Sample a corpus with ``source`` and ``lang`` to match `MIXTURE_TARGETS`. Adds ``n_tokens, topic, probability``."""
    docs_with_topics = with_tokens_and_topics(docs)
    mixture = mixing.fit_mixture(
        docs_with_topics, MIXTURE_TARGETS, F.col("n_tokens"), MIXTURE_SHARE
    )
    return mixing.sample_mixture(docs_with_topics, mixture)
