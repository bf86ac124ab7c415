import random
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.llm.test_byte_bpe import make_reference_encoding
from wedgework.llm.queries import load_standard_vocabulary
from wedgework.llm.topics import fit_topic_model, with_token_profiles
from wedgework.storage.scratch import materialize

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic data: stop words identify the language, and a few keywords identify the subject.
COMMON_WORDS = {
    "en": "the of and to in is that it was for",
    None: "der die und von zu das mit sich des auf",
}
TOPIC_KEYWORDS = [
    "court judge law trial jury",
    "ball goal team match coach",
    "star planet orbit moon comet",
]


def make_profiled_corpus(spark, rows):
    return materialize(
        with_token_profiles(
            make_corpus(spark, rows, LABELLED_SCHEMA), load_standard_vocabulary().encode
        )
    ).frame


@pytest.fixture(scope="module")
def articles(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        lang = rng.choice(list(COMMON_WORDS))
        n_words = rng.choice([8, 30, 200])
        words = rng.choices(COMMON_WORDS[lang].split(), k=4 * n_words)
        words += rng.choices(TOPIC_KEYWORDS[doc_id % 3].split(), k=n_words)
        rows.append((doc_id, " ".join(words), lang))
    return make_profiled_corpus(spark, rows)


def test_topics_cluster_by_subject_not_language_or_length(articles):
    model = fit_topic_model(articles.where("doc_id < 600"), n_topics=6)
    held_out = articles.where("doc_id >= 600").select("doc_id", model.topic()).collect()
    topic_subject_pairs = {(topic, doc_id % 3) for doc_id, topic in held_out}
    assert max(Counter(topic for topic, _ in topic_subject_pairs).values()) == 1


def test_topics_are_independent_of_partitioning(articles):
    original_topic, repartitioned_topic = (
        fit_topic_model(df, 5).topic() for df in (articles, articles.repartition(7))
    )
    assert articles.where(original_topic != repartitioned_topic).count() == 0


def test_edge_case_rows_get_token_counts_and_topics(spark):
    docs = make_profiled_corpus(spark, [(*row, None) for row in EDGE_CASE_ROWS])
    encoding = make_reference_encoding()
    result = docs.select(
        "doc_id", "text", "n_tokens", fit_topic_model(docs, 3).topic()
    ).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(*row, len(encoding.encode_ordinary(row[1] or ""))) for row in EDGE_CASE_ROWS],
    )
    assert all(topic in range(3 if n_tokens else 1) for *_, n_tokens, topic in result)


def test_fitting_on_empty_input_yields_single_topic(spark, articles):
    assert_rows_equal(
        articles.select(
            fit_topic_model(make_profiled_corpus(spark, []), 4).topic()
        ).distinct(),
        [(0,)],
    )


def test_raises_when_max_languages_is_exceeded(articles):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_topic_model(articles, 2, max_languages=1)
