import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_random_text
from tests.llm.test_byte_bpe import make_reference_encoding
from wedgework.storage.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

pytestmark = pytest.mark.filterwarnings(
    "ignore::wedgework.llm.mixing.UnmetTargetsWarning"
)


def test_each_stage_filters_and_transforms_documents(spark, tmp_path):
    passage = make_random_text("passage", 60)
    clean_texts = {doc_id: make_random_text(doc_id, 120) for doc_id in range(40)}
    dirty_texts = {
        50: clean_texts[0],
        51: clean_texts[1].upper(),
        52: f"{make_random_text(52, 99)} {passage}",
        53: f"{passage} {make_random_text(53, 99)}",
    }
    dirty_texts |= {54: passage, 55: "12 34 56"}
    rows = [
        (doc_id, text, "xx", f"source{doc_id % 2}", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    rows += [
        (56, "γρήγορη καφέ αλεπού", None, None, None),
        *((*row, None, None, None) for row in EDGE_CASE_ROWS),
    ]

    docs, stage_outputs = make_corpus(spark, rows, SCHEMA), {}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path))).frame
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert set(stage_outputs["language_id"]) >= {*clean_texts, 50, 51, 52, 53, 54, 908}
    assert set(stage_outputs["language_id"]).isdisjoint({55, 56, 900, 901, 902})
    assert stage_outputs["language_id"][908].lang == "xx"
    assert set(stage_outputs["language_id"]) - set(stage_outputs["simhash_dedup"]) == {
        50,
        51,
    }
    deduped = stage_outputs["suffix_array_dedup"]
    assert set(stage_outputs["simhash_dedup"]) - set(deduped) == {54}
    assert (deduped[52].text, deduped[53].text, deduped[53].n_chars) == (
        dirty_texts[52],
        make_random_text(53, 99),
        len(make_random_text(53, 99)),
    )
    assert all(deduped[doc_id].text == text for doc_id, text in clean_texts.items())
    assert set() < set(stage_outputs["mix_sources"]) < set(deduped)

    encoding = make_reference_encoding()
    expected_ids = {
        doc_id: encoding.encode_ordinary(row.text)
        for doc_id, row in stage_outputs["mix_sources"].items()
    }
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    assert_rows_equal(
        result_df,
        [
            (doc_id, token_ids, len(token_ids))
            for doc_id, token_ids in expected_ids.items()
        ],
    )
    assert {path.name for path in (tmp_path / "stages").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", [11]),
        ("simhash_dedup", [11]),
        ("suffix_array_dedup", [15]),
        ("mix_sources", range(2, 14)),
    ],
)
def test_each_stage_handles_edge_case_rows_with_null_metadata(
    spark, tmp_path, name, n_rows
):
    rows = [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus(spark, rows, SCHEMA), str(tmp_path)
    ).collect()
    assert len(output_rows) in n_rows and set(output_rows) <= set(rows)


def test_encode_tokens_returns_no_tokens_for_null_or_empty_text(spark, tmp_path):
    encoded = corpus_pipeline.encode_tokens(
        spark, make_corpus(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.n_tokens > 0) for row in encoded],
        [(i, bool(text)) for i, text in EDGE_CASE_ROWS],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
