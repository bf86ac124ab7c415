import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_random_text
from tests.llm.test_byte_bpe import make_reference_encoding
from wedgework.llm.byte_bpe import resolve_tokenizer_file
from wedgework.llm.queries import TOKENIZER_FILE
from wedgework.llm.token_files import (
    TokenLayout,
    ids_checksum,
    read_token_range,
    read_tokens,
    write_tokens,
)
from wedgework.llm.word_encoder import WordEncoder

EOS_TOKEN_ID = 2
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, make_random_text(doc_id, 100)) for doc_id in range(800)),
]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder.from_file(resolve_tokenizer_file(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def documents():
    """Return the expected ``doc_id, start, n_tokens, ids`` for `ROWS`, computed with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER_FILE)))
    rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in rows
    ]
    return list(
        zip(
            (row[0] for row in rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def token_set(request, spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / request.param
    layout = TokenLayout(request.param, row_group_bytes=16 << 10, page_rows=8)
    write_tokens(make_corpus(spark, ROWS), str(path), encoder, EOS_TOKEN_ID, layout)
    return path


def test_shards_store_token_ids_in_order(spark, token_set, documents):
    expected = [
        (*document, zlib.crc32(np.array(document[3], "<u4"))) for document in documents
    ]
    assert_rows_equal(
        read_tokens(spark, str(token_set)).withColumn("crc", ids_checksum("ids")),
        expected,
    )
    files = sorted(token_set.glob("shards/*.parquet"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ] == [row[3] for row in documents]


def test_shards_use_configured_parquet_layout(token_set):
    metadata = pq.read_metadata(sorted(token_set.glob("shards/*.parquet"))[1])
    doc_id_chunk = metadata.row_group(0).column(0)
    ids_chunk = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 1
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        token_set.name
    ] in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_metadata_query_pushes_down_filter_and_prunes_ids_column(spark, token_set):
    plan = get_executed_plan(
        read_tokens(spark, str(token_set))
        .where("doc_id = 5")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (20_000, 90_000), (500, 500), (10**9, 10**10)]
)
def test_reads_token_range_across_shards(spark, token_set, documents, start, stop):
    rows = sorted(
        read_token_range(spark, str(token_set), start, stop).collect(),
        key=lambda row: row.start,
    )
    assert [i for row in rows for i in row.ids] == [
        i for document in documents for i in document[3]
    ][start:stop]


def test_shards_exceed_size_limit_by_at_most_their_last_document(
    spark, encoder, tmp_path
):
    """The input is skewed: the long documents are adjacent, and a third of the rows have a null id."""
    rows = [
        (n if n % 3 else None, make_random_text(n, 1500 if 500 <= n < 550 else 10))
        for n in range(1000)
    ]
    write_tokens(
        make_corpus(spark, rows),
        str(tmp_path),
        encoder,
        EOS_TOKEN_ID,
        TokenLayout(shard_text_bytes=30_000),
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER_FILE)))
    files = sorted(tmp_path.glob("shards/*.parquet"))
    shards = [
        [tokenizer.decode(ids[:-1]) for ids in pq.read_table(file)["ids"].to_pylist()]
        for file in files
    ]
    assert len(shards) == 17 and all(
        sum(map(len, texts[:-1])) < 30_000 for texts in shards
    )
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert [text for texts in shards for text in texts] == [text for _, text in rows]


def test_raises_when_max_shards_is_exceeded(spark, encoder, tmp_path):
    with pytest.raises(ValueError, match="more than 3 shards"):
        write_tokens(
            make_corpus(spark, ROWS),
            str(tmp_path),
            encoder,
            EOS_TOKEN_ID,
            TokenLayout(shard_text_bytes=9, max_shards=3),
        )


def test_special_token_literal_can_be_encoded_as_plain_text(encoder):
    texts = pa.array([b"a <|endoftext|> b"])
    plain_text_encoder = WordEncoder.from_file(
        resolve_tokenizer_file(TOKENIZER_FILE), True
    )
    assert encoder.encode(texts).to_pylist() == [[64, 220, 50256, 275]]
    assert plain_text_encoder.encode(texts).to_pylist() == [
        make_reference_encoding().encode_ordinary("a <|endoftext|> b")
    ]


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_tokens(make_corpus(spark, []), str(tmp_path), encoder, EOS_TOKEN_ID)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_corpus(spark, []), str(tmp_path), encoder, EOS_TOKEN_ID)


@pytest.mark.parametrize(
    "changes",
    [{}, {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}}],
)
def test_word_encoder_matches_reference_tokenizer(changes):
    tokenizer_json = json.dumps(
        json.loads(resolve_tokenizer_file(TOKENIZER_FILE).read_text()) | changes
    )
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    fragments = [
        *" \n\t\x1c\x85\u00a0\u2003\u3000<'1.aé😀",
        "  ",
        "\n\n",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
        ]
        actual = encoder.encode(pa.array([text.encode() for text in texts])).to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
