import random

import numpy as np
import pyarrow as pa

from wedgework.llm import word_memory
from wedgework.llm.word_memory import WordTokenCache


def make_byte_token_cache(calls):
    """Build a cache over a stub tokenizer that uses bytes as token ids and records its inputs in ``calls``."""

    def tokenize(text):
        calls.append(text)
        return list(text.encode())

    return WordTokenCache(tokenize, np.ones(256, int))


def test_each_word_is_encoded_once_across_batches():
    calls = []
    cache = make_byte_token_cache(calls)
    for text in (b"to be, or not to be", b"to be or to do"):
        assert cache.encode(pa.array([text, b""])).to_pylist() == [list(text), []]
    assert "".join(calls) == "to be, or not to do"


def test_slot_collisions_long_words_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(word_memory, "_SLOT_BITS", 3)
    monkeypatch.setattr(word_memory, "_MEMORY_BYTES", 20_000)
    cache = make_byte_token_cache([])
    rng = random.Random(0)
    words = [
        char * length + suffix
        for char in "a\0"
        for length in range(28)
        for suffix in ("", "b", "é")
    ]
    for _ in range(30):
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(9))).encode() for _ in range(20)
        ]
        assert cache.encode(pa.array(texts)).to_pylist() == list(map(list, texts))
