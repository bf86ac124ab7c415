"""Batch text encoding with a tokenizer from the ``tokenizers`` library.

A plain byte-level BPE encodes only the words missing from a `WordTokenCache`. Other tokenizers encode full texts.
"""

from __future__ import annotations

import json
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wedgework.llm.word_memory import WordTokenCache


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A special token that appears literally in a text is mapped to its id. With ``encode_special_tokens`` it is encoded
    as ordinary text instead, so documents cannot inject control tokens.
    """

    def __init__(
        self, tokenizer_json: str, encode_special_tokens: bool = False
    ) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_word = _splits_at_word_boundaries(config)
        self._encode_special_tokens = encode_special_tokens
        self._added_tokens = [token["content"] for token in config["added_tokens"]]

    def __getstate__(self) -> dict[str, object]:
        """Exclude the tokenizer and word cache from pickling, so each task builds its own."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    @classmethod
    def from_file(
        cls, path: str | Path, encode_special_tokens: bool = False
    ) -> WordEncoder:
        """Load a tokenizer JSON file. Its contents are serialized with each task, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), encode_special_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if self._by_word:
            return self._memory.encode(texts)
        return pa.array(
            (
                _encode_text(self._tokenizer, text.decode())
                for text in texts.to_pylist()
            ),
            pa.list_(pa.int32()),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._encode_special_tokens
        return tokenizer

    @cached_property
    def _memory(self) -> WordTokenCache:
        """Build the word cache. Byte-level vocabularies use one character per byte, so ``len(token)`` is in bytes."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
        return WordTokenCache(
            partial(_encode_text, self._tokenizer), token_bytes, self._added_tokens
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
