"""Batch text encoding with a byte-level BPE and a per-word token id cache.

A plain byte-level BPE always starts a new token at the last whitespace before a word, and at punctuation that
follows a letter. A text can therefore be split at those boundaries and encoded word by word. Most words in a corpus
repeat, and a cache lookup is far cheaper than encoding.

Lookups are vectorized over a direct-mapped cache. Each word hashes to one slot, which points to the entry most
recently inserted there, and a byte comparison confirms the hit. Words that were evicted by a collision, or are too
long to compare, are encoded again.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wedgework.llm.batches import lengths_to_offsets

_ASCII_SPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b"!,.:;?"

# A cache key is the word's bytes, padded with 0xFF (invalid in UTF-8) and read as three 64-bit integers.
_KEY = np.dtype("V24")
_FILLINGS = (
    np.triu(np.full((_KEY.itemsize + 1, _KEY.itemsize), 0xFF, np.uint8))
    .view(_KEY)
    .ravel()
)
# Odd multipliers that hash the three integers to a slot, taken from the 64-bit xxHash primes.
_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_SLOT_BITS = 22

# A task clears its cache once the keys and token ids exceed this many bytes.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_LOOKUP = 1 << 14
_WORDS_PER_CALL = 64


class WordTokenCache:
    """Caches token ids per word. ``encode_fn`` encodes a text, and ``token_bytes`` holds each token's byte length.

    Texts are never split inside any of the ``protected_tokens``.
    """

    def __init__(
        self,
        encode_fn: Callable[[str], Sequence[int]],
        token_bytes: np.ndarray,
        protected_tokens: Sequence[str] = (),
    ) -> None:
        lead_bytes = bytes(token.encode()[0] for token in protected_tokens)
        protected_bytes = set("".join(protected_tokens).encode())
        self._ids_of = encode_fn
        self._token_bytes = token_bytes
        self._is_space = np.isin(np.arange(256), list(_ASCII_SPACE))
        self._starts_word = ~np.isin(
            np.arange(256), list(_ASCII_SPACE + _SPACE_LEADS + lead_bytes)
        )
        self._ends_word = np.isin(
            np.arange(256), list(set(_PUNCTUATION) - protected_bytes)
        )
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        contents = texts.to_pylist()
        padded = np.frombuffer(b"".join([*contents, bytes(_KEY.itemsize)]), np.uint8)
        data = padded[: -_KEY.itemsize]
        text_starts = lengths_to_offsets(map(len, contents))
        is_boundary = self._cuts(data, text_starts)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        if self._keys.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        entries = self._entries(padded, boundaries)
        if (misses := np.flatnonzero(entries == 0)).size:
            entries[misses] = self._learn(padded, boundaries, misses)
        ids = self._word_ids.take(entries)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_starts)), ids.values
        )

    def _entries(self, padded: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        entries = np.empty(len(boundaries) - 1, np.int32)
        for block in (
            slice(start, start + _WORDS_PER_LOOKUP)
            for start in range(0, len(starts), _WORDS_PER_LOOKUP)
        ):
            keys, slots = _compute_keys_and_slots(padded, starts[block], lengths[block])
            candidates = self._slots.take(slots)
            diff0, diff1, diff2 = (self._keys.take(candidates, axis=0) ^ keys).T
            entries[block] = candidates * (
                ((diff0 | diff1 | diff2) == 0) & (lengths[block] < _KEY.itemsize)
            )
        return entries

    def _learn(
        self, padded: np.ndarray, boundaries: np.ndarray, misses: np.ndarray
    ) -> np.ndarray:
        """Encode and cache each distinct word in ``misses``, and return the entry index for every miss."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(padded)]
        new_words = (
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
            .take(misses)
            .dictionary_encode()
        )
        codes = new_words.indices.to_numpy()
        word_indices = np.empty(len(new_words.dictionary), int)
        n_cached = len(self._keys)
        word_indices[codes] = misses
        keys, slots = _compute_keys_and_slots(
            padded,
            boundaries[word_indices],
            boundaries[word_indices + 1] - boundaries[word_indices],
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words.dictionary)]
        )
        self._keys = np.concatenate([self._keys, keys])
        self._slots[slots] = np.arange(n_cached, len(self._keys))
        return n_cached + codes

    def _forget(self) -> None:
        """Reset the cache. Entry 0 is the sentinel for a cache miss."""
        self._slots, self._keys = np.zeros(1 << _SLOT_BITS, np.int32), np.zeros(
            (1, len(_MULTIPLIERS)), np.uint64
        )
        self._word_ids = pa.array([[]], pa.list_(pa.int32()))

    def _cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of whitespace before a word and punctuation after one, within the strings at ``starts``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[:-1] <= max(_PUNCTUATION))
        byte_values = data[positions]
        is_boundary[positions] = (
            self._is_space[byte_values] & self._starts_word[data[1:][positions]]
        )
        punctuation_positions = positions[
            self._ends_word[byte_values] & (positions > 0)
        ]
        is_boundary[punctuation_positions] = self._is_letter[
            data[punctuation_positions - 1]
        ]
        is_boundary[starts - 1] = False
        return is_boundary

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode words in chunks. A word that starts at a boundary can share the previous word's tokenizer call.

        The resulting ids are split back into words by cumulative token byte length.
        """
        _, offsets, content = words.buffers()
        starts = np.frombuffer(offsets, np.int64)[
            words.offset : words.offset + len(words) + 1
        ]
        data, starts = (
            np.frombuffer(content, np.uint8)[starts[0] : starts[-1]],
            starts - starts[0],
        )
        is_chunk_start = ~self._cuts(data, starts)[starts]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(starts[is_chunk_start])
        )
        ids = np.concatenate(
            [np.array(self._ids_of(text), np.int32) for text in chunks]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), starts, side="right"),
            ids,
        )


def _compute_keys_and_slots(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sliding_windows = np.ndarray(
        len(padded) - _KEY.itemsize + 1, _KEY, padded, strides=1
    )
    keys = sliding_windows[starts].view(np.uint64) | _FILLINGS.take(
        lengths, mode="clip"
    ).view(np.uint64)
    keys = keys.reshape(-1, len(_MULTIPLIERS))
    return keys, (keys @ _MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
