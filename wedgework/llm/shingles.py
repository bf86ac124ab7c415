"""Hash functions for words and shingles (word n-grams)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The 64-bit golden ratio constant: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of each sliding window of ``window_size`` values along the last axis."""
    n_windows = max(hashes.shape[-1] - window_size + 1, 0)
    window_hashes = np.zeros((*hashes.shape[:-1], n_windows), np.uint64)
    for offset in range(window_size):
        window_hashes += hashes[..., offset : offset + n_windows]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes
