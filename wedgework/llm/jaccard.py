"""Jaccard similarity of 64-bit hash sets: exact computation, and an upper bound from compact bitmaps.

A set's *parity bitmap* has at least one bit per element, and each element toggles the bit selected by its hash. Shared
elements toggle the same bit in both bitmaps, so each differing bit implies an element of the symmetric difference.
Collisions can only undercount that difference, so filtering on the bound never produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MIN_BITMAP_BITS = 256
# Block sizes: 64-bit bitmap words compared at a time, and columns per binary matrix multiplication.
_BLOCK_WORDS = 1 << 20
_BLOCK_COLUMNS = 2048


def parity_bitmap(members: np.ndarray) -> bytes:
    """Build the parity bitmap of distinct hashes. Its length is a power of two, so it can be XOR-folded to a shorter one."""
    n_bits = max(_MIN_BITMAP_BITS, 1 << (len(members) - 1).bit_length())
    bit_counts = np.bincount(
        (members >> np.uint64(32)).view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(bit_counts & 1).tobytes()


def similarity_upper_bounds(
    sizes: np.ndarray,
    bitmaps: Sequence[bytes],
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return a similarity upper bound for each pair of sets ``left_idx[i]``, ``right_idx[i]`` from their sizes and bitmaps."""
    words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap_words) for bitmap_words in words])
    common_width = np.minimum(widths[left_idx], widths[right_idx])
    n_differing = np.abs(sizes[left_idx] - sizes[right_idx])
    for width in np.unique(common_width):
        pairs = np.flatnonzero(common_width == width)
        is_used = np.zeros(len(words), bool)
        is_used[left_idx[pairs]] = is_used[right_idx[pairs]] = True
        folded = np.array(
            [
                np.bitwise_xor.reduce(words[i].reshape(-1, width))
                for i in np.flatnonzero(is_used)
            ]
        )
        row_idx = np.cumsum(is_used) - 1
        for block in np.array_split(pairs, len(pairs) * width // _BLOCK_WORDS + 1):
            hamming = np.bitwise_count(
                folded[row_idx[left_idx[block]]] ^ folded[row_idx[right_idx[block]]]
            ).sum(axis=1, dtype=int)
            n_differing[block] = np.maximum(n_differing[block], hamming)
    size_sums = sizes[left_idx] + sizes[right_idx]
    return (size_sums - n_differing) / (size_sums + n_differing)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two arrays of distinct hashes. At least one must be non-empty."""
    n_common = len(np.intersect1d(left, right, assume_unique=True))
    return n_common / (len(left) + len(right) - n_common)


def pairwise_similarities(
    sets: Sequence[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix between the sets at ``left_idx`` and those at ``right_idx``.

    Intersection sizes are binary matrix products over hashes shared by multiple sets, so self-pairs are not valid.
    """
    sizes = np.array([len(hash_set) for hash_set in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_ids = set_ids[is_shared]

    n_common = np.zeros((len(left_idx), len(right_idx)))
    n_columns = np.count_nonzero(is_first & is_shared)
    for start in range(0, n_columns, _BLOCK_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _BLOCK_COLUMNS]))
        block = np.zeros(
            (len(sets), min(_BLOCK_COLUMNS, n_columns - start)), np.float32
        )
        block[set_ids[entries], columns[entries] - start] = 1
        n_common += block[left_idx] @ block[right_idx].T
    return n_common / (sizes[left_idx, None] + sizes[right_idx] - n_common)
