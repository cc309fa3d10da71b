"""The per-task step of substring deduplication: finding repeated substrings within one shard.

The shard is treated as a cyclic string, so no sentinel is needed and all 256 byte values may occur.
"""

from __future__ import annotations

import numpy as np


def pack_byte_windows(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each offset of a cyclic string into an integer that preserves their sort order."""
    wrapped = np.concatenate([data, np.resize(data[:7], 7)])
    return np.ndarray(len(data), ">u8", wrapped, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic string's suffix array by prefix doubling, sorting on at least the first ``depth`` bytes."""
    keys, prefix_length = pack_byte_windows(data), 8
    while prefix_length < depth:
        ranks = np.unique(keys, return_inverse=True)[1]
        keys = ranks * len(data) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), which reads only
    the Burrows-Wheeler transform ``bwt``. Step n extends the intervals of n-byte substrings backwards by one
    byte. If a new interval ends at an unset entry, that entry is set to n, and only those intervals are
    extended further. Entries still unset after ``max_lcp`` steps take the value ``max_lcp``.
    """
    levels = _build_wavelet_matrix(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    low = np.array([0], np.int32)
    high = np.array([len(bwt)], np.int32)
    for length in range(max_lcp):
        low, high = _extended(levels, low, high)
        unset_indices = np.flatnonzero(lcp.take(high) == max_lcp)
        if not len(unset_indices):
            break
        low = low.take(unset_indices)
        high = high.take(unset_indices)
        lcp[high] = length
    return lcp[:-1]


def _build_wavelet_matrix(symbols: np.ndarray) -> list[np.ndarray]:
    """Return cumulative zero counts per bit, lowest bit first, stably sorting the symbols by each bit in turn."""
    levels = []
    for bit in range(8):
        is_zero = symbols & (1 << bit) == 0
        zero_counts = np.zeros(len(symbols) + 1, np.int32)
        np.cumsum(is_zero, out=zero_counts[1:])
        levels.append(zero_counts)
        symbols = np.concatenate(
            [symbols.compress(is_zero), symbols.compress(~is_zero)]
        )
    return levels


def _extended(
    levels: list[np.ndarray], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each substring's suffix array interval to the intervals of its one-byte left extensions.

    The levels radix-sort the transform, so mapping an interval through them is one backward search step.
    """
    for zero_counts in levels:
        low_zeros = zero_counts.take(low)
        high_zeros = zero_counts.take(high)
        low = np.concatenate([low_zeros, zero_counts[-1] + low - low_zeros])
        high = np.concatenate([high_zeros, zero_counts[-1] + high - high_zeros])
        nonempty_indices = np.flatnonzero(low < high)
        low = low.take(nonempty_indices)
        high = high.take(nonempty_indices)
    return low, high
