"""Find repeated substrings in one text shard using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) values of adjacent suffixes are computed in increasing order, by a breadth-first
backward search over suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at a
threshold: adjacent suffixes still unresolved by then share at least that many bytes. The text is treated as
cyclic, so it needs no sentinel.
"""

import math

import numpy as np

from pricelever.llm.arrays import concat_ranges, run_offsets


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-negative keys and their original indices. Packing the index into the key is fastest."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


def _pack_prefix_keys(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a sort key per position and the prefix length that fits in it, as digits over the text's alphabet."""
    byte_to_digit = np.cumsum(np.bincount(text) > 0) - 1
    base = max(int(byte_to_digit[-1]) + 1, 2)
    prefix_length = int((62 - len(text).bit_length()) / math.log2(base))
    digits = byte_to_digit.take(np.resize(text, len(text) + prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys *= base
        keys += digits[offset : offset + len(text)]
    return keys, prefix_length


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each rotation, sorted by at least its first `depth` bytes using prefix doubling."""
    size = len(text)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = starts = np.arange(size)
    keys, prefix_length = _pack_prefix_keys(text)
    while True:
        keys, order = _sort_with_indices(keys)
        suffixes[tied] = starts = starts.take(order)
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        rank[starts] = np.repeat(tied.take(group_offsets[:-1]), group_sizes)
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        if prefix_length >= depth or not len(still_tied):
            return suffixes
        tied = tied.take(still_tied)
        starts = starts.take(still_tied)
        keys = rank.take(starts) * size + rank.take(starts + prefix_length, mode="wrap")
        prefix_length *= 2


def compute_bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length in bytes of each suffix array row with the previous row, capped at `threshold`."""
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    # The last-to-first (LF) mapping, and the previous and next rows with the same BWT symbol.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_row[by_symbol[1:]], next_row[by_symbol[:-1]] = by_symbol[:-1], by_symbol[1:]
    symbol_offsets = run_offsets(bwt[by_symbol])
    (
        prev_row[by_symbol[symbol_offsets[:-1]]],
        next_row[by_symbol[symbol_offsets[1:] - 1]],
    ) = (-1, size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    # Track single-row intervals separately, as they have only one extension and need no search.
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    singletons = np.empty(0, np.int32)
    for length in range(threshold):
        singletons = lf_mapping.take(singletons)
        singletons = singletons.compress(lcp[1:].take(singletons) == threshold)
        lcp[1:].put(singletons, length)
        if len(low):
            # A symbol's first and last occurrences in an interval bound its backward extension by that symbol.
            rows = concat_ranges(low, high - low)
            first_rows = rows.compress(prev_row.take(rows) < np.repeat(low, high - low))
            last_rows = rows.compress(
                next_row.take(rows) >= np.repeat(high, high - low)
            )
            low = np.sort(lf_mapping.take(first_rows))
            high = np.sort(lf_mapping.take(last_rows)) + 1
            is_new = lcp.take(high) == threshold
            lcp.put(high.compress(is_new), length)
            is_multi_row = is_new & (high - low > 1)
            singletons = np.concatenate(
                [singletons, low.compress(is_new & ~is_multi_row)]
            )
            low = low.compress(is_multi_row)
            high = high.compress(is_multi_row)
        elif not len(singletons):
            break
    return lcp[:size]


def find_first_occurrences(
    text: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first `is_start` position of each distinct substring of `length` bytes, in ascending order."""
    suffixes = sort_suffixes(text, length)
    lcp = compute_bounded_lcp(text[suffixes - 1], length)
    positions = np.where(is_start.take(suffixes), suffixes, len(text))
    is_first = np.zeros(len(text) + 1, bool)
    is_first[np.minimum.reduceat(positions, np.flatnonzero(lcp < length))] = True
    return np.flatnonzero(is_first[:-1])
