"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge suffix array slices across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from foliotrail.llm.arrays import (
    Ragged,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
    find_runs,
)

# Two ranks and a position are packed into one 63-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1

_FIRST_SORT_BYTES = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses Larsson and Sadakane's prefix doubling ("Faster suffix sorting", 2007). A suffix's rank is the
    position where its group of ties begins. Each pass sorts only the suffixes that are still tied, by the
    rank of the suffix ``prefix_len`` bytes later, which doubles the sorted prefix length.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(len(data), np.int64)
    positions = np.arange(len(data))
    ranks = np.zeros(len(data) + depth, np.int32)
    prefix_len = _FIRST_SORT_BYTES
    keys = (sliding_uint64(data).byteswap() >> 64 - 8 * prefix_len).view(
        np.int64
    ) << _BITS | positions
    while len(keys):
        keys.sort()
        suffixes = keys & MAX_SHARD_BYTES
        is_group_start = run_start_mask(keys >> _BITS)
        suffix_array[positions] = suffixes
        if prefix_len >= depth:
            break
        group_ranks = np.maximum.accumulate(positions * is_group_start) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = (
            group_ranks[tied] << _BITS | ranks[prefix_len:][suffixes]
        ) << _BITS | suffixes
        prefix_len *= 2
    return suffix_array


def _count_matching_bytes(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    blocks = sliding_uint64(data)
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    for offset in range(0, limit, 8):
        diff_bits = (
            blocks[left_starts[active] + offset] ^ blocks[right_starts[active] + offset]
        )
        lengths[active] += np.bitwise_count((diff_bits & -diff_bits) - 1) >> 3
        active = active[diff_bits == 0]
    return lengths


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``limit`` bytes.

    Every suffix must be at least ``limit`` bytes long. As in Kasai et al. (2001), suffixes are visited in
    text order, where advancing one byte shortens a match by one. Bytes are compared only at the end of
    each run in which a suffix and its predecessor advance together.
    """
    predecessors = np.full(len(data), -1)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.flatnonzero(predecessors >= 0)
    prev_positions = predecessors[positions]
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (
        (np.diff(positions) != 1)
        | (np.diff(prev_positions) != 1)
        | (data[positions[:-1]] != data[prev_positions[:-1]])
    )
    run_starts, run_lengths = find_runs(is_run_start)
    run_ends = run_starts + run_lengths - 1
    match_ends = positions[run_ends] + _count_matching_bytes(
        data, positions[run_ends], prev_positions[run_ends], limit
    )
    lengths = np.zeros(len(data), np.int64)
    lengths[positions] = np.repeat(match_ends, run_lengths) - positions
    return np.minimum(lengths[suffixes], limit)


def split_repeats(
    data: np.ndarray, is_window_start: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the ``width``-byte windows into first occurrences and duplicates, both as offsets in suffix order."""
    suffixes = build_suffix_array(data, width)
    suffixes = suffixes[is_window_start[suffixes]]
    run_starts, run_lengths = find_runs(build_lcp_array(data, suffixes, width) < width)
    is_earliest = suffixes == np.repeat(
        np.minimum.reduceat(suffixes, run_starts), run_lengths
    )
    return suffixes[is_earliest], suffixes[~is_earliest]


def find_repeats_across_slices(
    data: np.ndarray, slices: Ragged, is_group_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the offsets of windows that also occur in an earlier slice of the same group.

    Each slice holds the offsets in ``data`` of distinct windows, in suffix order. Adjacent slices are merged
    pairwise: each window of the right slice is looked up in the left by binary search and inserted if missing.
    """
    run_starts, run_lengths = find_runs(is_group_start)
    per_slice = (
        np.repeat(run_starts, run_lengths),
        np.repeat(run_lengths, run_lengths),
        concat_ranges(0, run_lengths),
    )
    group_start, group_size, slice_index = (
        np.repeat(values, slices.sizes) for values in per_slice
    )
    windows = sliding_window_view(data, width)
    active = np.arange(len(slices.values))
    duplicates, merge_size = [active[:0]], 1

    def build_search_keys(entries: np.ndarray) -> np.ndarray:
        """Prefix each window with the id of its slice pair, so that one search covers all pairs."""
        keys = np.empty((len(entries), 4 + width), np.uint8)
        keys[:, :4] = (
            (group_start[entries] + slice_index[entries] // (2 * merge_size))
            .astype(">u4")[:, None]
            .view(np.uint8)
        )
        keys[:, 4:] = windows[slices.values[entries]]
        return keys.view(f"S{4 + width}").ravel()

    while len(active := active[group_size[active] > merge_size]):
        is_right = slice_index[active] & merge_size > 0
        left, right = active[~is_right], active[is_right]
        left_keys = build_search_keys(left)
        right_keys = build_search_keys(right)
        positions = np.searchsorted(left_keys, right_keys)
        is_duplicate = left_keys.take(positions, mode="clip") == right_keys
        duplicates.append(right[is_duplicate])
        active = np.insert(left, positions[~is_duplicate], right[~is_duplicate])
        merge_size *= 2
    return slices.values[np.concatenate(duplicates)]
