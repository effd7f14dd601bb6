"""Minimizers (anchors): hash keys shared by identical text windows, and usually by adjacent windows too."""

from typing import NamedTuple

import numpy as np

from foliotrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
    find_runs,
)

_ANCHOR_BYTES = 32
_STEP_BITS = 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with each run's start offset and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def window_start_mask(texts: Ragged, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``window_size`` bytes fits within a single text."""
    is_window_start = np.ones(len(texts.values), bool)
    tail_sizes = np.minimum(texts.sizes, window_size - 1)
    is_window_start[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_window_start


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    span = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - span + 1] << 64 - 8 * span
    while span < length:
        step = min(span, length - span)
        prefix_hashes = hashes[:-step] * GOLDEN_RATIO_64
        hashes = (prefix_hashes ^ prefix_hashes >> 29) + hashes[step:]
        span += step
    return mix64(hashes)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def find_anchor_runs(texts: Ragged, window_size: int) -> AnchorRuns:
    """Group all windows of ``window_size`` bytes into runs by anchor.

    A window's anchor is the minimum hash of its 32-byte substrings (shorter for small windows), so it depends
    only on the window's content (Roberts et al., 2004).
    """
    anchor_size = min(_ANCHOR_BYTES, (window_size + 1) // 2)
    chunk_size = 1 << _STEP_BITS
    is_window_start = window_start_mask(texts, window_size)
    runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(texts.values) - window_size + 1, chunk_size):
        hashes = _substring_hashes(
            texts.values[chunk_start : chunk_start + chunk_size + window_size - 1],
            anchor_size,
        )
        packed_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(packed_keys, window_size - anchor_size + 1)
        is_valid = is_window_start[chunk_start : chunk_start + len(minima)]
        starts, window_counts = find_runs(
            run_start_mask(minima) | run_start_mask(is_valid)
        )
        anchors = hashes[minima[starts] & 0xFFFFFFFF].view(np.int64)
        runs.append(
            np.stack([anchors, chunk_start + starts, window_counts])[
                :, is_valid[starts]
            ]
        )
    return AnchorRuns(*np.concatenate(runs, axis=1))
