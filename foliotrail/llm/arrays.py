"""Vectorized NumPy helpers that process an Arrow batch without looping over its bytes or words."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(
            self.values.take(positions), np.searchsorted(positions, self.offsets)
        )

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first_occurrence = run_start_mask(sorted_rows.values)
        is_first_occurrence[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first_occurrence)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow list column to a ragged array, treating nulls as empty lists."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes))


def from_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow string or binary column to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[slice]:
    """Return slices of rows that start in the same ``chunk_bytes`` block, so intermediate arrays fit in CPU cache."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // chunk_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def gather_slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Gather slices of ``values`` into a ragged array with one row per slice."""
    return Ragged(values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_start``."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a little-endian uint64, zero-padding at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate a deterministic sequence of pseudorandom odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
