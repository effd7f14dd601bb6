"""Compute shingle sets, min-max hash LSH bands and exact Jaccard comparisons for a batch of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foliotrail.llm.arrays import (
    Ragged,
    mix64,
    generate_odd_multipliers,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from foliotrail.llm.words import split_on_whitespace

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their word shingles have at least ``min_percent`` Jaccard similarity.

    The band count is chosen so that a pair at the threshold shares no band with probability at most ``miss_rate``.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_permutations: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def bands(self) -> int:
        collision_prob = (self.min_percent / 100) ** (2 * self.band_permutations)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
        """
        words = split_on_whitespace(texts).hashes()
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.values) + padding * len(texts), np.uint64)
        padded[concat_ranges(starts, words.sizes)] = words.values
        n_windows = len(padded) - padding
        window_hashes = sum(
            padded[offset : offset + n_windows] * multiplier
            for offset, multiplier in enumerate(generate_odd_multipliers(padding + 1))
        )
        shingle_counts = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
        return Ragged(
            mix64(window_hashes[concat_ranges(starts, shingle_counts)]),
            sizes_to_offsets(shingle_counts),
        ).as_sets()

    def band_keys(self, sets: Ragged) -> Ragged:
        """Return one hash per LSH band of each set's signature. Empty sets have no band keys."""
        band_width = 2 * self.band_permutations
        weighted = min_max_signatures(
            sets, self.bands * self.band_permutations
        ) * generate_odd_multipliers(self.bands * band_width)
        keys = weighted.reshape(-1, band_width).sum(axis=1)
        return Ragged(
            mix64(keys).view(np.int64), sizes_to_offsets((sets.sizes > 0) * self.bands)
        )

    def pairwise(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return whether each left text is a near duplicate of the right text at the same index."""
        left_sets = self.shingle_sets(left_texts)
        right_sets = self.shingle_sets(right_texts)
        intersection_sizes = [
            len(np.intersect1d(left, right, assume_unique=True))
            for left, right in zip(left_sets.rows(), right_sets.rows())
        ]
        return self._reached(
            np.array(intersection_sizes), left_sets.sizes + right_sets.sizes
        )

    def group_leaders(self, texts: pa.Array) -> np.ndarray:
        """Return the smallest index in each text's connected component of near duplicates. Texts must be non-empty."""
        sets = self.shingle_sets(texts)
        adjacency = self._reached(
            _intersection_sizes(sets), sets.sizes[:, None] + sets.sizes
        )
        component_ids = np.full(len(texts), -1)
        for root in range(len(texts)):
            frontier = [root] if component_ids[root] < 0 else []
            while len(frontier):
                component_ids[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (component_ids < 0)
                )
        return component_ids

    def _reached(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        return (intersection_sizes > 0) & (
            100 * intersection_sizes
            >= self.min_percent * (total_sizes - intersection_sizes)
        )


def min_max_signatures(sets: Ragged, n_permutations: int) -> np.ndarray:
    """Return the interleaved minimum and maximum hash under each permutation for every non-empty set.

    Both the minimum and the maximum match between two sets with probability equal to their Jaccard similarity,
    so a signature needs half the hashing of standard MinHash. The two matches are negatively correlated,
    which also lowers the variance (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
    """
    hashes = (sets.values >> 32).astype(np.uint32)
    starts = sets.offsets[:-1][sets.sizes > 0]
    signatures = np.empty((len(starts), 2 * n_permutations), np.uint32)
    permuted = np.empty_like(hashes)
    for index, multiplier in enumerate(
        generate_odd_multipliers(n_permutations).astype(np.uint32)
    ):
        np.multiply(hashes, multiplier, out=permuted)
        signatures[:, 2 * index] = np.minimum.reduceat(permuted, starts)
        signatures[:, 2 * index + 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from blockwise products of a binary incidence matrix.

    The matrix covers only elements found in multiple sets, so only off-diagonal results are valid.
    """
    order = np.argsort(sets.values)
    _, frequencies = find_runs(run_start_mask(sets.values[order]))
    rows = sets.owners()[order][np.repeat(frequencies > 1, frequencies)]
    columns = Ragged(rows, sizes_to_offsets(frequencies[frequencies > 1]))
    n_sets = len(sets.sizes)
    column_indices = columns.owners()
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    block_width = max(1, _MAX_MATRIX_CELLS // n_sets)
    for block_start in range(0, len(columns.sizes), block_width):
        block_end = min(block_start + block_width, len(columns.sizes))
        cells = slice(columns.offsets[block_start], columns.offsets[block_end])
        incidence = np.zeros((n_sets, block_end - block_start), np.float32)
        incidence[rows[cells], column_indices[cells] - block_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
