"""A minimal perfect hash function over 128-bit keys (Limasset et al., 2017).

Every key is hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into
a smaller array. A key's slot is its rank: the number of set bits before its own. Uses about three bits per key.
"""

from dataclasses import dataclass

import numpy as np

from foliotrail.llm.arrays import mix64, sizes_to_offsets

_BITS_PER_KEY = 2


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known keys, each a row of two unsigned 64-bit integers, onto the slots 0 to ``n - 1``."""

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_to_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (size, offset) in enumerate(
            zip(self.level_sizes, sizes_to_offsets(self.level_sizes))
        ):
            word_index, bit_index = np.divmod(
                _hash_to_positions(keys[pending], level, size) + offset, 64
            )
            prefix_bits = self.bits[word_index] << (63 - bit_index).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                word_ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
