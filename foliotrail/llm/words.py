"""Split a batch of texts into words, each represented by a 64-bit hash."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliotrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    from_bytes,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, grouped into texts by ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the word hashes for each text. Words are read in eight-byte blocks."""
        sizes = self.sizes
        blocks = sliding_uint64(self.data)
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = concat_ranges(1, n_tail_blocks) << 3
        tails = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tails + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_tail_blocks)[:-1],
        )
        return Ragged(mix64(hashes), self.offsets)

    def beginnings(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return word prefixes packed as integers: one row per word, one column per length (up to eight bytes)."""
        first_blocks = (
            sliding_uint64(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        return first_blocks[:, None] & _LOW_BYTE_MASKS[prefix_lengths]


def _normalize_bytes(texts: pa.Array, translation: bytes) -> Ragged:
    """Pad each text with a space at both ends and apply the byte ``translation`` table."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = from_bytes(
        pc.binary_join_element_wise(space, texts, space, empty, null_handling="skip")
    )
    return Ragged(
        np.frombuffer(bytearray(padded.values).translate(translation), np.uint8),
        padded.offsets,
    )


def _split_on_spaces(texts: Ragged) -> WordSpans:
    is_space = texts.values == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[0::2] + 1
    return WordSpans(
        texts.values,
        starts,
        boundaries[1::2] - boundaries[0::2],
        np.searchsorted(starts, texts.offsets),
    )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return _split_on_spaces(_normalize_bytes(texts, _WHITESPACE_TRANSLATION))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words on whitespace and punctuation. Input must be valid UTF-8."""
    normalized = _normalize_bytes(pc.utf8_lower(texts), _PUNCTUATION_TRANSLATION)
    data = normalized.values
    # U+0080 to U+00BF and U+2000 to U+203F contain the non-ASCII spaces, quotes and dashes.
    latin1_starts = np.flatnonzero(data == 0xC2)
    general_punct_starts = np.flatnonzero(data == 0xE2)
    data[latin1_starts[:, None] + np.arange(2)] = _SPACE
    data[
        general_punct_starts[data[general_punct_starts + 1] == 0x80, None]
        + np.arange(3)
    ] = _SPACE
    return _split_on_spaces(normalized)
