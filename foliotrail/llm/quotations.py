"""Find all verbatim quotations of a set of items in texts. Words are represented by their hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliotrail.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from foliotrail.llm.words import split_normalized_words

_PREFILTER_BITS = 20
# Maximum gap between a question and its answer, to allow a lead-in such as "The correct answer is".
_LEAD_IN_WORDS = 4


class PhraseIndex:
    """Index of phrases keyed by the sum of their word hashes. Prefix sums give that key for every window of a text."""

    def __init__(self, phrases: list[np.ndarray]):
        self._words = np.concatenate(phrases)
        self._sizes = np.array([len(phrase) for phrase in phrases])
        self._starts, self._distinct_sizes = sizes_to_offsets(self._sizes)[
            :-1
        ], np.unique(self._sizes)
        phrase_sums = np.add.reduceat(self._words, self._starts)
        self._order = np.argsort(phrase_sums)
        self._sums = np.sort(phrase_sums)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[phrase_sums >> 64 - _PREFILTER_BITS] = True

    def find(self, words: Ragged) -> np.ndarray:
        """Return all matches as a 3 x N array of text indices, word positions and phrase indices."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.values)])
        matches = []
        for size in self._distinct_sizes:
            window_sums = prefix_sums[size:] - prefix_sums[:-size]
            positions = np.flatnonzero(
                self._sieve.take((window_sums >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            left, right = (
                np.searchsorted(self._sums, window_sums[positions], side)
                for side in ("left", "right")
            )
            positions, phrase_ids = (
                np.repeat(positions, right - left),
                self._order[concat_ranges(left, right - left)],
            )
            fits = (self._sizes[phrase_ids] == size) & (
                positions + size <= words.offsets[words.owners_at(positions) + 1]
            )
            positions, phrase_ids = positions[fits], phrase_ids[fits]
            for offset in range(size):
                is_match = (
                    words.values[positions + offset]
                    == self._words[self._starts[phrase_ids] + offset]
                )
                positions, phrase_ids = positions[is_match], phrase_ids[is_match]
            text_ids = words.owners_at(positions)
            matches.append(
                np.stack([text_ids, positions - words.offsets[text_ids], phrase_ids])
            )
        return np.concatenate(matches, axis=1)


def _lines(texts: pa.Array) -> list[list[np.ndarray]]:
    """Return the word hashes of each line of each text, skipping lines with no words."""
    split = pc.split_pattern(texts, "\n")
    lines = list(split_normalized_words(split.flatten()).hashes().rows())
    return [
        list(filter(len, lines[start:end]))
        for start, end in pairwise(split.offsets.to_pylist())
    ]


def _matches_at(text: np.ndarray, position: int, phrase: np.ndarray) -> bool:
    return text[position : position + len(phrase)].tobytes() == phrase.tobytes()


class QuotationIndex:
    """Index for detecting quotations of items.

    A text quotes an item of at least ``min_words`` words if it contains one of these as a contiguous sequence:

    - the whole item, or any ``run_words`` consecutive words of it;
    - the item with some inner lines removed, as after line deduplication, if at least ``min_words`` remain.

    A shorter item matches only if its full text is followed by its full answer.
    """

    def __init__(
        self, texts: pa.Array, answers: Ragged, run_words: int, min_words: int
    ):
        self._words = split_normalized_words(texts).hashes()
        self._lines = _lines(texts)
        self._answers = answers
        self._run_words = run_words
        self._min_words = min_words
        seeds = [
            (item_id, *seed)
            for item_id in range(len(texts))
            for seed in self._clues(item_id)
        ]
        # Deduplicate phrases within each item, keeping the first occurrence.
        distinct_seeds = {
            (seed[0], seed[1].tobytes(), seed[3]): seed for seed in reversed(seeds)
        }
        item_ids, phrases, offsets, is_conclusive = zip(*distinct_seeds.values())
        self._items = np.array(item_ids)
        self._shifts = np.array(offsets)
        self._is_proof = np.array(is_conclusive)
        self._phrases = PhraseIndex(list(phrases))

    def _clues(self, item_id: int) -> Iterator[tuple[np.ndarray, int, bool]]:
        """Yield seed phrases, at least one of which occurs in any quotation of the item.

        Each comes with its offset in the item and whether it confirms a quotation without further checks.
        """
        words = self._words.row(item_id)
        lines = self._lines[item_id]
        answer = self._answers.row(item_id)
        if len(words) < self._min_words:
            yield (
                (words, 0, False)
                if len(words) >= len(answer)
                else (answer[: self._run_words], len(words), False)
            )
            return
        size = min(len(words), self._run_words)
        yield from (
            (words[offset : offset + size], offset, True)
            for offset in range(len(words) - size + 1)
        )
        if len(lines) > 2:
            yield from (
                (np.concatenate([lines[0], line])[:size], 0, False)
                for line in lines[1:]
            )

    def _is_answered(self, item_id: int, text: np.ndarray, start: int) -> bool:
        """Check that both question and answer match. A lead-in shifts whichever one was not the seed phrase."""
        question = self._words.row(item_id)
        answer = self._answers.row(item_id)
        return any(
            position >= 0
            and _matches_at(text, position, question)
            and _matches_at(text, position + len(question) + gap, answer)
            for gap in range(_LEAD_IN_WORDS + 1)
            for position in {start, start - gap}
        )

    def _is_quoted(self, item_id: int, text: np.ndarray, start: int) -> bool:
        """Verify a candidate quotation, given a seed match implying that it begins at ``start``."""
        if len(self._words.row(item_id)) < self._min_words:
            return self._is_answered(item_id, text, start)
        first_line, *inner_lines, last_line = self._lines[item_id]
        ends = {start + len(first_line)}
        for line in inner_lines:
            ends |= {end + len(line) for end in ends if _matches_at(text, end, line)}
        return any(
            _matches_at(text, end, last_line)
            and end + len(last_line) - start >= self._min_words
            for end in ends
        )

    def find(self, words: Ragged) -> np.ndarray:
        """Return all quotations as a 3 x N array of text indices, item indices and implied item start positions."""
        text_ids, positions, seed_ids = self._phrases.find(words)
        item_ids = self._items[seed_ids]
        starts = positions - self._shifts[seed_ids]
        is_quoted = self._is_proof[seed_ids]
        for index in np.flatnonzero(~is_quoted):
            is_quoted[index] = self._is_quoted(
                item_ids[index], words.row(text_ids[index]), starts[index]
            )
        return np.unique(np.stack([text_ids, item_ids, starts])[:, is_quoted], axis=1)
