"""Fingerprint documents by locally consistent parsing.

A text's bytes are split into short phrases and each phrase is hashed. The hashes are then split and hashed
recursively until one remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin,
1986; Mehlhorn, Sundar and Uhrig, 1997) and depend on only a few neighbours. A passage therefore gets the
same hashes at any position, except near its ends, and an edit changes only a few hashes per level.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    size,
    sort_array,
    split,
    substring_index,
)

from foliotrail.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    iter_chunk_slices,
    from_bytes,
    mix64,
    generate_odd_multipliers,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from foliotrail.llm.execution import (
    select_id_and_text,
    limit_arrow_batch_size,
    map_chunks,
    sanitize_text,
)

SKETCH_SIZE = 64

# Phrases below this level are shorter than two or three words, so they also occur in unrelated texts.
_SKETCH_LEVEL = 3
# The rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 labels, so at most 10 hashes lie between local maxima.
_COIN_TOSS_ROUNDS = 4
_MAX_PHRASE_LENGTH = 11


class Level(NamedTuple):
    """One parse level of a batch: phrase hashes (``names``), start byte offsets and first-in-text flags."""

    names: np.ndarray
    starts: np.ndarray
    is_first: np.ndarray

    def is_whole(self) -> np.ndarray:
        return self.is_first & np.append(self.is_first[1:], True)

    def take(self, indices: np.ndarray) -> "Level":
        return Level(self.names[indices], self.starts[indices], self.is_first[indices])


def _deterministic_coin_toss(
    labels: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the previous label. Neighbours stay distinct."""
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _collapse_runs(level: Level) -> Level:
    """Collapse each run of equal hashes into one hash, since coin tossing requires distinct neighbours."""
    run_starts, run_lengths = find_runs(run_start_mask(level.names) | level.is_first)
    collapsed = level.take(run_starts)
    repeated = np.flatnonzero(run_lengths > 1)
    collapsed.names[repeated] = mix64(
        collapsed.names[repeated]
        + run_lengths[repeated].view(np.uint64) * GOLDEN_RATIO_64
    )
    return collapsed


def _build_next_level(level: Level) -> Level:
    """Build the next level, starting a phrase at each text's first hash and at each local maximum of the labels."""
    level = _collapse_runs(level)
    labels = level.names
    first_indices = np.flatnonzero(level.is_first)
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, first_indices)
    is_boundary = level.is_first.copy()
    is_boundary[1:-1] |= (
        (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~level.is_first[2:]
    )
    boundaries, lengths = find_runs(is_boundary)
    weights = generate_odd_multipliers(_MAX_PHRASE_LENGTH).take(
        concat_ranges(0, lengths), mode="clip"
    )
    hashes = mix64(np.add.reduceat(level.names * weights, boundaries))
    return Level(hashes, level.starts[boundaries], level.is_first[boundaries])


def parse(texts: Ragged) -> Iterator[Level]:
    """Yield parse levels from 1 upwards. A text drops out once it is a single phrase; empty texts are skipped."""
    is_first = np.zeros(len(texts.values), bool)
    is_first[texts.offsets[:-1][texts.sizes > 0]] = True
    level = Level(
        mix64(generate_odd_multipliers(256))[texts.values],
        np.arange(len(is_first), dtype=np.int32),
        is_first,
    )
    while len(level.names):
        level = _build_next_level(level)
        yield level
        if (is_root := level.is_whole()).any():
            level = level.take(np.flatnonzero(~is_root))


def _compute_fingerprints(texts: Ragged) -> list[str]:
    root_hashes = np.zeros(len(texts.sizes), np.uint64)
    entries = [np.empty(0, np.uint64)]
    for height, level in enumerate(parse(texts), start=1):
        root_phrases = level.take(np.flatnonzero(level.is_whole()))
        root_hashes[texts.owners_at(root_phrases.starts)] = root_phrases.names
        sketch_phrases = level if height >= _SKETCH_LEVEL else root_phrases
        entries.append(
            texts.owners_at(sketch_phrases.starts).view(np.uint64) << 32
            | sketch_phrases.names >> 32
        )
    sorted_entries = np.sort(np.concatenate(entries))
    sorted_entries = sorted_entries[run_start_mask(sorted_entries)]
    sketches = Ragged(
        sorted_entries.astype(">u4"),
        np.searchsorted(
            sorted_entries >> 32, np.arange(len(root_hashes) + 1, dtype=np.uint64)
        ),
    )
    return [
        f"{root:016x}:{sketch[:SKETCH_SIZE].tobytes().hex('-', 4)}"
        for root, sketch in zip(root_hashes.tolist(), sketches.rows())
    ]


def fingerprint(text: Column) -> Column:
    """Return the text's fingerprint: its root hash, a colon, and a bottom-k sketch of its phrase hashes.

    Equal texts have equal fingerprints, and null is treated as empty. A task needs about 70 bytes of
    memory per byte of its longest text.
    """

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for chunk_slice in iter_chunk_slices(texts, 1 << 17)
                for value in _compute_fingerprints(from_bytes(texts[chunk_slice]))
            ]
        )

    return fingerprint_udf(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts, including empty ones, and 0 when only one text is empty.
    """
    left_sketch, right_sketch = (
        split(substring_index(side, ":", -1), "-") for side in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    return size(
        array_intersect(union_sketch, array_intersect(left_sketch, right_sketch))
    ) / size(union_sketch)


def compare_versions(docs: DataFrame, version_columns: Sequence[str] = ()) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, plus ``<version>_fingerprint`` and ``near_<version>`` for each version.

    ``version_columns`` lists other text columns, such as an earlier crawl of the same page. Rows are
    processed independently, without a shuffle.
    """
    source_columns = {
        "fingerprint": "text",
        **{f"{version}_fingerprint": version for version in version_columns},
    }
    similarities = {
        f"near_{name}": estimate_similarity(
            col("fingerprint"), col(f"{name}_fingerprint")
        )
        for name in version_columns
    }
    fingerprinted = limit_arrow_batch_size(docs).withColumns(
        {
            name: fingerprint(sanitize_text(source))
            for name, source in source_columns.items()
        }
    )
    return fingerprinted.withColumns(similarities)


def extract_phrases(docs: DataFrame, lowest_level: int = _SKETCH_LEVEL) -> DataFrame:
    """Return one row per phrase from ``lowest_level`` up: ``doc_id``, ``level``, ``start``, ``end``, ``name``.

    ``start`` and ``end`` are UTF-8 byte offsets. Join on ``name``, the phrase hash, to find shared passages.
    """
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(["level", "start", "end", "name"], pa.int64()),
        }
    )

    def extract_chunk_phrases(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = from_bytes(chunk["text"])
        batches = [pa.RecordBatch.from_pylist([], schema)]
        for height, level in enumerate(parse(texts), start=1):
            if height >= lowest_level:
                rows = texts.owners_at(level.starts)
                ends = np.minimum(
                    np.append(level.starts[1:], len(texts.values)),
                    texts.offsets[rows + 1],
                )
                spans = level.starts - texts.offsets[rows], ends - texts.offsets[rows]
                columns = [
                    chunk["doc_id"].take(rows),
                    np.full(len(rows), height),
                    *spans,
                    level.names.view(np.int64),
                ]
                batches.append(pa.record_batch(columns, schema=schema))
        return pa.concat_batches(batches)

    return map_chunks(
        select_id_and_text(docs),
        extract_chunk_phrases,
        "doc_id long, level long, start long, end long, name long",
    )
