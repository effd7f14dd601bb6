"""Deduplicate long byte substrings across a corpus using suffix arrays, keeping the first occurrence.

A *window* is ``min_bytes`` consecutive bytes of one document. The algorithm has three phases:

1. Equal windows have equal anchors, so a window whose anchor occurs once in the corpus is unique. The
   rest are extracted as *passages*. This is only a prefilter: hashes never decide that two windows are equal.
2. Passages are partitioned into shards of bounded size, with similar passages co-located. Each shard's
   suffix array and common prefixes identify the repeats within it.
3. The remaining suffixes of each array are sliced by anchor. Slices with the same anchor are shuffled to
   one task and merged by binary search, which identifies the repeats across shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from foliotrail.llm.anchors import find_anchor_runs, window_start_mask
from foliotrail.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    gather_slices,
    from_bytes,
    from_lists,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from foliotrail.llm.execution import (
    release_unused_memory,
    select_id_and_text,
    map_batches,
    map_chunks,
    phase,
)
from foliotrail.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    find_repeats_across_slices,
    split_repeats,
)
from foliotrail.sources.scratch import materialise

_SPAN_SCHEMA = "doc_id long, start long, end long"
_SLICE_SCHEMA = "shard binary, anchor long, text binary, suffixes array<int>"


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row."""
    packed_starts = np.sort(rows << 32 | starts)
    packed_ends = np.sort(rows << 32 | ends)
    run_starts, run_lengths = find_runs(packed_starts > np.append(-1, packed_ends)[:-1])
    return (
        packed_starts[run_starts] >> 32,
        packed_starts[run_starts] & 0xFFFFFFFF,
        packed_ends[run_starts + run_lengths - 1] & 0xFFFFFFFF,
    )


def _merge_range_lists(
    range_lists: pa.ListArray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip each row's (start, end) ranges to its limit, drop empty ranges and merge the rest."""
    rows = pc.list_parent_indices(range_lists).to_numpy()
    ranges = pc.list_flatten(range_lists)
    starts = ranges.field("start").to_numpy()
    ends = np.minimum(ranges.field("end").to_numpy(), limits[rows])
    return _merge_ranges(*(values[starts < ends] for values in (rows, starts, ends)))


def _collect_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )


def _windows_to_spans(
    segments: pa.RecordBatch | pa.Table, texts: Ragged, windows: np.ndarray, width: int
) -> dict:
    """Convert ``windows``, given as offsets into the concatenated ``segments``, to the document spans they cover."""
    windows = np.sort(windows)
    rows = texts.owners_at(windows)
    run_starts, run_lengths = find_runs(
        run_start_mask(windows - np.arange(len(windows))) | run_start_mask(rows)
    )
    rows = rows[run_starts]
    starts = (
        segments["start"].to_numpy()[rows] + windows[run_starts] - texts.offsets[rows]
    )
    return {
        "doc_id": segments["doc_id"].take(rows),
        "start": starts,
        "end": starts + run_lengths + width - 1,
    }


@phase
def _find_candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return the ranges of window start offsets whose anchor occurs more than once."""

    def extract_anchors(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_bytes = from_bytes(chunk["text"])
        anchors, starts, window_counts = find_anchor_runs(text_bytes, width)
        rows = text_bytes.owners_at(starts)
        packed_ranges = (starts - text_bytes.offsets[rows]) * width + window_counts - 1
        return pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": chunk["doc_id"].take(rows),
                "place": packed_ranges,
            }
        )

    # There is roughly one row per 35 input bytes, so start and size are packed into one integer to save space.
    anchors_df = materialise(
        map_chunks(texts, extract_anchors, "anchor long, doc_id long, place long")
    )
    repeated_anchors_df = materialise(
        anchors_df.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    start = expr(f"place div {width}")
    candidates_df = anchors_df.join(repeated_anchors_df, "anchor", "left_semi")
    return candidates_df.select(
        "doc_id", start.alias("start"), (start + col("place") % width + 1).alias("end")
    )


@phase
def _extract_passages(
    texts: DataFrame, suspects: DataFrame, width: int, longest: int
) -> DataFrame:
    """Extract each run of candidate windows as passages of at most ``longest`` windows.

    The ``kind`` column is a locality-sensitive key used to co-locate near duplicates.
    """

    def slice_passages(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_bytes = from_bytes(chunk["text"])
        rows, starts, ends = _merge_range_lists(
            chunk["ranges"], text_bytes.sizes - width + 1
        )
        passage_counts = -((starts - ends) // longest)
        rows = np.repeat(rows, passage_counts)
        starts = (
            np.repeat(starts, passage_counts)
            + concat_ranges(0, passage_counts) * longest
        )
        sizes = (
            np.minimum(np.repeat(ends, passage_counts) - starts, longest) + width - 1
        )
        passages = gather_slices(
            text_bytes.values, text_bytes.offsets[rows] + starts, sizes
        )
        anchor_runs = find_anchor_runs(passages, width)
        min_anchors = np.minimum.reduceat(
            anchor_runs.anchors,
            np.searchsorted(anchor_runs.starts, passages.offsets[:-1]),
        )
        # Rehash: the minimum of many anchors is small, which would skew long passages into the first partitions.
        partition_keys = mix64(min_anchors.view(np.uint64)).view(np.int64)
        return pa.record_batch(
            {
                "kind": partition_keys,
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts,
                "text": passages.to_binary(),
            }
        )

    candidate_docs_df = (
        texts.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .join(_collect_ranges_by_document(suspects), "doc_id")
    )
    return map_chunks(
        candidate_docs_df,
        slice_passages,
        "kind long, doc_id long, start long, text binary",
    )


def _deduplicate_passages(shard: pa.RecordBatch) -> tuple[pa.RecordBatch, dict]:
    """Return the first occurrence of each passage, and the spans of exact duplicates, which skip suffix sorting."""
    is_first = run_start_mask(
        np.maximum.accumulate(shard["text"].dictionary_encode().indices.to_numpy())
    )
    duplicates = shard.filter(~is_first)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
    return shard.filter(is_first), {
        "doc_id": duplicates["doc_id"],
        "start": duplicates["start"],
        "end": ends,
    }


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's first occurrences as suffix array slices, then its repeats as spans with a null anchor."""
    shard, duplicate_spans = _deduplicate_passages(
        shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    )
    texts = from_bytes(shard["text"])
    first_occurrences, repeats = split_repeats(
        texts.values, window_start_mask(texts, width), width
    )

    anchor_runs = find_anchor_runs(texts, width)
    run_ids = np.zeros(len(texts.values), np.int64)
    run_ids[concat_ranges(anchor_runs.starts, anchor_runs.windows)] = np.repeat(
        np.arange(len(anchor_runs.starts)), anchor_runs.windows
    )
    run_rank_keys = np.sort(
        run_ids[first_occurrences] << 32 | np.arange(len(first_occurrences))
    )
    run_starts, run_lengths = find_runs(run_start_mask(run_rank_keys >> 32))
    suffixes = first_occurrences[run_rank_keys & 0xFFFFFFFF]
    slice_starts = np.minimum.reduceat(suffixes, run_starts)
    slice_ends = np.maximum.reduceat(suffixes, run_starts) + width
    rows = texts.owners_at(slice_starts)
    doc_offsets = shard["start"].to_numpy()[rows] + slice_starts - texts.offsets[rows]
    shard_id = f"{shard['doc_id'][0]}/{shard['start'][0]}".encode()
    slices = pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": doc_offsets,
            "end": doc_offsets + slice_ends - slice_starts,
            "shard": pa.repeat(shard_id, len(rows)),
            "anchor": anchor_runs.anchors[run_rank_keys[run_starts] >> 32],
            "text": gather_slices(
                texts.values, slice_starts, slice_ends - slice_starts
            ).to_binary(),
            "suffixes": Ragged(
                (suffixes - np.repeat(slice_starts, run_lengths)).astype(np.int32),
                sizes_to_offsets(run_lengths),
            ).to_lists(),
        }
    )
    yield slices
    for spans in (duplicate_spans, _windows_to_spans(shard, texts, repeats, width)):
        null_columns = {
            field.name: pa.nulls(len(spans["start"]), field.type)
            for field in slices.schema
        }
        yield pa.record_batch(null_columns | spans)


@phase
def _search_shards(passages: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in iter_chunk_slices(batch["text"], shard_bytes):
                yield from _search_shard(batch[shard_slice], width)

    # Range partitioning spreads a skewed ``kind`` over many tasks, which hash partitioning on it would not.
    sort_columns = ["kind", "doc_id", "start"]
    return map_batches(
        passages.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        search_partition,
        f"{_SPAN_SCHEMA}, {_SLICE_SCHEMA}",
    )


def _split_skewed_anchors(slices_df: DataFrame, merge_windows: int) -> DataFrame:
    """Add a ``part`` column that splits anchors with too many ``windows`` for one task by window content hash."""
    n_parts = ceil(col("windows") / merge_windows)
    width = col("width")
    part_ids = transform(
        "suffixes",
        lambda offset: pmod(xxhash64(substring("text", offset + 1, width)), n_parts),
    )
    part_suffixes = F.filter(
        "suffixes", lambda _, index: get("parts", index) == col("part")
    )
    return (
        slices_df.withColumn("parts", when(n_parts > 1, part_ids))
        .withColumn("part", explode_outer(array_distinct("parts")))
        .withColumn(
            "suffixes", when(n_parts > 1, part_suffixes).otherwise(col("suffixes"))
        )
    )


def _merge_shards(slices_df: DataFrame, width: int, merge_windows: int) -> DataFrame:
    """Return the spans covered by windows that have an earlier occurrence in another shard."""

    def merge_slices(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by(
            [("group", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        texts = from_bytes(slices["text"])
        suffixes = from_lists(slices["suffixes"])
        absolute_suffixes = Ragged(
            suffixes.values + texts.offsets[suffixes.owners()], suffixes.offsets
        )
        repeats = find_repeats_across_slices(
            texts.values,
            absolute_suffixes,
            run_start_mask(slices["group"].to_numpy()),
            width,
        )
        release_unused_memory()
        return pa.table(_windows_to_spans(slices, texts, repeats, width))

    shard_hash = xxhash64("shard")
    anchor_stats_df = slices_df.groupBy("anchor").agg(
        F.sum(size("suffixes")).alias("windows"),
        (F.min(shard_hash) < F.max(shard_hash)).alias("is_shared"),
    )
    shared_anchors_df = materialise(
        anchor_stats_df.where("is_shared").drop("is_shared")
    )
    n_tasks = max(
        1,
        math.ceil(
            (shared_anchors_df.agg(F.sum("windows")).first()[0] or 0) / merge_windows
        ),
    )
    return (
        _split_skewed_anchors(
            slices_df.join(shared_anchors_df, "anchor").withColumn("width", lit(width)),
            merge_windows,
        )
        .select(
            xxhash64("anchor", "part").alias("group"),
            "doc_id",
            "start",
            "text",
            "suffixes",
        )
        .withColumn("task", pmod("group", lit(n_tasks)))
        .groupBy("task")
        .applyInArrow(merge_slices, _SPAN_SCHEMA)
    )


@phase
def _find_repeated_spans(
    texts: DataFrame, width: int, shard_bytes: int, merge_windows: int
) -> DataFrame:
    passages_df = _extract_passages(
        texts, _find_candidate_windows(texts, width), width, max(1, shard_bytes // 8)
    )
    shard_results_df = _search_shards(passages_df, width, shard_bytes)
    intra_shard_spans_df = shard_results_df.where(col("anchor").isNull()).select(
        "doc_id", "start", "end"
    )
    return intra_shard_spans_df.unionByName(
        _merge_shards(
            shard_results_df.where(col("anchor").isNotNull()), width, merge_windows
        )
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = from_bytes(chunk["text"])
    rows, starts, ends = _merge_range_lists(chunk["ranges"], texts.sizes)
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(texts.offsets[rows] + starts, ends - starts)] = False
    offsets = pa.array(np.searchsorted(rows, np.arange(len(chunk) + 1)), pa.int32())
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": texts.sizes,
            "removed": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
            "kept": texts.where(keep_mask).to_binary(),
        }
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 19,
    merge_windows: int = 1 << 17,
) -> DataFrame:
    """Remove repeated spans, returning ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier: in a document
    with a smaller id, or at a lower offset in the same one. Texts are UTF-8 and a span boundary may split a
    character, so ``kept`` is binary. Rows with a null id are left intact and do not affect other rows. Rows
    that share an id are assumed to be duplicates: their lexicographically smallest text is searched, and
    its spans are removed from all of them.

    ``shard_bytes`` and ``merge_windows`` bound per-task memory and do not affect the result.
    """
    if min_bytes < 1 or 2 * shard_bytes + min_bytes > MAX_SHARD_BYTES:
        raise ValueError(
            f"min_bytes must be positive and, with twice shard_bytes, at most {MAX_SHARD_BYTES}"
        )
    texts_df = select_id_and_text(docs)
    spans_df = _find_repeated_spans(
        texts_df.where(col("doc_id").isNotNull()), min_bytes, shard_bytes, merge_windows
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_chunks(
        texts_df.join(
            materialise(_collect_ranges_by_document(spans_df)), "doc_id", "left"
        ),
        _remove_spans,
        schema,
    )
