"""Deduplicate lines across documents using a sharded minimal perfect hash of their keys.

A line's *key* is the 128-bit hash of its text after trimming ASCII whitespace and lowercasing A-Z.
Keys found in multiple documents are partitioned into shards. Each shard is a perfect hash that indexes three
flat arrays: a fingerprint to reject unknown keys, the document count, and the id of the document that keeps
the line. Documents probe those arrays, so individual lines of text are never shuffled or joined.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foliotrail.llm.arrays import Ragged
from foliotrail.llm.execution import (
    PortableBroadcast,
    select_id_and_text,
    limit_arrow_batch_size,
    map_chunks,
    phase,
    sanitize_text,
)
from foliotrail.llm.perfect_hash import PerfectHash
from foliotrail.relational.joins import broadcast_if_small
from foliotrail.sources.scratch import materialise

_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_PROBES_PER_TASK = 1 << 20
_MAX_BROADCAST_KEYS = 2_000_000


class _Lines(NamedTuple):
    """The lines of a batch, with the indices (``places``) and ``keys`` of those that meet the minimum length."""

    lines: Ragged
    places: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> "_Lines":
        split = pc.split_pattern(texts, "\n")
        normalized = pc.ascii_lower(pc.ascii_trim(split.values, " \t\n\v\f\r"))
        indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                normalized.take(indices).cast(pa.binary()).to_pylist(),
            )
        )
        return cls(
            Ragged(split.values, split.offsets.to_numpy()),
            indices,
            np.frombuffer(digests, "<u8").reshape(-1, 2),
        )

    def without(self, indices: np.ndarray) -> pa.StructArray:
        keep_mask = np.ones(len(self.lines.values), bool)
        keep_mask[indices] = False
        kept_lines = self.lines.where(keep_mask)
        counts = self.lines.sizes.astype(np.int64), self.lines.sizes - kept_lines.sizes
        text = pc.binary_join(
            kept_lines.to_lists(), pa.scalar("\n", kept_lines.values.type)
        )
        return pa.StructArray.from_arrays(
            [text, *counts], ["text", "n_lines", "n_dropped"]
        )


def _is_duplicate_line(
    shard: Mapping[str, bytes], keys: np.ndarray, doc_ids: np.ndarray, min_docs: int
) -> np.ndarray:
    """Probe one shard and flag keys that occur in at least ``min_docs`` documents and are kept by another document."""
    level_sizes, bits, fingerprints, counts, keeper_ids = (
        np.frombuffer(shard[name], dtype) for name, dtype in _ARRAY_TYPES.items()
    )
    slots = PerfectHash(level_sizes, bits).slots(keys)
    is_known = (slots >= 0) & (fingerprints[slots] == keys[:, 1])
    return is_known & (counts[slots] >= min_docs) & (keeper_ids[slots] != doc_ids)


def _keys_to_numpy(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per keyed line: ``doc_id``, the document's ``text_hash``, the line number and both key halves."""

    def extract_keys(chunk: pa.RecordBatch) -> pa.RecordBatch:
        lines, indices, keys = _Lines.of(chunk["text"], min_chars)
        rows, (high, low) = lines.owners_at(indices), keys.view(np.int64).T
        doc_columns = {name: chunk[name].take(rows) for name in ("doc_id", "text_hash")}
        return pa.record_batch(
            {
                **doc_columns,
                "line": indices - lines.offsets[rows],
                "high": high,
                "low": low,
            }
        )

    texts_df = (
        select_id_and_text(docs)
        .where(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    return map_chunks(
        texts_df,
        extract_keys,
        "doc_id long, text_hash long, line long, high long, low long",
    )


@phase
def _find_repeated_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    by_key = _extract_line_keys(docs, min_chars).groupBy("high", "low")
    return by_key.agg(
        count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper")
    ).where("count > 1")


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _keys_to_numpy(entries)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(entries["count"].to_numpy(), np.iinfo(np.uint32).max)
    keeper_ids = entries["keeper"].to_numpy()
    arrays = (
        perfect_hash.level_sizes,
        perfect_hash.bits,
        keys[slot_order, 1],
        counts[slot_order],
        keeper_ids[slot_order],
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_ARRAY_TYPES.items(), arrays)
    }
    return pa.table({"shard": entries["shard"][:1], **serialized})


@dataclass(frozen=True)
class LineIndex:
    """Index of the ``n_keys`` keys found in two or more documents. Uses one row per shard, about 20 bytes per key."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 20, shard_keys: int = 1 << 16
) -> LineIndex:
    """Index repeated lines of at least ``min_chars`` code points after trimming, about ``shard_keys`` per shard."""
    keys_df = _find_repeated_keys(docs, min_chars)
    n_keys = keys_df.count()
    n_shards = max(1, math.ceil(n_keys / shard_keys))
    schema = ", ".join(["shard long", *(f"{name} binary" for name in _ARRAY_TYPES)])
    by_shard = keys_df.withColumn("shard", pmod("high", lit(n_shards))).groupBy("shard")
    return LineIndex(
        materialise(by_shard.applyInArrow(_build_shard, schema)),
        n_shards,
        n_keys,
        min_chars,
    )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Broadcast all index shards and probe them map-side."""
    broadcast_shards = PortableBroadcast(
        docs.sparkSession, index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _Lines.of(texts, min_chars)
        line_doc_ids = doc_ids.take(lines.lines.owners_at(lines.places))
        shard_ids = np.where(
            np.asarray(line_doc_ids.is_valid()),
            lines.keys[:, 0].view(np.int64) % n_shards,
            -1,
        )
        filled_doc_ids = line_doc_ids.fill_null(0).to_numpy()
        is_duplicate = np.zeros(len(line_doc_ids), bool)
        for shard in broadcast_shards.value:
            indices = np.flatnonzero(shard_ids == shard["shard"])
            is_duplicate[indices] = _is_duplicate_line(
                shard, lines.keys[indices], filled_doc_ids[indices], min_docs
            )
        return lines.without(lines.places[is_duplicate])

    return docs.withColumn(
        "text", clean_texts(col("doc_id").cast("long"), sanitize_text())
    )


def _probe_with_shuffle(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Cogroup line keys with their shards, salting skewed shards, then join the results back to the documents."""
    min_chars = index.min_chars

    def probe_shard(keys: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(keys) and len(shard)):
            return pa.table({})
        is_duplicate = _is_duplicate_line(
            shard.to_pylist()[0],
            _keys_to_numpy(keys),
            keys["doc_id"].to_numpy(),
            min_docs,
        )
        return keys.select(["doc_id", "text_hash", "line"]).filter(is_duplicate)

    @arrow_udf(_CLEANED_SCHEMA)
    def clean_texts(texts: pa.Array, duplicate_lines: pa.Array) -> pa.Array:
        lines = _Lines.of(texts, min_chars)
        return lines.without(
            lines.lines.offsets[pc.list_parent_indices(duplicate_lines)]
            + duplicate_lines.flatten().to_numpy()
        )

    keys_df = materialise(_extract_line_keys(docs, min_chars).distinct())
    keys_df = keys_df.withColumn("shard", pmod("high", lit(index.n_shards)))
    salt_counts_df = keys_df.groupBy("shard").agg(
        ceil(count("*") / _PROBES_PER_TASK).alias("copies")
    )
    salt_counts_df = broadcast_if_small(materialise(salt_counts_df))
    salted_keys_df = keys_df.join(salt_counts_df, "shard").withColumn(
        "copy", pmod(xxhash64("doc_id", "line"), "copies")
    )
    replicas_df = index.shards.join(salt_counts_df, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    cogrouped = (
        salted_keys_df.drop("copies")
        .groupBy("shard", "copy")
        .cogroup(replicas_df.drop("copies").groupBy("shard", "copy"))
    )
    by_doc = cogrouped.applyInArrow(
        probe_shard, "doc_id long, text_hash long, line long"
    ).groupBy("doc_id", "text_hash")
    duplicates_df = by_doc.agg(collect_list("line").alias("lines")).select(
        struct("*").alias("text")
    )
    # Name the result struct after the column it replaces so it cannot collide with any other input column.
    probe_result = duplicates_df["text"]
    text = sanitize_text(docs["text"])
    join_condition = (docs["doc_id"] == probe_result["doc_id"]) & (
        xxhash64(text) == probe_result["text_hash"]
    )
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | {
        "text": clean_texts(text, probe_result["lines"])
    }
    return docs.join(duplicates_df, join_condition, "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _probe_index(
    docs: DataFrame, min_docs: int, index: LineIndex | None, max_broadcast_keys: int
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by a struct of the cleaned text and its line counts."""
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    index = index or build_line_index(docs)
    probe = (
        _probe_with_broadcast
        if index.n_keys <= max_broadcast_keys
        else _probe_with_shuffle
    )
    return probe(limit_arrow_batch_size(docs), index, min_docs)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    index: LineIndex | None = None,
    max_broadcast_keys: int = _MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines whose key occurs in at least ``min_docs`` documents are kept only in the document with the largest id.
    Texts are split on line feeds, and a null or empty text counts as one empty line. Rows with a null id keep
    their lines and do not affect other rows. ``index`` defaults to :func:`build_line_index` of ``docs``. It is
    broadcast if it has at most ``max_broadcast_keys`` keys, and otherwise probed via a shuffle, with the same result.
    """
    probed_df = _probe_index(docs, min_docs, index, max_broadcast_keys)
    return probed_df.withColumns(
        {name: col("text")[name] for name in ("n_lines", "n_dropped", "text")}
    )


def deduplicate_lines(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Remove repeated lines like :func:`drop_repeated_lines`, but update only ``text`` and add no columns."""
    return _probe_index(docs, min_docs, None, _MAX_BROADCAST_KEYS).withColumn(
        "text", col("text")["text"]
    )
