"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Documents with identical text form a group and are co-located. A group is a vector of three measures, each
normalized by the per-shard target. Among the shards with enough byte capacity, it is assigned to the one
whose remaining capacity has the highest dot product with it (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011).

That heuristic is sequential, so groups are hash-partitioned into *lanes*. Each lane owns a fraction of every
shard's capacity and fills it in a separate task. Unusually large groups would overflow that fraction, so
they are packed first, in *tiers* of descending size. Each tier fills the capacity left by earlier tiers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    unhex,
    xxhash64,
)

from foliotrail.llm.execution import phase, sanitize_text
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.relational.ordering import with_ordinal
from foliotrail.sources.scratch import scratch_scope

_MEASURES = ("bytes", "tokens", "rows")
_GROUP_KEY = ["digest", "piece"]
_TIER_RATIO = 32
_PIECES_PER_SHARD = 8
_FINISHING_GROUPS = 6


def pack_bins(groups: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each group to a bin, in input order. Both arrays have one column per measure, bytes first."""
    remaining = capacity.astype(float)
    assignments = np.empty(len(groups), np.int64)
    for index, group in enumerate(groups):
        fits = remaining[:, 0] >= group[0]
        best_bin = np.argmax(
            np.where(fits, remaining @ group, -np.inf)
            if fits.any()
            else remaining[:, 0]
        )
        remaining[best_bin] -= group
        assignments[index] = best_bin
    return assignments


def _packing_order(groups: np.ndarray, n_bins: int) -> np.ndarray:
    """Order groups by largest measure, descending. The last few per bin are ordered by bytes to balance bin sizes."""
    order = np.argsort(-groups.max(axis=1), kind="stable")
    tail = order[-_FINISHING_GROUPS * n_bins :]
    tail[:] = tail[np.argsort(-groups[tail, 0], kind="stable")]
    return order


def _sums() -> list[Column]:
    return [coalesce(F.sum(measure), lit(0)).alias(measure) for measure in _MEASURES]


def _digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


@phase
def _measure_documents(docs: DataFrame, tokens: Column, row_overhead: int) -> DataFrame:
    return docs.select(
        "doc_id",
        _digest().alias("digest"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        (octet_length(sanitize_text()).cast("long") + row_overhead).alias("bytes"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        lit(1).cast("long").alias("rows"),
    )


@phase
def _split_oversized_groups(measured: DataFrame, shard_bytes: float) -> DataFrame:
    """Salt groups larger than a shard. There are fewer such groups than shards, so their sizes can be broadcast."""
    group_sizes_df = measured.groupBy("digest").agg(
        (F.sum("bytes") / shard_bytes).alias("shards")
    )
    oversized_df = broadcast(group_sizes_df.where(col("shards") > 1))
    salt = pmod(xxhash64("doc_id"), ceil(col("shards") * _PIECES_PER_SHARD))
    return (
        measured.join(oversized_df, "digest", "left")
        .withColumn("piece", coalesce(salt, lit(0)))
        .drop("shards")
    )


@phase
def _aggregate_groups(members: DataFrame, mean_row: np.ndarray) -> DataFrame:
    relative_size = greatest(
        *(col(measure) / float(mean) for measure, mean in zip(_MEASURES, mean_row))
    )
    return (
        members.groupBy(_GROUP_KEY)
        .agg(*_sums())
        .withColumn("tier", floor(log(float(_TIER_RATIO), relative_size)))
    )


@phase
def _pack_tier(
    groups: DataFrame, lanes: int, fair_share: np.ndarray, loads: np.ndarray
) -> DataFrame:
    """Assign a ``shard`` to each group, given the current shard ``loads``."""
    remaining = np.maximum(1 - loads / fair_share, 1e-12)
    capacity_shares = remaining / remaining.sum(axis=0)

    def pack_lane(key: tuple[pa.Scalar, ...], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([(column, "ascending") for column in _GROUP_KEY])
        vectors = (
            np.column_stack([lane[measure].to_numpy() for measure in _MEASURES])
            / fair_share
        )
        order = _packing_order(vectors, len(capacity_shares))
        lane, vectors = lane.take(order), vectors[order]
        # Each lane breaks ties in a different order so that rounding errors cancel out across lanes.
        shard_order = np.random.default_rng(key[0].as_py()).permutation(
            len(capacity_shares)
        )
        assignments = shard_order[
            pack_bins(vectors, capacity_shares[shard_order] * vectors.sum(axis=0))
        ]
        return lane.select([*_GROUP_KEY, *_MEASURES]).append_column(
            "shard", pa.array(assignments, pa.int32())
        )

    by_lane = groups.withColumn(
        "lane", pmod(xxhash64(*_GROUP_KEY), lit(lanes))
    ).groupBy("lane")
    return by_lane.applyInArrow(
        pack_lane,
        "digest binary, piece long, bytes long, tokens long, rows long, shard int",
    )


@phase
def _pack_documents(
    docs: DataFrame, shards: int, tokens: Column, row_overhead: int, lane_groups: int
) -> DataFrame:
    measured_df = _measure_documents(docs, tokens, row_overhead)
    totals = np.maximum(np.array(measured_df.agg(*_sums()).first(), float), 1)
    members_df = _split_oversized_groups(measured_df, float(totals[0] / shards))
    groups_df = _aggregate_groups(members_df, totals / totals[-1])
    loads = np.zeros((shards, len(_MEASURES)))
    tier_dfs = []
    for tier, n_groups in sorted(
        groups_df.groupBy("tier").count().collect(), reverse=True
    ) or [(0, 1)]:
        n_lanes = math.ceil(n_groups / lane_groups)
        tier_dfs.append(
            _pack_tier(
                groups_df.where(col("tier") == tier), n_lanes, totals / shards, loads
            )
        )
        for shard, *tier_load in tier_dfs[-1].groupBy("shard").agg(*_sums()).collect():
            loads[shard] += tier_load
    return skew_safe_join(
        members_df, union_by_name(tier_dfs).select(*_GROUP_KEY, "shard"), _GROUP_KEY
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    tokens: Column | None = None,
    row_overhead: int = 16,
    lane_groups: int = 4096,
) -> DataFrame:
    """Assign each row to a shard and a slot within it.

    Returns ``doc_id``, the text's ``digest`` and ``text_crc32``, ``size``, ``n_tokens``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus ``row_overhead``. ``tokens`` is an expression over ``docs``
    that defaults to the word count; null counts as 0. When the measures conflict, bytes take priority:
    identical texts share a shard unless their total size exceeds it. Slots are numbered from 0 in ``doc_id``
    order. Every row gets its own slot, including duplicate rows and rows with a null id.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    tokens = regexp_count(sanitize_text(), lit(r"\S+")) if tokens is None else tokens
    assigned_df = _pack_documents(docs, shards, tokens, row_overhead, lane_groups)
    return with_ordinal(assigned_df, ["shard"], ["doc_id", "digest"]).select(
        "doc_id",
        "digest",
        "text_crc32",
        col("bytes").alias("size"),
        col("tokens").alias("n_tokens"),
        "shard",
        (col("ordinal") - 1).alias("slot"),
    )


@scratch_scope()
def write_shards(
    docs: DataFrame, path: str, shards: int, tokens: Column | None = None
) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` as Parquet under ``<path>/shard=<n>``; ``path`` must not exist.

    A large shard is written by multiple tasks, and each file holds a contiguous range of slots.
    """
    texts_df = docs.select(
        "doc_id", _digest().alias("digest"), sanitize_text().alias("text")
    )
    join_keys = ["doc_id", "digest"]
    assigned_df = skew_safe_join(
        assign_shards(docs, shards, tokens),
        texts_df.dropDuplicates(join_keys),
        join_keys,
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("doc_id", "text", "slot", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
