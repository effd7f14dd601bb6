"""Deduplicate statement lines and select each day's last snapshot.

Lines are packed into blocks for the shuffle. A block is the set of a snapshot's lines whose ``row_no`` falls
in one range of ``LINES_PER_BLOCK`` values. Duplicates are removed map-side, a typical snapshot is shuffled as
a single row, and a very large snapshot is spread over many tasks. ``row_no`` identifies a line within its
snapshot, so a block holds at most ``LINES_PER_BLOCK`` lines.

Set ``copy_free`` if the writer has already deduplicated the lines, in which case packing is skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    floor,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from foliotrail.conventions import DAY_KEY
from foliotrail.relational.joins import broadcast_if_small
from foliotrail.sources.scratch import materialise

LINES_PER_BLOCK = 1024


def _block_id() -> Column:
    return floor(col("row_no") / LINES_PER_BLOCK).alias("_block")


def _block_key(day_keys: Sequence[str]) -> list[str]:
    return [*day_keys, "snapshot_name", "_block"]


def _pack_blocks(
    lines: DataFrame, day_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Build the struct before aggregating so it is hashed as bytes rather than decimal by decimal, halving the cost.
    with_struct = lines.withColumn("_line", struct("row_no", *columns))
    return with_struct.groupBy(*day_keys, "snapshot_name", _block_id()).agg(
        collect_set("_line").alias("_lines")
    )


def _unpack_blocks(blocks: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    return blocks.select(*_block_key(day_keys), inline("_lines"))


def _with_block_id(
    lines: DataFrame, day_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Project already deduplicated lines to the schema that packing and unpacking would produce."""
    return lines.select(*day_keys, "snapshot_name", _block_id(), "row_no", *columns)


def _with_is_last(blocks: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    last_snapshot_name = F.max("snapshot_name").over(Window.partitionBy(*day_keys))
    return blocks.withColumn("_is_last", col("snapshot_name") == last_snapshot_name)


def deduplicate_lines(
    lines: DataFrame, columns: Sequence[str], day_keys: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Return the distinct lines of every snapshot, with their keys and ``columns``."""
    return _unpack_blocks(_pack_blocks(lines, day_keys, columns), day_keys).drop(
        "_block"
    )


def get_last_snapshot_lines(
    lines: DataFrame,
    columns: Sequence[str],
    condition: Column,
    day_keys: Sequence[str] = DAY_KEY,
    copy_free: bool = False,
) -> DataFrame:
    """Return the distinct lines of each day's last snapshot that satisfy ``condition``.

    The last snapshot is the one with the greatest name, even if ``condition`` filters out all of its lines.
    """
    block_index = lines.select(*day_keys, "snapshot_name", _block_id()).distinct()
    superseded = _with_is_last(block_index, day_keys).where(~col("_is_last"))
    if copy_free:
        superseded_lookup = broadcast_if_small(materialise(superseded))
        return (
            _with_block_id(lines.where(condition), day_keys, columns)
            .join(superseded_lookup, _block_key(day_keys), "left_anti")
            .drop("_block")
        )
    # Joining on the block key reuses the shuffle that packs the lines.
    blocks = _pack_blocks(lines.where(condition), day_keys, columns)
    latest_blocks = blocks.join(superseded, _block_key(day_keys), "left_anti")
    return _unpack_blocks(latest_blocks, day_keys).drop("_block")


def get_bucketed_snapshot_lines(
    lines: DataFrame,
    columns: Sequence[str],
    condition: Column,
    series_keys: Sequence[str],
    item_col: str,
    days: DataFrame,
) -> DataFrame:
    """Like :func:`get_last_snapshot_lines`, but inner-joined to ``days`` and partitioned by series and ``lane``.

    ``lane`` is a hash bucket of ``item_col`` that holds all dates for a subset of a series' items, so sums by
    item, differences between dates and sums by date need no further shuffle within it. A series has as many
    buckets as its snapshots span blocks, usually one.
    """
    day_keys = [*series_keys, "file_date"]
    series_window = Window.partitionBy(*series_keys)
    block_index = lines.select(*day_keys, "snapshot_name", _block_id()).distinct()
    with_bucket_count = block_index.withColumn(
        "_lanes",
        F.max("_block").over(series_window) - F.min("_block").over(series_window) + 1,
    )
    selected_index = (
        _with_is_last(with_bucket_count, day_keys)
        .where("_is_last")
        .drop("_is_last")
        .join(days, DAY_KEY)
    )
    blocks = _pack_blocks(lines.where(condition), day_keys, columns).join(
        selected_index, _block_key(day_keys)
    )
    bucketed = blocks.select(*selected_index.columns, inline("_lines")).withColumn(
        "lane", pmod(xxhash64(item_col), "_lanes")
    )
    # Buckets compress well, so partitions coalesced by AQE based on shuffle size would exceed task memory.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return bucketed.drop("_block", "_lanes").repartition(
        num_partitions, *series_keys, "lane"
    )


def sum_last_snapshot(
    lines: DataFrame,
    columns: Sequence[str],
    measures: Mapping[str, Column],
    day_keys: Sequence[str] = DAY_KEY,
    copy_free: bool = False,
) -> DataFrame:
    """Sum each of ``measures`` over the distinct lines of each day's last snapshot.

    Blocks are aggregated before the last snapshot is selected, so the lines are scanned and shuffled once.
    The result is partitioned by portfolio and date, ready for the joins to daily loans and rates.
    """
    deduplicated = (
        _with_block_id(lines, day_keys, columns)
        if copy_free
        else _unpack_blocks(_pack_blocks(lines, day_keys, columns), day_keys)
    )
    block_sums = deduplicated.groupBy(*_block_key(day_keys)).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    latest_blocks = _with_is_last(block_sums.repartition(*DAY_KEY), day_keys).where(
        "_is_last"
    )
    return latest_blocks.groupBy(*day_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def get_first_line_per_day(
    lines: DataFrame, columns: Sequence[str], prefer: Column | None = None
) -> DataFrame:
    """Return the first line of each day's last snapshot, prioritising its lines that satisfy ``prefer``.

    Reapplying this to partial results gives the same lines as applying it once to the full input.
    """
    is_preferred = lit(True) if prefer is None else prefer
    sort_key = struct(
        "snapshot_name",
        is_preferred.alias("preferred"),
        bitwise_not("row_no").alias("earliness"),
    )
    first_line = max_by(struct("snapshot_name", "row_no", *columns), sort_key)
    return (
        lines.groupBy(*DAY_KEY).agg(first_line.alias("line")).select(*DAY_KEY, "line.*")
    )
