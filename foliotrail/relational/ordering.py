"""Row numbers and lags over groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from foliotrail.relational.joins import skew_safe_join
from foliotrail.sources.scratch import materialise


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slices: int | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``ordinal`` (the 1-based row number within each group) and ``group_size``.

    Range partitioning spreads a large group across partitions. Each partition is numbered independently
    and offset by the group's row count in earlier partitions. The partitions are materialised because
    Spark samples the range boundaries, which could change on recomputation. ``slices`` is the number of
    partitions and defaults to the session's shuffle partition count.

    Use ``small_groups`` when a count has confirmed that each group fits in one task. It skips range
    partitioning and needs no shuffle if ``df`` is already partitioned by ``keys``.
    """
    group_window = Window.partitionBy(*keys)
    if small_groups:
        ordinal = row_number().over(group_window.orderBy(*order_by)).cast("long")
        return df.withColumns(
            {"ordinal": ordinal, "group_size": count("*").over(group_window)}
        )
    sort_cols = [*keys, *order_by]
    partitioned = (
        df.repartitionByRange(slices, *sort_cols)
        if slices
        else df.repartitionByRange(*sort_cols)
    )
    indexed = materialise(
        partitioned.sortWithinPartitions(*sort_cols).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    offsets = (
        indexed.groupBy(*keys, "_slice")
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("size").over(group_window.orderBy("_slice")) - col("last_serial")
            ).alias("_offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return skew_safe_join(indexed, offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_serial") + col("_offset")).alias("ordinal"), "group_size"
    )


def apply_chunked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    lookback: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Split each group into chunks and apply window expressions that need at most ``lookback`` preceding rows.

    Each chunk includes the preceding ``lookback`` rows, so the result matches a single window per group.
    """
    primary_chunk = expr(f"ordinal div {chunk_rows}")
    last_chunk = expr(f"(ordinal + {lookback}) div {chunk_rows}")
    chunked = with_ordinal(df, keys, order_by).withColumn(
        "_chunk", explode(sequence(primary_chunk, last_chunk))
    )
    window = Window.partitionBy(*keys, "_chunk").orderBy("ordinal")
    return (
        add_columns(chunked, window)
        .where(col("_chunk") == primary_chunk)
        .drop("_chunk", "ordinal", "group_size")
    )
