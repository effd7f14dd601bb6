"""Helpers for skew-safe joins, size-checked broadcasts and unions of multiple DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join where ``left`` may have skewed join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join next to an aggregation on the same
    keys breaks this condition, leaving a hot key in a single task. Joining on a struct of the keys always
    satisfies it. The leading hash only speeds up sort comparisons.
    """
    join_key = struct(*keys)
    right_key = col("_key")
    condition = (xxhash64(join_key) == xxhash64(right_key)) & (join_key == right_key)
    return left.join(
        right.withColumn("_key", join_key).drop(*keys), condition, how
    ).drop("_key")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and expects a materialised DataFrame with narrow rows. A larger DataFrame falls
    back to a shuffle join, with the same result.
    """
    return broadcast(df) if df.count() <= max_rows else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
