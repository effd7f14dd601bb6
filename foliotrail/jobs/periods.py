"""Maintain a compact table of holdings with their validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from foliotrail.conventions import PLATFORM_KEY, PLATFORM_DAY_KEY, POSITION_KEY
from foliotrail.operators.selection import selection
from foliotrail.operators.trades import build_holding_periods, get_observed_days
from foliotrail.relational.joins import broadcast_if_small, skew_safe_join
from foliotrail.schemas import BOOLEAN, DATE, LONG, TEXT, UNITS_SUM, build_schema
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable

_PERIOD_KEY = [*POSITION_KEY, "valid_from"]
_SCHEMA = build_schema(
    portfolio_id=LONG,
    platform=TEXT,
    code=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    units=UNITS_SUM,
    is_current=BOOLEAN,
    start_month=DATE,
)


def periods_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the holding periods table, partitioned by start month."""
    return StoredTable(spark, path, _SCHEMA, ("start_month",))


@scratch_scope()
def merge_holding_periods(load: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Close, split, update and insert periods for a new ``load`` of holdings rows, and return the updated table.

    ``history`` must contain all rows loaded so far, including this load. Each (portfolio, platform) pair is
    recomputed only from its earliest date in the load, seeded with the periods open just before that date.
    """
    table = periods_table(load.sparkSession, path)
    table.recover()
    replay_starts = materialise(
        load.groupBy(*PLATFORM_KEY).agg(F.min("file_date").alias("since"))
    )
    since = col("since")
    min_date = lit(replay_starts.agg(F.min("since")).first()[0]).cast(DATE)
    filter_platforms = selection(replay_starts.select(PLATFORM_KEY))
    start_dates = broadcast_if_small(replay_starts)
    candidates = skew_safe_join(
        filter_platforms(history.where(col("file_date") >= min_date)),
        start_dates,
        PLATFORM_KEY,
    )
    replay_rows = candidates.where(col("file_date") >= since)
    existing_periods = skew_safe_join(
        filter_platforms(table.read()), start_dates, PLATFORM_KEY
    )
    affected_periods = existing_periods.where(
        col("is_current") | (col("valid_to") >= since)
    )
    seed_periods = affected_periods.where(col("valid_from") < since).select(
        *_PERIOD_KEY, "units", (min_date - 1).alias("file_date")
    )
    daily_counts = materialise(replay_rows.groupBy(*PLATFORM_DAY_KEY).count())
    row_count = daily_counts.agg(F.sum("count")).first()[0] or 0
    new_periods = build_holding_periods(
        replay_rows,
        get_observed_days(daily_counts.repartition(*PLATFORM_KEY)),
        seed_periods,
        row_count,
    )
    table.revise(
        affected_periods,
        new_periods.withColumn("start_month", trunc("valid_from", "month")),
        _PERIOD_KEY,
    )
    return table.read().drop("start_month")
