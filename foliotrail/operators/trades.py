"""Infer trades from successive holdings snapshots, and derive holding periods and realised gains."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lag,
    last,
    lead,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from foliotrail.conventions import PLATFORM_KEY, PLATFORM_DAY_KEY, POSITION_KEY
from foliotrail.functions.numbers import coalesce_zero
from foliotrail.operators.holdings import get_open_lines, positions, sum_by_code
from foliotrail.operators.snapshots import LINES_PER_BLOCK
from foliotrail.relational.joins import union_by_name
from foliotrail.relational.series import date_window, cumulative_window
from foliotrail.schemas import MONEY_SUM, PRICE, UNITS_SUM

_LINES_PER_TASK = 200_000


def get_observed_days(holdings: DataFrame) -> DataFrame:
    """Return the snapshot dates for each portfolio and platform, including dates when nothing was held."""
    return holdings.select(PLATFORM_DAY_KEY).distinct()


def _change_struct(
    file_date: Column, units: Column, previous_units: Column, is_first: Column
) -> Column:
    return struct(
        file_date.alias("file_date"),
        units.alias("units"),
        previous_units.alias("before"),
        is_first.alias("is_first"),
    )


def _sum_units_by_position(holdings: DataFrame, line_count: int) -> DataFrame:
    """Sum daily units as in :func:`positions`, partitioned by position so aggregation and windows share a shuffle.

    Lines after a large snapshot's first block are pre-aggregated to avoid skew when one security is held
    in many accounts.
    """
    is_overflow = col("row_no") >= LINES_PER_BLOCK
    first_block_lines = get_open_lines(
        holdings,
        ["units"],
        col("code").isNotNull() & (col("row_no").isNull() | ~is_overflow),
    )
    overflow_positions = positions(holdings, ["units"], is_overflow)
    num_partitions = max(
        math.ceil(line_count / _LINES_PER_TASK),
        holdings.sparkSession.sparkContext.defaultParallelism,
    )
    lines = union_by_name(
        [first_block_lines.select(overflow_positions.columns), overflow_positions]
    ).repartition(num_partitions, *POSITION_KEY)
    return sum_by_code(lines, ["units"]).withColumn(
        "units", col("units").cast(UNITS_SUM)
    )


def _to_single_day_runs(daily_positions: DataFrame) -> DataFrame:
    return daily_positions.withColumn("last_listed", col("file_date"))


def _collapse_unchanged_runs(daily_positions: DataFrame) -> DataFrame:
    """Collapse consecutive calendar days with equal units into one row spanning ``file_date`` to ``last_listed``.

    A run has no date gaps, so only its end date needs to be checked against the observed days.
    """
    window = date_window(POSITION_KEY)
    file_date = col("file_date")
    units = col("units")

    def is_same_run(offset: int) -> Column:
        is_adjacent = (
            lead(file_date, offset).over(window).eqNullSafe(file_date + offset)
        )
        return is_adjacent & lead(units, offset).over(window).eqNullSafe(units)

    with_boundaries = _to_single_day_runs(daily_positions).withColumns(
        {"is_start": ~is_same_run(-1), "is_end": ~is_same_run(1)}
    )
    run_start = F.max(when(col("is_start"), file_date)).over(
        cumulative_window(POSITION_KEY)
    )
    return (
        with_boundaries.withColumn("file_date", run_start)
        .where("is_end")
        .drop("is_start", "is_end")
    )


def _detect_holding_changes(runs: DataFrame, observed_days: DataFrame) -> DataFrame:
    """Detect every change in units held, without generating rows for dates when a position is absent.

    Each row of ``runs`` covers a position from ``file_date`` to ``last_listed``. A position missing on the
    platform's next observed day is treated as closed on that day.
    """
    calendar = observed_days.select(
        *PLATFORM_KEY,
        col("file_date").alias("last_listed"),
        lead("file_date").over(date_window(PLATFORM_KEY)).alias("next_observed"),
        lag("file_date").over(date_window(PLATFORM_KEY)).isNull().alias("is_first"),
    )
    units = col("units")
    previous_units = col("before")
    zero_units = lit(0).cast(UNITS_SUM)
    close_date = nullif("next_observed", "next_listed")
    units_after_run = when(close_date.isNotNull(), zero_units).otherwise(units)
    preceding_window = date_window(POSITION_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    enriched_runs = (
        runs.join(calendar, [*PLATFORM_KEY, "last_listed"])
        .withColumn("next_listed", lead("file_date").over(date_window(POSITION_KEY)))
        .withColumns(
            {
                "before": coalesce(
                    last(units_after_run, ignorenulls=True).over(preceding_window),
                    zero_units,
                ),
                "price": last("price", ignorenulls=True).over(
                    cumulative_window(POSITION_KEY)
                ),
            }
        )
    )
    candidate_changes = array(
        _change_struct(col("file_date"), units, previous_units, col("is_first")),
        _change_struct(
            close_date, zero_units, coalesce(units, previous_units), lit(False)
        ),
    )
    changes = enriched_runs.select(*POSITION_KEY, "price", inline(candidate_changes))
    return changes.where(col("file_date").isNotNull() & (units != previous_units))


def inferred_trades(holdings: DataFrame) -> DataFrame:
    """Infer buys and sells, including position closes, at the last known price. Days with null units are skipped."""
    units = col("units")
    previous_units = col("before")
    side = (
        when(col("is_first"), "initial")
        .when(previous_units == 0, "open")
        .when(units == 0, "close")
        .when(units > previous_units, "buy")
        .otherwise("sell")
    )
    changes = _detect_holding_changes(
        _to_single_day_runs(positions(holdings, ["units", "price"])),
        get_observed_days(holdings),
    )
    units_change = (units - previous_units).cast(UNITS_SUM).alias("units_change")
    return changes.select(
        *POSITION_KEY, "file_date", side.alias("side"), units, units_change, "price"
    )


def build_holding_periods(
    holdings: DataFrame,
    observed_days: DataFrame,
    open_periods: DataFrame,
    line_count: int,
) -> DataFrame:
    """Build SCD Type 2 holding periods over the ``observed_days`` of ``holdings``. ``valid_to`` is exclusive.

    ``open_periods`` has the ``valid_from`` and ``units`` of the periods to continue, with a ``file_date``
    earlier than any in ``holdings``. If it is empty, the history is built from scratch. ``line_count`` is
    the number of rows in ``holdings`` and determines the partition count.
    """
    runs = union_by_name(
        [
            _collapse_unchanged_runs(_sum_units_by_position(holdings, line_count)),
            _to_single_day_runs(open_periods.drop("valid_from")),
        ]
    )
    # Force a sort-merge join: this table grows with the portfolio count, but compresses so well on disk
    # that Spark would consider it small enough to broadcast.
    all_days = union_by_name([observed_days, get_observed_days(open_periods)]).hint(
        "merge"
    )
    periods = (
        _detect_holding_changes(
            runs.withColumn("price", lit(None).cast(PRICE)), all_days
        )
        .withColumn("valid_to", lead("file_date").over(date_window(POSITION_KEY)))
        .where(col("units") != 0)
    )
    return periods.join(
        open_periods.drop("units"), [*POSITION_KEY, "file_date"], "left"
    ).select(
        *POSITION_KEY,
        coalesce("valid_from", "file_date").alias("valid_from"),
        "valid_to",
        "units",
        col("valid_to").isNull().alias("is_current"),
    )


def compute_realised_gains(trades: DataFrame) -> DataFrame:
    """Compute realised gains using FIFO lot matching. Positions that were ever short are excluded.

    The cumulative units bought and sold define interval boundaries starting from 0. Each interval between
    adjacent boundaries belongs to one purchase lot and one sale, so a sort finds all matches without a join.
    """
    is_buy = col("units_change") > 0
    cumulative_bought = F.sum(when(is_buy, col("units_change"))).over(
        cumulative_window(POSITION_KEY)
    )
    cumulative_sold = F.sum(when(~is_buy, -col("units_change"))).over(
        cumulative_window(POSITION_KEY)
    )
    boundaries = trades.withColumns(
        {
            "end": when(is_buy, cumulative_bought).otherwise(cumulative_sold),
            "least": F.min("units").over(Window.partitionBy(*POSITION_KEY)),
        }
    ).where(col("least") >= 0)
    descending_window = Window.partitionBy(*POSITION_KEY).orderBy(
        desc("end"), "file_date"
    )
    fill_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trade = struct("file_date", "price")
    intervals = boundaries.select(
        *POSITION_KEY,
        last(when(is_buy, trade), ignorenulls=True).over(fill_window).alias("parcel"),
        last(when(~is_buy, trade), ignorenulls=True).over(fill_window).alias("sale"),
        (col("end") - coalesce_zero(lead("end").over(descending_window), UNITS_SUM))
        .cast(UNITS_SUM)
        .alias("units"),
    )
    # In cents the product has a decimal scale of 6, which Spark preserves, so the gain is rounded only once.
    gain_cents = (col("units") * 100).cast(DecimalType(28, 2)) * (
        col("sale.price") - col("parcel.price")
    )
    return intervals.where(col("sale").isNotNull() & (col("units") > 0)).select(
        *POSITION_KEY,
        col("sale.file_date").alias("sell_date"),
        col("parcel.file_date").alias("buy_date"),
        "units",
        col("parcel.price").alias("buy_price"),
        col("sale.price").alias("sell_price"),
        (F.round(gain_cents) / 100).cast(MONEY_SUM).alias("gain"),
    )
