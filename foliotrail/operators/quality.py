"""Data quality checks on typed statements for issues that the report would silently ignore."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    struct,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DecimalType

from foliotrail.conventions import DAY_KEY, LENDER, PLATFORM_DAY_KEY, PORTFOLIO_KEY
from foliotrail.functions.dates import is_weekday, make_utc_timestamp
from foliotrail.functions.hashing import summable_hash
from foliotrail.functions.numbers import coalesce_zero
from foliotrail.operators.holdings import MEASURE_COLUMNS, is_open, get_open_lines
from foliotrail.operators.snapshots import deduplicate_lines, sum_last_snapshot
from foliotrail.operators.statements import Statements
from foliotrail.relational.joins import skew_safe_join
from foliotrail.relational.series import with_run_id
from foliotrail.schemas import MONEY_SUM

# When the report runs, in UTC.
REPORT_TIME = time(6, 40)


def find_dropped_dates(platform_values: DataFrame, loans: DataFrame) -> DataFrame:
    """Find the days on which joining platform values to loans drops the holdings, the loan or the equity."""
    daily_holdings = platform_values.groupBy(*DAY_KEY).agg(
        F.sum("market_value").alias("market_value"),
        bool_or(col("platform") == LENDER).alias("at_lender"),
    )
    reason = (
        when(col("has_loan").isNull(), "no_loan")
        .when(~col("at_lender").eqNullSafe(True), "no_lender_positions")
        .when(col("loan_value").isNull(), "unreadable_loan")
    )
    return (
        daily_holdings.join(loans.withColumn("has_loan", lit(True)), DAY_KEY, "full")
        .select(
            *DAY_KEY,
            reason.alias("reason"),
            coalesce_zero("market_value").alias("market_value"),
            "loan_value",
        )
        .where(col("reason").isNotNull())
    )


def detect_frozen_feeds(market_data: DataFrame, min_observations: int = 3) -> DataFrame:
    """Detect stale data: runs of weekdays on which the lender reported identical open lines.

    Days are compared by their line count and two sums of line hashes, so a day's lines are never
    collected into a single task.
    """
    compare_columns = ["code", *MEASURE_COLUMNS]
    hashes = {f"hash_{seed}": summable_hash(compare_columns, seed) for seed in (1, 2)}
    checksum_exprs = {
        name: when(is_open(), expr)
        for name, expr in {"line_count": lit(1), **hashes}.items()
    }
    daily_checksums = sum_last_snapshot(
        market_data.where(is_weekday(col("file_date"))), compare_columns, checksum_exprs
    )
    return (
        with_run_id(
            daily_checksums.where(col("line_count") > 0),
            PORTFOLIO_KEY,
            struct(*checksum_exprs),
        )
        .groupBy("portfolio_id", "run")
        .agg(
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            count("*").alias("observations"),
            F.max("line_count").alias("line_count"),
        )
        .where(col("observations") >= min_observations)
        .drop("run")
    )


def detect_recapture_changes(holdings: DataFrame) -> DataFrame:
    """Find the codes that differ between the first and last snapshot on days with multiple snapshots."""
    snapshot_key = [*PLATFORM_DAY_KEY, "snapshot_name"]
    snapshot_name = col("snapshot_name")
    day_window = Window.partitionBy(*PLATFORM_DAY_KEY)
    boundary_snapshots = (
        holdings.select(snapshot_key)
        .distinct()
        .withColumns(
            {
                "first": snapshot_name == F.min(snapshot_name).over(day_window),
                "last": snapshot_name == F.max(snapshot_name).over(day_window),
            }
        )
        .where(col("first") != col("last"))
    )
    boundary_lines = skew_safe_join(
        holdings.where(col("code").isNotNull()), boundary_snapshots, snapshot_key
    )
    measures = ("units", "market_value")
    sums = {
        f"{boundary}_{measure}": F.sum(when(col(boundary), col(measure)))
        for measure in measures
        for boundary in ("first", "last")
    }
    unchanged = [
        sums[f"first_{measure}"].eqNullSafe(sums[f"last_{measure}"])
        for measure in measures
    ]
    change_type = (
        when(~bool_or("first"), "added")
        .when(~bool_or("last"), "removed")
        .when(~(unchanged[0] & unchanged[1]), "changed")
    )
    return (
        deduplicate_lines(
            boundary_lines, ["code", *measures, "first", "last"], PLATFORM_DAY_KEY
        )
        .groupBy(*PLATFORM_DAY_KEY, "code")
        .agg(
            change_type.alias("change"),
            *(expr.alias(column) for column, expr in sums.items()),
        )
        .where(col("change").isNotNull())
    )


def find_late_restatements(
    statements: Statements, report_time: time = REPORT_TIME
) -> DataFrame:
    """Find the days whose total equity was restated by late-arriving lines not loaded by ``report_time``."""
    on_time = statements.where(
        col("loaded_at") <= make_utc_timestamp(col("file_date"), report_time)
    )
    reported = on_time.totals().select(*DAY_KEY, col("equity").alias("reported_equity"))
    final = statements.totals().select(*DAY_KEY, col("equity").alias("final_equity"))
    return (
        reported.join(final, DAY_KEY, "full")
        .where(~col("reported_equity").eqNullSafe(col("final_equity")))
        .withColumn(
            "restated_by",
            (col("final_equity") - col("reported_equity")).cast(MONEY_SUM),
        )
    )


def _to_fixed_point(column: str) -> Column:
    return (col(column) * 10**4).cast(DecimalType(18, 0))


def find_valuation_breaks(holdings: DataFrame, tolerance: int = 1) -> DataFrame:
    """Find open lines whose value differs from units x price x exchange rate by more than ``tolerance`` dollars."""
    reported_value = col("market_value")
    expected_value = (
        col("units").cast("double")
        * col("price").cast("double")
        * col("fx_rate").cast("double")
    )
    # Spark rounds a high-precision decimal product to six places. Scaling units and price to integers avoids
    # that precision loss, and a product that overflows is far from any reported value.
    scaled_value = try_multiply(
        _to_fixed_point("units") * _to_fixed_point("price"), "fx_rate"
    )
    is_close = (
        F.abs(try_subtract(scaled_value, reported_value * 10**8)) <= tolerance * 10**8
    ).eqNullSafe(True)
    breaks = get_open_lines(
        holdings,
        [*MEASURE_COLUMNS, "fx_rate"],
        reported_value.isNotNull() & expected_value.isNotNull() & ~is_close,
    )
    return breaks.select(
        *DAY_KEY,
        "platform",
        "row_no",
        "code",
        reported_value,
        expected_value.alias("expected_value"),
    )
