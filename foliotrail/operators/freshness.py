"""Feed freshness checks: latest dates, capture gaps and daily completeness."""

from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    format_string,
    get,
    greatest,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    when,
    zip_with,
)

from foliotrail import wording
from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.feeds import ALL_FEEDS, REPORT_FEEDS, Feed
from foliotrail.functions.dates import (
    is_weekday,
    make_utc_timestamp,
    date_from_weekday_number,
    weekday_number,
)
from foliotrail.functions.display import format_or_missing
from foliotrail.operators.statements import Statements
from foliotrail.relational.joins import union_by_name
from foliotrail.relational.series import (
    date_window,
    forward_fill_daily,
    cumulative_window,
)

# Start time of the curate run, in UTC.
CURATE_TIME = time(6, 35)

# Tables that must have data for the report date for a report to count as up to date.
_REQUIRED_TABLES = {
    "market_date": "market_data",
    "summary_date": "summary_data",
    "loan_date": "loan_details",
}


def capture_dates(
    statements: Statements, feeds: Sequence[Feed] = REPORT_FEEDS
) -> DataFrame:
    """Return the ``table_name``, portfolio and date of every line."""
    return union_by_name(
        statements.table(feed.history).select(
            lit(feed.history).alias("table_name"), *DAY_KEY
        )
        for feed in feeds
    )


def get_latest_dates(
    statements: Statements, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return each portfolio's latest date in each table."""
    dates = capture_dates(statements, feeds)
    return dates.groupBy("portfolio_id", "table_name").agg(
        F.max("file_date").alias("latest_date")
    )


def compute_freshness(
    captures: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each portfolio's freshness for every ``as_of`` date in the range, from its first statement on.

    ``captures`` is the output of :func:`capture_dates` and may contain duplicates.
    ``complete_through`` is the earliest of the required tables' latest dates; a missing table counts as stale.
    """
    dates = captures.where(col("file_date") <= end_date)
    latest_dates = [
        F.max(when(col("table_name") == table, col("file_date"))).alias(column)
        for column, table in _REQUIRED_TABLES.items()
    ]
    # Clamp earlier dates to the start of the range, so a single report date shuffles one row per portfolio.
    daily = dates.groupBy(
        "portfolio_id", greatest("file_date", lit(start_date)).alias("file_date")
    ).agg(*latest_dates)
    running_max = daily.withColumns(
        {
            column: F.max(column).over(cumulative_window(PORTFOLIO_KEY))
            for column in _REQUIRED_TABLES
        }
    )
    # ``sort_array`` puts nulls first, whereas ``least`` would skip them.
    complete_through = get(sort_array(array(*_REQUIRED_TABLES)), 0)
    up_to_date = complete_through.eqNullSafe(col("as_of"))
    as_of_text = col("as_of").cast("string")
    warning = format_string(
        wording.OUT_OF_DATE, format_or_missing(complete_through), as_of_text
    )
    message = when(up_to_date, format_string(wording.UP_TO_DATE, as_of_text)).otherwise(
        warning
    )
    return forward_fill_daily(running_max, PORTFOLIO_KEY, start_date, end_date).select(
        "portfolio_id",
        "as_of",
        *_REQUIRED_TABLES,
        complete_through.alias("complete_through"),
        up_to_date.alias("up_to_date"),
        message.alias("message"),
    )


def find_capture_gaps(
    statements: Statements, as_of: date, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Find consecutive weekdays without a capture, from a portfolio's first date in each table to ``as_of``.

    A gap is a jump in the weekday numbers of successive captures, so no calendar table is needed.
    """
    partition_keys = ["table_name", "portfolio_id"]
    captures = (
        capture_dates(statements.through(as_of), feeds)
        .distinct()
        .withColumn("is_first", row_number().over(date_window(partition_keys)) == 1)
        .where(col("is_first") | is_weekday(col("file_date")))
        .withColumn("number", weekday_number(col("file_date")))
    )
    last_missed = coalesce(
        lead("number").over(date_window(partition_keys)) - 1, weekday_number(lit(as_of))
    )
    gaps = captures.withColumn("last_missed", last_missed).where(
        col("last_missed") > col("number")
    )
    return gaps.select(
        *partition_keys,
        date_from_weekday_number(col("number") + 1).alias("gap_start"),
        date_from_weekday_number(col("last_missed")).alias("gap_end"),
        (col("last_missed") - col("number")).alias("missed_days"),
    ).withColumn("ongoing", col("gap_end") == as_of)


def compute_feed_completeness(
    arrivals: DataFrame, deadline: time = CURATE_TIME
) -> DataFrame:
    """Report the missing feeds and when the last feed arrived, per portfolio and snapshot date."""
    feed_names = sorted(feed.name for feed in ALL_FEEDS)
    first_arrivals = array(
        *(F.min(when(col("feed") == name, col("stored_at"))) for name in feed_names)
    )
    received_count = size(array_compact("firsts"))
    missing_feeds = zip_with(
        lit(feed_names),
        "firsts",
        lambda name, arrived_at: when(arrived_at.isNull(), name),
    )
    completed_at = when(received_count == len(feed_names), array_max("firsts"))
    on_time = coalesce(
        completed_at <= make_utc_timestamp(col("file_date"), deadline), lit(False)
    )
    daily_arrivals = arrivals.groupBy(*DAY_KEY).agg(first_arrivals.alias("firsts"))
    return daily_arrivals.select(
        *DAY_KEY,
        received_count.alias("feeds"),
        array_join(missing_feeds, ",").alias("missing_feeds"),
        completed_at.alias("completed_at"),
        on_time.alias("on_time"),
    )
