"""Alerts on changes in interest rate, loan balance and units held."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from foliotrail import wording
from foliotrail.conventions import (
    DAY_KEY,
    LENDER,
    PLATFORM_KEY,
    PORTFOLIO_KEY,
    POSITION_KEY,
    TOTAL,
)
from foliotrail.functions.display import currency, plain_number
from foliotrail.operators.equity import SCOPE_KEYS, roll_up_balances
from foliotrail.operators.holdings import get_positions_since
from foliotrail.relational.joins import union_by_name
from foliotrail.relational.series import date_window, lag_diff, get_latest_rows
from foliotrail.schemas import UNITS_SUM


def format_rate_alert(rate_change: Column) -> Column:
    """Format the report line for a rate change. Return null if the change is 0 or null."""
    direction = when(rate_change > 0, "increased").otherwise("decreased")
    line = format_string(
        wording.RATE_CHANGE, direction, plain_number(F.abs(rate_change))
    )
    return when(rate_change != 0, line)


def format_loan_alert(loan_change: Column) -> Column:
    """Format the report line for a loan change. Return null if the change is 0 or null."""
    direction = when(loan_change > 0, "increased").otherwise("reduced")
    line = format_string(wording.LOAN_CHANGE, direction, currency(F.abs(loan_change)))
    return when(loan_change != 0, line)


def format_units_alert(code: Column, units: Column, units_change: Column) -> Column:
    """Format the report line for a position change. A null change is shown as 'new'."""
    direction = when(units_change < 0, "removed").otherwise("added")
    detail = (
        when(units_change.isNull(), "new")
        .when(units_change > 0, concat(lit("+"), plain_number(units_change)))
        .otherwise(plain_number(units_change))
    )
    return format_string(
        wording.UNITS_CHANGE, direction, code, plain_number(units), detail
    )


def rate_alerts(platform_history: DataFrame) -> DataFrame:
    """Return alerts for portfolios whose rate changed in the lender's latest observation."""
    latest = get_latest_rows(
        platform_history.where(col("platform") == LENDER), PLATFORM_KEY
    )
    rate_change = col("rate_diff_1")
    return latest.where(rate_change != 0).select(
        *DAY_KEY,
        "interest_rate",
        rate_change.alias("rate_change"),
        format_rate_alert(rate_change).alias("message"),
    )


def loan_alerts(portfolio_history: DataFrame) -> DataFrame:
    """Return alerts for portfolios whose total loan changed in the latest observation. Repayments are positive."""
    latest = get_latest_rows(portfolio_history, PORTFOLIO_KEY)
    loan_change = col("loan_diff_1")
    return latest.where(loan_change != 0).select(
        *DAY_KEY,
        "loan_value",
        (-loan_change).alias("loan_reduction"),
        format_loan_alert(loan_change).alias("message"),
    )


def _filter_changed_positions(positions: DataFrame) -> DataFrame:
    """Keep positions that are new, have null units, or whose units differ from the previous observation."""
    changes = positions.withColumn(
        "units_change", lag_diff("units", date_window(POSITION_KEY))
    )
    return changes.where(~col("units_change").eqNullSafe(0))


def units_alerts(
    holdings: DataFrame,
    start_date: date,
    end_date: date,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Return one message per portfolio and day in the range, listing changed positions by ascending market value.

    Holdings are already summed across accounts, so a message has at most one line per security and platform.
    """
    holdings_to_date = holdings.where(col("file_date") <= end_date)
    market_value = col("market_value")
    line = format_units_alert(col("code"), col("units"), col("units_change"))
    entry = struct(
        market_value.isNull().alias("unvalued"),
        market_value,
        "platform",
        "code",
        line.alias("line"),
    )
    message = array_join(sort_array(collect_list(entry))["line"], "\n")
    return (
        _filter_changed_positions(
            get_positions_since(
                holdings_to_date, start_date, ["units", "market_value"], observations
            )
        )
        .where(col("file_date") >= start_date)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("line_count"), message.alias("message"))
    )


def alert_history(balances: DataFrame, positions: DataFrame) -> DataFrame:
    """Return all historical rate, loan and units alerts as numeric values. ``balances`` must include the rate."""
    is_total = col("scope") == TOTAL
    metric = when(is_total, col("loan_value")).otherwise(col("interest_rate"))
    rate_and_loan_changes = (
        roll_up_balances(balances)
        .where(col("scope").isin(LENDER, TOTAL))
        .select(
            *DAY_KEY,
            when(is_total, "loan").otherwise("rate").alias("kind"),
            "scope",
            lit("").alias("code"),
            metric.cast(UNITS_SUM).alias("new_value"),
        )
        .withColumn(
            "change", lag_diff("new_value", date_window(SCOPE_KEYS)).cast(UNITS_SUM)
        )
        .where(col("change") != 0)
    )
    units_changes = _filter_changed_positions(positions).select(
        *DAY_KEY,
        lit("units").alias("kind"),
        col("platform").alias("scope"),
        "code",
        col("units").alias("new_value"),
        col("units_change").cast(UNITS_SUM).alias("change"),
    )
    return union_by_name([rate_and_loan_changes, units_changes])
