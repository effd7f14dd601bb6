"""Margin loan metrics: daily balance and rate, collateral cover, interest and other facility measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.functions.numbers import parse_money, parse_percent
from foliotrail.operators.holdings import is_open
from foliotrail.operators.snapshots import (
    get_last_snapshot_lines,
    sum_last_snapshot,
    get_first_line_per_day,
)
from foliotrail.relational.series import (
    date_window,
    lag_diff,
    month_over_month_diff,
    with_run_id,
)
from foliotrail.schemas import MONEY_SUM, RATE_CHANGE

# The summary measure that holds the outstanding loan balance.
LOAN_MEASURE = "Loan Value"


def select_loan_lines(summary_data: DataFrame) -> DataFrame:
    """Select one summary line per day, preferring the loan measure and falling back to another if it is absent."""
    is_loan = col("measure_name").eqNullSafe(LOAN_MEASURE)
    return get_first_line_per_day(
        summary_data, ["measure_name", "measure_value"], prefer=is_loan
    )


def get_daily_loans(summary_data: DataFrame) -> DataFrame:
    """Return ``loan_value`` for each day whose last summary includes it; null if it cannot be parsed."""
    loan_lines = select_loan_lines(summary_data).where(
        col("measure_name") == LOAN_MEASURE
    )
    return loan_lines.select(
        *DAY_KEY, parse_money(col("measure_value")).alias("loan_value")
    )


def get_daily_rates(loan_details: DataFrame) -> DataFrame:
    """Return ``interest_rate`` and ``repayments_remaining`` for the first loan in each day's last snapshot."""
    return get_first_line_per_day(
        loan_details, ["interest_rate", "repayments_remaining"]
    ).select(
        *DAY_KEY,
        parse_percent(col("interest_rate")).alias("interest_rate"),
        "repayments_remaining",
    )


def loan_terms(summary_data: DataFrame, loan_details: DataFrame) -> DataFrame:
    """Join each day's loan value to the same day's rate and term, without forward-filling."""
    return get_daily_loans(summary_data).join(
        get_daily_rates(loan_details), DAY_KEY, "left"
    )


def detect_loan_changes(loans: DataFrame) -> DataFrame:
    """Return the changes between consecutive non-null loan values; a repayment is a positive ``loan_reduction``."""
    window = date_window(PORTFOLIO_KEY)
    changes = loans.where(col("loan_value").isNotNull()).select(
        *DAY_KEY,
        lag("file_date").over(window).alias("previous_date"),
        "loan_value",
        (-lag_diff("loan_value", window)).cast(MONEY_SUM).alias("loan_reduction"),
    )
    return changes.where(col("loan_reduction") != 0)


def build_rate_periods(terms: DataFrame) -> DataFrame:
    """Build the validity periods of each interest rate. ``valid_to`` is exclusive, and null for the latest period."""
    valid_terms = terms.where(col("interest_rate").isNotNull())
    runs = (
        with_run_id(valid_terms, PORTFOLIO_KEY, col("interest_rate"))
        .groupBy("portfolio_id", "run", "interest_rate")
        .agg(F.min("file_date").alias("file_date"), count("*").alias("observations"))
    )
    return runs.select(
        "portfolio_id",
        col("file_date").alias("valid_from"),
        lead("file_date").over(date_window(PORTFOLIO_KEY)).alias("valid_to"),
        "interest_rate",
        lag_diff("interest_rate", date_window(PORTFOLIO_KEY))
        .cast(RATE_CHANGE)
        .alias("rate_change"),
        "observations",
    )


def detect_summary_changes(summary_data: DataFrame) -> DataFrame:
    """Detect changes in each summary measure's text value since the previous day on which it appeared."""
    measure_key = ["portfolio_id", "measure_name"]
    has_name = col("measure_name").isNotNull()
    daily_values = (
        get_last_snapshot_lines(
            summary_data, ["measure_name", "measure_value"], has_name
        )
        .groupBy(*measure_key, "file_date")
        .agg(min_by("measure_value", "row_no").alias("new_value"))
    )
    old_value = col("old_value")
    new_value = col("new_value")
    return (
        daily_values.select(
            *measure_key,
            "file_date",
            lag("file_date").over(date_window(measure_key)).alias("previous_date"),
            lag(new_value).over(date_window(measure_key)).alias("old_value"),
            new_value,
        )
        .where(col("previous_date").isNotNull() & ~old_value.eqNullSafe(new_value))
        .withColumn(
            "amount_change",
            (parse_money(new_value) - parse_money(old_value)).cast(MONEY_SUM),
        )
    )


def loan_cover(market_data: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare each day's loan with its ``cover``, the security value of open holdings, where both are non-null."""
    collateral = market_data.withColumn("cover", when(is_open(), col("security_value")))
    daily_cover = sum_last_snapshot(collateral, ["cover"], {"cover": col("cover")})
    joined = daily_cover.join(loans, DAY_KEY).dropna(subset=["cover", "loan_value"])
    return joined.withColumn("is_short", col("loan_value") > col("cover"))


def margin_shortfalls(daily_cover: DataFrame) -> DataFrame:
    """Find the periods in :func:`loan_cover` output during which the loan exceeded its cover."""
    with_next_date = daily_cover.withColumn(
        "next_date", lead("file_date").over(date_window(PORTFOLIO_KEY))
    )
    return (
        with_run_id(with_next_date, PORTFOLIO_KEY, col("is_short"))
        .where("is_short")
        .groupBy("portfolio_id", "run")
        .agg(
            F.min("file_date").alias("start_date"),
            F.max("file_date").alias("end_date"),
            count("*").alias("observations"),
            F.max(col("loan_value") - col("cover"))
            .cast(MONEY_SUM)
            .alias("max_shortfall"),
            max_by("next_date", "file_date").alias("cured_on"),
        )
        .drop("run")
    )


def _compute_interest_accrued(terms: DataFrame) -> DataFrame:
    valid_terms = terms.dropna(subset=["loan_value", "interest_rate"])
    applies_through = coalesce(
        lead("file_date").over(date_window(PORTFOLIO_KEY)) - 1, "file_date"
    )
    balance_rate_sum = F.sum(col("loan_value") * col("interest_rate")).cast("double")
    return (
        valid_terms.withColumn("applies_through", applies_through)
        .withColumn("day", explode(sequence("file_date", "applies_through")))
        .groupBy("portfolio_id", trunc("day", "month").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            (balance_rate_sum / (100 * 365)).alias("accrued"),
        )
    )


def closing_total(column: str) -> Column:
    """Aggregate a running total to its closing value: the first non-null value in the latest snapshot that has one."""
    sort_key = struct(
        "file_date", "snapshot_name", bitwise_not("row_no").alias("earliness")
    )
    return max_by(column, when(col(column).isNotNull(), sort_key))


def _compute_interest_charged(interest_data: DataFrame) -> DataFrame:
    return (
        interest_data.where(col("interest_charged").isNotNull())
        .groupBy("portfolio_id", trunc("file_date", "month").alias("month_start"))
        .agg(closing_total("interest_charged").alias("closing_total"))
        .withColumn(
            "charged",
            month_over_month_diff("closing_total", PORTFOLIO_KEY).cast(MONEY_SUM),
        )
        .drop("closing_total")
    )


def compute_monthly_interest(terms: DataFrame, interest_data: DataFrame) -> DataFrame:
    """Return monthly interest accrued from daily balances and rates, alongside the change in the lender's running total."""
    month_key = ["portfolio_id", "month_start"]
    return _compute_interest_accrued(terms).join(
        _compute_interest_charged(interest_data), month_key, "left"
    )
