"""Market value, loan and equity by platform, by portfolio and across the whole book."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    trunc,
    when,
)

from foliotrail.conventions import (
    BROKER,
    DAY_KEY,
    LAGS,
    LENDER,
    PLATFORM_KEY,
    PLATFORM_DAY_KEY,
    PORTFOLIO_KEY,
    TOTAL,
)
from foliotrail.functions.numbers import (
    coalesce_zero,
    ratio,
    rounded_quotient,
    sum_or_zero,
)
from foliotrail.operators.holdings import is_open
from foliotrail.operators.snapshots import sum_last_snapshot
from foliotrail.relational.series import (
    date_window,
    lag_diff,
    month_over_month_diff,
    get_latest_rows,
    with_changes,
)
from foliotrail.schemas import MONEY_SUM, RATE, RATE_CHANGE
from foliotrail.sources.scratch import materialise

AMOUNT_COLUMNS = ("market_value", "loan_value", "equity")
SCOPE_KEYS = ["portfolio_id", "scope"]

_LOAN_TERM_COLUMNS = ("loan_value", "interest_rate")
_CHANGE_MEASURES = {"value": "market_value", "equity": "equity"}


def compute_platform_values(
    holdings: DataFrame, is_deduplicated: bool = False
) -> DataFrame:
    """Sum ``market_value`` per platform and day with open lines; 0 if all of their values are null."""
    lines = holdings.withColumn("is_open", is_open())
    measures = {
        "open_lines": col("is_open").cast("int"),
        "value": when(col("is_open"), col("market_value")),
    }
    sums = sum_last_snapshot(
        lines, ["is_open", "market_value"], measures, PLATFORM_DAY_KEY, is_deduplicated
    )
    return sums.where(col("open_lines") > 0).select(
        *PLATFORM_DAY_KEY, coalesce_zero("value").alias("market_value")
    )


def with_equity(values: DataFrame, unfinanced: Sequence[str] = (BROKER,)) -> DataFrame:
    """Add ``equity`` to platform values that include the day's ``loan_value`` and, optionally, ``interest_rate``.

    Loan and rate are set to 0 on ``unfinanced`` platforms.
    """

    def zero_if_unfinanced(column: str) -> Column:
        return when(col("platform").isin(*unfinanced), 0).otherwise(col(column))

    loan = zero_if_unfinanced("loan_value").cast(MONEY_SUM)
    columns = [
        loan.alias("loan_value"),
        (col("market_value") - loan).cast(MONEY_SUM).alias("equity"),
    ]
    if "interest_rate" in values.columns:
        columns.append(
            zero_if_unfinanced("interest_rate").cast(RATE).alias("interest_rate")
        )
    return values.select(
        *(name for name in values.columns if name not in _LOAN_TERM_COLUMNS), *columns
    )


def compute_platform_balances(
    values: DataFrame, loans: DataFrame, unfinanced: Sequence[str] = (BROKER,)
) -> DataFrame:
    """Join platform values to loans and apply :func:`with_equity`.

    The inner join drops days without a loan row on every platform.
    """
    loan_terms = loans.select(
        *DAY_KEY, *(name for name in _LOAN_TERM_COLUMNS if name in loans.columns)
    )
    joined = values.join(loan_terms, DAY_KEY).select(
        *values.columns, *loan_terms.drop(*DAY_KEY).columns
    )
    return with_equity(joined, unfinanced)


def platform_history(balances: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the changes in rate, value and equity to balances, which must include ``interest_rate``."""
    window = date_window(PLATFORM_KEY)
    with_rate_diff = balances.withColumn(
        "rate_diff_1", lag_diff("interest_rate", window).cast(RATE_CHANGE)
    )
    return with_changes(with_rate_diff, window, _CHANGE_MEASURES, lags)


def compute_portfolio_totals(balances: DataFrame) -> DataFrame:
    """Sum value, loan and equity across platforms for each portfolio and day, ignoring nulls."""
    return balances.groupBy(*DAY_KEY).agg(
        *(sum_or_zero(amount).alias(amount) for amount in AMOUNT_COLUMNS)
    )


def portfolio_history(totals: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the changes in loan, value and equity to portfolio totals."""
    window = date_window(PORTFOLIO_KEY)
    with_loan_diff = totals.withColumn(
        "loan_diff_1", lag_diff("loan_value", window).cast(MONEY_SUM)
    )
    return with_changes(with_loan_diff, window, _CHANGE_MEASURES, lags)


def roll_up_balances(balances: DataFrame) -> DataFrame:
    """Return per-platform rows and daily totals in one table, distinguished by ``scope``.

    A single pass computes both levels and preserves the partitioning by day. Total rows have a null rate.
    """
    is_total = col("scope") == TOTAL
    aggs = [
        coalesce(F.sum(amount), when(is_total, 0)).cast(MONEY_SUM).alias(amount)
        for amount in AMOUNT_COLUMNS
    ]
    if "interest_rate" in balances.columns:
        aggs.append(when(~is_total, F.max("interest_rate")).alias("interest_rate"))
    scoped = balances.withColumn("scope", explode(array("platform", lit(TOTAL))))
    return scoped.groupBy(*SCOPE_KEYS, "file_date").agg(*aggs)


def equity_summary(balances: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Return the latest equity and its changes for each platform and the total, even if stale."""
    equity = roll_up_balances(balances).select(*SCOPE_KEYS, "file_date", "equity")
    return get_latest_rows(
        with_changes(equity, date_window(SCOPE_KEYS), {"equity": "equity"}, lags),
        SCOPE_KEYS,
    )


def annualised_percent(start: Column, end: Column, days: Column) -> Column:
    """Return the percentage growth from ``start`` to ``end``, scaled linearly to 365 days and rounded half to even."""
    return rounded_quotient((end - start) * (100 * 365), start * days, bround)


def compute_annualised_growth(
    balances: DataFrame, inception: date, as_of: date, platform: str = LENDER
) -> DataFrame:
    """Compute a platform's equity growth between two exact dates. Deposits and withdrawals count as growth."""

    def equity_on(day: date) -> Column:
        return F.max(when(col("file_date") == day, col("equity")))

    start = col("inception_equity")
    end = col("latest_equity")
    return (
        balances.where((col("platform") == platform) & (col("file_date") <= as_of))
        .groupBy("portfolio_id")
        .agg(
            equity_on(inception).alias("inception_equity"),
            equity_on(as_of).alias("latest_equity"),
        )
        .withColumn("growth", (end - start).cast(MONEY_SUM))
        .withColumn(
            "annualised_pct",
            annualised_percent(start, end, lit((as_of - inception).days)),
        )
    )


def build_month_end_statement(totals: DataFrame) -> DataFrame:
    """Return each month's closing amounts, equity range and month-over-month equity change."""
    monthly = totals.groupBy(
        "portfolio_id", trunc("file_date", "month").alias("month_start")
    ).agg(
        count("*").alias("observations"),
        F.max("file_date").alias("closing_date"),
        *(max_by(amount, "file_date").alias(amount) for amount in AMOUNT_COLUMNS),
        F.min("equity").alias("min_equity"),
        F.max("equity").alias("max_equity"),
    )
    return monthly.withColumn(
        "equity_change", month_over_month_diff("equity", PORTFOLIO_KEY).cast(MONEY_SUM)
    )


def book_totals(balances: DataFrame) -> DataFrame:
    """Compute daily amounts and gearing across all portfolios, by platform and in total."""
    return (
        roll_up_balances(balances)
        .groupBy("file_date", "scope")
        .agg(
            count("*").alias("portfolios"),
            *(sum_or_zero(amount).alias(amount) for amount in AMOUNT_COLUMNS),
        )
        .withColumn("gearing", ratio(col("loan_value"), col("market_value")))
    )


def estimate_equity_percentiles(
    totals: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate daily equity percentiles using mergeable sketches, with a rank error of 1 / ``accuracy``.

    Sketches store doubles, so each date's few estimates are joined back to the input to recover the decimals.
    """
    equities = materialise(
        totals.select(
            "file_date", "equity", col("equity").cast("double").alias("estimate")
        )
    )
    daily_estimates = equities.groupBy("file_date").agg(
        count("*").alias("portfolios"),
        percentile_approx(
            "estimate", [percent / 100 for percent in percentiles], accuracy
        ).alias("estimates"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percent", "estimate"
    )
    matched = equities.join(
        broadcast(daily_estimates.select("*", by_percentile)), ["file_date", "estimate"]
    )
    return matched.groupBy("file_date", "percent", "portfolios").agg(
        F.min("equity").alias("equity")
    )
