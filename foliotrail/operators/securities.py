"""Security-level aggregates across all portfolios.

A few widely held securities skew the data, so every step uses partial aggregation before the shuffle.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from foliotrail.functions.dates import is_weekday
from foliotrail.functions.numbers import ratio, sum_or_zero
from foliotrail.operators.holdings import get_open_lines
from foliotrail.relational.series import date_window
from foliotrail.schemas import UNITS_SUM

SECURITY_DAY_KEYS = ["code", "file_date"]


def compute_security_exposure(holdings: DataFrame) -> DataFrame:
    """Compute the holder count, units, market value, share of the book and top holder per security and day."""
    sum_exprs = [
        sum_or_zero("units", UNITS_SUM).alias("units"),
        sum_or_zero("market_value").alias("market_value"),
    ]
    lines = get_open_lines(holdings, ["units", "market_value"], col("code").isNotNull())
    portfolio_positions = lines.groupBy(*SECURITY_DAY_KEYS, "portfolio_id").agg(
        *sum_exprs
    )
    top_holder = F.min(
        struct((-col("market_value")).alias("negated_value"), "portfolio_id")
    )
    exposure = portfolio_positions.groupBy(*SECURITY_DAY_KEYS).agg(
        count("*").alias("holders"), *sum_exprs, top_holder.alias("largest")
    )
    total_market_value = F.sum("market_value").over(Window.partitionBy("file_date"))
    return exposure.withColumns(
        {
            "book_share": ratio(col("market_value"), total_market_value),
            "top_holder": col("largest.portfolio_id"),
            "top_holder_value": -col("largest.negated_value"),
        }
    ).drop("largest")


def compute_consensus_prices(
    holdings: DataFrame, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compute the exact lower median of all quotes, and its return, per security and weekday.

    Quotes are counted per distinct price first, so the median is computed from a small histogram.
    ``outliers`` counts the quotes whose relative deviation from the median exceeds ``tolerance``.
    """
    weekday_holdings = holdings.where(is_weekday(col("file_date")))
    quotes = get_open_lines(
        weekday_holdings, ["price"], col("code").isNotNull() & (col("price") > 0)
    )
    quote_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("quote")
    day_window = quote_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_upper_half = F.sum("count").over(quote_window) * 2 >= F.sum("count").over(
        day_window
    )
    quote = col("quote")
    price = col("price")
    previous_price = col("previous_price")
    outlier_count = when(
        F.abs(quote - price) > price * tolerance, col("count")
    ).otherwise(0)
    return (
        quotes.groupBy(*SECURITY_DAY_KEYS, price.alias("quote"))
        .count()
        .withColumn("upper_quote", when(in_upper_half, quote))
        .withColumn("price", F.min("upper_quote").over(day_window))
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.sum("count").alias("quotes"),
            F.max(price).alias("price"),
            F.sum(outlier_count).alias("outliers"),
        )
        .withColumn("previous_price", lag(price).over(date_window(["code"])))
        .withColumn("price_return", ratio(price - previous_price, previous_price))
        .drop("previous_price")
    )


def estimate_holder_counts(
    broker_holdings: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct accounts holding each security, per month and overall (period 'all').

    Monthly HyperLogLog sketches are merged for the all-time count, so the input is scanned once. The
    standard error is about 1.04 / sqrt(2 ** ``precision_bits``), and small counts are nearly exact.
    """
    long_holdings = broker_holdings.where(col("units") > 0).dropna(
        subset=["code", "account_number"]
    )
    # Hash the account number first because the sketch ignores empty strings.
    monthly_sketches = long_holdings.groupBy(
        "code", trunc("file_date", "month").alias("month")
    ).agg(hll_sketch_agg(xxhash64("account_number"), precision_bits).alias("sketch"))
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("code", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"))
    )
