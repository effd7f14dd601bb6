"""Investment returns adjusted for trades and loan movements."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    collect_list,
    datediff,
    exp,
    lag,
    lit,
    max_by,
    min_by,
    product,
    signum,
    sort_array,
    struct,
    transform,
    when,
)

from foliotrail.conventions import DAY_KEY, PLATFORM_KEY, PLATFORM_DAY_KEY, POSITION_KEY
from foliotrail.functions.numbers import (
    coalesce_zero,
    ratio,
    rounded_quotient,
    sum_or_zero,
)
from foliotrail.operators.equity import with_equity
from foliotrail.operators.holdings import is_open
from foliotrail.operators.snapshots import get_bucketed_snapshot_lines
from foliotrail.relational.series import date_window, lag_diff, cumulative_window
from foliotrail.schemas import MONEY_SUM

# Search interval for the growth factor, and enough bisection iterations to narrow it to about 1e-11.
_GROWTH_RANGE = (0.01, 100.0)
_BISECTION_ITERATIONS = 40


def _price_effect() -> Column:
    """Return the gain from revaluing the ``earlier`` holding at the current price, if both have a valuation."""
    units = col("units")
    value = col("market_value")
    previous = col("earlier")
    # Skip the division when units are unchanged, which is the common case.
    revalued = when(previous["units"] == units, value).otherwise(
        rounded_quotient(previous["units"] * value, units)
    )
    is_comparable = col("code").isNotNull() & (units != 0) & (previous["units"] != 0)
    return when(is_comparable, revalued - previous["market_value"])


def _compute_price_effects(holdings: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute daily platform value, loan and the price ``effect`` of the holdings with the latest prior observation.

    These are the holdings carried over from the platform's previous date, if any. The early aggregations reduce
    each bucket to at most one row per date pair, so the later ones can share a shuffle with downstream windows.
    """
    measures = ["units", "market_value"]
    bucket_day_keys = [*PLATFORM_DAY_KEY, "lane", "loan_value"]
    previous = lag(struct("file_date", *measures)).over(
        date_window([*POSITION_KEY, "lane"])
    )
    return (
        get_bucketed_snapshot_lines(
            holdings,
            ["code", *measures],
            is_open(),
            PLATFORM_KEY,
            "code",
            loans.select(*DAY_KEY, "loan_value"),
        )
        .groupBy(*bucket_day_keys, "code")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("earlier", previous)
        .groupBy(*bucket_day_keys, col("earlier.file_date").alias("since"))
        .agg(
            sum_or_zero("market_value").alias("market_value"),
            sum_or_zero(_price_effect()).alias("effect"),
        )
        .repartition(*PLATFORM_KEY)
        .groupBy(*PLATFORM_DAY_KEY, "loan_value", "since")
        .agg(
            sum_or_zero("market_value").alias("market_value"),
            sum_or_zero("effect").alias("effect"),
        )
        .groupBy(*PLATFORM_DAY_KEY, "loan_value")
        .agg(
            sum_or_zero("market_value").alias("market_value"),
            F.max(struct("since", "effect")).alias("repriced"),
        )
    )


def equity_attribution(holdings: DataFrame, loans: DataFrame) -> DataFrame:
    """Decompose each period's change in platform equity into price, trade and loan effects that sum to it exactly.

    Rows also include the period's ``opening_value`` and ``closing_value``, which are used to compute returns.
    """
    window = date_window(PLATFORM_KEY)
    periods = with_equity(_compute_price_effects(holdings, loans)).withColumns(
        {
            "previous_date": lag("file_date").over(window),
            "opening_value": lag("market_value").over(window),
            "loan_effect": (-lag_diff("loan_value", window)).cast(MONEY_SUM),
            "equity_change": lag_diff("equity", window).cast(MONEY_SUM),
        }
    )
    price_effect = coalesce_zero(
        when(col("repriced.since") == col("previous_date"), col("repriced.effect"))
    )
    trade_effect = (col("market_value") - col("opening_value") - price_effect).cast(
        MONEY_SUM
    )
    return periods.where(col("previous_date").isNotNull()).select(
        *PLATFORM_DAY_KEY,
        "previous_date",
        price_effect.alias("price_effect"),
        trade_effect.alias("trade_effect"),
        "loan_effect",
        "equity_change",
        "opening_value",
        col("market_value").alias("closing_value"),
    )


def compute_time_weighted_return(attribution: DataFrame) -> DataFrame:
    """Compute period returns (price effect / opening value) and compound them into a base-100 index."""
    period_return = when(
        col("opening_value") > 0, ratio(col("price_effect"), col("opening_value"))
    )
    growth = product(1 + coalesce("period_return", lit(0.0))).over(
        cumulative_window(PLATFORM_KEY)
    )
    periods = attribution.select(
        *PLATFORM_DAY_KEY, period_return.alias("period_return")
    )
    return periods.withColumn("growth_index", 100 * growth)


def _future_value_residual(growth_factor: Column) -> Column:
    """Return the future value of ``flows`` at ``growth_factor``, minus the closing value."""
    initial_residual = -col("closing_value").cast("double")
    return aggregate(
        "flows",
        initial_residual,
        lambda acc, flow: acc + flow["amount"] * F.pow(growth_factor, flow["weight"]),
    )


def _solve_growth_factor() -> Column:
    """Find the growth factor with zero residual by bisection in log space; null if no root is bracketed."""
    low, high = _GROWTH_RANGE
    low_sign = col("low_sign")
    step_sizes = lit(
        [
            math.log(high / low) / 2 ** (iteration + 2)
            for iteration in range(_BISECTION_ITERATIONS)
        ]
    )
    log_root = aggregate(
        step_sizes,
        lit(math.log(low * high) / 2),
        lambda midpoint, step_size: midpoint
        + step_size * low_sign * signum(_future_value_residual(exp(midpoint))),
    )
    return when(low_sign * signum(_future_value_residual(lit(high))) < 0, exp(log_root))


def compute_money_weighted_return(attribution: DataFrame) -> DataFrame:
    """Compute each platform's internal rate of return. A series has at most one cash flow per day."""
    nonzero_trade = when(col("trade_effect") != 0, struct("file_date", "trade_effect"))
    platform_summary = attribution.groupBy(*PLATFORM_KEY).agg(
        F.min("previous_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        min_by("opening_value", "file_date").alias("opening_value"),
        max_by("closing_value", "file_date").alias("closing_value"),
        F.sum("trade_effect").alias("traded"),
        sort_array(collect_list(nonzero_trade)).alias("trades"),
    )
    total_days = datediff("last_date", "first_date")

    def build_cash_flow(flow_date: Column, amount: Column) -> Column:
        weight = datediff("last_date", flow_date) / total_days
        return struct(amount.cast("double").alias("amount"), weight.alias("weight"))

    cash_flows = array_prepend(
        transform(
            "trades",
            lambda trade: build_cash_flow(trade["file_date"], trade["trade_effect"]),
        ),
        build_cash_flow(col("first_date"), col("opening_value")),
    )
    return (
        platform_summary.withColumn("flows", cash_flows)
        .withColumn("low_sign", signum(_future_value_residual(lit(_GROWTH_RANGE[0]))))
        .select(
            *PLATFORM_KEY,
            "first_date",
            "last_date",
            (col("opening_value") + col("traded"))
            .cast(MONEY_SUM)
            .alias("net_invested"),
            "closing_value",
            _solve_growth_factor().alias("growth_factor"),
        )
        .withColumn(
            "annualised_pct", (col("growth_factor") - 1) * 100 * 365 / total_days
        )
    )
