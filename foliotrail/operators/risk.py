"""Risk and trend metrics for portfolio equity and holdings."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    datediff,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.functions.dates import is_weekday
from foliotrail.functions.numbers import ratio, sum_or_zero
from foliotrail.relational.ordering import with_ordinal
from foliotrail.relational.series import date_window, get_latest_rows, cumulative_window
from foliotrail.schemas import MONEY_SUM
from foliotrail.sources.scratch import materialise

TRADING_DAYS = 252

# About ten years of daily returns for 1,200 securities, or roughly 200 MB as a hash table.
_MAX_BROADCAST_RETURNS = 3_000_000


def equity_drawdown(totals: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown (the earliest, if tied) and its recovery date."""
    equity = col("equity")
    file_date = col("file_date")
    peak = col("trough.peak")
    trough = F.min(struct((equity - col("peak")).alias("fall"), file_date, "peak"))
    has_drawdown = col("trough.fall") < 0

    def first_date_where(condition: Column) -> Column:
        return F.min(when(has_drawdown & condition, file_date))

    return (
        totals.withColumn("peak", F.max(equity).over(cumulative_window(PORTFOLIO_KEY)))
        .withColumn("trough", trough.over(Window.partitionBy(*PORTFOLIO_KEY)))
        .groupBy("portfolio_id", "trough")
        .agg(
            first_date_where(equity == peak).alias("peak_date"),
            first_date_where(
                (file_date > col("trough.file_date")) & (equity >= peak)
            ).alias("recovery_date"),
        )
        .select(
            "portfolio_id",
            (-col("trough.fall")).cast(MONEY_SUM).alias("max_drawdown"),
            when(has_drawdown & (peak > 0), ratio(-col("trough.fall"), peak)).alias(
                "drawdown_ratio"
            ),
            "peak_date",
            when(has_drawdown, col("trough.file_date")).alias("trough_date"),
            "recovery_date",
        )
    )


def compute_rolling_volatility(
    portfolio_history: DataFrame, window_size: int = 21
) -> DataFrame:
    """Compute the annualised volatility and minimum of the last ``window_size`` equity returns; null if any is missing."""
    rolling_window = date_window(PORTFOLIO_KEY).rowsBetween(
        1 - window_size, Window.currentRow
    )
    return_col = "equity_ratio_1"
    rolling_stats = portfolio_history.select(
        *DAY_KEY,
        (count(return_col).over(rolling_window) == window_size).alias("is_full"),
        stddev_samp(return_col).over(rolling_window).alias("deviation"),
        F.min(return_col).over(rolling_window).alias("worst"),
    )
    return rolling_stats.select(
        *DAY_KEY,
        when(col("is_full"), col("deviation") * math.sqrt(TRADING_DAYS)).alias(
            "volatility"
        ),
        when(col("is_full"), col("worst")).alias("worst_ratio"),
    )


def compute_concentration(positions: DataFrame) -> DataFrame:
    """Compute the top-1 and top-5 security weights and the Herfindahl index per portfolio and day."""
    value, rank = col("value"), col("place")
    ranked = (
        positions.groupBy(*DAY_KEY, "code")
        .agg(F.sum("market_value").alias("value"))
        .where(value > 0)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*DAY_KEY).orderBy(value.desc(), "code")
            ),
        )
    )
    return ranked.groupBy(*DAY_KEY).agg(
        count("*").alias("holdings"),
        sum_or_zero(value).alias("market_value"),
        F.max(when(rank == 1, col("code"))).alias("top_code"),
        ratio(F.max(value), F.sum(value)).alias("top_weight"),
        ratio(F.sum(when(rank <= 5, value)), F.sum(value)).alias("top5_weight"),
        (F.sum(F.pow(value, 2)) / F.pow(F.sum(value), 2)).alias("herfindahl"),
    )


def compute_value_at_risk(
    positions: DataFrame, prices: DataFrame, tail_divisor: int = 20
) -> DataFrame:
    """Compute value at risk and expected shortfall for one day's positions by historical simulation.

    The tail is the worst 1 / ``tail_divisor`` of scenarios. A portfolio has one loss per scenario date, so the
    number of dates bounds the sorted array. Positions are partitioned by portfolio first: if the returns are
    small enough to broadcast, the expanded position-scenario rows are then aggregated without a shuffle.
    """
    returns = materialise(prices.select("code", "file_date", "price_return").dropna())
    return_count, scenario_count = returns.agg(
        count("*"), count_distinct("file_date")
    ).first()
    tail_size = math.ceil(scenario_count / tail_divisor)
    position_values = positions.select(
        "portfolio_id", "code", col("market_value").alias("value")
    ).dropna()
    zero_loss_padding = array_repeat(lit(0.0), scenario_count - size("losses"))
    return (
        position_values.withColumn(
            "market_value",
            F.sum("value").over(Window.partitionBy(*PORTFOLIO_KEY)).cast(MONEY_SUM),
        )
        .join(
            broadcast(returns) if return_count <= _MAX_BROADCAST_RETURNS else returns,
            "code",
            "left",
        )
        .groupBy(*DAY_KEY, "market_value")
        .agg((-F.sum(col("value") * col("price_return"))).alias("loss"))
        .groupBy("portfolio_id", "market_value")
        .agg(collect_list("loss").alias("losses"))
        .withColumn(
            "worst",
            F.slice(
                sort_array(concat("losses", zero_loss_padding), asc=False), 1, tail_size
            ),
        )
        .select(
            "portfolio_id",
            "market_value",
            lit(scenario_count).cast("long").alias("scenarios"),
            array_min("worst").alias("value_at_risk"),
            ratio(
                aggregate("worst", lit(0.0), lambda acc, loss: acc + loss),
                lit(tail_size),
            ).alias("expected_shortfall"),
        )
    )


def compute_portfolio_beta(
    portfolio_history: DataFrame, min_observations: int = 21
) -> DataFrame:
    """Regress each portfolio's weekday returns on the exact lower median return of all portfolios."""
    returns = (
        portfolio_history.where(is_weekday(col("file_date")))
        .select(*DAY_KEY, "equity_ratio_1")
        .dropna()
    )
    ranked = with_ordinal(returns, ["file_date"], ["equity_ratio_1", "portfolio_id"])
    medians = ranked.where(col("ordinal") == ceil(col("group_size") / 2)).select(
        "file_date", col("equity_ratio_1").alias("typical")
    )
    has_variance = F.min("typical") < F.max("typical")
    return (
        # Safe to broadcast: there is only one median per date.
        ranked.join(broadcast(medians), "file_date")
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("observations"),
            when(has_variance, regr_intercept("equity_ratio_1", "typical")).alias(
                "alpha"
            ),
            when(has_variance, regr_slope("equity_ratio_1", "typical")).alias("beta"),
        )
        .where(col("observations") >= min_observations)
    )


def forecast_equity_trend(
    totals: DataFrame, target_date: date, window_size: int = 21
) -> DataFrame:
    """Fit a least-squares line to the latest equity values and evaluate it at ``target_date``.

    The sums use exact decimal arithmetic, so constant equity has a slope of exactly 0.
    """
    x = datediff("file_date", lit(target_date)).cast("long")
    y = col("equity")
    n = count("*")
    denominator = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    return (
        get_latest_rows(totals, PORTFOLIO_KEY, window_size)
        .groupBy("portfolio_id")
        .agg(
            n.alias("observations"),
            F.max("file_date").alias("last_date"),
            ratio(n * F.sum(x * y) - F.sum(x) * F.sum(y), denominator).alias(
                "daily_trend"
            ),
            ratio(F.sum(y) * F.sum(x * x) - F.sum(x) * F.sum(x * y), denominator).alias(
                "forecast_equity"
            ),
        )
        .where(col("observations") >= 2)
    )
