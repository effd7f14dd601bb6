"""Portfolio return and risk metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliotrail.operators import equity, returns, risk
from foliotrail.operators.securities import compute_consensus_prices
from foliotrail.operators.statements import Statements
from foliotrail.plans import AS_OF


def _load_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    statements = Statements.read(spark, data_dir)
    return returns.equity_attribution(statements.holdings(), statements.loans())


def _load_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.portfolio_history(Statements.read(spark, data_dir).totals(), lags=[1])


def equity_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in platform equity to price moves, trading and loan movements."""
    return _load_attribution(spark, data_dir).drop("opening_value", "closing_value")


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's compounded return, excluding the effect of purchases and sales."""
    return returns.compute_time_weighted_return(_load_attribution(spark, data_dir))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's internal rate of return from its opening value, trades and closing value."""
    return returns.compute_money_weighted_return(_load_attribution(spark, data_dir))


def equity_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum equity drawdown and its recovery date."""
    return risk.equity_drawdown(Statements.read(spark, data_dir).totals())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's annualised equity volatility over a rolling 21-observation window."""
    return risk.compute_rolling_volatility(_load_daily_changes(spark, data_dir))


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily concentration in its largest holdings."""
    return risk.compute_concentration(
        Statements.read(spark, data_dir).positions("market_value")
    )


def historical_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the one-day 95% historical value at risk of the positions held on the report date."""
    statements = Statements.read(spark, data_dir)
    positions = statements.where(col("file_date") == as_of).positions("market_value")
    return risk.compute_value_at_risk(
        positions, compute_consensus_prices(statements.through(as_of).holdings())
    )


def portfolio_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's equity beta, using the typical portfolio as the benchmark."""
    return risk.compute_portfolio_beta(_load_daily_changes(spark, data_dir))


def equity_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each portfolio's equity one week after ``as_of`` from the trend of its last 21 observations."""
    return risk.forecast_equity_trend(
        Statements.read(spark, data_dir).through(as_of).totals(),
        as_of + timedelta(weeks=1),
    )
