"""Portfolio positions, position changes and inferred trades."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliotrail.jobs.periods import merge_holding_periods
from foliotrail.operators import holdings, trades
from foliotrail.operators.statements import Statements
from foliotrail.sources.scratch import new_scratch_path

INCREMENTAL_LOAD_START = datetime(2022, 12, 1, tzinfo=UTC)


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open holding rows on both platforms from each day's latest snapshot, numbered by date and value."""
    return holdings.number_open_lines(Statements.read(spark, data_dir).holdings())


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's daily units and value, with changes over 1, 5 and 21 observations."""
    return holdings.position_history(Statements.read(spark, data_dir).positions())


def position_history_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-to-row changes by security code alone, to reconcile with reports that use this method."""
    return holdings.build_line_history_by_code(
        Statements.read(spark, data_dir).holdings()
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three gainers and top three losers by value change for each portfolio and day."""
    position_values = Statements.read(spark, data_dir).positions("market_value")
    return holdings.top_movers(holdings.position_history(position_values, lags=[1]))


def inferred_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer buys and sells from consecutive holdings snapshots, including sales that close a position."""
    return trades.inferred_trades(Statements.read(spark, data_dir).holdings())


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised gain per lot, matching inferred sales to lots in FIFO order."""
    return trades.compute_realised_gains(inferred_trades(spark, data_dir))


def holding_periods_merge(
    spark: SparkSession, data_dir: str, split: datetime = INCREMENTAL_LOAD_START
) -> DataFrame:
    """Build holding periods from rows loaded before ``split``, then incrementally merge the remaining rows."""
    statements = Statements.read(spark, data_dir)
    path = new_scratch_path(spark, "holding-periods")
    is_initial_load = col("loaded_at") < split
    initial_holdings = statements.where(is_initial_load).holdings()
    merge_holding_periods(initial_holdings, initial_holdings, path)
    return merge_holding_periods(
        statements.where(~is_initial_load).holdings(), statements.holdings(), path
    )
