"""Queries for market value, loan and equity over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliotrail.operators import equity
from foliotrail.operators.statements import Statements
from foliotrail.plans import AS_OF, INCEPTION


def platform_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market value per platform and day, including days and portfolios with no loan statement."""
    return equity.compute_platform_values(Statements.read(spark, data_dir).holdings())


def platform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value, loan, equity and rate per platform and day, with changes over 1, 5 and 21 observations."""
    return equity.platform_history(
        Statements.read(spark, data_dir).balances(with_rate=True)
    )


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total value, loan and equity per portfolio and day, with changes over 1, 5 and 21 observations."""
    return equity.portfolio_history(Statements.read(spark, data_dir).totals())


def equity_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each portfolio's latest equity and its changes, by platform and in total."""
    return equity.equity_summary(
        Statements.read(spark, data_dir).through(as_of).balances()
    )


def annualised_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Return equity growth on the lender platform since inception, annualised without compounding."""
    return equity.compute_annualised_growth(
        Statements.read(spark, data_dir).balances(lender_only=True), inception, as_of
    )


def month_end_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing balances, equity range and equity change per portfolio and month."""
    return equity.build_month_end_statement(Statements.read(spark, data_dir).totals())


def book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily value, loans, equity and gearing across all portfolios."""
    return equity.book_totals(Statements.read(spark, data_dir).balances())


def approx_equity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of total equity, for comparing a portfolio with its peers."""
    return equity.estimate_equity_percentiles(Statements.read(spark, data_dir).totals())
