"""Queries on securities and accounts across all portfolios."""

from pyspark.sql import DataFrame, SparkSession

from foliotrail.operators import accounts, baskets, securities
from foliotrail.operators.statements import Statements
from foliotrail.sources.tables import read_table


def security_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total daily exposure to each security and the largest holder's share."""
    return securities.compute_security_exposure(
        Statements.read(spark, data_dir).holdings()
    )


def consensus_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily consensus price per security across all statements, and count outlier quotes."""
    return securities.compute_consensus_prices(
        Statements.read(spark, data_dir).holdings()
    )


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct broker accounts holding each security, per month and overall."""
    return securities.estimate_holder_counts(
        read_table(spark, data_dir, "broker_holdings")
    )


def coheld_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of securities that are held together, with their lift."""
    return baskets.find_coheld_pairs(
        baskets.held_codes(Statements.read(spark, data_dir).holdings())
    )


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each portfolio to a peer that holds nearly the same securities."""
    return baskets.similar_portfolios(
        baskets.held_codes(Statements.read(spark, data_dir).holdings())
    )


def linked_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of portfolios that share broker accounts and therefore double-count holdings."""
    return accounts.linked_portfolios(read_table(spark, data_dir, "broker_holdings"))
