"""Queries that fit a model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliotrail.operators import models
from foliotrail.operators.risk import compute_concentration
from foliotrail.operators.statements import Statements
from foliotrail.plans.loans import transaction_ledger

SCORING_START_DATE = date(2022, 11, 14)


def portfolio_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster portfolios into five segments by size, gearing and concentration."""
    statements = Statements.read(spark, data_dir)
    concentration = compute_concentration(statements.positions("market_value"))
    return models.portfolio_segments(
        models.build_segment_features(statements.totals(), concentration)
    )


def shortfall_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_START_DATE
) -> DataFrame:
    """Predict each covered loan's shortfall risk within five observations, training on data before ``cutoff``."""
    return models.predict_shortfall_risk(
        models.build_shortfall_examples(Statements.read(spark, data_dir).loan_cover()),
        cutoff,
    )


def transaction_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with a category predicted from each posting's free text."""
    return models.categorise_postings(transaction_ledger(spark, data_dir))
