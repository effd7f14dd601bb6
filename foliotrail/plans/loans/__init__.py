"""Margin loan queries: terms, postings, interest and collateral coverage."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliotrail.jobs.weekday import run_loan_statement
from foliotrail.operators import ledger, loans
from foliotrail.operators.amortisation import payoff_schedule
from foliotrail.operators.statements import Statements
from foliotrail.plans import AS_OF
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.tables import read_table


def daily_loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily loan balance and interest rate."""
    return Statements.read(spark, data_dir).loan_terms().drop("repayments_remaining")


def rate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective date ranges of each interest rate."""
    return loans.build_rate_periods(daily_loan_terms(spark, data_dir))


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of facility measures, such as credit limit and status."""
    return loans.detect_summary_changes(read_table(spark, data_dir, "summary_data"))


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loan postings, each of which appears in about twenty snapshots."""
    return ledger.transaction_ledger(read_table(spark, data_dir, "loan_transactions"))


def loan_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan balance changes that do not reconcile with the ledger postings."""
    postings = transaction_ledger(spark, data_dir)
    return ledger.find_unreconciled_loan_changes(
        Statements.read(spark, data_dir).loans(), postings
    )


def monthly_interest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare monthly interest charged with the interest expected from daily balances and rates."""
    statements = Statements.read(spark, data_dir).through(as_of)
    return loans.compute_monthly_interest(
        statements.loan_terms(), statements.table("interest_data")
    )


def loan_statement_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Update the stored transactions and interest, and return each loan's monthly statement."""
    return run_loan_statement(
        spark,
        partial(read_table, spark, data_dir),
        new_scratch_path(spark, "loans"),
        as_of,
    )


def margin_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a loan exceeded the security value of its collateral."""
    return loans.margin_shortfalls(Statements.read(spark, data_dir).loan_cover())


def loan_payoff_schedule(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan's remaining monthly repayments, split into interest and principal."""
    return payoff_schedule(Statements.read(spark, data_dir).through(as_of).loan_terms())
