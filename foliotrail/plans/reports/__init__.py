"""The daily report, its sections, and the jobs that publish it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliotrail.jobs.report import publish_reports, read_report_inputs, list_weekdays
from foliotrail.jobs.weekday import run_weekday
from foliotrail.operators import alerts, equity
from foliotrail.operators.freshness import capture_dates, compute_freshness
from foliotrail.operators.history_files import load_report_tables
from foliotrail.operators.report import format_equity_block
from foliotrail.operators.statements import Statements
from foliotrail.plans import AS_OF, INCEPTION
from foliotrail.plans.equity import equity_summary
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.tables import read_table


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check whether each portfolio's three lender feeds are current on ``as_of``, and add the status line."""
    return compute_freshness(
        capture_dates(Statements.read(spark, data_dir)), as_of, as_of
    ).drop("as_of")


def rate_alert(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return alerts for portfolios whose interest rate changed at their latest observation."""
    balances = (
        Statements.read(spark, data_dir)
        .through(as_of)
        .balances(with_rate=True, lender_only=True)
    )
    return alerts.rate_alerts(equity.platform_history(balances, lags=[]))


def loan_alert(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return alerts for portfolios whose total loan balance changed at their latest observation."""
    totals = Statements.read(spark, data_dir).through(as_of).totals()
    return alerts.loan_alerts(equity.portfolio_history(totals, lags=[]))


def units_alert(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return one alert per portfolio listing the new or changed positions on the report date."""
    return alerts.units_alerts(
        Statements.read(spark, data_dir).holdings(), as_of, as_of
    ).drop("file_date")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of rate, loan and units alerts as queryable rows."""
    statements = Statements.read(spark, data_dir)
    return alerts.alert_history(
        statements.balances(with_rate=True), statements.positions("units")
    )


def equity_blocks(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Format the report's four-line text block for each platform and for the total."""
    return equity_summary(spark, data_dir, as_of).select(
        *equity.SCOPE_KEYS, format_equity_block().alias("block")
    )


def daily_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Publish each portfolio's report for a single date to an outbox."""
    return publish_reports(
        read_report_inputs(spark, data_dir),
        new_scratch_path(spark, "outbox"),
        [as_of],
        inception,
    )


def report_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Backfill reports for every weekday since inception, using data dated on or before each report date."""
    dates = list_weekdays(inception, as_of)
    return publish_reports(
        read_report_inputs(spark, data_dir),
        new_scratch_path(spark, "outbox"),
        dates,
        inception,
    )


def report_from_curated_files(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Publish reports for portfolios whose history is still stored in CSV files."""
    tables = load_report_tables(
        read_table(spark, data_dir, "curated_files"),
        read_table(spark, data_dir, "raw_snapshots"),
    )
    return publish_reports(
        Statements.of(tables), new_scratch_path(spark, "outbox"), [as_of], inception
    )


def weekday_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Capture both sources, curate the archive, merge it into the history and publish the reports."""
    return run_weekday(
        spark,
        partial(read_table, spark, data_dir),
        new_scratch_path(spark, "weekday"),
        as_of,
        inception,
    )
