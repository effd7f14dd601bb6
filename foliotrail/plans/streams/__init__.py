"""Streaming jobs that each start from empty state and process all available data in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliotrail.plans import AS_OF, INCEPTION
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.tables import stream_table
from foliotrail.streaming import archive, statements


def stream_capture_lender_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lender pages and archive each run once all five fragments have arrived."""
    pages = stream_table(spark, data_dir, "lender_pages")
    return archive.capture_lender_pages(pages, new_scratch_path(spark, "archive"))


def stream_curate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add snapshots to the five curated tables as they arrive, and return the manifest."""
    return archive.curate_feeds(
        stream_table(spark, data_dir, "raw_snapshots"),
        new_scratch_path(spark, "curated"),
    )


def stream_daily_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, inception: date = INCEPTION
) -> DataFrame:
    """Refresh the reports for portfolios with newly arrived snapshots."""
    snapshots = stream_table(spark, data_dir, "raw_snapshots")
    return archive.refresh_reports(
        snapshots, new_scratch_path(spark, "reports"), as_of, inception
    )


def stream_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the completeness and timeliness of the six feeds for each portfolio and day."""
    snapshots = stream_table(spark, data_dir, "raw_snapshots")
    return archive.track_feed_completeness(
        snapshots, new_scratch_path(spark, "feed-status")
    )


def stream_current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each portfolio's current broker holdings."""
    broker_holdings = stream_table(spark, data_dir, "broker_holdings")
    return statements.track_current_holdings(
        broker_holdings, new_scratch_path(spark, "current-holdings")
    )


def stream_lender_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the holdings and summary streams to compute daily equity at the lender."""
    market_data, summary_data = (
        stream_table(spark, data_dir, name) for name in ("market_data", "summary_data")
    )
    return statements.track_lender_equity(
        market_data, summary_data, new_scratch_path(spark, "lender-equity")
    )


def stream_loan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each loan balance change, and correct alerts invalidated by late-arriving data."""
    summary_data = stream_table(spark, data_dir, "summary_data")
    return statements.track_loan_alerts(
        summary_data, new_scratch_path(spark, "loan-alerts")
    )


def stream_transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated ledger of postings as overlapping transaction lists arrive."""
    transactions = stream_table(spark, data_dir, "loan_transactions")
    return statements.track_transaction_ledger(
        transactions, new_scratch_path(spark, "ledger")
    )
