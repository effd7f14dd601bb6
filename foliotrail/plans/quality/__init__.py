"""Data quality checks for captures, the archive and the typed statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliotrail.feeds import ALL_FEEDS, MARKET_DATA
from foliotrail.jobs.curate import quarantine_archive
from foliotrail.operators import archive_checks, capture, freshness, quality
from foliotrail.operators.archive import parse_snapshot_grids
from foliotrail.operators.equity import compute_platform_values
from foliotrail.operators.statements import Statements
from foliotrail.plans import AS_OF
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.tables import read_table


def incomplete_lender_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lender runs that need to be recaptured, with their missing feeds."""
    fragments = capture.extract_page_fragments(
        read_table(spark, data_dir, "lender_pages")
    )
    return capture.incomplete_lender_runs(capture.build_lender_runs(fragments))


def failed_broker_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker runs that need to be recaptured, with the failure reason."""
    return capture.failed_broker_runs(
        capture.build_broker_runs(read_table(spark, data_dir, "broker_downloads"))
    )


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stray files and snapshots that would fail strict curation, recording the reason."""
    return quarantine_archive(
        read_table(spark, data_dir, "raw_snapshots"),
        new_scratch_path(spark, "quarantine"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's historical column layouts to detect schema drift in a site or export."""
    feeds_with_header = [feed for feed in ALL_FEEDS if feed.has_header]
    return archive_checks.header_layouts(
        parse_snapshot_grids(
            read_table(spark, data_dir, "raw_snapshots"), feeds_with_header
        )
    )


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the footer dropped from each holdings snapshot equals the total of its detail rows."""
    return archive_checks.footer_reconciliation(
        parse_snapshot_grids(
            read_table(spark, data_dir, "raw_snapshots"), [MARKET_DATA]
        )
    )


def latest_date_per_feed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each portfolio's latest date in each of the six tables, including those the report does not monitor."""
    return freshness.get_latest_dates(Statements.read(spark, data_dir).through(as_of))


def capture_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find ranges of consecutive weekdays with no capture for a portfolio's feed."""
    return freshness.find_capture_gaps(Statements.read(spark, data_dir), as_of)


def dropped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which holdings or a loan are dropped from the equity history, with the amounts."""
    statements = Statements.read(spark, data_dir)
    return quality.find_dropped_dates(
        compute_platform_values(statements.holdings()), statements.loans()
    )


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale periods when the lender's site repeated the same holdings under new dates."""
    return quality.detect_frozen_feeds(read_table(spark, data_dir, "market_data"))


def recapture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each day's first and last holdings captures."""
    return quality.detect_recapture_changes(Statements.read(spark, data_dir).holdings())


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose reported equity was restated by late-arriving or repeated captures."""
    return quality.find_late_restatements(Statements.read(spark, data_dir))


def valuation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose reported value does not reconcile with their units, price and exchange rate."""
    return quality.find_valuation_breaks(Statements.read(spark, data_dir).holdings())
