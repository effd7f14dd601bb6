"""Ingest saved pages, downloads and files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from foliotrail import feeds
from foliotrail.jobs import capture as capture_jobs
from foliotrail.jobs import curate as curate_jobs
from foliotrail.jobs import exchange, installations
from foliotrail.operators import archive, capture, curate, history_files
from foliotrail.sources.scratch import new_scratch_path
from foliotrail.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_snapshots")


def element_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the statement element from each saved page (null if missing), including unarchived runs."""
    fragments = capture.extract_page_fragments(
        read_table(spark, data_dir, "lender_pages")
    )
    return fragments.select(*capture.RUN_KEYS, "feed", "payload").distinct()


def capture_lender_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the five statement fragments of each complete lender run under a single timestamp."""
    archive_dir = new_scratch_path(spark, "archive")
    capture_jobs.capture_lender_pages(
        read_table(spark, data_dir, "lender_pages"), archive_dir
    )
    return capture_jobs.read_lender_snapshots(spark, archive_dir)


def capture_broker_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the holdings file of each broker run, unchanged, under its timestamp."""
    archive_dir = new_scratch_path(spark, "archive")
    capture_jobs.capture_broker_downloads(
        read_table(spark, data_dir, "broker_downloads"), archive_dir
    )
    return capture_jobs.read_broker_snapshots(spark, archive_dir)


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived snapshots with their date and size, flagging stray files and each day's latest snapshot."""
    return archive.build_catalog(_read_snapshots(spark, data_dir))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell and its header from the first table of each HTML snapshot, including undeclared columns."""
    return archive.explode_table_cells(
        archive.parse_snapshot_grids(
            _read_snapshots(spark, data_dir), feeds.LENDER_FEEDS
        )
    )


def curate_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lender holdings into typed rows, excluding each snapshot's totals row."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.MARKET_DATA)


def curate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each facility summary into measure-value pairs of strings."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.SUMMARY)


def curate_loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the terms of every loan in each snapshot."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.LOAN_DETAILS)


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the postings in each snapshot. An empty list yields one row of nulls."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.TRANSACTIONS)


def curate_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the running totals of interest charged and earned in each snapshot."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.INTEREST)


def curate_broker_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse broker CSV snapshots into typed rows, mapping columns by each file's own header."""
    return curate.curate_feed(_read_snapshots(spark, data_dir), feeds.BROKER_HOLDINGS)


def curate_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five lender tables from the archive, and return their counts and control totals."""
    return curate_jobs.curate_archive(
        _read_snapshots(spark, data_dir), new_scratch_path(spark, "curated")
    )


def curate_to_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each portfolio's five full-history CSV files from the archive, and return the lines read back."""
    output_dir = new_scratch_path(spark, "history-files")
    installations.curate_to_files(_read_snapshots(spark, data_dir), output_dir)
    return installations.read_file_lines(spark, output_dir)


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lender holdings table, upsert the archived snapshots into it, and return the result."""
    output_dir = new_scratch_path(spark, "curated")
    curate_jobs.load_history(
        read_table(spark, data_dir, "market_data"), output_dir, feeds.MARKET_DATA
    )
    return curate_jobs.merge_snapshots(
        _read_snapshots(spark, data_dir), output_dir, feeds.MARKET_DATA
    )


def curated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lender holdings as typed rows directly from the full-history CSV files."""
    records = history_files.parse_file_records(
        read_table(spark, data_dir, "curated_files"), [feeds.MARKET_DATA]
    )
    return history_files.import_feed_lines(records, feeds.MARKET_DATA)


def curated_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full-history CSV files into five shared tables, and return their counts and totals."""
    files = read_table(spark, data_dir, "curated_files")
    return exchange.import_history_files(files, new_scratch_path(spark, "imported"))


def curated_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each portfolio's lender holdings as a full-history CSV file, and return the lines read back."""
    export_dir = new_scratch_path(spark, "export")
    exchange.export_history_files(
        read_table(spark, data_dir, "market_data"), export_dir
    )
    return exchange.read_export(spark, export_dir)
