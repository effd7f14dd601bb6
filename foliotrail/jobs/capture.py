"""Capture jobs: ingest saved lender pages and broker downloads into the raw archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, row_number, when
from pyspark.sql.types import BinaryType

from foliotrail.conventions import ARCHIVE_KEY, CAPTURE_ZONE, SNAPSHOT_KEY
from foliotrail.feeds import BROKER_HOLDINGS, LENDER_FEEDS
from foliotrail.operators import capture
from foliotrail.operators.archive import (
    DATED_KEY,
    filter_listed_snapshots,
    is_in_feeds,
    with_status,
)
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import union_by_name
from foliotrail.schemas import DATE, TIMESTAMP, LONG, TEXT, build_schema
from foliotrail.sources.folders import PORTFOLIOS_PER_LISTING, scan_snapshot_files
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable, create_empty_df

_SNAPSHOT_COLUMNS = {
    "portfolio_id": LONG,
    "feed": TEXT,
    "snapshot_name": TEXT,
    "payload": TEXT,
}
_ARCHIVE_SCHEMA = build_schema(
    **_SNAPSHOT_COLUMNS, file_date=DATE, captured_at=TIMESTAMP, source_file=TEXT
)
_SNAPSHOTS_PER_TASK = 50_000


def raw_archive(spark: SparkSession, archive_dir: str) -> StoredTable:
    """Return the snapshot archive, partitioned by feed and date. Imported snapshots have a null ``captured_at``."""
    return StoredTable(
        spark, f"{archive_dir}/snapshots", _ARCHIVE_SCHEMA, ("feed", "file_date")
    )


def stray_snapshots(spark: SparkSession, archive_dir: str) -> StoredTable:
    """Return the table of imported snapshots with an unknown feed or no date to partition by."""
    return StoredTable(
        spark, f"{archive_dir}/strays", build_schema(**_SNAPSHOT_COLUMNS), ()
    )


def corrupt_files_table(spark: SparkSession, archive_dir: str) -> StoredTable:
    """Return the table of ingested files flagged ``empty`` or ``not_utf8``, with raw bytes for the latter."""
    schema = build_schema(
        portfolio_id=LONG,
        feed=TEXT,
        snapshot_name=TEXT,
        reason=TEXT,
        damaged=BinaryType(),
    )
    return StoredTable(spark, f"{archive_dir}/damaged_files", schema, ())


def read_lender_snapshots(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the lender's HTML fragments from the archive."""
    return (
        raw_archive(spark, archive_dir)
        .read()
        .where(is_in_feeds(LENDER_FEEDS))
        .select(*DATED_KEY, "payload")
    )


def read_broker_snapshots(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the broker's holdings files from the archive, with their original file names."""
    broker_df = (
        raw_archive(spark, archive_dir).read().where(is_in_feeds([BROKER_HOLDINGS]))
    )
    return broker_df.select(*DATED_KEY, "source_file", "payload")


def _filter_new_or_updated(snapshots: DataFrame, archive: StoredTable) -> DataFrame:
    """Return snapshots that have a new key or supersede the archived version with a later capture."""
    incoming_df = union_by_name(
        [create_empty_df(archive.spark, archive.schema), snapshots]
    ).alias("offered")
    stored_df = archive.read_near(snapshots).alias("stored")
    incoming_ts = col("offered.captured_at")
    stored_ts = col("stored.captured_at")
    key_conditions = [
        col(f"offered.{column}") == col(f"stored.{column}") for column in ARCHIVE_KEY
    ]
    updates_df = incoming_df.join(
        stored_df,
        [*key_conditions, incoming_ts.isNull() | (incoming_ts <= stored_ts)],
        "left_anti",
    )
    if archive.exists():
        # Finding the changed dates reads no payloads, and filtering on them avoids shuffling other dates' payloads.
        changed_dates = [
            row.file_date for row in updates_df.select("file_date").distinct().collect()
        ]
        updates_df = updates_df.where(col("file_date").isin(changed_dates))
    return updates_df


def store_snapshots(snapshots: DataFrame, archive_dir: str) -> None:
    """Upsert dated snapshots into the archive. Keys must be unique; only a later capture replaces a stored row."""
    archive = raw_archive(snapshots.sparkSession, archive_dir)
    archive.upsert(_filter_new_or_updated(snapshots, archive), ARCHIVE_KEY)


def _write_failed_runs(runs_df: DataFrame, path: str) -> None:
    StoredTable(runs_df.sparkSession, path, runs_df.schema, ()).overwrite(runs_df)


def _process_lender_runs(
    lender_pages: DataFrame, archive_dir: str, zone: str
) -> DataFrame:
    """Record incomplete runs and return the snapshots from complete runs."""
    runs_df = materialise(
        capture.build_lender_runs(capture.extract_page_fragments(lender_pages, zone))
    )
    _write_failed_runs(
        capture.incomplete_lender_runs(runs_df), f"{archive_dir}/incomplete_lender_runs"
    )
    return capture.build_lender_snapshots(runs_df)


def _process_broker_runs(
    broker_downloads: DataFrame, archive_dir: str, zone: str
) -> DataFrame:
    """Record failed runs and return the snapshots from successful runs."""
    runs_df = materialise(capture.build_broker_runs(broker_downloads, zone))
    _write_failed_runs(
        capture.failed_broker_runs(runs_df), f"{archive_dir}/failed_broker_runs"
    )
    return capture.build_broker_snapshots(runs_df)


@scratch_scope()
def capture_lender_pages(
    lender_pages: DataFrame, archive_dir: str, zone: str = CAPTURE_ZONE
) -> None:
    """Archive the five HTML fragments of each complete run.

    Incomplete runs and their missing parts are recorded in ``<archive_dir>/incomplete_lender_runs``.
    """
    store_snapshots(_process_lender_runs(lender_pages, archive_dir, zone), archive_dir)


@scratch_scope()
def capture_broker_downloads(
    broker_downloads: DataFrame, archive_dir: str, zone: str = CAPTURE_ZONE
) -> None:
    """Archive each run's holdings file.

    Runs without a usable file are recorded, with the failure reason, in ``<archive_dir>/failed_broker_runs``.
    """
    store_snapshots(
        _process_broker_runs(broker_downloads, archive_dir, zone), archive_dir
    )


@scratch_scope()
def capture_all(
    lender_pages: DataFrame,
    broker_downloads: DataFrame | None,
    raw_snapshots: DataFrame,
    archive_dir: str,
    zone: str = CAPTURE_ZONE,
) -> None:
    """Archive captured and imported snapshots in one write. Captures take precedence on key conflicts."""
    capture_tasks = [lambda: _process_lender_runs(lender_pages, archive_dir, zone)]
    if broker_downloads is not None:
        capture_tasks.append(
            lambda: _process_broker_runs(broker_downloads, archive_dir, zone)
        )
    spark = raw_snapshots.sparkSession
    captured_df = union_by_name(run_concurrently(spark, *capture_tasks))
    archive = raw_archive(spark, archive_dir)
    imported_df = raw_snapshots.select(*ARCHIVE_KEY, "payload")
    updates_df = archive.arrange(
        _filter_new_or_updated(
            union_by_name([captured_df, filter_listed_snapshots(imported_df)]), archive
        ),
        _SNAPSHOTS_PER_TASK,
    )
    row_num = row_number().over(
        archive.window(ARCHIVE_KEY).orderBy(desc_nulls_last("captured_at"))
    )
    archive.upsert(
        updates_df.withColumn("place", row_num).where(col("place") == 1), ARCHIVE_KEY
    )
    unrecognised_df = (
        with_status(imported_df)
        .where(col("status") != "listed")
        .dropDuplicates(ARCHIVE_KEY)
    )
    stray_snapshots(spark, archive_dir).append_new(unrecognised_df, ARCHIVE_KEY)


@scratch_scope()
def land_feed_folder(
    spark: SparkSession,
    root: str,
    feed: str,
    archive_dir: str,
    portfolios_per_listing: int = PORTFOLIOS_PER_LISTING,
) -> DataFrame:
    """Compact the small files in ``<root>/<feed>`` into the archive and return the feed's archived snapshots.

    Only files with a new name are ingested, in a single write. Empty and non-UTF-8 files are also ingested,
    and are recorded in :func:`corrupt_files_table`.
    """
    archive = raw_archive(spark, archive_dir)
    reason = when(col("damaged").isNotNull(), "not_utf8").when(
        col("payload") == "", "empty"
    )
    filter_new = partial(_filter_new_or_updated, archive=archive)
    snapshots = scan_snapshot_files(
        spark, f"{root}/{feed}", feed, portfolios_per_listing, filter_new
    )
    new_df = materialise(
        union_by_name([create_empty_df(spark, archive.schema), snapshots]).withColumn(
            "reason", reason
        )
    )
    if not new_df.isEmpty():
        corrupt_files_table(spark, archive_dir).append_new(
            new_df.dropna(subset="reason"), ARCHIVE_KEY
        )
        archive.upsert(new_df, ARCHIVE_KEY)
    return archive.read().where(col("feed") == feed).select(*SNAPSHOT_KEY, "payload")
