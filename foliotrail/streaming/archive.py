"""Streaming jobs for saved pages and raw snapshots. Each stores its tables and checkpoint under one directory."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliotrail.conventions import (
    ARCHIVE_KEY,
    CAPTURE_ZONE,
    DAY_KEY,
    PORTFOLIO_KEY,
    SNAPSHOT_KEY,
)
from foliotrail.feeds import REPORT_FEEDS
from foliotrail.jobs.capture import read_lender_snapshots, store_snapshots
from foliotrail.jobs.curate import (
    curate_arrivals,
    curated_arrivals,
    read_curated,
    read_manifest,
)
from foliotrail.jobs.digest import read_digest, update_digest
from foliotrail.jobs.report import outbox_table
from foliotrail.operators import capture
from foliotrail.operators.archive import DATED_KEY, filter_listed_snapshots
from foliotrail.operators.freshness import compute_feed_completeness
from foliotrail.operators.report import ReportAggregates, build_daily_reports
from foliotrail.operators.selection import selection
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import union_by_name
from foliotrail.schemas import BOOLEAN, DATE, TIMESTAMP, INT, LONG, TEXT, build_schema
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable
from foliotrail.streaming.runner import drain

_STATUS_SCHEMA = build_schema(
    portfolio_id=LONG,
    file_date=DATE,
    feeds=INT,
    missing_feeds=TEXT,
    completed_at=TIMESTAMP,
    on_time=BOOLEAN,
)


def capture_lender_pages(
    pages: DataFrame, archive_dir: str, zone: str = CAPTURE_ZONE
) -> DataFrame:
    """Archive each capture run once all five fragments have arrived, and return the archived lender snapshots."""
    spark = pages.sparkSession
    stream_df = capture.extract_page_fragments(pages, zone)
    fragments_table = StoredTable(spark, f"{archive_dir}/fragments", stream_df.schema)

    def process_batch(batch_df: DataFrame) -> None:
        deduped_df = materialise(batch_df.distinct())
        runs_df = capture.build_lender_runs(
            union_by_name(
                [fragments_table.read_matching(deduped_df, SNAPSHOT_KEY), deduped_df]
            )
        )
        run_concurrently(
            spark,
            lambda: fragments_table.append_new(deduped_df, [*capture.RUN_KEYS, "feed"]),
            lambda: store_snapshots(
                materialise(capture.build_lender_snapshots(runs_df)), archive_dir
            ),
        )

    drain(stream_df, f"{archive_dir}/checkpoints/lender_pages", process_batch)
    return read_lender_snapshots(spark, archive_dir)


def curate_feeds(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Load incoming snapshots into the five curated tables and the quarantine table, and return the manifest."""
    drain(
        snapshots,
        f"{output_dir}/checkpoints/curate",
        partial(curate_arrivals, output_dir=output_dir),
    )
    return read_manifest(snapshots.sparkSession, output_dir)


@scratch_scope()
def refresh_reports(
    snapshots: DataFrame, root: str, as_of: date, inception: date
) -> DataFrame:
    """Curate incoming snapshots, upsert the affected portfolios' reports, and return the reports for ``as_of``.

    Each micro-batch updates the digest for its own dates. Reports read the digest and only the most recent days
    of curated rows. When ``as_of`` advances, portfolios with no new data get their reports after the stream ends.
    """
    spark = snapshots.sparkSession
    curated_dir = f"{root}/curated"
    digest_dir = f"{root}/digest"
    outbox = outbox_table(spark, f"{root}/outbox")
    is_report_date = col("as_of") == as_of

    def upsert_reports(portfolios_df: DataFrame) -> None:
        portfolios_df = materialise(portfolios_df.select(PORTFOLIO_KEY).distinct())
        if portfolios_df.isEmpty():
            return
        portfolio_filter = selection(portfolios_df)
        aggregates = ReportAggregates(
            *map(portfolio_filter, read_digest(spark, digest_dir))
        )
        history = read_curated(spark, curated_dir).narrowed(portfolio_filter)
        outbox.upsert(
            build_daily_reports(history, as_of, as_of, inception, aggregates),
            PORTFOLIO_KEY,
        )

    def process_batch(batch_df: DataFrame) -> None:
        with curated_arrivals(batch_df, curated_dir, REPORT_FEEDS) as arrivals_df:
            # Setting copy_free is safe: this job is the only writer, and curation never reinserts existing rows.
            update_digest(
                replace(read_curated(spark, curated_dir), copy_free=True),
                arrivals_df,
                digest_dir,
            )
            upsert_reports(arrivals_df.where(col("file_date") <= as_of))

    drain(snapshots, f"{root}/checkpoints/report", process_batch)
    capture_dates_df = read_digest(spark, digest_dir).capture_dates.where(
        col("file_date") <= as_of
    )
    upsert_reports(
        capture_dates_df.select(PORTFOLIO_KEY)
        .distinct()
        .join(outbox.read().where(is_report_date), PORTFOLIO_KEY, "left_anti")
    )
    return outbox.read().where(is_report_date)


def track_feed_completeness(snapshots: DataFrame, root: str) -> DataFrame:
    """Update and return the status table that tracks missing feeds per portfolio and date."""
    spark = snapshots.sparkSession
    stream_df = filter_listed_snapshots(snapshots).select(*DATED_KEY, "stored_at")
    arrivals_table = StoredTable(spark, f"{root}/arrivals", stream_df.schema)
    status_table = StoredTable(spark, f"{root}/feed_status", _STATUS_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        deduped_df = materialise(batch_df.distinct())
        combined_df = union_by_name(
            [arrivals_table.read_matching(deduped_df, DAY_KEY), deduped_df]
        )
        run_concurrently(
            spark,
            lambda: arrivals_table.append_new(deduped_df, ARCHIVE_KEY),
            lambda: status_table.upsert(
                compute_feed_completeness(combined_df), DAY_KEY
            ),
        )

    drain(stream_df, f"{root}/checkpoints/feed_status", process_batch)
    return status_table.read()
