"""Scheduled pipelines: capture, curate and report. Each stage reads the persisted output of the previous one."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, rank, row_number

from foliotrail.conventions import ARCHIVE_KEY, CAPTURE_ZONE, SNAPSHOT_KEY
from foliotrail.feeds import ALL_FEEDS, INTEREST, REPORT_FEEDS, TRANSACTIONS, Feed
from foliotrail.functions.dates import date_from_name
from foliotrail.functions.hashing import summable_hash
from foliotrail.jobs.capture import capture_all, raw_archive, stray_snapshots
from foliotrail.jobs.curate import curated_table, quarantine_table, read_curated
from foliotrail.jobs.digest import read_digest, update_digest
from foliotrail.jobs.report import publish_reports
from foliotrail.operators.archive import DATED_KEY, is_in_feeds
from foliotrail.operators.archive_checks import inspect, filter_quarantined
from foliotrail.operators.curate import select_curated_columns, parse_feed_grids
from foliotrail.operators.ledger import build_monthly_statement
from foliotrail.operators.selection import selection
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import (
    broadcast_if_small,
    skew_safe_join,
    union_by_name,
)
from foliotrail.sources.scratch import materialise, scratch_scope, short_lived_shuffles
from foliotrail.sources.stored import StoredTable

InputReader = Callable[[str], DataFrame]

_LOAN_FEEDS = (TRANSACTIONS, INTEREST)
_SNAPSHOT_NAME_KEY = ["portfolio_id", "snapshot_name"]
_LINES_PER_TASK = 400_000

# Sources of a snapshot's rows, in order of precedence.
_PARSED, _REDATED, _TYPED = range(3)


def _compute_versions(
    snapshots: DataFrame, histories: Sequence[DataFrame]
) -> DataFrame:
    """Compute a change-detection hash per snapshot and date, using only keys and ingestion timestamps."""
    hashed_dfs = [
        snapshots.select(*DATED_KEY, summable_hash(["captured_at"]).alias("hash"))
    ]
    hashed_dfs += [
        df.select(*DATED_KEY, summable_hash(["row_no", "loaded_at"]).alias("hash"))
        for df in histories
    ]
    return (
        union_by_name(hashed_dfs).groupBy(DATED_KEY).agg(F.sum("hash").alias("version"))
    )


def _build_merged_rows(
    table: StoredTable,
    feed: Feed,
    inspected: DataFrame,
    redated: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return each snapshot's parsed rows, falling back to its deduplicated ``history`` rows.

    The merge and the write share a single shuffle. A snapshot in ``redated`` suppresses the history rows
    under the mismatched date without adding any rows for that date.
    """
    origin = col("origin")
    candidates = [
        parse_feed_grids(inspected, feed).withColumn("origin", lit(_PARSED)),
        parse_feed_grids(redated, feed).select(
            *SNAPSHOT_KEY, lit(_REDATED).alias("origin")
        ),
        select_curated_columns(history, feed).withColumn("origin", lit(_TYPED)),
    ]
    snapshot_window = table.window(_SNAPSHOT_NAME_KEY).orderBy(
        origin, "row_no", *feed.columns
    )
    preferred_origin = first(origin).over(
        snapshot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_occurrence = rank().over(snapshot_window) == row_number().over(
        snapshot_window
    )
    should_keep = (
        (origin == preferred_origin) & (origin != _REDATED) & is_first_occurrence
    )
    return (
        table.arrange(union_by_name(candidates), _LINES_PER_TASK)
        .withColumn("counts", should_keep)
        .where("counts")
    )


def _upsert_snapshots(
    snapshots: DataFrame,
    histories: dict[Feed, DataFrame],
    changed_keys: DataFrame,
    curated_dir: str,
) -> None:
    """Upsert the changed snapshots into the curated and quarantine tables. Inputs must be filtered to ``changed_keys``."""
    spark = snapshots.sparkSession
    inspected = materialise(inspect(snapshots, list(histories)))
    date_mismatches = materialise(
        changed_keys.where(
            ~col("file_date").eqNullSafe(date_from_name(col("snapshot_name")))
        )
    )
    redated = materialise(
        inspected.drop("file_date").join(
            broadcast_if_small(date_mismatches), ARCHIVE_KEY
        )
    )

    def upsert_feed(feed: Feed) -> None:
        table = curated_table(spark, curated_dir, feed)
        merged = _build_merged_rows(table, feed, inspected, redated, histories[feed])
        table.upsert(
            merged, _SNAPSHOT_NAME_KEY, scope=changed_keys.where(is_in_feeds([feed]))
        )

    def upsert_quarantine() -> None:
        table = quarantine_table(spark, curated_dir)
        quarantined = filter_quarantined(inspected)
        table.recover()
        table.upsert(
            quarantined,
            ARCHIVE_KEY,
            scope=union_by_name(
                [
                    quarantined,
                    skew_safe_join(table.read(), changed_keys, DATED_KEY, "left_semi"),
                ]
            ),
        )

    run_concurrently(
        spark, *(partial(upsert_feed, feed) for feed in histories), upsert_quarantine
    )


def _find_changed_keys(
    current_versions: DataFrame, previous_versions: DataFrame, rebuild: bool
) -> DataFrame:
    """Return the keys of the snapshots whose version changed, or all keys if ``rebuild`` is set."""
    version_counts = (
        union_by_name([current_versions, previous_versions])
        .groupBy(current_versions.columns)
        .count()
    )
    changed_versions = (
        version_counts if rebuild else version_counts.where(col("count") == 1)
    )
    # A typed row's date may differ from the date in its snapshot name, so all dates of a name are reprocessed together.
    return materialise(
        version_counts.join(changed_versions, ARCHIVE_KEY, "left_semi").select(
            DATED_KEY
        )
    )


@scratch_scope()
def _update_store(
    spark: SparkSession,
    inputs: InputReader,
    root: str,
    feeds: Sequence[Feed],
    rebuild: bool,
) -> None:
    """Incrementally curate the snapshots of ``feeds`` whose version changed since the last successful run."""
    is_in_scope = is_in_feeds(feeds) | ~is_in_feeds(ALL_FEEDS)
    archive_dfs = (
        table(spark, f"{root}/archive").read()
        for table in (raw_archive, stray_snapshots)
    )
    snapshots = union_by_name(archive_dfs).where(is_in_scope)
    histories = {
        feed: inputs(feed.history).withColumn("feed", lit(feed.name)) for feed in feeds
    }
    current_versions = materialise(
        _compute_versions(snapshots, list(histories.values()))
    )
    versions_table = StoredTable(
        spark, f"{root}/curated/versions", current_versions.schema
    )
    versions_table.recover()
    previous_versions = versions_table.read().where(is_in_scope)
    is_first_run = previous_versions.isEmpty()
    changed_keys = (
        current_versions.select(DATED_KEY)
        if is_first_run
        else _find_changed_keys(current_versions, previous_versions, rebuild)
    )
    if changed_keys.isEmpty():
        return
    filter_changed = (
        (lambda df: df) if is_first_run or rebuild else selection(changed_keys)
    )
    histories = {feed: filter_changed(df) for feed, df in histories.items()}
    _upsert_snapshots(
        filter_changed(snapshots), histories, changed_keys, f"{root}/curated"
    )
    changed_report_keys = changed_keys.where(is_in_feeds(REPORT_FEEDS)).dropna()
    update_digest(
        read_curated(spark, f"{root}/curated"), changed_report_keys, f"{root}/digest"
    )
    versions_table.upsert(
        filter_changed(current_versions), ARCHIVE_KEY, scope=changed_keys
    )


def run_weekday(
    spark: SparkSession,
    inputs: InputReader,
    root: str,
    as_of: date,
    inception: date,
    zone: str = CAPTURE_ZONE,
    rebuild: bool = False,
) -> DataFrame:
    """Update ``archive``, ``curated``, ``digest`` and ``outbox`` under ``root``, and return the ``as_of`` messages.

    ``inputs`` looks up the read-only input tables by name. All six feeds are curated, and an archived snapshot
    that yields rows replaces the typed history rows with the same snapshot name. Only new, recaptured, deleted
    or reloaded snapshots are processed, so a corrected row needs a new ``loaded_at``. Alternatively, pass
    ``rebuild`` for a full refresh. Safe to rerun after a failure at any stage.
    """
    with short_lived_shuffles(spark):
        capture_all(
            *map(inputs, ["lender_pages", "broker_downloads", "raw_snapshots"]),
            f"{root}/archive",
            zone,
        )
        _update_store(spark, inputs, root, ALL_FEEDS, rebuild)
    curated = read_curated(spark, f"{root}/curated")
    digest = read_digest(spark, f"{root}/digest")
    return publish_reports(curated, f"{root}/outbox", [as_of], inception, digest)


def run_loan_statement(
    spark: SparkSession,
    inputs: InputReader,
    root: str,
    as_of: date,
    zone: str = CAPTURE_ZONE,
) -> DataFrame:
    """Update only the transactions and interest feeds under ``root``, and return each loan's monthly statement."""
    snapshots = inputs("raw_snapshots").where(is_in_feeds(_LOAN_FEEDS))
    with short_lived_shuffles(spark):
        capture_all(inputs("lender_pages"), None, snapshots, f"{root}/archive", zone)
        _update_store(spark, inputs, root, _LOAN_FEEDS, rebuild=False)
    curated = read_curated(spark, f"{root}/curated", _LOAN_FEEDS).through(as_of)
    return build_monthly_statement(
        curated.table(TRANSACTIONS.history), curated.table(INTEREST.history)
    )
