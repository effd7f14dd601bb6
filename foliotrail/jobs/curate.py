"""Curate jobs: build typed tables from the raw archive, append to them, or merge corrections into them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from foliotrail.conventions import ARCHIVE_KEY, LINE_KEY, SNAPSHOT_KEY
from foliotrail.feeds import LENDER_FEEDS, REPORT_FEEDS, Feed
from foliotrail.operators import curate
from foliotrail.operators.archive import DATED_KEY, is_in_feeds
from foliotrail.operators.archive_checks import inspect, filter_quarantined
from foliotrail.operators.selection import selection
from foliotrail.operators.statements import Statements
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.schemas import DATE, LONG, TEXT, build_schema
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable

_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_QUARANTINE_SCHEMA = build_schema(
    portfolio_id=LONG,
    feed=TEXT,
    snapshot_name=TEXT,
    file_date=DATE,
    reason=TEXT,
    bad_cells=LONG,
    payload=TEXT,
)


class UnreadableSnapshotError(ValueError):
    """Raised in strict mode when a snapshot has no table or contains an unparseable number."""


def curated_table(spark: SparkSession, output_dir: str, feed: Feed) -> StoredTable:
    """Return a feed's curated table, partitioned by date."""
    return StoredTable(spark, f"{output_dir}/{feed.table}", feed.schema)


def quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of unrecognised and unreadable snapshots and their payloads, partitioned by reason."""
    return StoredTable(
        spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA, ("reason",)
    )


def _read_tables(
    spark: SparkSession, output_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    """Read the curated tables concurrently, since each read triggers a file listing."""
    return dict(
        zip(
            feeds,
            run_concurrently(
                spark, *(curated_table(spark, output_dir, feed).read for feed in feeds)
            ),
        )
    )


def read_curated(
    spark: SparkSession, output_dir: str, feeds: Sequence[Feed] = REPORT_FEEDS
) -> Statements:
    """Read the current curated tables, keyed by their typed input table names."""
    return Statements.of(
        {
            feed.history: df
            for feed, df in _read_tables(spark, output_dir, feeds).items()
        }
    )


def read_manifest(
    spark: SparkSession, output_dir: str, feeds: Sequence[Feed] = LENDER_FEEDS
) -> DataFrame:
    """Return counts and control totals for the stored curated tables."""
    return curate.build_manifest(_read_tables(spark, output_dir, feeds))


def _raise_if_unreadable(inspected_df: DataFrame) -> None:
    unreadable_df = inspected_df.where(
        col("reason").isin("empty", "no_table", "bad_number")
    )
    example = unreadable_df.select(*ARCHIVE_KEY, "reason").orderBy(*ARCHIVE_KEY).first()
    if example:
        raise UnreadableSnapshotError(
            f"{example.reason} in {example.feed}/{example.snapshot_name} of portfolio {example.portfolio_id}"
            f" ({unreadable_df.count()} unreadable in all)"
        )


@scratch_scope()
def curate_archive(
    snapshots: DataFrame,
    output_dir: str,
    strict: bool = False,
    feeds: Sequence[Feed] = LENDER_FEEDS,
) -> DataFrame:
    """Parse the archive once, overwrite the curated and quarantine tables, and return the manifest.

    A snapshot with an unparseable number is both quarantined and curated, with null in that cell. With
    ``strict``, any unreadable snapshot raises :class:`UnreadableSnapshotError` before anything is written.
    """
    spark = snapshots.sparkSession
    inspected_df = materialise(inspect(snapshots, feeds))
    if strict:
        _raise_if_unreadable(inspected_df)
    write_tasks = [
        partial(
            curated_table(spark, output_dir, feed).overwrite,
            curate.parse_feed_grids(inspected_df, feed),
        )
        for feed in feeds
    ]
    write_tasks.append(
        partial(
            quarantine_table(spark, output_dir).overwrite,
            filter_quarantined(inspected_df),
        )
    )
    run_concurrently(spark, *write_tasks)
    return read_manifest(spark, output_dir, feeds)


@contextmanager
def _use_small_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the AQE advisory partition size.

    Payloads compress well and are slow to parse, so coalescing to the usual size leaves cores idle.
    """
    original_size = spark.conf.get(_PARTITION_SIZE_CONF)
    spark.conf.set(_PARTITION_SIZE_CONF, "8m")
    try:
        yield
    finally:
        spark.conf.set(_PARTITION_SIZE_CONF, original_size)


@contextmanager
def curated_arrivals(
    snapshots: DataFrame, output_dir: str, feeds: Sequence[Feed]
) -> Iterator[DataFrame]:
    """Append snapshots like :func:`curate_arrivals`, then yield the keys and dates of dated snapshots in ``feeds``.

    The yielded DataFrame is valid only inside the context.
    """
    spark = snapshots.sparkSession
    # Store each feed's grids in a separate column, so parsing one feed does not decode the other feeds' cells.
    grid_columns = {
        feed.table: when(is_in_feeds([feed]), struct("header", "rows"))
        for feed in feeds
    }
    with scratch_scope():
        with _use_small_partitions(spark):
            inspected_df = materialise(
                inspect(snapshots, feeds)
                .withColumns(grid_columns)
                .drop("header", "rows")
            )

        def append_feed_rows(feed: Feed) -> None:
            parsed_df = curate.parse_feed_grids(
                inspected_df.select(*DATED_KEY, f"{feed.table}.*"), feed
            )
            curated_table(spark, output_dir, feed).append_new(parsed_df, LINE_KEY)

        append_quarantined = partial(
            quarantine_table(spark, output_dir).append_new,
            filter_quarantined(inspected_df),
            ARCHIVE_KEY,
        )
        run_concurrently(
            spark,
            *(partial(append_feed_rows, feed) for feed in feeds),
            append_quarantined,
        )
        yield inspected_df.where(
            is_in_feeds(feeds) & col("file_date").isNotNull()
        ).select(DATED_KEY)


def curate_arrivals(
    snapshots: DataFrame, output_dir: str, feeds: Sequence[Feed] = LENDER_FEEDS
) -> None:
    """Idempotently append new snapshots to the curated and quarantine tables."""
    with curated_arrivals(snapshots, output_dir, feeds):
        pass


def quarantine_archive(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Validate all six feeds without curating them, overwrite the quarantine table, and return the failures."""
    table = quarantine_table(snapshots.sparkSession, output_dir)
    table.overwrite(filter_quarantined(inspect(snapshots)))
    return table.read().select(*ARCHIVE_KEY, "reason", "bad_cells")


def mergeable_table(spark: SparkSession, output_dir: str, feed: Feed) -> StoredTable:
    """Return a feed's date-partitioned merge target. Each row's ``origin`` is kept, replaced or inserted."""
    return StoredTable(
        spark, f"{output_dir}/merged_{feed.table}", feed.schema.add("origin", TEXT)
    )


def load_history(history_df: DataFrame, output_dir: str, feed: Feed) -> None:
    """Initialize a :func:`mergeable_table` from already typed rows, removing duplicates."""
    deduplicated_df = curate.deduplicate_to_curated(history_df, feed).withColumn(
        "origin", lit("kept")
    )
    mergeable_table(history_df.sparkSession, output_dir, feed).overwrite(
        deduplicated_df
    )


@scratch_scope()
def merge_snapshots(snapshots: DataFrame, output_dir: str, feed: Feed) -> DataFrame:
    """Upsert new, late-arriving and corrected snapshots into a :func:`mergeable_table` and return the table.

    A snapshot that yields rows replaces all stored rows with the same portfolio and snapshot name, regardless
    of date. A key scan finds those rows, and only the date partitions containing them are rewritten.
    """
    table = mergeable_table(snapshots.sparkSession, output_dir, feed)
    join_keys = ["portfolio_id", "snapshot_name"]
    table.recover()
    incoming_df = materialise(curate.curate_feed(snapshots, feed))
    matched_df = materialise(
        selection(incoming_df.select(join_keys))(table.read())
        .select(*SNAPSHOT_KEY, "origin")
        .distinct()
    )
    # Snapshots inserted by an earlier merge stay "inserted", which keeps the merge idempotent.
    replaced_df = (
        matched_df.where(col("origin") != "inserted")
        .select(*join_keys, lit("replaced").alias("origin"))
        .distinct()
    )
    updates_df = skew_safe_join(incoming_df, replaced_df, join_keys, "left").fillna(
        {"origin": "inserted"}
    )
    table.upsert(
        updates_df, SNAPSHOT_KEY, scope=union_by_name([incoming_df, matched_df])
    )
    return table.read()
