"""Convert the pages and downloads saved by capture runs into timestamped snapshots for the raw archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    desc,
    explode,
    inline,
    is_valid_utf8,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    row_number,
    size,
    struct,
    try_validate_utf8,
    when,
)

from foliotrail.conventions import CAPTURE_ZONE, SNAPSHOT_KEY
from foliotrail.feeds import BROKER_HOLDINGS, LENDER_FEEDS
from foliotrail.functions.dates import date_from_name, format_snapshot_timestamp
from foliotrail.sources.markup import element_by_id

# File name substring that identifies the broker's holdings export.
HOLDINGS_FILE_MARKER = "StockHoldings-"

RUN_KEYS = ["portfolio_id", "captured_at"]


def _with_snapshot_metadata(
    runs: DataFrame, timezone: str, extension: str
) -> DataFrame:
    name = concat(
        format_snapshot_timestamp(col("captured_at"), timezone), lit(extension)
    )
    return runs.withColumn("snapshot_name", name).withColumn(
        "file_date", date_from_name(col("snapshot_name"))
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the latest run per snapshot key. Runs in the same minute share a snapshot name."""
    recency_rank = row_number().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(desc("captured_at"))
    )
    return runs.withColumn("_age", recency_rank).where(col("_age") == 1).drop("_age")


def _explode_expected_elements() -> Column:
    expected_elements = [
        struct(
            lit(feed.page_kind).alias("on_page"),
            lit(feed.element_id).alias("element_id"),
            lit(feed.name).alias("feed"),
        )
        for feed in LENDER_FEEDS
    ]
    return inline(array(*expected_elements))


def extract_page_fragments(
    lender_pages: DataFrame, timezone: str = CAPTURE_ZONE
) -> DataFrame:
    """Return one timestamped row per page and expected statement; ``payload`` is null if the statement is missing.

    Fragments are extracted in the stage that reads the page, so whole pages are never shuffled.
    """
    expected = lender_pages.select("*", _explode_expected_elements()).where(
        col("page_kind") == col("on_page")
    )
    fragments = expected.select(
        *RUN_KEYS, "feed", element_by_id("html", "element_id").alias("payload")
    )
    return _with_snapshot_metadata(fragments, timezone, ".txt")


def build_lender_runs(fragments: DataFrame) -> DataFrame:
    """Return one row per run, with its ``fragments`` keyed by feed and its ``missing_feeds``."""
    feed_names = sorted(feed.name for feed in LENDER_FEEDS)
    payloads = array(
        *(F.max(when(col("feed") == name, col("payload"))) for name in feed_names)
    )
    return (
        fragments.groupBy(*SNAPSHOT_KEY, "captured_at")
        .agg(map_from_arrays(lit(feed_names), payloads).alias("fragments"))
        .withColumn(
            "missing_feeds",
            map_keys(map_filter("fragments", lambda _, text: text.isNull())),
        )
    )


def build_lender_snapshots(runs: DataFrame) -> DataFrame:
    """Return the five snapshots of every complete run. Runs with a missing feed are skipped entirely."""
    latest_runs = _deduplicate_runs(runs.where(size("missing_feeds") == 0))
    source_file = lit(None).cast("string").alias("source_file")
    return latest_runs.select(
        *SNAPSHOT_KEY,
        "captured_at",
        source_file,
        explode("fragments").alias("feed", "payload"),
    )


def incomplete_lender_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that could not be archived, with their missing feeds."""
    incomplete = runs.where(size("missing_feeds") > 0)
    return incomplete.select(
        *RUN_KEYS, "file_date", array_join("missing_feeds", ",").alias("missing_feeds")
    )


def build_broker_runs(
    broker_downloads: DataFrame, timezone: str = CAPTURE_ZONE
) -> DataFrame:
    """Return one row per run, with the text of its last holdings file in name order, or a failure ``reason``."""
    candidate = when(
        col("file_name").contains(HOLDINGS_FILE_MARKER), struct("file_name", "payload")
    )
    text = col("chosen.payload").cast("string")
    reason = (
        when(col("chosen").isNull(), "no_holdings_file")
        .when(text.isNull(), "no_payload")
        .when(~is_valid_utf8(text), "not_utf8")
    )
    runs = broker_downloads.groupBy(*RUN_KEYS).agg(F.max(candidate).alias("chosen"))
    validated_runs = runs.select(
        *RUN_KEYS,
        col("chosen.file_name").alias("source_file"),
        try_validate_utf8(text).alias("payload"),
        reason.alias("reason"),
    )
    return _with_snapshot_metadata(validated_runs, timezone, ".csv")


def build_broker_snapshots(runs: DataFrame) -> DataFrame:
    """Return the holdings snapshot of every successful run, with its payload unchanged."""
    latest_runs = _deduplicate_runs(runs.where(col("reason").isNull()))
    feed = lit(BROKER_HOLDINGS.name).alias("feed")
    return latest_runs.select(
        *SNAPSHOT_KEY, "captured_at", "source_file", feed, "payload"
    )


def failed_broker_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that could not be archived, with the failure reason."""
    return runs.where(col("reason").isNotNull()).select(
        *RUN_KEYS, "file_date", "source_file", "reason"
    )
