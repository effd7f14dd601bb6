"""Derive file dates for archived snapshots and parse their payloads.

HTML and CSV are both parsed into a *grid*: one row per snapshot, with its ``header`` and its data ``rows``
as string arrays. Type conversion, validation and the layout checks all operate on grids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from foliotrail.conventions import ARCHIVE_KEY
from foliotrail.feeds import ALL_FEEDS, Feed
from foliotrail.functions.dates import date_from_name
from foliotrail.schemas import INT, LONG
from foliotrail.sources.csv_text import parse_csv_records
from foliotrail.sources.html_tables import with_first_table

DATED_KEY = [*ARCHIVE_KEY, "file_date"]

# Cell values that are treated as null.
_BLANK_VALUES = ("", "N/A")


def is_in_feeds(feeds: Sequence[Feed]) -> Column:
    """Return whether a snapshot belongs to one of ``feeds``."""
    return col("feed").isin([feed.name for feed in feeds])


def _with_file_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("file_date", date_from_name(col("snapshot_name")))


def with_status(snapshots: DataFrame) -> DataFrame:
    """Add ``file_date``, parsed from the snapshot name, and ``status``: listed, unknown_feed or bad_name."""
    status = when(~is_in_feeds(ALL_FEEDS), "unknown_feed").when(
        col("file_date").isNull(), "bad_name"
    )
    return _with_file_date(snapshots).withColumn("status", status.otherwise("listed"))


def filter_listed_snapshots(
    snapshots: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Return the snapshots of ``feeds`` whose name starts with a date, adding it as ``file_date``."""
    return _with_file_date(snapshots.where(is_in_feeds(feeds))).where(
        col("file_date").isNotNull()
    )


def build_catalog(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with its date, status, size and whether it is its feed's last of the day."""
    payload_sizes = snapshots.groupBy(*ARCHIVE_KEY).agg(
        F.max(octet_length("payload")).cast(LONG).alias("payload_bytes")
    )
    latest_per_day = (
        filter_listed_snapshots(snapshots)
        .groupBy("portfolio_id", "feed", "file_date")
        .agg(F.max("snapshot_name").alias("snapshot_name"))
        .select(*ARCHIVE_KEY, lit(True).alias("is_last"))
    )
    flagged = payload_sizes.join(latest_per_day, ARCHIVE_KEY, "left").fillna(
        {"is_last": False}
    )
    return with_status(flagged).select(*DATED_KEY, "status", "is_last", "payload_bytes")


def deduplicate_files(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate files by ``key_columns``.

    Duplicates are combined map-side. The shuffle is on the key alone and distributes the parsing across tasks.
    """
    return files.dropDuplicates(list(key_columns))


def with_grid(snapshots: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``header`` and ``rows``; both are null for snapshots of other feeds."""
    html_feeds = [feed for feed in feeds if feed.is_html]
    is_csv = is_in_feeds([feed for feed in feeds if not feed.is_html])
    table = when(
        is_csv,
        struct(
            lit(True).alias("headed"), parse_csv_records(col("payload")).alias("rows")
        ),
    )
    if html_feeds:
        snapshots = with_first_table(
            snapshots, when(is_in_feeds(html_feeds), col("payload")), "_table"
        )
        table = table.otherwise(col("_table"))
    rows = col("_table.rows")
    has_header = col("_table.headed") & is_in_feeds(
        [feed for feed in feeds if feed.has_header]
    )
    grid_columns = {
        "header": when(has_header, get(rows, 0)),
        "rows": when(has_header, F.slice(rows, 2, array_size(rows))).otherwise(rows),
    }
    return (
        snapshots.withColumn("_table", table).withColumns(grid_columns).drop("_table")
    )


def parse_snapshot_grids(
    snapshots: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Parse every listed snapshot of ``feeds`` into a grid. Duplicates are dropped before parsing."""
    deduplicated = deduplicate_files(
        filter_listed_snapshots(snapshots, feeds).select(*DATED_KEY, "payload"),
        ARCHIVE_KEY,
    )
    return with_grid(deduplicated, feeds).drop("payload")


def null_if_blank(cell: Column, notice: str | None = None) -> Column:
    """Return the cell's text, or null if it is blank or equals ``notice``."""
    return when(
        ~cell.isin([*_BLANK_VALUES, notice] if notice else [*_BLANK_VALUES]), cell
    )


def find_header_indices(headers: Sequence[str]) -> Column:
    """Return the first index of each of ``headers`` in the ``header`` column, or -1 if it is missing."""
    return transform(
        lit(list(headers)), lambda text: (array_position("header", text) - 1).cast(INT)
    )


def explode_table_cells(feed_grids: DataFrame) -> DataFrame:
    """Explode grids into one row per non-null data cell, with its text and column header."""
    # An inner explode would add a filter on the rows, which Spark pushes down, duplicating the parse expression.
    rows = feed_grids.select(
        *DATED_KEY, "header", posexplode_outer("rows").alias("row_index", "row")
    )
    cells = rows.select("*", posexplode("row").alias("place", "cell")).where(
        col("cell").isNotNull()
    )
    return cells.select(
        *DATED_KEY,
        (col("row_index") + 1).alias("row_no"),
        (col("place") + 1).alias("col_no"),
        null_if_blank(get("header", "place")).alias("header_text"),
        null_if_blank(col("cell")).alias("cell_text"),
    )
