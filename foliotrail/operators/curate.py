"""Convert the grids of archived snapshots into typed, dated statement lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    get,
    greatest,
    lit,
    posexplode,
)

from foliotrail.conventions import DAY_KEY, SNAPSHOT_KEY
from foliotrail.feeds import Feed, Field
from foliotrail.functions.numbers import (
    parse_count,
    parse_money,
    parse_plain_number,
    sum_or_zero,
)
from foliotrail.operators.archive import (
    parse_snapshot_grids,
    find_header_indices,
    null_if_blank,
    is_in_feeds,
)
from foliotrail.operators.snapshots import deduplicate_lines
from foliotrail.relational.joins import union_by_name
from foliotrail.schemas import INT, MONEY, TEXT


def field_places(feed: Feed) -> Column:
    """Return the grid column index of each of the feed's fields, resolved per snapshot rather than per line."""
    if feed.has_header:
        return find_header_indices([field.header for field in feed.fields])
    return lit(list(range(len(feed.fields))))


def cell(row: Column, feed: Feed, field: Field) -> Column:
    """Return the text of ``field`` in a row, using the indices in ``places``; null if the column or cell is missing."""
    return get(row, get("places", feed.fields.index(field)))


def parse_cell(text: Column, feed: Feed, field: Field) -> Column:
    """Parse a cell into its field's type. HTML pages use display-formatted numbers; the CSV export does not."""
    if field.dtype == TEXT:
        return null_if_blank(text, feed.notice)
    if not feed.is_html:
        return parse_plain_number(text, field.dtype)
    return parse_count(text) if field.dtype == INT else parse_money(text, field.dtype)


def get_data_rows(feed: Feed) -> Column:
    """Return a grid's data rows, excluding the totals footer if the feed has one."""
    return F.slice(
        "rows", 1, greatest(array_size("rows") - int(feed.has_footer), lit(0))
    )


def parse_feed_grids(feed_grids: DataFrame, feed: Feed) -> DataFrame:
    """Parse grids into the feed's curated table. Missing columns and invalid numbers become null; the line is kept."""
    text_columns = [
        cell(col("row"), feed, field).alias(field.column) for field in feed.fields
    ]
    return (
        feed_grids.where(is_in_feeds([feed]))
        .withColumn("places", field_places(feed))
        .select(
            *SNAPSHOT_KEY,
            "places",
            posexplode(get_data_rows(feed)).alias("index", "row"),
        )
        .select(*SNAPSHOT_KEY, (col("index") + 1).alias("row_no"), *text_columns)
        .withColumns(
            {
                field.column: parse_cell(col(field.column), feed, field)
                for field in feed.fields
            }
        )
    )


def curate_feed(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Build one feed's curated table directly from the archive."""
    return parse_feed_grids(parse_snapshot_grids(snapshots, [feed]), feed)


def select_curated_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    """Project the feed's typed input lines onto its curated schema, without deduplicating."""
    column_by_header = {field.header: field.column for field in feed.source_fields}
    derived = {
        field.column: parse_money(col(column_by_header[field.header]))
        for field in feed.fields
        if field.derived
    }
    return lines.withColumns(derived).select(feed.schema.names)


def deduplicate_to_curated(lines: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate the feed's typed input lines and project them onto its curated schema."""
    return select_curated_columns(
        deduplicate_lines(lines, [field.column for field in feed.source_fields]), feed
    )


def build_manifest(
    tables: Mapping[Feed, DataFrame], count_snapshots: bool = True
) -> DataFrame:
    """Return the snapshot count, row count and control total per curated table, portfolio and date."""
    lines = union_by_name(
        df.select(
            lit(feed.table).alias("table_name"),
            *(SNAPSHOT_KEY if count_snapshots else DAY_KEY),
            (col(feed.control) if feed.control else lit(0))
            .cast(MONEY)
            .alias("control"),
        )
        for feed, df in tables.items()
    )
    snapshot_aggs = (
        [count_distinct("snapshot_name").alias("snapshots")] if count_snapshots else []
    )
    return lines.groupBy("table_name", *DAY_KEY).agg(
        *snapshot_aggs,
        count("*").alias("row_count"),
        sum_or_zero("control").alias("control_total"),
    )
