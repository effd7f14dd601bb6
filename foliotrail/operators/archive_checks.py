"""Data quality checks on raw snapshots: parse failures, header layouts and footer reconciliation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    lit,
    row_number,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from foliotrail.conventions import ARCHIVE_KEY, SNAPSHOT_KEY
from foliotrail.feeds import ALL_FEEDS, LENDER_FEEDS, MARKET_DATA, Feed, Field
from foliotrail.functions.numbers import coalesce_zero
from foliotrail.operators.archive import (
    DATED_KEY,
    deduplicate_files,
    null_if_blank,
    is_in_feeds,
    with_grid,
    with_status,
)
from foliotrail.operators.curate import get_data_rows, cell, field_places, parse_cell
from foliotrail.schemas import INT, LONG, MONEY_SUM, TEXT


def _where_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns. Spark would push a plain ``where`` down, duplicating the parse expression."""
    return parsed.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def _per_feed(feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]) -> Column:
    return coalesce(*(when(is_in_feeds([feed]), build_expr(feed)) for feed in feeds))


def _valid_number_pattern(feed: Feed, field: Field) -> str:
    """Return a regex for an empty cell or a simple number too short to overflow the field, even if rounded up."""
    if not isinstance(field.dtype, DecimalType):
        return "[0-9]{0,9}+"
    symbol, digit = (r"\$?+", "[0-9,]") if feed.is_html else ("", "[0-9]")
    max_extra_digits = field.dtype.precision - field.dtype.scale - 2
    return (
        rf"(?:-?+{symbol}[0-9]{digit}{{0,{max_extra_digits}}}+(?:\.[0-9]{{1,9}}+)?+)?+"
    )


def _count_bad_cells(feed: Feed) -> Column:
    """Count the cells in a grid's numeric columns that are neither blank nor a valid number.

    As a fast path, one regex match validates a typical row. Only non-matching rows are parsed cell by cell.
    """
    numeric_fields = [field for field in feed.source_fields if field.dtype != TEXT]
    if not numeric_fields:
        return lit(0)
    valid_row_pattern = rf"\A{';'.join(_valid_number_pattern(feed, field) for field in numeric_fields)}\z"

    def is_invalid(text: Column, field: Field) -> Column:
        return (
            parse_cell(text, feed, field).isNull()
            & null_if_blank(text, feed.notice).isNotNull()
        )

    def add_row_errors(acc: Column, row: Column) -> Column:
        texts = [cell(row, feed, field) for field in numeric_fields]
        row_text = concat_ws(";", *(coalesce(text, lit("")) for text in texts))
        error_count = sum(
            (
                is_invalid(text, field).cast(INT)
                for text, field in zip(texts, numeric_fields)
            ),
            acc,
        )
        return when(row_text.rlike(valid_row_pattern), acc).otherwise(error_count)

    return aggregate(get_data_rows(feed), lit(0), add_row_errors)


def inspect(snapshots: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Deduplicate and validate the snapshots of ``feeds``, adding the grid and any failure ``reason``.

    All unlisted snapshots (unknown feed or bad name) are included too, with null ``rows``.
    Only snapshots that fail validation keep their ``payload``.
    """
    is_listed = col("status") == "listed"
    payload = col("payload")
    selected = with_status(snapshots.select(*ARCHIVE_KEY, "payload")).where(
        is_in_feeds(feeds) | ~is_listed
    )
    reason = (
        when(~is_listed, col("status"))
        .when(payload.isNull() | (payload == ""), "empty")
        .when(is_in_feeds(LENDER_FEEDS) & (array_size("rows") == 0), "no_table")
        .when(col("bad_cells") > 0, "bad_number")
    )
    return (
        with_grid(deduplicate_files(selected, ARCHIVE_KEY), feeds)
        .withColumns(
            {
                "rows": when(is_listed, col("rows")),
                "places": _per_feed(feeds, field_places),
            }
        )
        .withColumn(
            "bad_cells", coalesce_zero(_per_feed(feeds, _count_bad_cells), LONG)
        )
        .withColumn("reason", reason)
        .withColumn("payload", when(col("reason").isNotNull(), payload))
        .select(*DATED_KEY, "header", "rows", "reason", "bad_cells", "payload")
    )


def filter_quarantined(inspected: DataFrame) -> DataFrame:
    """Return the inspected snapshots that failed validation."""
    return _where_parsed(inspected, col("reason").isNotNull()).drop("header", "rows")


def header_layouts(feed_grids: DataFrame) -> DataFrame:
    """Summarise each feed's column layouts with usage counts and date ranges, flagging the most common one."""
    layout = array_join(
        transform("header", lambda text: null_if_blank(text)), "|", null_replacement=""
    )
    layouts = (
        _where_parsed(feed_grids, col("header").isNotNull() & (array_size("rows") > 0))
        .groupBy("feed", layout.alias("layout"))
        .agg(
            count("*").alias("snapshots"),
            count_distinct("portfolio_id").alias("portfolios"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )
    frequency_window = Window.partitionBy("feed").orderBy(desc("snapshots"), "layout")
    return layouts.withColumn("is_usual", row_number().over(frequency_window) == 1)


def footer_reconciliation(feed_grids: DataFrame, feed: Feed = MARKET_DATA) -> DataFrame:
    """Reconcile each snapshot's footer total against the sum of its lines in the feed's control column."""
    field = next(field for field in feed.fields if field.column == feed.control)
    control_values = (
        feed_grids.where(is_in_feeds([feed]))
        .withColumn("places", field_places(feed))
        .withColumn(
            "values",
            transform(
                "rows", lambda row: parse_cell(cell(row, feed, field), feed, field)
            ),
        )
    )
    line_count = array_size("values") - 1
    footer = col("footer_value")
    lines_value = aggregate(
        F.slice("values", 1, line_count),
        lit(0).cast(MONEY_SUM),
        lambda acc, value: (acc + coalesce_zero(value)).cast(MONEY_SUM),
    )
    status = (
        when(footer.isNull(), "unreadable")
        .when(footer == col("lines_value"), "ok")
        .otherwise("mismatch")
    )
    return (
        _where_parsed(control_values, line_count >= 0)
        .select(
            *SNAPSHOT_KEY,
            line_count.cast(LONG).alias("line_count"),
            lines_value.alias("lines_value"),
            element_at("values", -1).alias("footer_value"),
        )
        .withColumn("status", status)
    )
