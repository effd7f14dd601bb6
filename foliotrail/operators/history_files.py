"""The whole-history CSV files that one-portfolio installations keep: one file per curated table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.feeds import (
    BROKER_HOLDINGS,
    LENDER_FEEDS,
    LOAN_DETAILS,
    MARKET_DATA,
    SUMMARY,
    Feed,
    Field,
)
from foliotrail.functions.dates import parse_iso_date
from foliotrail.functions.numbers import (
    coalesce_zero,
    parse_money,
    parse_plain_number,
    sum_or_zero,
)
from foliotrail.operators.archive import (
    deduplicate_files,
    find_header_indices,
    null_if_blank,
)
from foliotrail.operators.curate import cell, curate_feed
from foliotrail.operators.holdings import is_open
from foliotrail.operators.loans import LOAN_MEASURE
from foliotrail.operators.snapshots import deduplicate_lines
from foliotrail.relational.joins import (
    broadcast_if_small,
    skew_safe_join,
    union_by_name,
)
from foliotrail.relational.ordering import with_ordinal
from foliotrail.schemas import DATE, INT, LONG, MONEY_SUM, TEXT, build_schema
from foliotrail.sources.csv_text import parse_csv_records
from foliotrail.sources.scratch import materialise

DATE_HEADER = "File Date"
REPORT_FEEDS = (MARKET_DATA, SUMMARY, LOAN_DETAILS)


def file_name(feed: Feed) -> str:
    return f"{feed.table}.csv"


def get_import_schema(feed: Feed) -> StructType:
    """As the curated table, but these files do not say which snapshot a line came from."""
    return build_schema(portfolio_id=LONG, file_date=DATE, row_no=INT, **feed.columns)


def parse_file_records(
    curated_files: DataFrame, feeds: Sequence[Feed] = LENDER_FEEDS
) -> DataFrame:
    """One row per record of the feeds' files, numbered in file order; ``file_date`` is null if invalid.

    A file that was exported in pieces has a row for each ``part``. Its index column gives the order then.
    """
    places = coalesce(
        *(
            when(
                col("file_name") == file_name(feed),
                find_header_indices([field.header for field in feed.fields]),
            )
            for feed in feeds
        )
    )
    wanted = curated_files.where(
        col("file_name").isin([file_name(feed) for feed in feeds])
    )
    wanted = (
        wanted
        if "part" in wanted.columns
        else wanted.withColumn("part", lit(None).cast(TEXT))
    )
    files = (
        deduplicate_files(wanted, ["portfolio_id", "file_name", "part"])
        .withColumn("records", parse_csv_records(col("payload")))
        .withColumn("header", get("records", 0))
        .withColumns(
            {"places": places, "date_place": get(find_header_indices([DATE_HEADER]), 0)}
        )
    )
    later_records = posexplode(F.slice("records", 2, array_size("records"))).alias(
        "index", "fields"
    )
    index = when(col("part").isNull(), col("index")).otherwise(
        get("fields", 0).cast(INT)
    )
    return files.select(
        "portfolio_id", "file_name", "part", "places", "date_place", later_records
    ).select(
        "portfolio_id",
        "file_name",
        parse_iso_date(get("fields", "date_place")).alias("file_date"),
        (index + 1).alias("row_no"),
        "places",
        "fields",
    )


def _parse_field(text: Column, field: Field) -> Column:
    if field.dtype == TEXT:
        return null_if_blank(text)
    return parse_money(text) if field.derived else parse_plain_number(text, field.dtype)


def import_feed_lines(records: DataFrame, feed: Feed) -> DataFrame:
    """The dated records of one feed's files as typed lines. The unnamed index column is left behind."""
    dated = records.where(
        (col("file_name") == file_name(feed)) & col("file_date").isNotNull()
    )
    cells = [
        cell(col("fields"), feed, field).alias(field.column) for field in feed.fields
    ]
    texts = dated.select(*DAY_KEY, "row_no", *cells)
    return texts.withColumns(
        {field.column: _parse_field(col(field.column), field) for field in feed.fields}
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """The records that cannot be placed in time, with their fields as they were."""
    undated = records.where(col("file_date").isNull())
    return undated.select(
        "portfolio_id", "file_name", "row_no", lit("bad_date").alias("reason"), "fields"
    )


def to_report_tables(
    imported: Mapping[Feed, DataFrame], broker_holdings: DataFrame
) -> dict[str, DataFrame]:
    """The four report inputs, from the :func:`imported_lines` of the ``REPORTED_FILES``.

    A file's lines of one date stand for one snapshot. A second capture repeats the holdings there, so
    only the last line of each code counts.
    """
    name = col("file_date").cast(TEXT)
    tables = {
        feed.history: imported[feed].withColumn("snapshot_name", name)
        for feed in REPORT_FEEDS
    }
    market_data = (
        tables[MARKET_DATA.history]
        .groupBy(*DAY_KEY, "snapshot_name", "code")
        .agg(F.max(struct("row_no", *MARKET_DATA.columns)).alias("line"))
        .select(*DAY_KEY, "snapshot_name", "line.*")
    )
    return {
        **tables,
        MARKET_DATA.history: market_data,
        BROKER_HOLDINGS.history: broker_holdings,
    }


def load_report_tables(
    curated_files: DataFrame, raw_snapshots: DataFrame
) -> dict[str, DataFrame]:
    """The four report inputs of the portfolios that have such files, their broker feed read raw.

    A report reads each table more than once, so the parsed text is materialised.
    """
    records = materialise(parse_file_records(curated_files, REPORT_FEEDS))
    own_snapshots = skew_safe_join(
        raw_snapshots,
        curated_files.select(PORTFOLIO_KEY).distinct(),
        PORTFOLIO_KEY,
        "left_semi",
    )
    imported = {feed: import_feed_lines(records, feed) for feed in REPORT_FEEDS}
    tables = to_report_tables(imported, curate_feed(own_snapshots, BROKER_HOLDINGS))
    return tables | {
        feed.history: materialise(tables[feed.history])
        for feed in (MARKET_DATA, BROKER_HOLDINGS)
    }


def reconcile_equity(
    totals: DataFrame, imported: Mapping[Feed, DataFrame], broker_holdings: DataFrame
) -> DataFrame:
    """Each day's ``equity`` in ``totals`` beside the ``original_equity`` that the installation showed.

    An installation counts every capture of a day. It also pairs each platform with each of the day's loan
    values, and each pair with each line of loan details. Here those pairs are counted instead of formed.
    """
    loan = parse_money(col("measure_value")).alias("loan")
    value = coalesce_zero("market_value")
    lines = [
        imported[MARKET_DATA].where(is_open()).select(*DAY_KEY, value.alias("lender")),
        broker_holdings.where(is_open()).select(*DAY_KEY, value.alias("broker")),
        imported[SUMMARY]
        .where(col("measure_name") == LOAN_MEASURE)
        .select(*DAY_KEY, "measure_name", loan),
        imported[LOAN_DETAILS].select(*DAY_KEY, "row_no"),
    ]
    at_lender = coalesce_zero(F.sum("lender") * count("loan") - sum_or_zero("loan"))
    at_broker = sum_or_zero("broker") * count("measure_name")
    days = (
        union_by_name(lines)
        .groupBy(DAY_KEY)
        .agg(
            ((at_lender + at_broker) * greatest(count("row_no"), lit(1)))
            .cast(MONEY_SUM)
            .alias("original_equity"),
            (
                (count("lender") + count("broker") > 0) & (count("measure_name") > 0)
            ).alias("has_pair"),
        )
    )
    difference = (
        (col("original_equity") - col("equity")).cast(MONEY_SUM).alias("difference")
    )
    return (
        days.where("has_pair")
        .join(totals, DAY_KEY, "left")
        .select(*DAY_KEY, "equity", "original_equity", difference)
    )


def _format_csv_field(field: Field) -> Column:
    """Text is quoted only if it must be, and a decimal has as few places as it needs but at least one."""
    text = col(field.column).cast(TEXT)
    if field.dtype != TEXT:
        return regexp_replace(text, r"(\.[0-9]+?)0*\z", "$1")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def render_csv_lines(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """The numbered text lines of a file for every curated table, of each portfolio that is in any of them."""
    portfolios = union_by_name(
        lines.select(PORTFOLIO_KEY) for lines in tables.values()
    ).distinct()
    parts = []
    for feed, lines in tables.items():
        name = lit(file_name(feed)).alias("file_name")
        header = ",".join(
            [*(field.header for field in feed.source_fields), DATE_HEADER]
        )
        record = array_join(
            array(
                *map(_format_csv_field, feed.source_fields), col("file_date").cast(TEXT)
            ),
            ",",
            "",
        )
        parts.append(
            portfolios.select("portfolio_id", name, lit(header).alias("fields"))
        )
        parts.append(
            lines.select(
                "portfolio_id", name, record.alias("fields"), "snapshot_name", "row_no"
            )
        )
    # The header has no snapshot name and sorts first.
    line_no = row_number().over(
        Window.partitionBy("portfolio_id", "file_name").orderBy(
            "snapshot_name", "row_no"
        )
    )
    index = when(col("line_no") > 1, (col("line_no") - 2).cast(TEXT)).otherwise("")
    numbered = union_by_name(parts).withColumn("line_no", line_no)
    return numbered.select(
        "portfolio_id",
        "file_name",
        "line_no",
        concat_ws(",", index, "fields").alias("line"),
    )


def build_indexed_lines(lines: DataFrame, feed: Feed, lines_per_file: int) -> DataFrame:
    """Every line once in the files' column order, with ``line_index`` counting from 0 per portfolio.

    Each run of ``lines_per_file`` indexes is in one partition. A portfolio that fits in one file loses its copies
    and is numbered there, so its lines cross one shuffle. Only a larger one is spread over tasks for those steps.
    """
    columns = [field.column for field in feed.source_fields]
    order = ["file_date", "snapshot_name", "row_no"]
    sizes = materialise(lines.groupBy(PORTFOLIO_KEY).count())
    is_large = col("count") > lines_per_file
    large_portfolios = broadcast_if_small(sizes.where(is_large).select(PORTFOLIO_KEY))
    small_total = sizes.where(~is_large).agg(F.sum("count")).first()[0] or 0
    tasks = max(
        math.ceil(small_total / lines_per_file),
        lines.sparkSession.sparkContext.defaultParallelism,
    )

    def indexed(part: DataFrame, small_groups: bool) -> DataFrame:
        numbered = with_ordinal(
            deduplicate_lines(part, columns),
            PORTFOLIO_KEY,
            order,
            small_groups=small_groups,
        )
        return numbered.select(
            "portfolio_id",
            (col("ordinal") - 1).alias("line_index"),
            *columns,
            "file_date",
        )

    small = skew_safe_join(
        lines, large_portfolios, PORTFOLIO_KEY, "left_anti"
    ).repartition(tasks, *PORTFOLIO_KEY)
    large = skew_safe_join(lines, large_portfolios, PORTFOLIO_KEY, "left_semi")
    file = [*PORTFOLIO_KEY, floor(col("line_index") / lines_per_file)]
    return union_by_name(
        [
            indexed(small, small_groups=True),
            indexed(large, small_groups=False).repartition(*file),
        ]
    )
