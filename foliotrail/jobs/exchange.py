"""Import and export history in the full-history CSV format used by single-portfolio installations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, when

from foliotrail.feeds import LENDER_FEEDS, MARKET_DATA, Feed, Field
from foliotrail.operators import history_files
from foliotrail.operators.curate import build_manifest
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import union_by_name
from foliotrail.schemas import DATE, LONG, build_schema
from foliotrail.sources.csv_text import parse_csv_with_schema
from foliotrail.sources.filesystem import require_path
from foliotrail.sources.folders import scan_files
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable

_HISTORY_FILE_NAMES = [history_files.file_name(feed) for feed in LENDER_FEEDS]

# Standard CSV quoting that preserves text exactly, including leading/trailing whitespace and quoted line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_history_files(files: DataFrame, source: str) -> DataFrame:
    """Filter ``files`` to full-history files. Raise if there are none, since an empty import would clear the tables."""
    if (files := files.where(col("file_name").isin(_HISTORY_FILE_NAMES))).isEmpty():
        raise FileNotFoundError(
            f"no such input: none of {', '.join(_HISTORY_FILE_NAMES)} in {source}"
        )
    return files


def read_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the full-history files under ``folder``, matched by file name or as part files of an export.

    Other CSV files, such as an installation's many broker snapshots, are not opened.
    """
    table_name = regexp_extract("path", r"/([^/]+)/portfolio_id=[^/]+/part-[^/]+\z", 1)
    file_name = when(table_name == "", col("file_name")).otherwise(
        concat(table_name, lit(".csv"))
    )
    part_name = when(table_name != "", col("file_name"))
    columns = [
        "portfolio_id",
        part_name.alias("part"),
        file_name.alias("file_name"),
        "payload",
    ]
    files = scan_files(
        spark,
        folder,
        "*.csv",
        choose=lambda listing: listing.where(file_name.isin(_HISTORY_FILE_NAMES)),
    )
    return require_history_files(materialise(files.select(columns)), folder)


def imported_table(spark: SparkSession, output_dir: str, feed: Feed) -> StoredTable:
    """Return the table of a feed's rows imported from full-history files, partitioned by date."""
    return StoredTable(
        spark, f"{output_dir}/{feed.table}", history_files.get_import_schema(feed)
    )


@scratch_scope()
def import_history_files(curated_files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the five typed tables with the rows parsed from the files, and return their manifest.

    Rows without a valid date are written to ``<output_dir>/rejected_lines``.
    """
    spark = curated_files.sparkSession
    records = materialise(history_files.parse_file_records(curated_files))
    tables = {feed: imported_table(spark, output_dir, feed) for feed in LENDER_FEEDS}
    writes = [
        partial(table.overwrite, history_files.import_feed_lines(records, feed))
        for feed, table in tables.items()
    ]
    rejected = history_files.get_rejected_records(records)
    quarantine = StoredTable(spark, f"{output_dir}/rejected_lines", rejected.schema, ())
    run_concurrently(spark, *writes, partial(quarantine.overwrite, rejected))
    imported_dfs = run_concurrently(spark, *(table.read for table in tables.values()))
    return build_manifest(dict(zip(tables, imported_dfs)), count_snapshots=False)


def _exported_fields(feed: Feed) -> list[Field]:
    return [
        Field("line_index", "", LONG),
        *feed.source_fields,
        Field("file_date", history_files.DATE_HEADER, DATE),
    ]


@scratch_scope()
def export_history_files(
    lines: DataFrame,
    export_dir: str,
    feed: Feed = MARKET_DATA,
    lines_per_file: int = 50_000,
) -> None:
    """Replace the CSV files under ``<export_dir>/<table>/portfolio_id=<n>``.

    A large portfolio is written by many tasks, so its folder holds several files, each with the header
    and a consecutive range of the index.
    """
    (
        history_files.build_indexed_lines(lines, feed, lines_per_file)
        .sortWithinPartitions("portfolio_id", "line_index")
        .toDF("portfolio_id", *(field.header for field in _exported_fields(feed)))
        .write.options(
            **_CSV_OPTIONS,
            emptyValue="",
            partitionOverwriteMode="static",
            maxRecordsPerFile=lines_per_file,
        )
        .partitionBy("portfolio_id")
        .csv(f"{export_dir}/{feed.table}", mode="overwrite")
    )


def read_export(
    spark: SparkSession, export_dir: str, feed: Feed = MARKET_DATA
) -> DataFrame:
    """Read the exported rows, with the index as ``line_index``. Empty strings are read as null.

    Fails on a mismatched header or a malformed line.
    """
    fields = _exported_fields(feed)
    folder = f"{export_dir}/{feed.table}"
    require_path(spark, folder)
    schema = build_schema(**{field.column: field.dtype for field in fields})
    files = scan_files(spark, folder, "*.csv").select("portfolio_id", "path", "payload")
    return parse_csv_with_schema(
        files, [field.header for field in fields], schema
    ).drop("path")
