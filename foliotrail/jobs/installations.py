"""Read, write and migrate single-portfolio installations using their native folder layout.

An installation stores its five full-history CSV files in ``transformed/`` and its broker snapshots in the broker
feed's folder. Multiple installations are stored in sibling folders named ``portfolio_id=<n>``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_replace,
    split,
)

from foliotrail.feeds import BROKER_HOLDINGS, LENDER_FEEDS
from foliotrail.jobs.curate import curate_archive, curated_table, quarantine_table
from foliotrail.jobs.exchange import (
    import_history_files,
    imported_table,
    read_history_files,
)
from foliotrail.jobs.report import publish_reports
from foliotrail.operators import history_files
from foliotrail.operators.archive_checks import inspect, filter_quarantined
from foliotrail.operators.curate import parse_feed_grids
from foliotrail.operators.statements import Statements
from foliotrail.parallel import run_concurrently
from foliotrail.schemas import LONG
from foliotrail.sources.folders import (
    portfolio_folder,
    scan_files,
    scan_snapshot_files,
    write_files,
)
from foliotrail.sources.scratch import materialise, scratch_scope

HISTORY_FOLDER = "transformed"


@scratch_scope()
def curate_to_files(snapshots: DataFrame, output_dir: str) -> None:
    """Create or overwrite the five CSV files for each portfolio that has rows in the archive.

    Unrecognized and unparseable snapshots are written to ``<output_dir>/quarantine``. Each file is a single byte
    stream written by one task; use :func:`~foliotrail.jobs.exchange.export_history_files` to split very large files.
    """
    spark = snapshots.sparkSession
    inspected = materialise(inspect(snapshots, LENDER_FEEDS))
    lines = history_files.render_csv_lines(
        {feed: parse_feed_grids(inspected, feed) for feed in LENDER_FEEDS}
    )
    path = concat_ws("/", portfolio_folder(), lit(HISTORY_FOLDER), "file_name")
    output_lines = lines.select(
        path.alias("path"), "line_no", concat("line", lit("\n")).alias("text")
    )
    run_concurrently(
        spark,
        lambda: write_files(output_lines, output_dir, ["line_no"]),
        lambda: quarantine_table(spark, output_dir).overwrite(
            filter_quarantined(inspected)
        ),
    )


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under ``folder`` as raw text lines, numbered from 1 within each file."""
    files = scan_files(spark, folder, "*.csv")
    lines = posexplode(split(regexp_replace("payload", r"\n\z", ""), "\n")).alias(
        "index", "line"
    )
    return files.select("portfolio_id", "file_name", lines).select(
        "portfolio_id",
        "file_name",
        (col("index") + 1).cast(LONG).alias("line_no"),
        "line",
    )


def _read_broker_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return scan_snapshot_files(spark, folder, BROKER_HOLDINGS.name)


def read_installations(spark: SparkSession, folder: str) -> Statements:
    """Read the four report input tables directly from the installations' files."""
    files = read_history_files(spark, folder)
    broker_snapshots = _read_broker_snapshots(spark, folder)
    return Statements.of(history_files.load_report_tables(files, broker_snapshots))


@scratch_scope()
def migrate(
    spark: SparkSession, folder: str, root: str, as_of: date, inception: date
) -> DataFrame:
    """Import the installations' history into ``<root>/imported`` and write the ``as_of`` messages to ``<root>/outbox``.

    Returns a reconciliation of daily equity against the figure the installation reported. Nothing is written
    if ``folder`` has no full-history file. Rerunning overwrites the previous output.
    """
    files = read_history_files(spark, folder)
    imported_dir = f"{root}/imported"
    run_concurrently(
        spark,
        lambda: import_history_files(files, imported_dir),
        lambda: curate_archive(
            _read_broker_snapshots(spark, folder), imported_dir, feeds=[BROKER_HOLDINGS]
        ),
    )
    lender_dfs = {
        feed: imported_table(spark, imported_dir, feed).read()
        for feed in history_files.REPORT_FEEDS
    }
    broker_df = curated_table(spark, imported_dir, BROKER_HOLDINGS).read()
    statements = Statements.of(history_files.to_report_tables(lender_dfs, broker_df))
    publish_reports(statements, f"{root}/outbox", [as_of], inception)
    return history_files.reconcile_equity(statements.totals(), lender_dfs, broker_df)
