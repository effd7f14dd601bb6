"""Command-line interface: ``python -m foliotrail <command> --help``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from foliotrail.conventions import CAPTURE_ZONE
from foliotrail.feeds import ALL_FEEDS, LENDER_FEEDS, REPORT_FEEDS
from foliotrail.jobs import capture, curate, exchange, installations, report, weekday
from foliotrail.plans import catalog
from foliotrail.session import build_session
from foliotrail.sources.filesystem import FileSystem, require_path
from foliotrail.sources.tables import SchemaMismatch, read_table, stream_table
from foliotrail.streaming import archive, statements

# Stream name -> (streaming job, input tables).
_STREAMS = {
    "capture": (archive.capture_lender_pages, ["lender_pages"]),
    "curate": (archive.curate_feeds, ["raw_snapshots"]),
    "feed-status": (archive.track_feed_completeness, ["raw_snapshots"]),
    "current-holdings": (statements.track_current_holdings, ["broker_holdings"]),
    "lender-equity": (statements.track_lender_equity, ["market_data", "summary_data"]),
    "loan-alerts": (statements.track_loan_alerts, ["summary_data"]),
    "ledger": (statements.track_transaction_ledger, ["loan_transactions"]),
}


def _run_weekday(spark: SparkSession, args: argparse.Namespace) -> None:
    """Capture, curate and report in one run."""
    read_input = partial(read_table, spark, args.data)
    weekday.run_weekday(
        spark, read_input, args.out, args.as_of, args.inception, args.zone, args.rebuild
    )


def _run_loan_statement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored transactions and interest, and write each loan's monthly statement."""
    read_input = partial(read_table, spark, args.data)
    statement_df = weekday.run_loan_statement(
        spark, read_input, args.out, args.as_of, args.zone
    )
    statement_df.write.parquet(
        f"{args.out}/loan_statements/as_of={args.as_of}", "overwrite"
    )


def _run_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the saved lender pages and broker downloads."""
    capture.capture_lender_pages(
        read_table(spark, args.data, "lender_pages"), args.out, args.zone
    )
    capture.capture_broker_downloads(
        read_table(spark, args.data, "broker_downloads"), args.out, args.zone
    )


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small snapshot files in each feed folder into the archive."""
    available_feeds = [
        feed
        for feed in ALL_FEEDS
        if FileSystem(spark, args.data).exists(f"{args.data}/{feed.name}")
    ]
    if not available_feeds:
        raise FileNotFoundError(
            f"no such input: {args.data} has no folder named after a feed"
        )
    for feed in available_feeds:
        capture.land_feed_folder(spark, args.data, feed.name, args.out)


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.from_archive:
        return read_table(spark, args.data, "raw_snapshots")
    archive_table = capture.raw_archive(spark, args.data)
    require_path(spark, archive_table.path)
    return archive_table.read()


def _run_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the curated tables of all six feeds."""
    curate.curate_archive(
        _load_snapshots(spark, args), args.out, args.strict, ALL_FEEDS
    )


def _run_curate_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each portfolio's five full-history CSV files directly from the archive."""
    installations.curate_to_files(_load_snapshots(spark, args), args.out)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report messages for one date, or for every weekday in a range, to an outbox."""
    dates = report.list_weekdays(args.since, args.as_of) if args.since else [args.as_of]
    if args.from_curated:
        for feed in REPORT_FEEDS:
            require_path(spark, curate.curated_table(spark, args.data, feed).path)
        inputs = curate.read_curated(spark, args.data)
    elif args.from_files:
        inputs = installations.read_installations(spark, args.data)
    else:
        inputs = report.read_report_inputs(spark, args.data)
    report.publish_reports(inputs, args.out, dates, args.inception)


def _run_import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load full-history CSV files into typed tables."""
    if args.from_files:
        files_df = exchange.read_history_files(spark, args.data)
    else:
        files_df = exchange.require_history_files(
            read_table(spark, args.data, "curated_files"), args.data
        )
    exchange.import_history_files(files_df, args.out)


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate single-portfolio installations: store their history, write reports and reconcile equity."""
    reconciliation_df = installations.migrate(
        spark, args.data, args.out, args.as_of, args.inception
    )
    reconciliation_df.write.parquet(f"{args.out}/reconciliation", "overwrite")


def _run_export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the five lender tables as full-history CSV files."""
    for feed in LENDER_FEEDS:
        exchange.export_history_files(
            read_table(spark, args.data, feed.history), args.out, feed
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored table from the available input files, then stop."""
    job, tables = _STREAMS[args.name]
    job(
        *(
            stream_table(spark, args.data, table, args.files_per_batch)
            for table in tables
        ),
        args.out,
    )


def _run_stream_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the outbox from the available snapshots, then stop."""
    snapshots = stream_table(spark, args.data, "raw_snapshots", args.files_per_batch)
    archive.refresh_reports(snapshots, args.out, args.as_of, args.inception)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows, or write the full result as Parquet."""
    result_df = catalog.queries()[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def _add_as_of_arg(subparser: argparse.ArgumentParser) -> None:
    today = datetime.now(ZoneInfo(CAPTURE_ZONE)).date()
    subparser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="report date; today by default",
    )


def _add_date_args(subparser: argparse.ArgumentParser) -> None:
    _add_as_of_arg(subparser)
    subparser.add_argument(
        "--inception",
        type=date.fromisoformat,
        required=True,
        help="date that growth starts from",
    )


def _add_zone_arg(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--zone", default=CAPTURE_ZONE, help="time zone of the snapshot names"
    )


def _add_archive_source_args(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--from-archive",
        action="store_true",
        help="--data is the output of capture or land",
    )


def _add_batch_size_arg(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--files-per-batch",
        type=int,
        help="split a backlog into batches of this many files",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliotrail")
    parser.add_argument(
        "--master", help="such as local[*]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.add_argument("--data", required=True, help="input folder")
        command_parser.add_argument(
            "--out", required=needs_output, help="output folder"
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command("query", _run_query, needs_output=False)
    subparser.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see the list command"
    )

    subparser = add_command("weekday", _run_weekday)
    subparser.add_argument(
        "--rebuild",
        action="store_true",
        help="curate all snapshots again, changed or not",
    )
    _add_date_args(subparser)
    _add_zone_arg(subparser)

    subparser = add_command("loan-statement", _run_loan_statement)
    _add_as_of_arg(subparser)
    _add_zone_arg(subparser)

    _add_zone_arg(add_command("capture", _run_capture))
    add_command("land", _run_land)

    subparser = add_command("curate", _run_curate)
    _add_archive_source_args(subparser)
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if a snapshot is unreadable",
    )
    _add_archive_source_args(add_command("curate-csv", _run_curate_csv))

    subparser = add_command("report", _run_report)
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--from-curated", action="store_true", help="--data is the output of curate"
    )
    source_group.add_argument(
        "--from-files",
        action="store_true",
        help="--data holds installations' CSV files",
    )
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="rebuild every weekday from this date"
    )
    _add_date_args(subparser)

    subparser = add_command("import-csv", _run_import_csv)
    subparser.add_argument(
        "--from-files", action="store_true", help="--data is a folder of the CSV files"
    )
    add_command("export-csv", _run_export_csv)
    _add_date_args(add_command("migrate", _run_migrate))

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("name", choices=_STREAMS)
    _add_batch_size_arg(subparser)

    subparser = add_command("stream-report", _run_stream_report)
    _add_date_args(subparser)
    _add_batch_size_arg(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in catalog.queries().items():
            print(f"{name}: {query.__doc__}")
        return
    if getattr(args, "since", None) and args.since > args.as_of:
        parser.error("--since is after --as-of")
    spark = build_session(args.master)
    try:
        require_path(spark, args.data)
        args.run(spark, args)
    except (FileNotFoundError, SchemaMismatch, curate.UnreadableSnapshotError) as exc:
        parser.exit(1, f"foliotrail: {exc}\n")
