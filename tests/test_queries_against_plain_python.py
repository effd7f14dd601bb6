"""Compare the HTML and CSV queries with a reference implementation that parses each file with the standard library."""

import csv
import io
from collections import defaultdict
from decimal import Decimal
from itertools import product
from operator import itemgetter

import duckdb
import pytest

from foliotrail import feeds
from foliotrail.conventions import ARCHIVE_KEY, SNAPSHOT_KEY
from foliotrail.jobs.installations import migrate
from foliotrail.jobs.report import outbox_table
from foliotrail.plans import AS_OF, INCEPTION
from tests.support import plain
from tests.support.builders import make_arrow_table, read_records
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from tests.support.prefetch import run_queries

CURATE_QUERIES = {
    "curate_market_data": feeds.MARKET_DATA,
    "curate_summary": feeds.SUMMARY,
    "curate_loan_details": feeds.LOAN_DETAILS,
    "curate_transactions": feeds.TRANSACTIONS,
    "curate_interest": feeds.INTEREST,
    "curate_broker_holdings": feeds.BROKER_HOLDINGS,
}
OTHER_QUERIES = """
    weekday_run stream_daily_report curated_upsert curate_all_feeds stream_curate_feeds report_from_curated_files
    capture_lender_pages stream_capture_lender_pages element_by_id incomplete_lender_runs html_table_cells
    snapshot_quarantine header_drift footer_reconciliation curated_scan curated_csv_import curate_to_csv_files
    loan_statement_run
""".split()


@pytest.fixture(scope="module")
def result(spark, data_dir):
    futures = run_queries(spark, data_dir, [*OTHER_QUERIES, *CURATE_QUERIES])
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def archive(data_dir):
    return read_records(data_dir, "raw_snapshots")


@pytest.fixture(scope="module")
def pages(data_dir):
    return read_records(data_dir, "lender_pages")


@pytest.fixture(scope="module")
def files(data_dir):
    return read_records(data_dir, "curated_files")


def test_extracts_fragments_from_every_page(result, pages):
    fragments_by_run = plain.group_fragments_by_run(pages)
    assert_rows_equal(
        result("element_by_id"),
        [
            (*run, *fragment)
            for run in fragments_by_run
            for fragment in fragments_by_run[run].items()
        ],
    )


def test_incomplete_runs_list_missing_feeds(result, pages):
    missing_feeds_per_run = [
        (
            *run,
            ",".join(
                sorted(
                    feed.name
                    for feed in feeds.LENDER_FEEDS
                    if not fragments.get(feed.name)
                )
            ),
        )
        for run, fragments in plain.group_fragments_by_run(pages).items()
    ]
    actual = rows(
        result("incomplete_lender_runs"), "portfolio_id", "captured_at", "missing_feeds"
    )
    assert_rows_equal(actual, [run for run in missing_feeds_per_run if run[-1]])


@pytest.mark.parametrize(
    "name", ["capture_lender_pages", "stream_capture_lender_pages"]
)
def test_archived_fragments_match_reference(result, pages, name):
    assert_rows_equal(
        result(name),
        plain.select_columns(
            plain.build_lender_captures(pages), [*ARCHIVE_KEY, "file_date", "payload"]
        ),
    )


def test_html_table_cells_match_reference(result, archive):
    expected = [
        (
            *(snapshot[key] for key in ARCHIVE_KEY),
            snapshot["file_date"],
            row_no,
            column,
            (header or {}).get(column),
            text,
        )
        for feed in feeds.LENDER_FEEDS
        for snapshot, header, table in plain.parse_snapshot_tables(archive, feed)
        for row_no, row in enumerate(table, 1)
        for column, text in row.items()
    ]
    assert_rows_equal(result("html_table_cells"), expected)


@pytest.mark.parametrize("name", CURATE_QUERIES)
def test_curated_lines_match_reference(result, archive, name):
    feed = CURATE_QUERIES[name]
    assert_rows_equal(
        result(name),
        plain.select_columns(plain.curate_feed(archive, feed), feed.schema.names),
    )


@pytest.mark.parametrize("name", ["curate_all_feeds", "stream_curate_feeds"])
def test_manifest_matches_reference(result, archive, name):
    assert_rows_equal(
        result(name),
        plain.build_manifest(
            {feed: plain.curate_feed(archive, feed) for feed in feeds.LENDER_FEEDS}
        ),
    )


def test_market_data_upsert_matches_reference(result, archive, data_dir):
    lines = plain.upsert_snapshots(
        read_records(data_dir, "market_data"),
        plain.curate_feed(archive, feeds.MARKET_DATA),
    )
    assert_rows_equal(
        result("curated_upsert"),
        plain.select_columns(lines, [*feeds.MARKET_DATA.schema.names, "origin"]),
    )


def _detect_snapshot_error(snapshot: dict) -> tuple[str, int] | None:
    feed = plain.FEEDS_BY_NAME.get(snapshot["feed"])
    if not feed or not snapshot["file_date"]:
        return "bad_name" if feed else "unknown_feed", 0
    if not snapshot["payload"]:
        return "empty", 0
    if feed.is_html and not plain.curate_feed([snapshot], feed, keep_footer=True):
        return "no_table", 0
    bad_cells = sum(line["bad_cells"] for line in plain.curate_feed([snapshot], feed))
    return ("bad_number", bad_cells) if bad_cells else None


def test_quarantine_matches_reference(result, archive):
    expected = [
        (*(snapshot[key] for key in ARCHIVE_KEY), *_detect_snapshot_error(snapshot))
        for snapshot in plain.deduplicate_and_date_snapshots(archive)
        if _detect_snapshot_error(snapshot)
    ]
    assert_rows_equal(result("snapshot_quarantine"), expected)


def test_header_drift_matches_reference(result, archive):
    expected = []
    for feed in feeds.ALL_FEEDS:
        snapshots_by_layout = defaultdict(list)
        for snapshot, header, table in plain.parse_snapshot_tables(archive, feed):
            if header and table:
                snapshots_by_layout[
                    "|".join(header[column] or "" for column in sorted(header))
                ].append(snapshot)
        for rank, layout in enumerate(
            sorted(
                snapshots_by_layout,
                key=lambda layout: (-len(snapshots_by_layout[layout]), layout),
            )
        ):
            portfolios, dates = zip(
                *plain.select_columns(
                    snapshots_by_layout[layout], ["portfolio_id", "file_date"]
                )
            )
            expected.append(
                (
                    feed.name,
                    layout,
                    len(dates),
                    len(set(portfolios)),
                    min(dates),
                    max(dates),
                    rank == 0,
                )
            )
    assert_rows_equal(result("header_drift"), expected)


def test_footer_reconciliation_matches_reference(result, archive):
    values_by_snapshot = defaultdict(list)
    for line in plain.curate_feed(archive, feeds.MARKET_DATA, keep_footer=True):
        values_by_snapshot[tuple(line[key] for key in SNAPSHOT_KEY)].append(
            line["market_value"]
        )
    expected = []
    for key, (*line_values, footer) in values_by_snapshot.items():
        total = sum(filter(None, line_values))
        status = (
            "unreadable" if footer is None else "ok" if footer == total else "mismatch"
        )
        expected.append((*key, len(line_values), total, footer, status))
    assert_rows_equal(result("footer_reconciliation"), expected)


def _import_dated_lines(files: list[dict], feed: feeds.Feed) -> list[dict]:
    return [
        line for line in plain.import_history_files(files, feed) if line["file_date"]
    ]


def test_history_file_lines_match_reference(result, files):
    actual = result("curated_scan")
    assert_rows_equal(
        actual,
        plain.select_columns(
            _import_dated_lines(files, feeds.MARKET_DATA), actual.column_names
        ),
    )


def test_history_file_manifest_matches_reference(result, files):
    manifest = plain.build_manifest(
        {feed: _import_dated_lines(files, feed) for feed in feeds.LENDER_FEEDS}
    )
    assert_rows_equal(
        result("curated_csv_import"), [(*entry[:3], *entry[4:]) for entry in manifest]
    )


def _build_lines_by_feed(files: list[dict], archive: list[dict]) -> dict:
    portfolio_ids = {file["portfolio_id"] for file in files}
    broker_lines = [
        line
        for line in plain.curate_feed(archive, feeds.BROKER_HOLDINGS)
        if line["portfolio_id"] in portfolio_ids
    ]
    return {
        **{feed: _import_dated_lines(files, feed) for feed in feeds.LENDER_FEEDS},
        feeds.BROKER_HOLDINGS: broker_lines,
    }


def _keep_latest_market_capture(tables: dict) -> dict:
    latest_lines = {
        (line["portfolio_id"], line["file_date"], line["code"]): line
        for line in tables[feeds.MARKET_DATA]
    }
    return {**tables, feeds.MARKET_DATA: list(latest_lines.values())}


def test_report_from_history_files_matches_reference(result, files, archive):
    expected = plain.run_report_sql(
        _keep_latest_market_capture(_build_lines_by_feed(files, archive))
    )
    assert_rows_equal(result("report_from_curated_files"), expected)


def test_migration_report_and_reconciliation_match_reference(spark, odd_dir, tmp_path):
    files = read_records(odd_dir, "curated_files")
    archive = read_records(odd_dir, "raw_snapshots")
    tables = _build_lines_by_feed(files, archive)
    lines_by_portfolio_date = defaultdict(lambda: defaultdict(list))
    input_files = [
        (record, "transformed", record["file_name"])
        for record in files
        if record["payload"]
    ]
    input_files += [
        (record, record["feed"], record["snapshot_name"])
        for record in tables[feeds.BROKER_HOLDINGS]
    ]
    for record, folder, name in input_files:
        path = tmp_path / f"in/portfolio_id={record['portfolio_id']}" / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(record["payload"].encode())
    reconciled_df = migrate(spark, f"{tmp_path}/in", str(tmp_path), AS_OF, INCEPTION)
    assert_rows_equal(
        outbox_table(spark, f"{tmp_path}/outbox").read(),
        plain.run_report_sql(_keep_latest_market_capture(tables)),
    )

    for feed, lines in tables.items():
        for line in lines:
            if (
                line.get("units") != 0
                and line.get("measure_name", "Loan Value") == "Loan Value"
            ):
                lines_by_portfolio_date[line["portfolio_id"], line["file_date"]][
                    feed
                ].append(line)
    history = plain.run_report_sql(
        _keep_latest_market_capture(tables), "portfolio_history"
    )
    equities = {
        row[:2]: row[2] for row in rows(history, "portfolio_id", "file_date", "equity")
    }
    expected = []
    for key, lines_by_feed in lines_by_portfolio_date.items():
        holding_feeds = [
            feed
            for feed in (feeds.MARKET_DATA, feeds.BROKER_HOLDINGS)
            if lines_by_feed[feed]
        ]
        value_loan_pairs = [
            (
                sum(line["market_value"] or 0 for line in lines_by_feed[feed]),
                plain.parse_money(loan_text) if feed.is_html else 0,
            )
            for feed, loan_text in product(
                holding_feeds,
                map(itemgetter("measure_value"), lines_by_feed[feeds.SUMMARY]),
            )
        ]
        legacy_equity = sum(
            value - loan for value, loan in value_loan_pairs if loan is not None
        ) * max(len(lines_by_feed[feeds.LOAN_DETAILS]), 1)
        if value_loan_pairs:
            expected.append(
                (
                    *key,
                    equities.get(key),
                    legacy_equity,
                    legacy_equity - equities[key] if key in equities else None,
                )
            )
    assert any(row[-1] for row in expected)
    assert_rows_equal(reconciled_df, expected)


def _format_csv_value(value: object) -> object:
    if not isinstance(value, Decimal):
        return value
    return f"{int(value)}.0" if value == int(value) else f"{value:f}".rstrip("0")


def test_history_files_written_from_archive_match_reference(result, archive):
    tables = {feed: plain.curate_feed(archive, feed) for feed in feeds.LENDER_FEEDS}
    expected = []
    for portfolio, feed in product(
        {line["portfolio_id"] for lines in tables.values() for line in lines}, tables
    ):
        portfolio_lines = [
            line for line in tables[feed] if line["portfolio_id"] == portfolio
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(
            ["", *(field.header for field in feed.source_fields), "File Date"]
        )
        for index, line in enumerate(
            sorted(portfolio_lines, key=itemgetter("snapshot_name", "row_no"))
        ):
            values = (
                _format_csv_value(line[field.column]) for field in feed.source_fields
            )
            writer.writerow([index, *values, line["file_date"]])
        expected += [
            (portfolio, f"{feed.table}.csv", *numbered_line)
            for numbered_line in enumerate(buffer.getvalue().split("\n")[:-1], 1)
        ]
    assert_rows_equal(result("curate_to_csv_files"), expected)


def test_loan_statement_matches_reference(result, archive, pages, data_dir):
    all_snapshots = [*archive, *plain.build_lender_captures(pages)]
    monthly_totals = defaultdict(lambda: [0, 0, 0, None, None])
    postings, interest = (
        [
            line
            for line in plain.upsert_snapshots(
                read_records(data_dir, feed.history),
                plain.curate_feed(all_snapshots, feed),
            )
            if line["file_date"] <= AS_OF
        ]
        for feed in (feeds.TRANSACTIONS, feeds.INTEREST)
    )
    connection = duckdb.connect().register(
        "loan_transactions", make_arrow_table(feeds.TRANSACTIONS.schema, postings)
    )
    for entry in run_reference_sql(connection, "transaction_ledger").to_pylist():
        totals = monthly_totals[
            entry["portfolio_id"],
            (entry["posted_on"] or entry["first_seen"]).replace(day=1),
        ]
        for index, amount in enumerate([1, entry["debit_amount"], entry["credit"]]):
            totals[index] += entry["copies"] * (amount or 0)
    for line in sorted(
        interest,
        key=lambda line: (line["file_date"], line["snapshot_name"], -line["row_no"]),
    ):
        totals = monthly_totals[line["portfolio_id"], line["file_date"].replace(day=1)]
        for index, column in enumerate(["interest_charged", "interest_earned"], 3):
            totals[index] = totals[index] if line[column] is None else line[column]
    assert_rows_equal(
        result("loan_statement_run"),
        [(*key, *values) for key, values in monthly_totals.items()],
    )


def test_streaming_report_matches_reference(result, archive):
    tables = {feed: plain.curate_feed(archive, feed) for feed in feeds.REPORT_FEEDS}
    assert_rows_equal(result("stream_daily_report"), plain.run_report_sql(tables))


def test_weekday_run_matches_reference(result, archive, pages, data_dir):
    downloads = run_reference_sql(
        connect_duckdb(data_dir), "capture_broker_downloads"
    ).to_pylist()
    all_snapshots = [*archive, *plain.build_lender_captures(pages), *downloads]
    tables = {
        feed: plain.upsert_snapshots(
            read_records(data_dir, feed.history), plain.curate_feed(all_snapshots, feed)
        )
        for feed in feeds.REPORT_FEEDS
    }
    assert_rows_equal(result("weekday_run"), plain.run_report_sql(tables))
