"""Tests for batch job output and rerun behaviour. Malformed input is synthetic."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from foliotrail import feeds
from foliotrail.conventions import LINE_KEY
from foliotrail.jobs import capture, curate, exchange, weekday
from foliotrail.jobs.periods import merge_holding_periods
from foliotrail.jobs.report import outbox_table, publish_reports
from foliotrail.operators.archive_checks import inspect
from foliotrail.operators.statements import Statements
from foliotrail.sources.stored import StoredTable
from foliotrail.sources.tables import SchemaMismatch, read_table
from tests.support.builders import (
    make_dataframe,
    make_html_table,
    make_statement_line,
    make_loan_line,
    make_snapshot_name,
    make_snapshot,
    make_statements,
    write_tables,
)
from tests.support.compare import rows

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2022, 9, day) for day in range(12, 16))
MARKET = feeds.MARKET_DATA


def stop(*_):
    raise InterruptedError


def make_holdings_html(*values: object, attributes: str = "") -> str:
    lines = [["AAA", value] for value in values]
    return make_html_table(
        ["Code", "Market Value"], *lines, ["Total", ""], attributes=attributes
    )


def make_lender_run(second: int, market_value: str) -> list[dict]:
    pages = {
        "overview": make_holdings_html(market_value, attributes=" id=market-data")
        + make_html_table(None, ["Loan Value", "$1"], attributes=" id=current-data"),
        "transactions": "<p id=transaction-list></p>",
        "loan_details": make_html_table(
            ["Interest Rate"], ["5%"], attributes=" id=loan-control"
        ),
        "interest": "<p id=interest></p>",
    }
    run_key = {
        "portfolio_id": 1,
        "captured_at": datetime(2022, 9, 12, 6, 30, second, tzinfo=UTC),
    }
    return [
        {**run_key, "page_kind": kind, "html": html} for kind, html in pages.items()
    ]


def make_download(minute: int, file_name: str, payload: bytes | None) -> dict:
    captured_at = datetime(2022, 9, 12, 6, minute, tzinfo=UTC)
    return {
        "portfolio_id": 1,
        "captured_at": captured_at,
        "file_name": file_name,
        "payload": payload,
    }


def test_lender_capture_keeps_latest_complete_run_regardless_of_arrival_order(
    spark, tmp_path
):
    for pages in (
        make_lender_run(10, "$1"),
        make_lender_run(30, "$3"),
        make_lender_run(20, "$2") + make_lender_run(50, "$5")[1:],
    ):
        capture.capture_lender_pages(
            make_dataframe(spark, "lender_pages", pages), str(tmp_path)
        )
    archived = dict(
        rows(capture.read_lender_snapshots(spark, str(tmp_path)), "feed", "payload")
    )
    assert capture.raw_archive(spark, str(tmp_path)).read().count() == 5
    assert "$3" in archived[MARKET.name]
    incomplete_df = spark.read.parquet(str(tmp_path / "incomplete_lender_runs"))
    assert rows(incomplete_df, "missing_feeds") == [
        ("market-data-html-raw,summary-data-html-raw",)
    ]


def test_next_capture_recovers_interrupted_snapshot_replacement(
    spark, tmp_path, monkeypatch
):
    def run_capture(second: int) -> None:
        capture.capture_lender_pages(
            make_dataframe(
                spark, "lender_pages", make_lender_run(second, f"${second}")
            ),
            str(tmp_path),
        )

    run_capture(10)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "_publish", stop)
        run_capture(30)
    run_capture(20)
    archived = rows(
        capture.read_lender_snapshots(spark, str(tmp_path)), "feed", "payload"
    )
    assert len(archived) == 5 and "$30" in dict(archived)[MARKET.name]


def test_broker_capture_preserves_bytes_records_failures_and_is_idempotent(
    spark, tmp_path
):
    text = "\N{BYTE ORDER MARK}Code\r\nÉ\r\n"
    downloads = [
        make_download(1, "StockHoldings-1.csv", b"older"),
        make_download(1, "StockHoldings-2.csv", text.encode()),
        make_download(2, "stockholdings-1.csv", b"wrong case"),
        make_download(3, "StockHoldings-1.csv", b"does not stand in"),
        make_download(3, "StockHoldings-2.csv", b"\xff"),
        make_download(4, "StockHoldings-1.csv", None),
    ]
    for _ in range(2):
        capture.capture_broker_downloads(
            make_dataframe(spark, "broker_downloads", downloads),
            str(tmp_path),
            zone="UTC",
        )
    archived_df = capture.read_broker_snapshots(spark, str(tmp_path))
    assert rows(archived_df, "snapshot_name", "payload") == [
        ("2022-09-12--06-01-AM.csv", text)
    ]
    failed_runs = rows(
        spark.read.parquet(str(tmp_path / "failed_broker_runs")),
        "captured_at",
        "reason",
    )
    assert [reason for _, reason in failed_runs] == [
        "no_holdings_file",
        "not_utf8",
        "no_payload",
    ]


@pytest.mark.parametrize(
    ("folder", "portfolio"), [("portfolio_id=4000000017", 4000000017), ("", 0)]
)
def test_land_feed_folder_is_idempotent_and_preserves_content(
    spark, tmp_path, folder, portfolio
):
    valid_files = {
        "2022-09-12 a.gz": "\N{BYTE ORDER MARK}a\r\n\nÉ\n",
        "2030-01-01.txt": "b",
    }
    source_dir = tmp_path / "files" / MARKET.name / folder
    source_dir.mkdir(parents=True)
    for name, text in {
        **valid_files,
        "copy of 2022-09-12.txt": "x",
        "2022-02-30.txt": "x",
    }.items():
        (source_dir / name).write_bytes(text.encode())
    for _ in range(2):
        landed_df = capture.land_feed_folder(
            spark, str(tmp_path / "files"), MARKET.name, str(tmp_path / "archive")
        )
    assert rows(landed_df, "portfolio_id", "snapshot_name", "payload") == [
        (portfolio, *file) for file in valid_files.items()
    ]


def test_batched_listing_lands_all_files_and_reports_corrupt_files(spark, tmp_path):
    for portfolio, content in enumerate([b"fine", b"", b"caf\xe9"]):
        source_dir = tmp_path / "a+b [1]" / MARKET.name / f"portfolio_id={portfolio}"
        source_dir.mkdir(parents=True)
        (source_dir / "2022-09-12 1+1%.txt").write_bytes(content)
    root = f"{tmp_path}/a+b [1]"
    landed_df = capture.land_feed_folder(
        spark, root, MARKET.name, str(tmp_path), portfolios_per_listing=2
    )
    assert rows(landed_df, "portfolio_id", "payload") == [
        (0, "fine"),
        (1, ""),
        (2, "caf\N{REPLACEMENT CHARACTER}"),
    ]
    assert rows(
        capture.corrupt_files_table(spark, str(tmp_path)).read(),
        "snapshot_name",
        "reason",
        "damaged",
    ) == [
        ("2022-09-12 1+1%.txt", "empty", None),
        ("2022-09-12 1+1%.txt", "not_utf8", b"caf\xe9"),
    ]


@pytest.mark.parametrize(
    ("payload", "reason"),
    [(make_holdings_html("(5)"), "bad_number"), ("<p></p>", "no_table")],
)
def test_strict_mode_raises_before_writing(spark, tmp_path, payload, reason):
    archive_df = make_dataframe(
        spark,
        "raw_snapshots",
        [make_snapshot(MARKET.name, make_snapshot_name(MONDAY), payload)],
    )
    with pytest.raises(curate.UnreadableSnapshotError, match=reason):
        curate.curate_archive(archive_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_curate_overwrites_tables_and_quarantines_invalid_snapshots(spark, tmp_path):
    old_snapshots = [
        make_snapshot(
            MARKET.name, make_snapshot_name(MONDAY), make_holdings_html("$1")
        ),
        make_snapshot("stray", make_snapshot_name(MONDAY), "x"),
    ]
    new_snapshots = [
        make_snapshot(
            MARKET.name, make_snapshot_name(TUESDAY), make_holdings_html("$2", "--")
        )
    ]
    curate.curate_archive(
        make_dataframe(spark, "raw_snapshots", old_snapshots),
        str(tmp_path),
        strict=True,
    )
    manifest_df = curate.curate_archive(
        make_dataframe(spark, "raw_snapshots", new_snapshots * 2), str(tmp_path)
    )
    assert rows(manifest_df) == [("marketdata", 1, TUESDAY, 1, 2, 2)]
    quarantine_df = curate.quarantine_table(spark, str(tmp_path)).read()
    assert rows(quarantine_df, "reason", "bad_cells", "payload") == [
        ("bad_number", 1, new_snapshots[0]["payload"])
    ]


def test_merge_snapshots_is_idempotent(spark, tmp_path):
    history = [
        make_statement_line(MONDAY, row_no=1),
        make_statement_line(MONDAY, row_no=2),
        make_statement_line(MONDAY, portfolio_id=2),
        make_statement_line(TUESDAY),
    ]
    history.append(make_statement_line(THURSDAY, file_date=TUESDAY))
    incoming = [
        make_snapshot(
            MARKET.name, make_snapshot_name(THURSDAY), make_holdings_html("$8")
        ),
        make_snapshot(
            MARKET.name, make_snapshot_name(MONDAY), make_holdings_html("$7")
        ),
        make_snapshot(MARKET.name, make_snapshot_name(TUESDAY), make_holdings_html()),
        make_snapshot(
            MARKET.name, make_snapshot_name(WEDNESDAY), make_holdings_html("$9")
        ),
    ]
    curate.load_history(
        make_dataframe(spark, "market_data", history), str(tmp_path), MARKET
    )
    for _ in range(2):
        merged_df = curate.merge_snapshots(
            make_dataframe(spark, "raw_snapshots", incoming), str(tmp_path), MARKET
        )
        assert rows(
            merged_df, "portfolio_id", "file_date", "market_value", "origin"
        ) == [
            (1, MONDAY, 7, "replaced"),
            (1, TUESDAY, None, "kept"),
            (1, WEDNESDAY, 9, "inserted"),
            (1, THURSDAY, 8, "replaced"),
            (2, MONDAY, None, "kept"),
        ]


def test_report_rerun_overwrites_only_requested_date(spark, tmp_path):
    statements = make_statements(
        spark,
        summary_data=[
            make_loan_line(MONDAY, "$1", portfolio_id=portfolio) for portfolio in (1, 2)
        ],
    )
    publish_reports(statements, str(tmp_path), [MONDAY, TUESDAY], MONDAY)
    publish_reports(
        statements.where(col("portfolio_id") == 2), str(tmp_path), [TUESDAY], MONDAY
    )
    messages_df = outbox_table(spark, str(tmp_path)).read()
    assert rows(messages_df, "as_of", "portfolio_id") == [
        (MONDAY, 1),
        (MONDAY, 2),
        (TUESDAY, 2),
    ]


def test_report_rejects_input_schema_drift(spark, tmp_path):
    drifted = Statements(
        lambda name: make_dataframe(spark, name, [])
        .withColumn("row_no", lit("1"))
        .drop("code")
    )
    with pytest.raises(
        SchemaMismatch, match="row_no should be int but is string; code .* is missing"
    ):
        publish_reports(drifted, str(tmp_path), [MONDAY], MONDAY)


def test_weekday_run_restarted_after_curation_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    download = make_download(30, "StockHoldings-1.csv", b"Code,Value AUD\nBBB,20")
    stale_snapshot = make_snapshot(
        MARKET.name, make_snapshot_name(MONDAY, "16-30-PM"), make_holdings_html("$7")
    )
    data_dir = write_tables(
        tmp_path / "in",
        lender_pages=make_lender_run(0, "$101"),
        broker_downloads=[download],
        raw_snapshots=[stale_snapshot, make_snapshot("stray", "undated", "text")],
        market_data=[
            make_statement_line(MONDAY, clock="16-30-PM", row_no=2, market_value=9)
        ],
    )
    root = str(tmp_path / "out")
    run_job = partial(
        weekday.run_weekday,
        spark,
        partial(read_table, spark, data_dir),
        root,
        MONDAY,
        MONDAY,
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(weekday, "publish_reports", stop)
        run_job()
    [(body,)] = rows(run_job(), "body")
    assert "NAB Equity:  $100\n" in body and "Total Equity:  $120\n" in body
    assert capture.raw_archive(spark, f"{root}/archive").read().count() == 6
    assert capture.stray_snapshots(spark, f"{root}/archive").read().count() == 1
    assert curate.curated_table(spark, f"{root}/curated", MARKET).read().count() == 1


def test_incremental_weekday_run_parses_and_rewrites_only_changed_data(
    spark, tmp_path, monkeypatch
):
    parsed_counts = []

    def counting_inspect(snapshots_df, selected_feeds):
        parsed_counts.append(snapshots_df.count())
        return inspect(snapshots_df, selected_feeds)

    def run_job(name: str, **tables) -> set:
        read_input = partial(read_table, spark, write_tables(tmp_path / name, **tables))
        weekday.run_weekday(spark, read_input, str(tmp_path), THURSDAY, MONDAY)
        return set(tmp_path.glob(f"curated/marketdata/file_date={TUESDAY}/*.parquet"))

    monkeypatch.setattr(weekday, "inspect", counting_inspect)
    malformed = make_snapshot(
        MARKET.name, make_snapshot_name(MONDAY, "16-30-PM"), make_holdings_html("--")
    )
    interest = make_snapshot(
        feeds.INTEREST.name,
        make_snapshot_name(MONDAY),
        make_html_table(["Interest Charged"], ["$3"]),
    )
    unchanged = make_statement_line(TUESDAY, market_value=2)
    deleted = make_statement_line(THURSDAY, market_value=4)
    original = make_statement_line(WEDNESDAY, market_value=3)
    corrected = make_statement_line(
        WEDNESDAY, market_value=30, loaded_at=datetime.now(UTC)
    )
    files_before = run_job(
        "first",
        raw_snapshots=[malformed, interest],
        market_data=[unchanged, original, deleted],
    )
    files_after = run_job(
        "second",
        lender_pages=make_lender_run(0, "$1"),
        market_data=[unchanged, corrected],
    )
    assert files_before and files_after == files_before and parsed_counts == [2, 5]
    merged_df = read_table(spark, f"{tmp_path}/curated", "market_data")
    assert rows(merged_df, "file_date", "market_value") == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (WEDNESDAY, 30),
    ]
    assert rows(
        read_table(spark, str(tmp_path), "interest_data"), "interest_charged"
    ) == [(3,)]
    quarantined = rows(
        curate.quarantine_table(spark, f"{tmp_path}/curated").read(), "feed", "reason"
    )
    assert quarantined == [
        (feeds.INTEREST.name, "no_table"),
        (feeds.TRANSACTIONS.name, "no_table"),
    ]


def test_incremental_report_matches_full_rebuild_without_reading_old_lines(
    spark, tmp_path
):
    today = MONDAY + timedelta(28)
    days = [MONDAY, TUESDAY, today - timedelta(3), today]
    initial_lines = [
        make_statement_line(MONDAY, code="AAA", units=1),
        make_statement_line(TUESDAY, code="AAA", units=2),
        make_statement_line(days[2], code="BBB", units=5),
    ]
    # A late-arriving snapshot supersedes Tuesday's AAA row, so today's repurchase is compared with Monday's holding.
    new_lines = [
        make_statement_line(TUESDAY, clock="23-00-PM", code="CCC", market_value=7),
        make_statement_line(today, code="AAA", units=10),
    ]
    loans = [make_loan_line(day, f"${amount}") for amount, day in enumerate(days)]

    def run_job(data_dir: str, read_input=read_table):
        return rows(
            weekday.run_weekday(
                spark,
                partial(read_input, spark, data_dir),
                f"{tmp_path}/out",
                today,
                MONDAY,
            )
        )

    run_job(
        write_tables(
            tmp_path / "first", market_data=initial_lines, summary_data=loans[:3]
        )
    )
    data_dir = write_tables(
        tmp_path / "second", market_data=initial_lines + new_lines, summary_data=loans
    )
    messages = run_job(data_dir)
    assert "AAA:  10 (+9)" in messages[0][-1]
    assert messages == rows(
        publish_reports(
            Statements.read(spark, data_dir), f"{tmp_path}/full", [today], MONDAY
        )
    )

    def read_keys_only(*args):
        df = read_table(*args)
        return df.select(*LINE_KEY, "loaded_at") if "loaded_at" in df.columns else df

    for file in tmp_path.glob("out/curated/*data/file_date=2022-09-*/*.parquet"):
        file.write_bytes(b"deliberately corrupted, to show that it is not read")
    assert run_job(data_dir, read_keys_only) == messages


def test_import_rejects_lines_with_invalid_dates(spark, tmp_path):
    text = ",Interest Charged,Interest Earned,File Date\n0,1.5,0,2022-09-12\n1,2.5,0,soon\n"
    files_df = make_dataframe(
        spark,
        "curated_files",
        [{"portfolio_id": 1, "file_name": "interest.csv", "payload": text}],
    )
    assert rows(exchange.import_history_files(files_df, str(tmp_path))) == [
        ("interest", 1, MONDAY, 1, 1.5)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert rows(rejected_df, "row_no", "fields") == [(2, ["1", "2.5", "0", "soon"])]


def test_export_overwrites_previous_output_and_uses_legacy_header(spark, tmp_path):
    for portfolio in (1, 2):
        lines = [
            make_statement_line(
                MONDAY, portfolio, code="AAA", security_name=' "A",\r\nB ', units=3
            )
        ]
        exchange.export_history_files(
            make_dataframe(spark, "market_data", lines), str(tmp_path)
        )
    [file] = tmp_path.glob("marketdata/*/*.csv")
    assert file.parent.name == "portfolio_id=2"
    with file.open(newline="") as handle:
        assert (
            next(handle)
            == ",Code,Security Name,Units,Price,Market Value,Security Ratio,Security Value,File Date\n"
        )
        assert list(csv.reader(handle)) == [
            ["0", "AAA", ' "A",\r\nB ', "3.0000", "", "", "", "", "2022-09-12"]
        ]


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = 'a ,"\\\r\n\t#\0\N{BYTE ORDER MARK}'
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(special_chars, repeat=size)
    ]
    lines = [
        make_statement_line(MONDAY, row_no=row_no, code=text)
        for row_no, text in enumerate(texts)
    ]
    exchange.export_history_files(
        make_dataframe(spark, "market_data", lines), str(tmp_path)
    )
    assert rows(
        exchange.read_export(spark, str(tmp_path)).select("line_index", "code")
    ) == list(enumerate(texts))
    files = [
        io.StringIO(file.read_bytes().decode(), newline="")
        for file in tmp_path.glob("marketdata/*/*.csv")
    ]
    assert rows(
        (int(row[""]), row["Code"]) for file in files for row in csv.DictReader(file)
    ) == list(enumerate(texts))


def test_late_arriving_lines_split_and_correct_holding_periods(spark, tmp_path):
    initial_lines = [
        make_statement_line(day, code="AAA", units=10) for day in (MONDAY, WEDNESDAY)
    ] + [make_statement_line(THURSDAY, code="BBB", units=1)]
    late_lines = [
        make_statement_line(TUESDAY, code="AAA", units=4),
        make_statement_line(THURSDAY, clock="23-00-PM", code="AAA", units=10),
    ]
    initial_df, late_df, combined_df = (
        make_statements(spark, market_data=lines).holdings()
        for lines in (initial_lines, late_lines, initial_lines + late_lines)
    )
    merge_holding_periods(initial_df, initial_df, str(tmp_path))
    for _ in range(2):
        assert rows(
            merge_holding_periods(late_df, combined_df, str(tmp_path)),
            "code",
            "valid_from",
            "valid_to",
            "units",
        ) == [
            ("AAA", MONDAY, TUESDAY, 10),
            ("AAA", TUESDAY, WEDNESDAY, 4),
            ("AAA", WEDNESDAY, None, 10),
        ]


def test_incremental_load_does_not_rewrite_other_portfolios_or_unchanged_periods(
    spark, tmp_path
):
    initial_lines = [
        make_statement_line(MONDAY, portfolio, code="AAA", units=1)
        for portfolio in (1, 2)
    ]
    new_lines = [make_statement_line(TUESDAY, code="AAA", units=1)]
    initial_df, new_df, combined_df = (
        make_statements(spark, market_data=lines).holdings()
        for lines in (initial_lines, new_lines, initial_lines + new_lines)
    )
    merge_holding_periods(initial_df, initial_df, str(tmp_path))
    files_before = set(tmp_path.glob("*/*.parquet"))
    assert merge_holding_periods(new_df, combined_df, str(tmp_path)).count() == 2
    assert set(tmp_path.glob("*/*.parquet")) == files_before
