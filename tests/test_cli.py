from datetime import date

import pytest

from foliotrail import cli
from foliotrail.feeds import LENDER_FEEDS, MARKET_DATA, SUMMARY
from foliotrail.jobs.report import outbox_table
from foliotrail.plans.catalog import queries
from tests.support.builders import (
    append_stream_file,
    make_html_table,
    make_statement_line,
    make_loan_line,
    make_snapshot_name,
    make_snapshot,
    write_tables,
)
from tests.support.compare import rows

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 9, day) for day in range(12, 15))


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_backfill_skips_weekends(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", summary_data=[make_loan_line(MONDAY, "$1")]
    )
    outbox_dir = str(tmp_path / "outbox")
    date_args = [
        "--since",
        "2022-09-16",
        "--as-of",
        "2022-09-19",
        "--inception",
        "2022-09-12",
    ]
    cli.main(["report", "--data", data_dir, "--out", outbox_dir, *date_args])
    assert rows(outbox_table(spark, outbox_dir).read(), "as_of") == [
        (date(2022, 9, 16),),
        (date(2022, 9, 19),),
    ]


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("curate --from-archive", ""),
        ("stream ledger", ""),
        ("land", "mistyped"),
        ("land", ""),
        ("import-csv --from-files", ""),
        ("migrate --inception 2022-09-12", ""),
    ],
)
def test_missing_input_fails_before_writing(spark, tmp_path, capsys, command, folder):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                *command.split(),
                "--data",
                str(tmp_path / folder),
                "--out",
                str(tmp_path / "out"),
            ]
        )
    assert "no such input" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_all_five_tables_round_trip_through_csv(spark, tmp_path):
    values = {
        "market_data": {"code": "AAA", "market_value": 5},
        "summary_data": {"measure_name": "Loan Value", "measure_value": "$1,000.00"},
        "loan_details": {"interest_rate": "5.75%", "repayments_remaining": 118},
        "loan_transactions": {"details": 'Fee, "late"', "debit": "$1.00", "credit": 2},
        "interest_data": {"interest_charged": 3},
    }
    data_dir = write_tables(
        tmp_path / "in",
        **{table: [make_statement_line(MONDAY, **values[table])] for table in values},
    )
    cli.main(["export-csv", "--data", data_dir, "--out", f"{tmp_path}/export"])
    (tmp_path / "files").mkdir()
    for feed in LENDER_FEEDS:
        [file] = tmp_path.glob(f"export/{feed.table}/*/*.csv")
        (tmp_path / "files" / f"{feed.table}.csv").write_bytes(file.read_bytes())
    cli.main(
        [
            "import-csv",
            "--from-files",
            "--data",
            f"{tmp_path}/files",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    for feed in LENDER_FEEDS:
        expected = {"file_date": MONDAY, **values[feed.history]}
        assert rows(spark.read.parquet(f"{tmp_path}/out/{feed.table}"), *expected) == [
            tuple(expected.values())
        ]


def test_import_preserves_row_order_across_part_files(spark, tmp_path):
    partition_dir = tmp_path / "export/interest/portfolio_id=7"
    partition_dir.mkdir(parents=True)
    for index in range(2):
        (partition_dir / f"part-{index}.csv").write_text(
            f",Interest Charged,File Date\n{index},{index + 5},2022-09-12\n"
        )
    cli.main(
        [
            "import-csv",
            "--from-files",
            "--data",
            f"{tmp_path}/export",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    imported_df = spark.read.parquet(f"{tmp_path}/out/interest")
    assert rows(imported_df, "portfolio_id", "row_no", "interest_charged") == [
        (7, 1, 5),
        (7, 2, 6),
    ]


def test_accepts_curated_store_or_csv_directory_as_input(spark, tmp_path):
    archive = [
        make_snapshot(
            MARKET_DATA.name,
            make_snapshot_name(MONDAY),
            make_html_table(["Code", "Market Value"], ["AAA", "$9"], ["Total"]),
        ),
        make_snapshot(
            SUMMARY.name,
            make_snapshot_name(MONDAY),
            make_html_table(None, ["Loan Value", "$2"]),
        ),
    ]

    def run_cli(command: str, source: str, target: str) -> str:
        cli.main(
            [
                *command.split(),
                "--data",
                f"{tmp_path}/{source}",
                "--out",
                f"{tmp_path}/{target}",
            ]
        )
        return f"{tmp_path}/{target}"

    write_tables(tmp_path / "in", raw_snapshots=archive)
    run_cli("curate", "in", "store")
    assert rows(
        spark.read.parquet(run_cli("query portfolio_history", "store", "history")),
        "equity",
    ) == [(7,)]
    run_cli("export-csv", "store", "export")
    assert (
        "0,AAA,,,,9.00,,,2022-09-12"
        in next(tmp_path.glob("export/marketdata/*/*.csv")).read_text()
    )
    run_cli("curate-csv", "in", "files")
    outbox_dir = run_cli(
        "report --from-files --as-of 2022-09-12 --inception 2022-09-12",
        "files",
        "outbox",
    )
    assert "Total Equity:  $7\n" in outbox_table(spark, outbox_dir).read().first().body


def test_stream_splits_backlog_into_batches_and_updates_alert_on_late_data(
    spark, tmp_path
):
    for part, summary in enumerate(
        [
            make_loan_line(MONDAY, "$9"),
            make_loan_line(WEDNESDAY, "$5"),
            make_loan_line(TUESDAY, "$5"),
        ]
    ):
        append_stream_file(tmp_path, "summary_data", part, [summary])
    cli.main(
        [
            "stream",
            "loan-alerts",
            "--files-per-batch",
            "1",
            "--data",
            str(tmp_path),
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert len(list(tmp_path.glob("out/checkpoints/loan_alerts/commits/[0-9]"))) == 3
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/loan_alerts"), "file_date", "loan_reduction"
    ) == [(TUESDAY, 4)]
