"""The first micro-batch may contain a full backlog, which is processed without filtering by a list of dates."""

from datetime import date

from pyspark.sql import DataFrameWriter

from foliotrail.feeds import MARKET_DATA, SUMMARY
from foliotrail.jobs import digest
from foliotrail.sources.tables import stream_table
from foliotrail.streaming.archive import refresh_reports
from tests.support.builders import (
    append_stream_file,
    make_html_table,
    make_snapshot_name,
    make_snapshot,
)
from tests.support.compare import rows

MONDAY = date(2022, 9, 12)


def test_backlog_is_processed_without_date_filter(spark, tmp_path, monkeypatch):
    selection_calls = []
    original_selection = digest.selection
    monkeypatch.setattr(
        digest,
        "selection",
        lambda days: selection_calls.append(days) or original_selection(days),
    )
    pages = {
        MARKET_DATA: make_html_table(
            ["Code", "Market Value"], ["AAA", "$101"], ["Total", ""]
        ),
        SUMMARY: make_html_table(None, ["Loan Value", "$1"]),
    }
    append_stream_file(
        tmp_path,
        "raw_snapshots",
        0,
        [
            make_snapshot(feed.name, make_snapshot_name(MONDAY), page)
            for feed, page in pages.items()
        ],
    )
    stream_df = stream_table(spark, str(tmp_path), "raw_snapshots")
    [(body,)] = rows(
        refresh_reports(stream_df, f"{tmp_path}/out", MONDAY, MONDAY), "body"
    )
    assert "NAB Equity:  $100\n" in body and not selection_calls


def test_backlog_is_scanned_and_deduplicated_once(spark, tmp_path, monkeypatch):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().optimizedPlan().toString()
        )
        original_write(writer, path, *args, **kwargs)

    def make_holdings_snapshot(capture_time, code, value):
        page = make_html_table(
            ["Code", "Units", "Market Value"], [code, 2, value], ["Total", "", ""]
        )
        return make_snapshot(
            MARKET_DATA.name, make_snapshot_name(MONDAY, capture_time), page
        )

    summary = make_snapshot(
        SUMMARY.name,
        make_snapshot_name(MONDAY),
        make_html_table(None, ["Loan Value", "$1"]),
    )
    backlog = [
        make_holdings_snapshot("09-00-AM", "OLD", "$7"),
        make_holdings_snapshot("17-30-PM", "AAA", "$101"),
        summary,
    ]
    append_stream_file(tmp_path, "raw_snapshots", 0, backlog * 2)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    stream_df = stream_table(spark, str(tmp_path), "raw_snapshots")
    [(body,)] = rows(
        refresh_reports(stream_df, f"{tmp_path}/out", MONDAY, MONDAY), "body"
    )
    assert "NAB Equity:  $100\n" in body
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/digest/last_sightings"), "code", "units"
    ) == [("AAA", 2)]
    assert sum("stored_at" in plan for plan in plans.values()) == 1
    assert "collect_set" not in plans["balances"] + plans["last_sightings"]
