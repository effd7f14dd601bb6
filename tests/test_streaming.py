"""Streaming jobs produce the same final table regardless of input order, batching, duplicates and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foliotrail import feeds
from foliotrail.parallel import run_concurrently
from foliotrail.plans import AS_OF, INCEPTION
from foliotrail.sources.scratch import materialise, new_scratch_path
from foliotrail.sources.stored import StoredTable
from foliotrail.sources.tables import stream_table
from foliotrail.streaming import archive, runner, statements
from tests.support import plain
from tests.support.builders import (
    append_stream_file,
    make_html_table,
    make_statement_line,
    make_snapshot_name,
    read_records,
    make_snapshot,
)
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    rows,
    run_reference_sql,
)

STREAMS = {
    "stream_daily_report": (
        partial(archive.refresh_reports, as_of=AS_OF, inception=INCEPTION),
        ["raw_snapshots"],
    ),
    "stream_lender_equity": (
        statements.track_lender_equity,
        ["market_data", "summary_data"],
    ),
    "stream_curate_feeds": (archive.curate_feeds, ["raw_snapshots"]),
    "stream_capture_lender_pages": (archive.capture_lender_pages, ["lender_pages"]),
    "stream_feed_completeness": (archive.track_feed_completeness, ["raw_snapshots"]),
    "stream_current_holdings": (
        partial(statements.track_current_holdings, compact_every=2),
        ["broker_holdings"],
    ),
    "stream_loan_alerts": (statements.track_loan_alerts, ["summary_data"]),
    "stream_transaction_ledger": (
        statements.track_transaction_ledger,
        ["loan_transactions"],
    ),
}


def get_expected_result(name: str, data_dir: str):
    snapshots = read_records(data_dir, "raw_snapshots")
    if name == "stream_capture_lender_pages":
        captures = plain.build_lender_captures(read_records(data_dir, "lender_pages"))
        return plain.select_columns(
            captures, ["portfolio_id", "feed", "snapshot_name", "file_date", "payload"]
        )
    if name == "stream_curate_feeds":
        return plain.build_manifest(
            {feed: plain.curate_feed(snapshots, feed) for feed in feeds.LENDER_FEEDS}
        )
    if name == "stream_daily_report":
        return plain.run_report_sql(
            {feed: plain.curate_feed(snapshots, feed) for feed in feeds.REPORT_FEEDS}
        )
    return run_reference_sql(connect_duckdb(data_dir), name)


class FaultInjector:
    """Fail the stream under a root directory once: on its next ``write``, or ``after`` all writes in a micro-batch."""

    def __init__(self, patcher: pytest.MonkeyPatch):
        self._armed = {}
        original_write = StoredTable._write

        def write_with_fault(table, *args, **kwargs):
            self._strike("write", table.path)
            original_write(table, *args, **kwargs)

        def process_batches_with_fault(
            stream_df, checkpoint_dir, apply_batch, *cleanup_args
        ):
            def apply_batch_with_fault(batch_df):
                apply_batch(batch_df)
                self._strike("after", checkpoint_dir)

            runner.drain(
                stream_df, checkpoint_dir, apply_batch_with_fault, *cleanup_args
            )

        patcher.setattr(StoredTable, "_write", write_with_fault)
        for module in (archive, statements):
            patcher.setattr(module, "drain", process_batches_with_fault)

    def arm(self, failure_point: str, root_dir: Path) -> None:
        self._armed[failure_point, root_dir] = True

    def _strike(self, failure_point: str, path: str) -> None:
        if any(
            self._armed.pop((failure_point, parent_dir), False)
            for parent_dir in Path(path).parents
        ):
            raise InterruptedError


@pytest.fixture(scope="module")
def final_tables(spark, odd_dir, tmp_path_factory):
    """Run each stream on three out-of-order batches, restarting after faults on a write (batch 2) and after all writes (batch 3)."""

    def run_batches_with_faults(name, root_dir, fault_injector):
        job, tables = STREAMS[name]

        def run_stream():
            return job(
                *(stream_table(spark, str(root_dir), table) for table in tables),
                str(root_dir / "out"),
            )

        for batch_index, failure_point in enumerate([None, "write", "after"]):
            for table in tables:
                append_stream_file(
                    root_dir,
                    table,
                    batch_index,
                    read_records(odd_dir, table)[batch_index::3],
                )
            if failure_point:
                fault_injector.arm(failure_point, root_dir)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_stream()
            result_df = run_stream()
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        fault_injector = FaultInjector(patcher)
        return {
            name: pool.submit(
                run_batches_with_faults,
                name,
                tmp_path_factory.mktemp(name),
                fault_injector,
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_streaming_result_matches_batch_result(final_tables, odd_dir, name):
    assert_rows_equal(final_tables[name].result(), get_expected_result(name, odd_dir))


def test_small_batch_appends_only_affected_portfolio_until_compaction(spark, tmp_path):
    def run_batch(batch_index: int, lines: list[dict]) -> tuple[list, set]:
        append_stream_file(tmp_path, "broker_holdings", batch_index, lines)
        stream_df = stream_table(spark, str(tmp_path), "broker_holdings")
        holdings_df = statements.track_current_holdings(
            stream_df, f"{tmp_path}/out", buckets=2, compact_every=3
        )
        return rows(holdings_df, "portfolio_id", "code"), set(
            tmp_path.glob("out/current_*/*/*.parquet")
        )

    _, initial_files = run_batch(
        0,
        [
            make_statement_line(INCEPTION, portfolio, code="AAA")
            for portfolio in range(500)
        ],
    )
    _, files_after_append = run_batch(1, [make_statement_line(AS_OF, 0, code="BBB")])
    assert initial_files < files_after_append
    assert {
        key
        for file in files_after_append - initial_files
        for key in pq.read_table(file)["portfolio_id"].to_pylist()
    } == {0}
    holdings, _ = run_batch(2, [make_statement_line(AS_OF, 1, code="AAA", units=0)])
    assert holdings == [
        (0, "BBB"),
        *((portfolio, "AAA") for portfolio in range(2, 500)),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/current_lines").count() == 500


def test_intermediate_results_are_cleaned_up_after_each_batch(spark, tmp_path):
    for batch_index in range(10):
        append_stream_file(
            tmp_path, "summary_data", batch_index, [make_statement_line(AS_OF)]
        )
    scratch_dir = Path(new_scratch_path(spark, "any")).parent
    intermediate_counts = []

    def apply_batch(batch_df):
        run_concurrently(spark, lambda: materialise(batch_df))
        intermediate_counts.append(len(list(scratch_dir.glob("intermediate-*"))))

    runner.drain(
        stream_table(spark, str(tmp_path), "summary_data", 1),
        f"{tmp_path}/checkpoint",
        apply_batch,
    )
    assert (
        intermediate_counts == [len(list(scratch_dir.glob("intermediate-*"))) + 1] * 10
    )


def test_portfolio_without_new_snapshots_gets_next_day_report(spark, tmp_path):
    summary_html = make_html_table(None, ["Loan Value", "$1"])
    for portfolio, day in ((1, AS_OF), (2, AS_OF + timedelta(1))):
        append_stream_file(
            tmp_path,
            "raw_snapshots",
            portfolio,
            [
                make_snapshot(
                    feeds.SUMMARY.name, make_snapshot_name(day), summary_html, portfolio
                )
            ],
        )
        stream_df = stream_table(spark, str(tmp_path), "raw_snapshots")
        reports_df = archive.refresh_reports(
            stream_df, str(tmp_path / "out"), day, INCEPTION
        )
    assert rows(reports_df, "portfolio_id", "as_of") == [(1, day), (2, day)]
