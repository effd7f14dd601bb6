"""Test that holding periods collapse consecutive unchanged days while detecting every gap and change."""

from datetime import date, timedelta

from foliotrail.jobs.periods import merge_holding_periods
from foliotrail.operators.snapshots import LINES_PER_BLOCK
from foliotrail.sources.stored import StoredTable
from tests.support.builders import make_statement_line, make_statements
from tests.support.compare import rows

DAYS = [date(2022, 9, 12) + timedelta(offset) for offset in range(60)]


def run_holding_periods_merge(spark, output_dir, new_lines, previous_lines=()):
    new_df, history_df = (
        make_statements(spark, market_data=lines).holdings()
        for lines in (new_lines, [*previous_lines, *new_lines])
    )
    return rows(
        merge_holding_periods(new_df, history_df, str(output_dir)),
        "code",
        "valid_from",
        "valid_to",
        "units",
    )


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return get_shuffle_row_counts(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if node_name == "Exchange"
        else []
    )
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return node_counts + [
        count for child in children for count in get_shuffle_row_counts(child)
    ]


def measure_replay_shuffles(spark, output_dir, monkeypatch, lines) -> list[int]:
    row_counts = []

    def mock_revise(table, before_df, after_df, key):
        after_df.collect()
        row_counts.extend(
            get_shuffle_row_counts(after_df._jdf.queryExecution().executedPlan())
        )

    monkeypatch.setattr(StoredTable, "revise", mock_revise)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    run_holding_periods_merge(session, output_dir, lines)
    return row_counts


def test_unchanged_holdings_are_shuffled_only_once_at_daily_grain(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_statement_line(day, row_no=code, code=f"C{code}", units=1)
        for day in DAYS
        for code in range(20)
    ]
    row_counts = measure_replay_shuffles(spark, tmp_path, monkeypatch, lines)
    assert [count for count in row_counts if count > len(lines) // 4] == [len(lines)]


def test_skewed_code_is_preaggregated_before_shuffle_to_one_task(
    spark, tmp_path, monkeypatch
):
    lines = [
        make_statement_line(DAYS[0], row_no=account, code="AAA", units=1)
        for account in range(10 * LINES_PER_BLOCK)
    ]
    assert run_holding_periods_merge(spark, tmp_path / "table", lines) == [
        ("AAA", DAYS[0], None, len(lines))
    ]
    assert (
        max(measure_replay_shuffles(spark, tmp_path / "plan", monkeypatch, lines))
        <= LINES_PER_BLOCK + 1
    )


def test_period_closes_on_missing_position_but_not_on_missing_snapshot(spark, tmp_path):
    holding_lines = [
        make_statement_line(DAYS[day], code="AAA", units=5)
        for day in (0, 1, 2, 4, 5, 7, 8, 9)
    ]
    no_position_lines = [
        make_statement_line(DAYS[day], code="BBB", units=0) for day in (6, 10)
    ]
    assert run_holding_periods_merge(
        spark, tmp_path, holding_lines + no_position_lines
    ) == [("AAA", DAYS[0], DAYS[6], 5), ("AAA", DAYS[7], DAYS[10], 5)]


def test_initial_and_incremental_loads_handle_duplicates_and_nulls_consistently(
    spark, tmp_path
):
    holding_lines = [
        make_statement_line(day, code="AAA", units=units)
        for day, units in zip(DAYS, [None, 3, 3, None, None, 3, 4, 4])
    ]
    edge_case_lines = [
        make_statement_line(DAYS[1], row_no=None, code="BBB", units=1),
        make_statement_line(DAYS[1], snapshot_name=None, code="BBB", units=2),
        make_statement_line(DAYS[1], row_no=LINES_PER_BLOCK, code="BBB", units=4),
        make_statement_line(DAYS[1], row_no=LINES_PER_BLOCK, code="BBB", units=8),
        make_statement_line(DAYS[1], row_no=2 * LINES_PER_BLOCK, code="BBB"),
        make_statement_line(DAYS[1], row_no=2, units=16),
        make_statement_line(DAYS[1], row_no=3, file_date=None, code="BBB", units=32),
        make_statement_line(DAYS[1], portfolio_id=None, code="BBB", units=64),
    ]
    first_batch = (holding_lines[:4] + edge_case_lines) * 2
    second_batch = holding_lines[4:] * 2
    assert run_holding_periods_merge(spark, tmp_path, []) == []
    assert run_holding_periods_merge(spark, tmp_path, first_batch) == [
        ("AAA", DAYS[1], None, 3),
        ("BBB", DAYS[1], DAYS[2], 15),
    ]
    assert run_holding_periods_merge(spark, tmp_path, second_batch, first_batch) == [
        ("AAA", DAYS[1], DAYS[6], 3),
        ("AAA", DAYS[6], None, 4),
        ("BBB", DAYS[1], DAYS[2], 15),
    ]
