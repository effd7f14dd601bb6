"""Tests for the daily report's exact text and calculation rules. All statements are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from foliotrail import cli, feeds
from foliotrail.jobs.curate import read_curated
from foliotrail.jobs.report import list_weekdays
from foliotrail.operators import equity, holdings
from foliotrail.operators.report import build_daily_reports
from foliotrail.operators.statements import Statements
from tests.support.builders import (
    make_html_table,
    make_statement_line,
    make_loan_line,
    make_snapshot_name,
    make_statements,
)
from tests.support.compare import rows

INCEPTION = date(2022, 9, 12)
AS_OF = date(2022, 10, 11)
MONDAY, TUESDAY, WEDNESDAY = list_weekdays(INCEPTION, date(2022, 9, 14))

FULL_MESSAGE = """\
Data up to date for today: 2022-10-11

NAB Equity:  $7,810
- daily diff:  $1,810 (30.17%)
- 5 bus day diff:  $2,210 (39.46%)
- 21 bus day diff:  $3,810 (95.25%)
Annualised equity growth since inception 2022-09-12:  1198.84%
Interest rate has increased by:  0.25%
Loan amount reduced by:  $500

Units added today  AAA:  110 (+10)

CMC Equity:  $1,475
- daily diff:  -$25 (-1.67%)
- 5 bus day diff:  -$125 (-7.81%)
- 21 bus day diff:  -$525 (-26.25%)

Total Equity:  $9,285
- daily diff:  $1,785 (23.8%)
- 5 bus day diff:  $2,085 (28.96%)
- 21 bus day diff:  $3,285 (54.75%)"""


def body(statements: Statements, as_of: date) -> str:
    return build_daily_reports(statements, as_of, as_of, INCEPTION).first().body


@pytest.fixture(scope="module")
def curated_month(spark, tmp_path_factory) -> str:
    """Land and curate 22 weekdays of files for one portfolio. Units, loan and rate change on the last day."""
    root = tmp_path_factory.mktemp("month")
    for index, day in enumerate(list_weekdays(INCEPTION, AS_OF)):
        units, loan_value, rate = (
            (110, "$5,500.00", "6.00%") if day == AS_OF else (100, "$6,000.00", "5.75%")
        )
        market_value = f"${units * (100 + index):,}.00"
        price = 40 - index / 2
        payloads = {
            feeds.MARKET_DATA: make_html_table(
                ["Code", "Units", "Market Value"],
                ["AAA", units, market_value],
                ["Total"],
            ),
            feeds.SUMMARY: make_html_table(None, ["Loan Value", loan_value]),
            feeds.LOAN_DETAILS: make_html_table(["Interest Rate"], [rate]),
            feeds.BROKER_HOLDINGS: f"Code,Last,CHESS holdings,Value AUD\nBBB,{price},50,{50 * price}\nZZZ,1,0,0\n",
        }
        for feed, payload in payloads.items():
            (root / feed.name).mkdir(exist_ok=True)
            (root / feed.name / make_snapshot_name(day)).write_text(payload)
    cli.main(["land", "--data", str(root), "--out", f"{root}/archive"])
    cli.main(
        [
            "curate",
            "--strict",
            "--from-archive",
            "--data",
            f"{root}/archive",
            "--out",
            f"{root}/curated",
        ]
    )
    return f"{root}/curated"


def test_pipeline_writes_expected_report_from_raw_files(spark, curated_month, tmp_path):
    date_args = ["--as-of", str(AS_OF), "--inception", str(INCEPTION)]
    cli.main(
        [
            "report",
            "--from-curated",
            "--data",
            curated_month,
            "--out",
            str(tmp_path),
            *date_args,
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path)), "as_of", "body") == [
        (AS_OF, FULL_MESSAGE)
    ]


def test_report_is_generated_for_stale_portfolio(spark, curated_month):
    stale_warning = "ERROR - data out of date, most recent date: 2022-10-11, todays date: 2022-10-12"
    expected = (
        FULL_MESSAGE.replace("Data up to date for today: 2022-10-11", stale_warning)
        .replace("1198.84%", "n/a")
        .replace("Units added today  AAA:  110 (+10)\n\n", "")
    )
    assert body(read_curated(spark, curated_month), AS_OF + timedelta(1)) == expected


def test_single_platform_report_with_short_history_and_declining_equity(spark):
    statements = make_statements(
        spark,
        market_data=[
            make_statement_line(MONDAY, code="AAA", units=100, market_value=1000),
            make_statement_line(TUESDAY, code="AAA", units=90, market_value=900),
            make_statement_line(
                TUESDAY, row_no=2, code="NEW", units="2.5", market_value=10
            ),
            make_statement_line(TUESDAY, row_no=3, code="ODD"),
            make_statement_line(WEDNESDAY, code="AAA", units=1, market_value=1),
        ],
        summary_data=[
            make_loan_line(MONDAY, "$1,000"),
            make_loan_line(TUESDAY, "$2,500"),
        ],
        loan_details=[
            make_statement_line(MONDAY, interest_rate="6%"),
            make_statement_line(TUESDAY, interest_rate="5%"),
        ],
    )
    changes = "- daily diff:  -$1,590 (n/a)\n- 5 bus day diff:  n/a (n/a)\n- 21 bus day diff:  n/a (n/a)"
    assert body(statements, TUESDAY).split("\n\n") == [
        "Data up to date for today: 2022-09-13",
        f"NAB Equity:  -$1,590\n{changes}\nAnnualised equity growth since inception 2022-09-12:  n/a\n"
        "Interest rate has decreased by:  1%\nLoan amount increased by:  $1,500",
        "Units added today  NEW:  2.5 (new)\nUnits removed today  AAA:  90 (-10)\nUnits added today  ODD:  n/a (new)",
        f"Total Equity:  -$1,590\n{changes}",
    ]


def test_missing_feed_is_reported_as_stale(spark):
    statements = make_statements(spark, summary_data=[make_loan_line(MONDAY, "$1")])
    assert (
        body(statements, MONDAY)
        == "ERROR - data out of date, most recent date: n/a, todays date: 2022-09-12"
    )


def test_report_is_independent_of_other_portfolios_and_row_order(spark, odd_dir):
    all_portfolios = Statements.read(spark, odd_dir)
    day = date(2022, 12, 15)
    single_portfolio = Statements(
        lambda name: all_portfolios.table(name).where("portfolio_id = 3").repartition(7)
    )
    expected = [
        message
        for message in rows(build_daily_reports(all_portfolios, day, day, INCEPTION))
        if message[0] == 3
    ]
    assert (
        expected
        and rows(build_daily_reports(single_portfolio, day, day, INCEPTION)) == expected
    )


def test_repurchase_is_compared_with_last_open_position(spark):
    holding_lines = [
        make_statement_line(day, code="AAA", units=units)
        for day, units in ((MONDAY, 10), (TUESDAY, 0), (WEDNESDAY, 4))
    ]
    history_df = holdings.position_history(
        make_statements(spark, market_data=holding_lines).positions()
    )
    assert rows(history_df, "file_date", "units_diff_1") == [
        (MONDAY, None),
        (WEDNESDAY, -6),
    ]


def test_line_history_by_code_interleaves_platforms(spark):
    statements = make_statements(
        spark,
        market_data=[
            make_statement_line(day, code="AAA", market_value=100)
            for day in (MONDAY, TUESDAY)
        ],
        broker_holdings=[
            make_statement_line(day, code="AAA", market_value=10)
            for day in (MONDAY, TUESDAY)
        ],
    )
    history_rows = rows(
        holdings.build_line_history_by_code(statements.holdings()),
        "file_date",
        "platform",
        "value_diff_1",
    )
    assert [change for *_, change in history_rows] == [None, 90, -90, 90]


def test_uses_latest_snapshot_per_day_even_without_open_positions(spark):
    holding_lines = [
        make_statement_line(
            MONDAY, clock="09-00-AM", row_no=9000, units=1, market_value=5
        ),
        make_statement_line(MONDAY, units=1, market_value=7),
        make_statement_line(TUESDAY, clock="09-00-AM", units=1, market_value=5),
        make_statement_line(TUESDAY, units=0, market_value=0),
    ]
    holdings_df = make_statements(spark, market_data=holding_lines * 2).holdings()
    assert rows(
        equity.compute_platform_values(holdings_df), "file_date", "market_value"
    ) == [(MONDAY, 7)]
    assert rows(holdings.get_open_lines(holdings_df), "file_date", "market_value") == [
        (MONDAY, 7)
    ]


def test_platform_history_drops_days_without_loan_and_preserves_negative_denominator(
    spark,
):
    holding_lines = [
        make_statement_line(day, market_value=value)
        for day, value in ((MONDAY, 100), (TUESDAY, 120), (WEDNESDAY, 150))
    ]
    loans = [make_loan_line(MONDAY, "$200"), make_loan_line(WEDNESDAY, "$200")]
    statements = make_statements(
        spark,
        market_data=holding_lines,
        broker_holdings=holding_lines,
        summary_data=loans,
    )
    assert rows(
        equity.platform_history(statements.balances(with_rate=True)),
        "platform",
        "equity",
        "equity_ratio_1",
    ) == [
        ("CMC", Decimal(100), None),
        ("CMC", Decimal(150), 0.5),
        ("NAB", Decimal(-100), None),
        ("NAB", Decimal(-50), -0.5),
    ]
