"""Test that whole-row validation misses no unparseable numbers. The invalid cells are synthetic."""

from datetime import date

from foliotrail.feeds import BROKER_HOLDINGS, LOAN_DETAILS, MARKET_DATA
from foliotrail.operators.archive_checks import inspect
from tests.support.builders import (
    make_dataframe,
    make_html_table,
    make_snapshot_name,
    make_snapshot,
)
from tests.support.compare import rows

VALID_NUMERIC_CELLS = [
    "",
    "N/A",
    "-1.5",
    "+1",
    ".5",
    "5.",
    "9" * 13 + ".99999",
    "9" * 14,
    "0" * 30,
]
INVALID_NUMERIC_CELLS = [
    "1;2",
    ";",
    "-",
    ".",
    "1e3",
    "1.2.3",
    "1 2",
    "9" * 15,
    "9" * 14 + ".99999",
    "\N{ARABIC-INDIC DIGIT ONE}",
]


def test_counts_all_invalid_numeric_cells(spark):
    cases = [(BROKER_HOLDINGS, "Last\n$1", 1), (BROKER_HOLDINGS, 'Last\n"1,000"', 1)]
    for text in VALID_NUMERIC_CELLS + INVALID_NUMERIC_CELLS:
        lines, bad_count = [[text, text], ["1", "2"], [text]], 3 * (
            text in INVALID_NUMERIC_CELLS
        )
        cases.append(
            (
                BROKER_HOLDINGS,
                "\n".join(["Last,CHESS holdings", *map(",".join, lines)]),
                bad_count,
            )
        )
        cases.append(
            (
                MARKET_DATA,
                make_html_table(["Price", "Units"], *lines, ["Total"]),
                bad_count,
            )
        )
    for text, bad_count in {"-$1,234.50": 0, "$": 1, "$,": 1}.items():
        cases.append(
            (MARKET_DATA, make_html_table(["Price"], [text], ["Total"]), bad_count)
        )
    for text, bad_count in {
        "1,200": 0,
        "2147483647": 0,
        "2147483648": 1,
        "1.5": 1,
    }.items():
        cases.append(
            (
                LOAN_DETAILS,
                make_html_table(["# of Repayments Remaining"], [text]),
                bad_count,
            )
        )
    snapshot_name = make_snapshot_name(date(2022, 9, 12))
    snapshots = [
        make_snapshot(feed.name, snapshot_name, payload, portfolio_id)
        for portfolio_id, (feed, payload, _) in enumerate(cases)
    ]
    bad_cell_counts = rows(
        inspect(make_dataframe(spark, "raw_snapshots", snapshots)),
        "portfolio_id",
        "bad_cells",
    )
    assert dict(bad_cell_counts) == {
        portfolio_id: bad_count for portfolio_id, (*_, bad_count) in enumerate(cases)
    }
