"""Test that the ledger counts and deduplicates repeated postings with one shuffle on the posting key."""

from datetime import date

from foliotrail.operators.ledger import transaction_ledger
from tests.support.builders import make_dataframe, make_statement_line
from tests.support.compare import rows

MONDAY = date(2022, 9, 12)
TUESDAY = date(2022, 9, 13)


def test_deduplicated_lines_are_shuffled_once_by_posting_key(spark):
    lines = [
        make_statement_line(day, row_no=row_no, details="Fee")
        for day, row_no in [(MONDAY, 1), (TUESDAY, 1), (TUESDAY, 2)]
    ]
    ledger_df = transaction_ledger(
        make_dataframe(spark, "loan_transactions", lines * 2)
    )
    assert (
        ledger_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 2
    )
    assert rows(ledger_df, "details", "copies", "first_seen", "last_seen") == [
        ("Fee", 2, MONDAY, TUESDAY)
    ]
