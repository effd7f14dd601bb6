"""Test that price and trade effects need only one row-level shuffle, regardless of portfolio size."""

import re
from datetime import date

from foliotrail.operators.returns import equity_attribution
from foliotrail.operators.snapshots import LINES_PER_BLOCK
from tests.support.builders import make_statement_line, make_loan_line, make_statements
from tests.support.compare import rows

MONDAY = date(2022, 9, 12)
TUESDAY = date(2022, 9, 13)


def test_multi_block_portfolio_aggregates_without_shuffle_by_code(spark):
    count = 3 * LINES_PER_BLOCK
    before = [
        make_statement_line(
            MONDAY, row_no=n, code=f"C{n % 500}", units=1, market_value=10
        )
        for n in range(count)
    ]
    after = [
        make_statement_line(
            TUESDAY, row_no=count - n, code=f"C{n % 500}", units=2, market_value=22
        )
        for n in range(count)
    ]
    statements = make_statements(
        spark,
        market_data=before + after * 2,
        summary_data=[make_loan_line(MONDAY, "$5"), make_loan_line(TUESDAY, "$3")],
    )
    attribution_df = equity_attribution(statements.holdings(), statements.loans())
    plan = attribution_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(.*code", plan)
    assert rows(attribution_df, "price_effect", "trade_effect", "loan_effect") == [
        (count, 11 * count, 2)
    ]
