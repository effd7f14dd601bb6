"""Loan amortisation schedules.

Interest is rounded to cents each month before it compounds, so balances have no closed form and are computed
iteratively. Only the level payment uses a Python UDF, because its exact powers have thousands of digits.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrow_udf,
    call_function,
    col,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DecimalType

from foliotrail.conventions import PORTFOLIO_KEY
from foliotrail.relational.series import get_latest_rows
from foliotrail.schemas import LONG, MONEY_SUM

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MONTHS = 600

# Annual percentages with four decimals are scaled to integers; dividing by _MONTHLY_DIVISOR gives the monthly rate.
_RATE_SCALE = 10_000
_MONTHLY_DIVISOR = _RATE_SCALE * 100 * 12


def _divide_half_up(numerator: int, denominator: int) -> int:
    return (2 * numerator + denominator) // (2 * denominator)


def _level_payment(cents: int, rate: int, months: int) -> int:
    if rate == 0:
        return _divide_half_up(cents, months)
    growth_numerator = (_MONTHLY_DIVISOR + rate) ** months
    growth_denominator = _MONTHLY_DIVISOR**months
    return _divide_half_up(
        cents * rate * growth_numerator,
        _MONTHLY_DIVISOR * (growth_numerator - growth_denominator),
    )


@arrow_udf(LONG)
def _level_payments(cents: pa.Array, rates: pa.Array, months: pa.Array) -> pa.Array:
    return pa.array(
        map(_level_payment, cents.to_pylist(), rates.to_pylist(), months.to_pylist()),
        pa.int64(),
    )


def _monthly_interest(balance: Column) -> Column:
    """Compute one month's interest at the loan's ``rate``, in cents, rounded half up."""
    scaled_interest = balance.cast(DecimalType(19, 0)) * col("rate").cast(
        DecimalType(7, 0)
    )
    return call_function(
        "div", scaled_interest + _MONTHLY_DIVISOR // 2, lit(_MONTHLY_DIVISOR)
    )


def _opening_balances() -> Column:
    """Compute the opening balance for each of the loan's ``months``; 0 once the ``level`` payments repay it."""

    def append_next_balance(balances: Column, _: Column) -> Column:
        balance = element_at(balances, -1)
        return array_append(
            balances,
            greatest(balance + _monthly_interest(balance) - col("level"), lit(0)),
        )

    return aggregate(
        array_repeat(lit(0), col("months") - 1), array("cents"), append_next_balance
    )


def payoff_schedule(loan_terms: DataFrame) -> DataFrame:
    """Build a level monthly payment schedule from each portfolio's latest loan terms, skipping invalid terms."""
    loan = col("loan_value")
    rate = col("interest_rate")
    months = col("repayments_remaining")
    opening_balances = (
        get_latest_rows(loan_terms, PORTFOLIO_KEY)
        .where((loan > 0) & rate.between(0, 100) & months.between(1, MAX_MONTHS))
        .withColumns(
            {
                "cents": (loan * 100).cast(LONG),
                "rate": (rate * _RATE_SCALE).cast(LONG),
                "months": months,
            }
        )
        .withColumn("level", _level_payments("cents", "rate", "months"))
        .select(
            "portfolio_id",
            "rate",
            "months",
            "level",
            posexplode(_opening_balances()).alias("index", "owed"),
        )
    )
    opening_balance = col("owed")
    instalment = col("index") + 1
    interest = _monthly_interest(opening_balance)
    payoff_amount = opening_balance + interest
    payment = when(instalment == col("months"), payoff_amount).otherwise(
        least("level", payoff_amount)
    )
    amounts = {
        "payment": payment,
        "interest": interest,
        "principal": payment - interest,
        "balance": payoff_amount - payment,
    }
    return opening_balances.where(opening_balance > 0).select(
        "portfolio_id",
        instalment.alias("instalment"),
        *(
            (cents.cast(MONEY_SUM) / 100).cast(MONEY_SUM).alias(name)
            for name, cents in amounts.items()
        ),
    )
