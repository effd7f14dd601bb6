"""Numeric parsing and safe division. Malformed text and division by zero return null."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    signum,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from foliotrail.schemas import INT, MONEY, MONEY_SUM, RATE

# Stricter than Spark's cast, which also accepts exponents and non-ASCII digits.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

_HUNDREDTH = Decimal("0.01")


def _remove_symbols(text: Column, symbols: str) -> Column:
    for symbol in symbols:
        text = replace(text, lit(symbol))
    return text


def parse_plain_number(text: Column, dtype: DataType) -> Column:
    """Parse a number such as '-1234.5', rounding to the scale of ``dtype`` with ties away from zero."""
    if isinstance(dtype, DecimalType):
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype))
    return parse_plain_number(text, DecimalType(20, 0)).try_cast(dtype)


def parse_money(text: Column, dtype: DataType = MONEY) -> Column:
    """Parse a currency amount such as '-$1,234.50'."""
    return parse_plain_number(_remove_symbols(text, "$,"), dtype)


def parse_percent(text: Column) -> Column:
    """Parse a percentage into percentage points: '5.75%' becomes 5.75."""
    return parse_plain_number(_remove_symbols(text, "%,"), RATE)


def parse_count(text: Column) -> Column:
    """Parse an integer such as '1,200', returning null for fractional values."""
    digits = _remove_symbols(text, ",")
    return when(digits.rlike(_INTEGER_PATTERN), digits.try_cast(INT))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_quotient(
    numerator: Column,
    denominator: Column,
    rounding: Callable[[Column], Column] = F.round,
) -> Column:
    """Round the exact quotient of two decimals to two places. Pass ``F.bround`` for half-even rounding.

    Spark rounds high-precision quotients to six places, which can turn a near tie into a tie. To avoid
    double-rounding errors, the remainder's sign is used to shift the value towards the true quotient first.
    """
    scaled = try_multiply(numerator, lit(100))
    hundredths = try_divide(scaled, denominator).try_cast(DecimalType(29, 1))
    error_sign = signum(
        try_subtract(scaled, try_multiply(hundredths, denominator))
    ) * signum(denominator)
    return (
        rounding(hundredths + error_sign.cast("int") * _HUNDREDTH) * _HUNDREDTH
    ).try_cast(MONEY_SUM)


def coalesce_zero(amount: Column | str, dtype: DataType = MONEY_SUM) -> Column:
    """Replace null with 0 and cast to ``dtype``."""
    return coalesce(amount, lit(0)).cast(dtype)


def sum_or_zero(amount: Column | str, dtype: DataType = MONEY_SUM) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount), dtype)
