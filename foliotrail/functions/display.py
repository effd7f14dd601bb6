"""Format decimal values for reports. Nulls are rendered as 'n/a'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    signum,
    when,
)

from foliotrail import wording
from foliotrail.functions.numbers import rounded_quotient


def format_or_missing(value: Column) -> Column:
    """Cast to string, replacing null with the missing-value placeholder."""
    return coalesce(value.cast("string"), lit(wording.MISSING))


def currency(amount: Column) -> Column:
    """Format as whole dollars with half-even rounding and a leading sign: '$1,234', '-$0'."""
    return format_or_missing(
        concat(when(amount < 0, "-$").otherwise("$"), format_number(F.abs(amount), 0))
    )


def plain_number(value: Column) -> Column:
    """Format a number without thousands separators or trailing decimal zeros: '110', '0.25'."""
    return format_or_missing(
        regexp_replace(value.cast("string"), r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1")
    )


def format_percent(percentage: Column) -> Column:
    """Format percentage points of scale 2 with one or two decimal places: '5.0%', '30.17%'."""
    return format_or_missing(
        concat(regexp_replace(percentage.cast("string"), r"0\z", ""), lit("%"))
    )


def percent_change(change: Column, base: Column) -> Column:
    """Format ``change`` as a percentage of ``base``, rounded half-even. Tiny decreases keep their sign: '-0.0%'."""
    abs_percent = rounded_quotient(F.abs(change) * 100, F.abs(base), bround)
    return concat(
        when(signum(change) * signum(base) < 0, "-").otherwise(""),
        format_percent(abs_percent),
    )


def collapse_blank_lines(text: Column) -> Column:
    """Collapse consecutive blank lines into one and strip leading and trailing newlines."""
    return btrim(regexp_replace(text, r"\n{3,}", "\n\n"), lit("\n"))
