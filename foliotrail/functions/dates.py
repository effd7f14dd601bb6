"""Date parsing, capture timestamp formatting and weekday arithmetic.

Nothing here depends on the session time zone.
"""

from datetime import date, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    format_string,
    from_utc_timestamp,
    least,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400
_FIRST_MONDAY = date(1970, 1, 5)


def parse_iso_date(text: Column) -> Column:
    """Parse strictly as yyyy-MM-dd, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def day_first_date(text: Column) -> Column:
    """Parse strictly as dd/MM/yyyy, returning null for other formats and invalid dates."""
    pattern = r"\A([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


def date_from_name(snapshot_name: Column) -> Column:
    """Parse the date prefix of a snapshot name."""
    return parse_iso_date(substring(snapshot_name, 1, 10))


def format_snapshot_timestamp(timestamp: Column, zone: str) -> Column:
    """Format a timestamp in ``zone`` as '2022-10-13--17-30-PM'. The 24-hour clock makes names sort by time."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    local_date = date_from_unix_date(
        floor(local_seconds / _SECONDS_PER_DAY).cast("int")
    )
    minutes = floor(pmod(local_seconds, lit(_SECONDS_PER_DAY)) / 60)
    am_pm = when(minutes < 12 * 60, "AM").otherwise("PM")
    return format_string(
        "%s--%02d-%02d-%s",
        local_date.cast("string"),
        floor(minutes / 60),
        minutes % 60,
        am_pm,
    )


def make_utc_timestamp(day: Column, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a timestamp, interpreting both as UTC."""
    seconds_since_midnight = (
        time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second
    )
    return timestamp_seconds(
        unix_date(day).cast("long") * _SECONDS_PER_DAY + seconds_since_midnight
    )


def is_weekday(day: Column) -> Column:
    """Return true for Monday to Friday, including holidays."""
    return weekday(day) < 5


def weekday_number(day: Column) -> Column:
    """Return a sequential weekday index. Weekend dates map to the preceding Friday."""
    weeks = floor(datediff(day, lit(_FIRST_MONDAY)) / 7)
    return weeks * 5 + least(weekday(day), lit(4))


def date_from_weekday_number(weekday_index: Column) -> Column:
    """Convert a :func:`weekday_number` index back to its weekday date."""
    days = floor(weekday_index / 5) * 7 + pmod(weekday_index, lit(5))
    return date_add(lit(_FIRST_MONDAY), days.cast("int"))
