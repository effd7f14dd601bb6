from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import bround, col

from foliotrail.functions import dates, display, numbers
from foliotrail.schemas import (
    DATE,
    TIMESTAMP,
    INT,
    MONEY_SUM,
    TEXT,
    UNITS_SUM,
    build_schema,
)
from tests.support.builders import make_arrow_table


def assert_function_outputs(spark, column_fn, cases: dict, *arg_types) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` (one argument or a tuple of arguments) to its expected value."""
    schema = build_schema(
        **{
            f"argument_{index}": dtype
            for index, dtype in enumerate(arg_types or [TEXT])
        }
    )
    records = [
        dict(zip(schema.names, case if isinstance(case, tuple) else [case]))
        for case in cases
    ]
    input_df = spark.createDataFrame(make_arrow_table(schema, records), schema)
    results = (
        input_df.select(column_fn(*map(col, schema.names)))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert dict(zip(cases, results)) == cases


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_parse_money_returns_exact_decimal_or_null(spark):
    valid_cases = {
        "-$1,234.50": "-1234.50",
        " $5 ": "5",
        "+.5": "0.50",
        "7.": "7",
        "0.005": "0.01",
        "-0.005": "-0.01",
    }
    invalid_inputs = [
        "",
        "$",
        ".",
        "(5)",
        "1e3",
        "NaN",
        "5 5",
        "5\n",
        "\t5",
        "٥",
        "$15.00 DR",
        "1" * 17,
        None,
    ]
    cases = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_function_outputs(
        spark,
        numbers.parse_money,
        cases | {"0" * 50 + "1." + "4" * 50: Decimal("1.44")},
    )


def test_parse_percent_returns_percentage_points(spark):
    cases = {
        "5.75%": Decimal("5.75"),
        "1,000%": Decimal(1000),
        "TBA": None,
        "6.10% p.a.": None,
        "123456%": None,
    }
    assert_function_outputs(spark, numbers.parse_percent, cases)


def test_integer_parsing(spark):
    assert_function_outputs(
        spark,
        numbers.parse_count,
        {"1,200": 1200, "-3": -3, "+3": 3, "3.0": None, "2147483648": None},
    )
    assert_function_outputs(
        spark,
        lambda text: numbers.parse_plain_number(text, INT),
        {"61.0": 61, "1,200": None, "2147483648": None},
    )


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = Random(1)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-200, -8, 3, 7, 40, 200]))
        for _ in range(300)
    ]
    pairs += [(5 * 10**17 + offset, 10**20) for offset in (-1, 0, 1)]
    exact_hundredths = {
        (Decimal(numerator), Decimal(denominator)): Fraction(
            numerator * 100, denominator
        )
        for numerator, denominator in pairs
    }
    half_even_cases = {
        pair: Decimal(round(value)) / 100 for pair, value in exact_hundredths.items()
    }
    half_up_cases = {
        pair: Decimal(int(value + Fraction(1 if value > 0 else -1, 2))) / 100
        for pair, value in exact_hundredths.items()
    }
    zero_division_cases = {(Decimal(1), Decimal(0)): None}
    assert_function_outputs(
        spark,
        numbers.rounded_quotient,
        half_up_cases | zero_division_cases,
        MONEY_SUM,
        UNITS_SUM,
    )
    assert_function_outputs(
        spark,
        lambda numerator, denominator: numbers.rounded_quotient(
            numerator, denominator, bround
        ),
        half_even_cases,
        MONEY_SUM,
        MONEY_SUM,
    )


def test_currency_rounds_half_even_and_preserves_sign(spark):
    cases = {
        "2.5": "$2",
        "3.5": "$4",
        "1234.5": "$1,234",
        "-0.4": "-$0",
        "0": "$0",
        None: "n/a",
    }
    assert_function_outputs(
        spark,
        display.currency,
        cases | {"-12345678901234567890.51": "-$12,345,678,901,234,567,891"},
        MONEY_SUM,
    )


def test_plain_number_strips_only_trailing_decimal_zeros(spark):
    cases = {
        "100": "100",
        "0": "0",
        "-0.25": "-0.25",
        "1000.0001": "1000.0001",
        "10.05": "10.05",
        None: "n/a",
    }
    assert_function_outputs(spark, display.plain_number, cases, UNITS_SUM)


def test_percent_change(spark):
    cases = {
        (5, 100): "5.0%",
        (238, 1000): "23.8%",
        (107, 4000): "2.68%",
        (533, 20000): "2.66%",
        (50, -100): "-50.0%",
        (-1, 10**6): "-0.0%",
        (0, -5): "0.0%",
        (5, 0): "n/a",
        (None, 5): "n/a",
    }
    assert_function_outputs(spark, display.percent_change, cases, MONEY_SUM, MONEY_SUM)


def test_collapse_blank_lines(spark):
    assert_function_outputs(
        spark,
        display.collapse_blank_lines,
        {"\n\na\nb\n\nc" + "\n" * 11 + "d\n": "a\nb\n\nc\n\nd"},
    )


def test_date_parsing_is_strict(spark):
    invalid_name_cases = dict.fromkeys(["2022-02-30.txt", "2022-1-2 x", "0000-01-01"])
    assert_function_outputs(
        spark,
        dates.date_from_name,
        {"2030-01-02--17-30-PM.txt": date(2030, 1, 2)} | invalid_name_cases,
    )
    day_first_cases = {
        "11/10/2022": date(2022, 10, 11),
        "31/11/2022": None,
        "1/12/2022": None,
        "2022-10-11": None,
    }
    assert_function_outputs(spark, dates.day_first_date, day_first_cases)


def test_snapshot_timestamps_follow_dst_in_any_session_timezone(any_zone):
    cases = {
        datetime(2022, 9, 12, 6, 30, 59, tzinfo=UTC): "2022-09-12--16-30-PM",
        datetime(2022, 10, 1, 15, 59, tzinfo=UTC): "2022-10-02--01-59-AM",
        datetime(2022, 10, 1, 16, 0, tzinfo=UTC): "2022-10-02--03-00-AM",
        datetime(2022, 10, 12, 13, 30, tzinfo=UTC): "2022-10-13--00-30-AM",
        datetime(2022, 10, 13, 1, 0, tzinfo=UTC): "2022-10-13--12-00-PM",
        datetime(2022, 3, 12, 15, 30, tzinfo=UTC): "2022-03-13--02-30-AM",
    }
    assert_function_outputs(
        any_zone,
        lambda timestamp: dates.format_snapshot_timestamp(
            timestamp, "Australia/Melbourne"
        ),
        cases,
        TIMESTAMP,
    )


def test_deadlines_are_utc_in_any_session_timezone(any_zone):
    cases = {date(2022, 12, 15): datetime(2022, 12, 15, 6, 40, tzinfo=UTC)}
    assert_function_outputs(
        any_zone, lambda day: dates.make_utc_timestamp(day, time(6, 40)), cases, DATE
    )


def test_weekday_number_round_trips_weekdays_and_maps_weekends_to_friday(spark):
    days = [
        start + timedelta(n)
        for start in (date(1969, 12, 20), date(2022, 12, 1))
        for n in range(30)
    ]
    cases = {day: day - timedelta(max(day.weekday() - 4, 0)) for day in days}
    assert_function_outputs(
        spark,
        lambda day: dates.date_from_weekday_number(dates.weekday_number(day)),
        cases,
        DATE,
    )
