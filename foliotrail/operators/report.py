"""Build the daily text report: data freshness, equity changes, growth and alerts."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    datediff,
    flatten,
    format_string,
    lit,
    map_from_entries,
    struct,
    when,
)

from foliotrail import wording
from foliotrail.conventions import BROKER, LENDER, TOTAL
from foliotrail.functions.display import (
    collapse_blank_lines,
    currency,
    format_percent,
    percent_change,
)
from foliotrail.operators.alerts import (
    format_loan_alert,
    format_rate_alert,
    units_alerts,
)
from foliotrail.operators.equity import SCOPE_KEYS, annualised_percent, roll_up_balances
from foliotrail.operators.freshness import capture_dates, compute_freshness
from foliotrail.operators.statements import Statements
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import union_by_name
from foliotrail.relational.series import (
    date_window,
    lag_diff,
    forward_fill_daily,
    cumulative_window,
)
from foliotrail.sources.scratch import materialise

# Message sections in display order; None inserts a blank line.
_SECTION_LAYOUT = (
    "status",
    None,
    LENDER,
    "growth",
    "rate",
    "loan",
    None,
    "units",
    None,
    BROKER,
    None,
    TOTAL,
)
_MESSAGE_KEYS = ["portfolio_id", "as_of"]


class ReportAggregates(NamedTuple):
    """The aggregates a report needs in addition to recent holdings. Recurring jobs persist them."""

    balances: DataFrame
    capture_dates: DataFrame
    last_sightings: DataFrame | None = None


def format_equity_block() -> Column:
    """Format the ``scope``, ``equity`` and ``equity_diff_<lag>`` columns as four lines of text."""
    equity = col("equity")
    lines = [format_string(wording.EQUITY, "scope", currency(equity))]
    for lag, horizon in wording.HORIZONS.items():
        diff = col(f"equity_diff_{lag}")
        pct_change = percent_change(diff, equity - diff)
        lines.append(
            format_string(
                wording.EQUITY_CHANGE, lit(horizon), currency(diff), pct_change
            )
        )
    return concat_ws("\n", *lines)


def _pack_sections(*named_texts: tuple[Column | str, Column]) -> Column:
    """Pack (name, text) pairs into a ``sections`` array of structs, dropping entries with null text."""
    entries = (
        struct(lit(name).alias("name"), text.alias("text"))
        for name, text in named_texts
    )
    return F.filter(array(*entries), lambda entry: entry["text"].isNotNull()).alias(
        "sections"
    )


def _build_equity_sections(
    aggregates: ReportAggregates, start_date: date, end_date: date, inception: date
) -> DataFrame:
    """Build the equity, growth, rate and loan sections in a single pass over the balances."""
    window = date_window(SCOPE_KEYS)
    equity = col("equity")
    balances = roll_up_balances(aggregates.balances.where(col("file_date") <= end_date))
    # Set the partition count to prevent AQE coalescing: rows are small, but each expands into text per report day.
    num_partitions = int(balances.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    history = balances.repartition(num_partitions, *SCOPE_KEYS).withColumns(
        {
            **{
                f"equity_diff_{lag}": lag_diff("equity", window, lag)
                for lag in wording.HORIZONS
            },
            "rate_change": lag_diff("interest_rate", window),
            "loan_change": lag_diff("loan_value", window),
            "inception_equity": F.max(when(col("file_date") == inception, equity)).over(
                cumulative_window(SCOPE_KEYS)
            ),
        }
    )
    as_of_equity = when(col("file_date") == col("as_of"), equity)
    growth = annualised_percent(
        col("inception_equity"), as_of_equity, datediff("as_of", lit(inception))
    )
    growth_line = format_string(
        wording.GROWTH, lit(inception.isoformat()), format_percent(growth)
    )
    is_lender = col("scope") == LENDER
    is_total = col("scope") == TOTAL
    sections = _pack_sections(
        (col("scope"), format_equity_block()),
        ("growth", when(is_lender, growth_line)),
        ("rate", when(is_lender, format_rate_alert(col("rate_change")))),
        ("loan", when(is_total, format_loan_alert(col("loan_change")))),
    )
    return forward_fill_daily(history, SCOPE_KEYS, start_date, end_date).select(
        *_MESSAGE_KEYS, sections
    )


def _build_status_section(
    aggregates: ReportAggregates, start_date: date, end_date: date
) -> DataFrame:
    return compute_freshness(aggregates.capture_dates, start_date, end_date).select(
        *_MESSAGE_KEYS, _pack_sections(("status", col("message")))
    )


def _build_units_section(
    holdings: DataFrame, aggregates: ReportAggregates, start_date: date, end_date: date
) -> DataFrame:
    alerts = units_alerts(
        holdings, start_date, end_date, aggregates.last_sightings
    ).withColumnRenamed("file_date", "as_of")
    return alerts.select(*_MESSAGE_KEYS, _pack_sections(("units", col("message"))))


def build_daily_reports(
    statements: Statements,
    start_date: date,
    end_date: date,
    inception: date,
    aggregates: ReportAggregates | None = None,
    subject: str = wording.SUBJECT,
) -> DataFrame:
    """Build one message per portfolio and ``as_of`` date from ``start_date`` to ``end_date``, even if data is stale.

    Each message uses only statements dated on or before its ``as_of`` date. Histories are computed once
    for the whole range rather than per day. The sections are independent, so they are materialised eagerly
    in three concurrent jobs; the returned DataFrame only concatenates their text. If precomputed
    ``aggregates`` are not provided, they are derived from all statement lines.
    """
    aggregates = aggregates or ReportAggregates(
        statements.through(end_date).balances(with_rate=True), capture_dates(statements)
    )
    sections = run_concurrently(
        statements.spark,
        lambda: materialise(
            _build_units_section(
                statements.holdings(), aggregates, start_date, end_date
            )
        ),
        lambda: materialise(
            _build_equity_sections(aggregates, start_date, end_date, inception)
        ),
        lambda: materialise(_build_status_section(aggregates, start_date, end_date)),
    )
    section_texts = [
        lit("") if name is None else col("sections")[name] for name in _SECTION_LAYOUT
    ]
    body = collapse_blank_lines(
        array_join(array(*section_texts), "\n", null_replacement="")
    )
    return (
        union_by_name(sections)
        .groupBy(*_MESSAGE_KEYS)
        .agg(map_from_entries(flatten(collect_list("sections"))).alias("sections"))
        .select(*_MESSAGE_KEYS, lit(subject).alias("subject"), body.alias("body"))
    )
