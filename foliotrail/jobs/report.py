"""Report jobs: render the daily messages and write them to an outbox table for a mailer to send."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foliotrail.feeds import REPORT_FEEDS
from foliotrail.operators.report import ReportAggregates, build_daily_reports
from foliotrail.operators.statements import Statements
from foliotrail.schemas import DATE, LONG, TEXT, build_schema
from foliotrail.sources.scratch import scratch_scope
from foliotrail.sources.stored import StoredTable
from foliotrail.sources.tables import read_table, require_schema

_OUTBOX_SCHEMA = build_schema(portfolio_id=LONG, as_of=DATE, subject=TEXT, body=TEXT)


def outbox_table(spark: SparkSession, outbox_dir: str) -> StoredTable:
    """Return the outbox table: one message per portfolio and report date, partitioned by report date."""
    return StoredTable(spark, outbox_dir, _OUTBOX_SCHEMA, ("as_of",))


def read_report_inputs(spark: SparkSession, data_dir: str) -> Statements:
    """Read the four report tables with their on-disk schemas so that schema drift can be detected."""
    table_names = [feed.history for feed in REPORT_FEEDS]
    return Statements.of(
        {
            name: read_table(spark, data_dir, name, as_declared=False)
            for name in table_names
        }
    )


def list_weekdays(start_date: date, end_date: date) -> list[date]:
    """Return all Monday-to-Friday dates from ``start_date`` through ``end_date``, including holidays."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5]


@scratch_scope()
def publish_reports(
    statements: Statements,
    outbox_dir: str,
    dates: Sequence[date],
    inception: date,
    digest: ReportAggregates | None = None,
) -> DataFrame:
    """Overwrite only the outbox partitions for ``dates`` and return the new messages.

    Pass a single date for the daily run, or use :func:`list_weekdays` to backfill a range after an outage.
    """
    for feed in REPORT_FEEDS:
        require_schema(statements.table(feed.history), feed.history)
    outbox = outbox_table(statements.spark, outbox_dir)
    is_requested_date = col("as_of").isin(list(dates))
    if dates:
        reports = build_daily_reports(
            statements, min(dates), max(dates), inception, digest
        )
        outbox.replace_partitions(
            reports.where(is_requested_date), [(day,) for day in dates]
        )
    return outbox.read().where(is_requested_date)
