"""Maintain the digest: three small aggregate tables that let recurring reports avoid rescanning history."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from foliotrail.conventions import DAY_KEY, POSITION_KEY
from foliotrail.operators.freshness import capture_dates
from foliotrail.operators.holdings import (
    LOOKBACK,
    last_sightings,
    get_open_lines,
    sum_by_code,
)
from foliotrail.operators.report import ReportAggregates
from foliotrail.operators.selection import selection
from foliotrail.operators.statements import Statements
from foliotrail.parallel import run_concurrently
from foliotrail.schemas import (
    DATE,
    LONG,
    MONEY_SUM,
    RATE,
    TEXT,
    UNITS_SUM,
    build_schema,
)
from foliotrail.sources.scratch import materialise, scratch_scope
from foliotrail.sources.stored import StoredTable

_LINES_PER_TASK = 200_000

_DAY_COLUMNS = {"portfolio_id": LONG, "file_date": DATE}
_SCHEMAS = {
    "balances": build_schema(
        **_DAY_COLUMNS,
        platform=TEXT,
        market_value=MONEY_SUM,
        loan_value=MONEY_SUM,
        equity=MONEY_SUM,
        interest_rate=RATE,
    ),
    "capture_dates": build_schema(**_DAY_COLUMNS, table_name=TEXT),
    "last_sightings": build_schema(
        **_DAY_COLUMNS, platform=TEXT, code=TEXT, units=UNITS_SUM
    ),
}


def _table(spark: SparkSession, digest_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{digest_dir}/{name}", _SCHEMAS[name])


def read_digest(spark: SparkSession, digest_dir: str) -> ReportAggregates:
    return ReportAggregates(
        **{name: _table(spark, digest_dir, name).read() for name in _SCHEMAS}
    )


def _expand_dates(days: DataFrame, before: timedelta, after: timedelta) -> DataFrame:
    file_date = col("file_date")
    return days.withColumn(
        "file_date", explode(sequence(file_date - before.days, file_date + after.days))
    )


def _get_latest_observations(statements: Statements) -> DataFrame:
    """Return the last observations of all positions. The aggregation and time-series step share one shuffle."""
    holdings_df = statements.holdings()
    open_positions_df = get_open_lines(
        holdings_df, ["units"], col("code").isNotNull(), statements.copy_free
    )
    # Size partitions by row count: these rows compress well, so tasks sized by shuffle bytes would exceed memory.
    num_partitions = max(
        math.ceil(holdings_df.count() / _LINES_PER_TASK),
        statements.spark.sparkContext.defaultParallelism,
    )
    return last_sightings(
        sum_by_code(
            open_positions_df.repartition(num_partitions, *POSITION_KEY), ["units"]
        )
    )


def _initialize_digest(statements: Statements, digest_dir: str) -> None:
    """Build the initial digest from all dated rows. A full load needs no filtering by changed date."""
    spark = statements.spark
    dated = statements.where(col("file_date").isNotNull())
    digest = ReportAggregates(
        dated.balances(with_rate=True),
        capture_dates(dated).distinct(),
        _get_latest_observations(dated),
    )._asdict()
    run_concurrently(
        spark,
        *(
            partial(_table(spark, digest_dir, name).append, df)
            for name, df in digest.items()
        ),
    )


@scratch_scope()
def update_digest(
    statements: Statements, changed_days: DataFrame, digest_dir: str
) -> None:
    """Recompute the digest for each portfolio's ``changed_days`` from the current statement rows.

    Whether an observation is a position's last depends on the following ``LOOKBACK`` days, so last
    observations are also recomputed for that many days before each change.
    """
    spark = changed_days.sparkSession
    if changed_days.isEmpty():
        return
    if not any(_table(spark, digest_dir, name).exists() for name in _SCHEMAS):
        _initialize_digest(statements, digest_dir)
        return
    days = materialise(changed_days.select(DAY_KEY).distinct())
    changed_statements = statements.narrowed(selection(days))

    def upsert_table(name: str, df: DataFrame, scope: DataFrame) -> None:
        _table(spark, digest_dir, name).upsert(df, DAY_KEY, scope)

    def upsert_last_observations() -> None:
        affected_days = _expand_dates(days, LOOKBACK, timedelta(0))
        window_statements = statements.narrowed(
            selection(_expand_dates(days, LOOKBACK, LOOKBACK))
        )
        upsert_table(
            "last_sightings",
            selection(affected_days)(_get_latest_observations(window_statements)),
            affected_days,
        )

    run_concurrently(
        spark,
        upsert_last_observations,
        lambda: upsert_table(
            "balances", changed_statements.balances(with_rate=True), days
        ),
        lambda: upsert_table(
            "capture_dates", capture_dates(changed_statements).distinct(), days
        ),
    )
