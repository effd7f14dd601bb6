"""Streaming jobs over typed statement lines. A snapshot's lines may span batches, arrive late or be duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
)

from foliotrail.conventions import DAY_KEY, LINE_KEY, PORTFOLIO_KEY, SNAPSHOT_KEY
from foliotrail.operators import holdings, ledger, loans
from foliotrail.operators.selection import selection
from foliotrail.operators.snapshots import deduplicate_lines
from foliotrail.operators.statements import Statements
from foliotrail.parallel import run_concurrently
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    UNITS_SUM,
    build_schema,
)
from foliotrail.sources.scratch import materialise
from foliotrail.sources.stored import StoredTable
from foliotrail.streaming.runner import MAINTENANCE_INTERVAL_BATCHES, drain

_SUMMARY_LINE_COLUMNS = [*LINE_KEY, "measure_name", "measure_value"]
# Holdings versions are ordered by snapshot, then by the number of lines received for that snapshot.
_VERSION_COLUMNS = ["file_date", "snapshot_name", "lines_seen"]

_HOLDINGS_SCHEMA = build_schema(
    portfolio_id=LONG,
    code=TEXT,
    file_date=DATE,
    snapshot_name=TEXT,
    line_count=LONG,
    units=UNITS_SUM,
    market_value=MONEY_SUM,
    lines_seen=LONG,
    bucket=INT,
)
_EQUITY_SCHEMA = build_schema(
    portfolio_id=LONG,
    file_date=DATE,
    market_value=MONEY_SUM,
    loan_value=MONEY_SUM,
    equity=MONEY_SUM,
)
_ALERTS_SCHEMA = build_schema(
    portfolio_id=LONG,
    file_date=DATE,
    previous_date=DATE,
    loan_value=MONEY,
    loan_reduction=MONEY_SUM,
)
_LEDGER_SCHEMA = build_schema(
    portfolio_id=LONG,
    txn_date=TEXT,
    details=TEXT,
    debit=TEXT,
    credit=MONEY,
    balance=MONEY,
    posted_on=DATE,
    debit_amount=MONEY,
    copies=LONG,
    first_seen=DATE,
    last_seen=DATE,
    posted_month=DATE,
)


def _holdings_log(spark: SparkSession, root: str) -> StoredTable:
    """Return the versioned holdings table. Each version has a null-code marker row, so empty versions are recorded."""
    return StoredTable(spark, f"{root}/current_holdings", _HOLDINGS_SCHEMA, ("bucket",))


def _get_latest_versions(log_df: DataFrame) -> DataFrame:
    max_versions = log_df.groupBy(PORTFOLIO_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("version")
    )
    latest_df = skew_safe_join(
        log_df,
        max_versions.select(*PORTFOLIO_KEY, "version.*"),
        [*PORTFOLIO_KEY, *_VERSION_COLUMNS],
        "left_semi",
    )
    return latest_df.distinct()


def read_current_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Read each portfolio's current holdings, as written by :func:`track_current_holdings`."""
    return (
        _get_latest_versions(_holdings_log(spark, root).read())
        .dropna(subset="code")
        .drop("lines_seen", "bucket")
    )


def track_current_holdings(
    broker_holdings: DataFrame,
    root: str,
    buckets: int = 16,
    compact_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> DataFrame:
    """Incrementally update and return each portfolio's current holdings.

    Batches are append-only: each writes its lines from each portfolio's latest snapshot, and a new version
    of those portfolios' holdings. Compaction deletes superseded rows every ``compact_every`` batches.
    ``buckets`` must not change for a given ``root``.
    """

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash("portfolio_id"), lit(buckets)))

    spark = broker_holdings.sparkSession
    stream_df = with_bucket(
        broker_holdings.select(*LINE_KEY, "code", "units", "market_value")
    )
    lines_table = StoredTable(
        spark, f"{root}/current_lines", stream_df.schema, ("bucket",)
    )
    log_table = _holdings_log(spark, root)

    def apply_batch(batch_df: DataFrame) -> None:
        log_table.recover()
        stored_lines = selection(batch_df.select(PORTFOLIO_KEY))(
            lines_table.read_near(batch_df)
        )
        latest_lines = materialise(
            holdings.get_latest_portfolio_snapshot(
                union_by_name([stored_lines, batch_df])
            )
        )
        versions = latest_lines.groupBy(SNAPSHOT_KEY).agg(
            count("*").alias("lines_seen")
        )
        versioned_holdings = union_by_name(
            [
                holdings.compute_current_holdings(latest_lines).join(
                    versions, SNAPSHOT_KEY
                ),
                versions,
            ]
        )
        run_concurrently(
            spark,
            lambda: lines_table.append(
                with_bucket(
                    skew_safe_join(latest_lines, stored_lines, LINE_KEY, "left_anti")
                )
            ),
            lambda: log_table.append(with_bucket(versioned_holdings)),
        )

    def compact() -> None:
        run_concurrently(
            spark,
            lambda: lines_table.upsert(
                with_bucket(holdings.get_latest_portfolio_snapshot(lines_table.read())),
                PORTFOLIO_KEY,
            ),
            lambda: log_table.upsert(
                _get_latest_versions(log_table.read()), PORTFOLIO_KEY
            ),
        )

    drain(
        stream_df,
        f"{root}/checkpoints/current_holdings",
        apply_batch,
        compact,
        compact_every,
    )
    return read_current_holdings(spark, root)


def track_lender_equity(
    market_data: DataFrame, summary_data: DataFrame, root: str
) -> DataFrame:
    """Incrementally update and return daily equity at the lender, regardless of which feed arrives first.

    A later snapshot can retract a row, which a stream-stream join does not support. Instead, the feeds are
    unioned into one stream, and the days affected by each batch are rejoined from their stored lines.
    """
    spark = market_data.sparkSession
    value_columns = ["code", *holdings.MEASURE_COLUMNS]
    market_data = market_data.select(*LINE_KEY, *value_columns)
    summary_data = summary_data.select(_SUMMARY_LINE_COLUMNS)
    market_lines_table = StoredTable(
        spark, f"{root}/lender_equity_inputs/market_data", market_data.schema
    )
    loan_lines_table = StoredTable(
        spark, f"{root}/lender_equity_inputs/summary_data", summary_data.schema
    )
    equity_table = StoredTable(spark, f"{root}/lender_equity", _EQUITY_SCHEMA)

    def apply_batch(batch_df: DataFrame) -> None:
        market_lines = materialise(
            deduplicate_lines(batch_df.where(col("is_holding")), value_columns)
        )
        loan_lines = materialise(
            loans.select_loan_lines(batch_df.where(~col("is_holding")))
        )
        affected_days = union_by_name(
            [market_lines.select(DAY_KEY), loan_lines.select(DAY_KEY)]
        )
        lines_by_feed = {
            "market_data": union_by_name(
                [market_lines_table.read_matching(affected_days, DAY_KEY), market_lines]
            ),
            "summary_data": union_by_name(
                [loan_lines_table.read_matching(affected_days, DAY_KEY), loan_lines]
            ),
        }
        run_concurrently(
            spark,
            lambda: market_lines_table.append_new(market_lines, LINE_KEY),
            lambda: loan_lines_table.append_new(loan_lines, LINE_KEY),
            lambda: equity_table.upsert(
                Statements.of(lines_by_feed).balances(lender_only=True),
                DAY_KEY,
                scope=affected_days,
            ),
        )

    tagged_feeds = [
        market_data.withColumn("is_holding", lit(True)),
        summary_data.withColumn("is_holding", lit(False)),
    ]
    drain(union_by_name(tagged_feeds), f"{root}/checkpoints/lender_equity", apply_batch)
    return equity_table.read()


def track_loan_alerts(summary_data: DataFrame, root: str) -> DataFrame:
    """Incrementally update and return loan value changes. Late data updates or deletes subsequent alerts.

    Each batch reads stored rows from its median date minus the lookback onwards. Older rows are read only for
    portfolios with no loan value in that range before their earliest date in the batch: late, inactive or new ones.
    """
    spark = summary_data.sparkSession
    stream_df = summary_data.select(_SUMMARY_LINE_COLUMNS)
    lines_table = StoredTable(spark, f"{root}/loan_lines", stream_df.schema)
    alerts_table = StoredTable(spark, f"{root}/loan_alerts", _ALERTS_SCHEMA)
    file_date = col("file_date")
    since = col("since")

    def apply_batch(batch_df: DataFrame) -> None:
        alerts_table.recover()
        batch_lines = materialise(loans.select_loan_lines(batch_df))
        if (
            median_date := batch_lines.agg(percentile_approx(file_date, 0.5)).first()[0]
        ) is None:
            return
        affected_portfolios = batch_lines.groupBy(PORTFOLIO_KEY).agg(
            F.min(file_date).alias("since")
        )
        is_recent = file_date >= median_date - holdings.LOOKBACK
        filter_affected = selection(affected_portfolios.select(PORTFOLIO_KEY))
        stored_lines = lines_table.read()
        stored_alerts = alerts_table.read()
        recent_loans = loans.get_daily_loans(
            union_by_name([filter_affected(stored_lines), batch_lines]).where(is_recent)
        )
        baseline_loans = (
            recent_loans.dropna()
            .join(affected_portfolios, PORTFOLIO_KEY)
            .where(file_date < since)
        )
        filter_missing_baseline = selection(
            affected_portfolios.select(PORTFOLIO_KEY).subtract(
                baseline_loans.select(PORTFOLIO_KEY)
            )
        )

        def filter_required_history(stored_df: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    filter_affected(stored_df.where(is_recent)),
                    filter_missing_baseline(stored_df.where(~is_recent)),
                ]
            )

        def filter_update_range(df: DataFrame) -> DataFrame:
            return df.join(affected_portfolios, PORTFOLIO_KEY).where(file_date >= since)

        changes = loans.detect_loan_changes(
            loans.get_daily_loans(
                union_by_name([filter_required_history(stored_lines), batch_lines])
            )
        )
        run_concurrently(
            spark,
            lambda: lines_table.append_new(batch_lines, LINE_KEY),
            lambda: alerts_table.revise(
                filter_update_range(filter_required_history(stored_alerts)),
                filter_update_range(changes),
                DAY_KEY,
            ),
        )

    drain(stream_df, f"{root}/checkpoints/loan_alerts", apply_batch)
    return alerts_table.read()


def track_transaction_ledger(loan_transactions: DataFrame, root: str) -> DataFrame:
    """Incrementally update and return the ledger of deduplicated postings.

    Snapshots affected by a batch are re-aggregated in full, and their postings are upserted into the ledger.
    """

    def with_posted_month(df: DataFrame) -> DataFrame:
        return df.withColumn("posted_month", trunc("posted_on", "month"))

    spark = loan_transactions.sparkSession
    stream_df = loan_transactions.select(*LINE_KEY, *ledger.POSTING_COLUMNS)
    lines_table = StoredTable(spark, f"{root}/ledger_lines", stream_df.schema)
    ledger_table = StoredTable(
        spark, f"{root}/ledger", _LEDGER_SCHEMA, ("posted_month",)
    )

    def apply_batch(batch_df: DataFrame) -> None:
        batch_lines = materialise(deduplicate_lines(batch_df, ledger.POSTING_COLUMNS))
        snapshot_lines = union_by_name(
            [lines_table.read_matching(batch_lines, SNAPSHOT_KEY), batch_lines]
        )
        batch_postings = materialise(
            with_posted_month(ledger.transaction_ledger(snapshot_lines))
        )
        merged_postings = ledger.merge_duplicate_postings(
            union_by_name(
                [
                    ledger_table.read_matching(batch_postings, ledger.POSTING_KEYS),
                    batch_postings,
                ]
            )
        )
        run_concurrently(
            spark,
            lambda: lines_table.append_new(batch_lines, LINE_KEY),
            lambda: ledger_table.upsert(
                with_posted_month(merged_postings), ledger.POSTING_KEYS
            ),
        )

    drain(stream_df, f"{root}/checkpoints/ledger", apply_batch)
    return ledger_table.read().drop("posted_month")
