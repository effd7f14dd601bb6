"""Reconstruct the loan ledger from the overlapping transaction lists in successive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, trunc

from foliotrail.conventions import DAY_KEY, PORTFOLIO_KEY
from foliotrail.functions.dates import day_first_date
from foliotrail.functions.numbers import coalesce_zero, parse_money, sum_or_zero
from foliotrail.operators.loans import closing_total
from foliotrail.operators.snapshots import deduplicate_lines
from foliotrail.relational.joins import union_by_name
from foliotrail.relational.series import date_window, lag_diff, cumulative_window
from foliotrail.schemas import MONEY, MONEY_SUM

POSTING_COLUMNS = ["txn_date", "details", "debit", "credit", "balance"]
POSTING_KEYS = ["portfolio_id", *POSTING_COLUMNS]


def merge_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Merge ledger rows that share a posting key. The merge is order-independent and idempotent."""
    merged = postings.groupBy(*POSTING_KEYS).agg(
        F.max("copies").alias("copies"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(
        *POSTING_KEYS,
        day_first_date(col("txn_date")).alias("posted_on"),
        parse_money(col("debit")).alias("debit_amount"),
        "copies",
        "first_seen",
        "last_seen",
    )


def transaction_ledger(loan_transactions: DataFrame) -> DataFrame:
    """Return one row per distinct posting. ``copies`` is its maximum count in any single snapshot."""
    deduplicated = deduplicate_lines(
        loan_transactions.dropna(how="all", subset=POSTING_COLUMNS), POSTING_COLUMNS
    )
    # A posting is only listed for a few weeks, so one task can count it per snapshot and then merge those counts.
    snapshot_counts = (
        deduplicated.repartition(*POSTING_KEYS)
        .groupBy(*POSTING_KEYS, "snapshot_name")
        .agg(
            count("*").alias("copies"),
            F.min("file_date").alias("first_seen"),
            F.max("file_date").alias("last_seen"),
        )
    )
    return merge_duplicate_postings(snapshot_counts)


def build_monthly_statement(
    loan_transactions: DataFrame, interest_data: DataFrame
) -> DataFrame:
    """Return posting counts, debits, credits and closing interest totals for each month with postings or interest lines.

    A posting with an unparseable date is assigned to the month in which it was first seen.
    """
    month_key = ["portfolio_id", "month_start"]
    copies = col("copies")
    monthly_postings = (
        transaction_ledger(loan_transactions)
        .withColumn("month_start", trunc(coalesce("posted_on", "first_seen"), "month"))
        .groupBy(month_key)
        .agg(
            F.sum(copies).alias("postings"),
            sum_or_zero(col("debit_amount") * copies).alias("debits"),
            sum_or_zero(col("credit") * copies).alias("credits"),
        )
    )
    closing_totals = [
        closing_total(column).alias(column)
        for column in ("interest_charged", "interest_earned")
    ]
    monthly_interest = (
        interest_data.withColumn("month_start", trunc("file_date", "month"))
        .groupBy(month_key)
        .agg(*closing_totals)
    )
    return monthly_postings.join(monthly_interest, month_key, "full").fillna(
        0, ["postings", "debits", "credits"]
    )


def find_unreconciled_loan_changes(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find changes between consecutive non-null loan values that differ from the net postings dated between them.

    Postings and loan values are unioned into one time series with a running total to avoid a range join.
    """
    net_amount = coalesce_zero("debit_amount", MONEY) - coalesce_zero("credit", MONEY)
    postings = ledger.where(col("posted_on").isNotNull()).select(
        "portfolio_id",
        col("posted_on").alias("file_date"),
        (net_amount * col("copies")).alias("amount"),
    )
    observations = (
        union_by_name([loans.select(*DAY_KEY, "loan_value"), postings])
        .groupBy(*DAY_KEY)
        .agg(
            F.max("loan_value").alias("loan_value"),
            sum_or_zero("amount").alias("amount"),
        )
        .withColumn(
            "posted_so_far", F.sum("amount").over(cumulative_window(PORTFOLIO_KEY))
        )
        .where(col("loan_value").isNotNull())
    )
    window = date_window(PORTFOLIO_KEY)
    return (
        observations.select(
            *DAY_KEY,
            lag("file_date").over(window).alias("previous_date"),
            lag_diff("loan_value", window).cast(MONEY_SUM).alias("loan_change"),
            lag_diff("posted_so_far", window).cast(MONEY_SUM).alias("posted"),
        )
        .withColumn("unexplained", (col("loan_change") - col("posted")).cast(MONEY_SUM))
        .where(col("unexplained") != 0)
    )
