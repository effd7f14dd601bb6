"""Link portfolios through shared broker accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from foliotrail.relational.components import find_component_roots
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.sources.scratch import materialise


def linked_portfolios(broker_holdings: DataFrame) -> DataFrame:
    """Group portfolios that share broker accounts, directly or transitively, into connected components.

    Each portfolio is linked only to the account's anchor, its minimum ``portfolio_id``, so an account in a
    million portfolios produces a million edges rather than one per pair.
    """
    account = nullif("account_number", lit("")).alias("account")
    portfolio_accounts = materialise(
        broker_holdings.select("portfolio_id", account).distinct()
    )
    anchors = (
        portfolio_accounts.dropna()
        .groupBy("account")
        .agg(F.min("portfolio_id").alias("anchor"))
    )
    roots = find_component_roots(
        skew_safe_join(portfolio_accounts, anchors, ["account"]),
        "portfolio_id",
        "anchor",
    )
    # Attribute each account to its anchor portfolio so that it is counted once per group.
    account_counts = union_by_name(
        [
            portfolio_accounts.select("portfolio_id", lit(0).alias("accounts")),
            anchors.select(
                col("anchor").alias("portfolio_id"), lit(1).alias("accounts")
            ),
        ]
    )
    members = materialise(
        account_counts.groupBy("portfolio_id")
        .agg(F.sum("accounts").alias("accounts"))
        .join(roots, col("portfolio_id") == col("node"), "left")
        .select(
            "portfolio_id",
            coalesce("root", "portfolio_id").alias("group_id"),
            "accounts",
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("accounts").alias("group_accounts")
    )
    return skew_safe_join(members, group_stats, ["group_id"]).drop("accounts")
