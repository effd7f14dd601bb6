"""Filter large tables to the portfolios, dates or snapshots affected by an update."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from foliotrail.relational.joins import broadcast_if_small, skew_safe_join
from foliotrail.sources.scratch import materialise

_MAX_PUSHDOWN_PORTFOLIOS = 256

RowFilter = Callable[[DataFrame], DataFrame]


def selection(keys: DataFrame) -> RowFilter:
    """Return a function that filters a table to rows matching ``keys``, which must include ``portfolio_id``.

    A semi-join does the exact matching. Predicates on the keys' dates (if present) and lowest portfolio IDs are
    pushed down to the scan first. Files are sorted by portfolio, so a small key set reads only a few pages.
    """
    keys, portfolio_id = materialise(keys.distinct()), col("portfolio_id")
    pushdown_ids = [
        row[0]
        for row in keys.select(portfolio_id)
        .distinct()
        .orderBy(portfolio_id)
        .take(_MAX_PUSHDOWN_PORTFOLIOS)
    ]
    pushdown_filter = portfolio_id.isin(pushdown_ids)
    if len(pushdown_ids) == _MAX_PUSHDOWN_PORTFOLIOS:
        pushdown_filter |= portfolio_id > pushdown_ids[-1]
    if "file_date" in keys.columns:
        dates = keys.agg(collect_set("file_date")).first()[0]
        pushdown_filter &= col("file_date").isin(dates) | col("file_date").isNull()
    lookup_keys = broadcast_if_small(keys)
    return lambda df: skew_safe_join(
        df.where(pushdown_filter), lookup_keys, keys.columns, "left_semi"
    )
