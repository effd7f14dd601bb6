"""Operations on daily time series.

A series has at most one row per ``file_date``, so its window partition size is bounded by the number
of days, regardless of the number of underlying statement rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from foliotrail.functions.numbers import ratio


def date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("file_date")


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_diff(column: str, window: WindowSpec, lag: int = 1) -> Column:
    """Return the value minus the value ``lag`` rows (not days) earlier. Date gaps are not filled."""
    return col(column) - F.lag(column, lag).over(window)


def month_over_month_diff(column: str, keys: Sequence[str]) -> Column:
    """Return the change from the previous calendar month by ``month_start``, or null if that month is missing."""
    window = Window.partitionBy(*keys).orderBy("month_start")
    return when(
        F.lag("month_start").over(window) == add_months("month_start", -1),
        lag_diff(column, window),
    )


def with_changes(
    df: DataFrame, window: WindowSpec, measures: Mapping[str, str], lags: Sequence[int]
) -> DataFrame:
    """Add ``<name>_diff_<lag>`` and ``<name>_ratio_<lag>`` for each name and decimal column in ``measures``.

    The ratio is the difference divided by the lagged value, or null if the lagged value is 0.
    """
    diff_exprs, new_cols = {}, []
    for name, column in measures.items():
        diff_type = DecimalType(28, df.schema[column].dataType.scale)
        diff_names = {lag: f"{name}_diff_{lag}" for lag in lags}
        diff_exprs.update(
            {
                diff: lag_diff(column, window, lag).cast(diff_type)
                for lag, diff in diff_names.items()
            }
        )
        new_cols += diff_names.values()
        new_cols += [
            ratio(col(diff), col(column) - col(diff)).alias(f"{name}_ratio_{lag}")
            for lag, diff in diff_names.items()
        ]
    return df.withColumns(diff_exprs).select(*df.columns, *new_cols)


def get_latest_rows(df: DataFrame, keys: Sequence[str], count: int = 1) -> DataFrame:
    """Return the latest ``count`` rows of each series, regardless of their age."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("file_date"))
    )
    return df.withColumn("_age", row_number).where(col("_age") <= count).drop("_age")


def with_run_id(df: DataFrame, keys: Sequence[str], state: Column) -> DataFrame:
    """Add ``run``, a sequential ID within each series for consecutive rows with the same ``state``."""
    is_run_start = ~state.eqNullSafe(F.lag(state).over(date_window(keys)))
    numbered = df.withColumn("_starts", is_run_start).withColumn(
        "run", count_if("_starts").over(cumulative_window(keys))
    )
    return numbered.drop("_starts")


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return each series' latest row on or before every ``as_of`` date from ``start_date`` to ``end_date``.

    Equivalent to an as-of join with a calendar, but avoids the join by repeating each row until the next one.
    """
    fill_start = greatest("file_date", lit(start_date))
    fill_end = least(lead("file_date").over(date_window(keys)) - 1, lit(end_date))
    return (
        df.withColumn("_end", fill_end)
        .where(fill_start <= col("_end"))
        .withColumn("as_of", explode(sequence(fill_start, "_end")))
        .drop("_end")
    )
