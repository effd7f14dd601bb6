"""Access to the statement tables and the base datasets derived from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from foliotrail.operators import equity, holdings, loans
from foliotrail.operators.selection import RowFilter
from foliotrail.sources.tables import read_table


@dataclass(frozen=True)
class Statements:
    """A collection of statement tables, loaded lazily by name.

    Set ``copy_free`` to skip deduplication when the writer guarantees there are no duplicate lines.
    """

    table: Callable[[str], DataFrame]
    copy_free: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an instance that reads the typed tables in ``data_dir``."""
        return cls(cache(partial(read_table, spark, data_dir)))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Create an instance from a mapping of typed table names to DataFrames."""
        return cls(tables.__getitem__)

    @property
    def spark(self) -> SparkSession:
        return self.table("market_data").sparkSession

    def where(self, condition: Column) -> Self:
        """Filter every table by ``condition``."""
        return replace(self, table=lambda name: self.table(name).where(condition))

    def through(self, as_of: date) -> Self:
        """Filter every table to lines dated on or before ``as_of``."""
        return self.where(col("file_date") <= as_of)

    def narrowed(self, row_filter: RowFilter) -> Self:
        """Apply a :func:`~foliotrail.operators.selection.selection` filter to every table."""
        return replace(self, table=lambda name: row_filter(self.table(name)))

    def holdings(self, lender_only: bool = False) -> DataFrame:
        """Return the lines of all holdings snapshots, labelled by platform."""
        if lender_only:
            return holdings.normalise_lender_holdings(self.table("market_data"))
        return holdings.union_platforms(
            self.table("market_data"), self.table("broker_holdings")
        )

    def positions(self, *measures: str) -> DataFrame:
        """Return daily positions, reading only the given ``measures`` (all by default)."""
        return holdings.positions(self.holdings(), measures or holdings.MEASURE_COLUMNS)

    def loans(self) -> DataFrame:
        """Return the daily loan value."""
        return loans.get_daily_loans(self.table("summary_data"))

    def loan_terms(self) -> DataFrame:
        """Return the daily loan value with its interest rate and remaining term."""
        return loans.loan_terms(self.table("summary_data"), self.table("loan_details"))

    def loan_cover(self) -> DataFrame:
        """Return the daily loan value with the value of its collateral."""
        return loans.loan_cover(self.table("market_data"), self.loans())

    def balances(self, with_rate: bool = False, lender_only: bool = False) -> DataFrame:
        """Return market value, loan and equity per platform and day."""
        platform_values = equity.compute_platform_values(
            self.holdings(lender_only), self.copy_free
        )
        return equity.compute_platform_balances(
            platform_values, self.loan_terms() if with_rate else self.loans()
        )

    def totals(self) -> DataFrame:
        """Return market value, loan and equity per portfolio and day."""
        return equity.compute_portfolio_totals(self.balances())
