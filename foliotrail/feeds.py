"""Definitions of the six statement feeds: source, layout and target table.

Folder names, element ids, headers and the notice text must match the lender's pages, the broker's
export and existing archives exactly. Update them here when either site changes.
"""

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructType

from foliotrail.schemas import (
    DATE,
    FX_RATE,
    INT,
    LONG,
    MONEY,
    PRICE,
    TEXT,
    UNITS,
    build_schema,
)


@dataclass(frozen=True)
class Field:
    """Mapping from a source header to a curated column.

    A ``derived`` field is a best-effort numeric parse of text that is also stored, so a parse
    failure in it does not make the snapshot invalid.
    """

    column: str
    header: str
    dtype: DataType = TEXT
    derived: bool = False


@dataclass(frozen=True)
class Feed:
    """Configuration for one statement type.

    Attributes:
        name: folder name in the raw archive.
        table: curated table name, also the stem of the full-history CSV file.
        history: name of the typed input table containing the feed's rows.
        fields: column definitions, matched by position when there is no header.
        page_kind, element_id: the lender page and HTML element to extract; None for CSV.
        has_header, has_footer: whether the first row is a header and the last row contains totals.
        notice: placeholder text that the site shows for an empty list.
        control: the column that manifests sum as a control total.
    """

    name: str
    table: str
    history: str
    fields: tuple[Field, ...]
    page_kind: str | None = None
    element_id: str | None = None
    has_header: bool = True
    has_footer: bool = False
    notice: str | None = None
    control: str | None = None

    @property
    def is_html(self) -> bool:
        return self.element_id is not None

    @property
    def columns(self) -> dict[str, DataType]:
        return {field.column: field.dtype for field in self.fields}

    @property
    def source_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.derived]

    @property
    def schema(self) -> StructType:
        """The schema of the curated table."""
        return build_schema(
            portfolio_id=LONG,
            snapshot_name=TEXT,
            file_date=DATE,
            row_no=INT,
            **self.columns
        )


MARKET_DATA = Feed(
    name="market-data-html-raw",
    table="marketdata",
    history="market_data",
    fields=(
        Field("code", "Code"),
        Field("security_name", "Security Name"),
        Field("units", "Units", UNITS),
        Field("price", "Price", PRICE),
        Field("market_value", "Market Value", MONEY),
        Field("security_ratio", "Security Ratio"),
        Field("security_value", "Security Value", MONEY),
    ),
    page_kind="overview",
    element_id="market-data",
    has_footer=True,
    control="market_value",
)

SUMMARY = Feed(
    name="summary-data-html-raw",
    table="summarydata",
    history="summary_data",
    fields=(Field("measure_name", "Measure"), Field("measure_value", "Value")),
    page_kind="overview",
    element_id="current-data",
    has_header=False,
)

LOAN_DETAILS = Feed(
    name="loan-details-html-raw",
    table="loandetails",
    history="loan_details",
    fields=(
        Field("repayment_style", "Account Repayment Style"),
        Field("loan_type", "Type"),
        Field("interest_rate", "Interest Rate"),
        Field("repayments_remaining", "# of Repayments Remaining", INT),
        Field("estimated_expiry", "Estimated Expiry Date"),
    ),
    page_kind="loan_details",
    element_id="loan-control",
    control="repayments_remaining",
)

TRANSACTIONS = Feed(
    name="transactions-html-raw",
    table="transactions",
    history="loan_transactions",
    fields=(
        Field("txn_date", "Date"),
        Field("details", "Transaction Details"),
        Field("debit", "Debit"),
        Field("debit_amount", "Debit", MONEY, derived=True),
        Field("credit", "Credit", MONEY),
        Field("balance", "Balance", MONEY),
    ),
    page_kind="transactions",
    element_id="transaction-list",
    notice="No transaction data found for this facility ID.",
    control="credit",
)

INTEREST = Feed(
    name="interest-html-raw",
    table="interest",
    history="interest_data",
    fields=(
        Field("interest_charged", "Interest Charged", MONEY),
        Field("interest_earned", "Interest Earned", MONEY),
    ),
    page_kind="interest",
    element_id="interest",
    control="interest_charged",
)

BROKER_HOLDINGS = Feed(
    name="cmc-holdings",
    table="brokerholdings",
    history="broker_holdings",
    fields=(
        Field("account_number", "Account Number"),
        Field("account_name", "Account Name"),
        Field("code", "Code"),
        Field("price", "Last", PRICE),
        Field("currency", "Currency"),
        Field("fx_rate", "FX Rate", FX_RATE),
        Field("units", "CHESS holdings", UNITS),
        Field("collateral", "Collateral", UNITS),
        Field("recent_buys", "Recent buys", UNITS),
        Field("recent_sells", "Recent sells", UNITS),
        Field("open_sells", "Open sells", UNITS),
        Field("conditional_sells", "Cond. sells", UNITS),
        Field("available_to_sell", "Available to sell", UNITS),
        Field("market_value", "Value AUD", MONEY),
    ),
    control="market_value",
)

LENDER_FEEDS = (MARKET_DATA, SUMMARY, LOAN_DETAILS, TRANSACTIONS, INTEREST)
ALL_FEEDS = (*LENDER_FEEDS, BROKER_HOLDINGS)
REPORT_FEEDS = (MARKET_DATA, SUMMARY, LOAN_DETAILS, BROKER_HOLDINGS)
