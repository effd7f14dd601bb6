"""Numeric types and schemas for all input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for amounts so that sums and zero checks do not depend on row order.
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
PRICE = DecimalType(18, 4)
UNITS = DecimalType(18, 4)
UNITS_SUM = DecimalType(28, 4)
FX_RATE = DecimalType(18, 6)
RATE = DecimalType(9, 4)
RATE_CHANGE = DecimalType(10, 4)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_statement_schema(**columns: DataType) -> StructType:
    return build_schema(
        portfolio_id=LONG,
        file_date=DATE,
        snapshot_name=TEXT,
        row_no=INT,
        **columns,
        loaded_at=TIMESTAMP
    )


INPUT_SCHEMAS = {
    "lender_pages": build_schema(
        portfolio_id=LONG, captured_at=TIMESTAMP, page_kind=TEXT, html=TEXT
    ),
    "broker_downloads": build_schema(
        portfolio_id=LONG, captured_at=TIMESTAMP, file_name=TEXT, payload=BinaryType()
    ),
    "raw_snapshots": build_schema(
        portfolio_id=LONG,
        feed=TEXT,
        snapshot_name=TEXT,
        stored_at=TIMESTAMP,
        payload=TEXT,
    ),
    "curated_files": build_schema(portfolio_id=LONG, file_name=TEXT, payload=TEXT),
    "market_data": _build_statement_schema(
        code=TEXT,
        security_name=TEXT,
        units=UNITS,
        price=PRICE,
        market_value=MONEY,
        security_ratio=TEXT,
        security_value=MONEY,
    ),
    "broker_holdings": _build_statement_schema(
        account_number=TEXT,
        account_name=TEXT,
        code=TEXT,
        price=PRICE,
        currency=TEXT,
        fx_rate=FX_RATE,
        units=UNITS,
        collateral=UNITS,
        recent_buys=UNITS,
        recent_sells=UNITS,
        open_sells=UNITS,
        conditional_sells=UNITS,
        available_to_sell=UNITS,
        market_value=MONEY,
    ),
    "summary_data": _build_statement_schema(measure_name=TEXT, measure_value=TEXT),
    "loan_details": _build_statement_schema(
        repayment_style=TEXT,
        loan_type=TEXT,
        interest_rate=TEXT,
        repayments_remaining=INT,
        estimated_expiry=TEXT,
    ),
    "loan_transactions": _build_statement_schema(
        txn_date=TEXT, details=TEXT, debit=TEXT, credit=MONEY, balance=MONEY
    ),
    "interest_data": _build_statement_schema(
        interest_charged=MONEY, interest_earned=MONEY
    ),
}
