"""Builders for test input rows, tables and statement files."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from foliotrail.operators.statements import Statements
from foliotrail.schemas import INPUT_SCHEMAS


def make_snapshot_name(
    day: date, clock: str = "17-30-PM", extension: str = "txt"
) -> str:
    return f"{day}--{clock}.{extension}"


def make_statement_line(
    day: date, portfolio_id: int = 1, row_no: int = 1, clock: str = "17-30-PM", **values
) -> dict:
    """Build a statement line loaded before that day's report cutoff."""
    keys = {
        "portfolio_id": portfolio_id,
        "file_date": day,
        "snapshot_name": make_snapshot_name(day, clock),
        "row_no": row_no,
    }
    return {**keys, "loaded_at": datetime.combine(day, time(6, 35), UTC), **values}


def make_loan_line(day: date, amount: str | None, **kwargs) -> dict:
    return make_statement_line(
        day, measure_name="Loan Value", measure_value=amount, **kwargs
    )


def make_snapshot(
    feed: str, snapshot_name: str, payload: str | None, portfolio_id: int = 1
) -> dict:
    keys = {"portfolio_id": portfolio_id, "feed": feed, "snapshot_name": snapshot_name}
    return {**keys, "stored_at": datetime(2022, 12, 16, tzinfo=UTC), "payload": payload}


def make_html_table(
    header: Sequence[str] | None, *rows: Sequence[object], attributes: str = ""
) -> str:
    head = (
        "<thead><tr>" + "".join(f"<th>{text}</th>" for text in header) + "</tr></thead>"
        if header
        else ""
    )
    body = "".join(
        "<tr>" + "".join(f"<td>{text}</td>" for text in row) + "</tr>" for row in rows
    )
    return f"<table{attributes}>{head}<tbody>{body}</tbody></table>"


def make_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records. Missing fields become null; decimals may be numbers or strings."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    converted = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table: str, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS[table], records), INPUT_SCHEMAS[table]
    )


def make_statements(spark: SparkSession, **tables: Iterable[dict]) -> Statements:
    """Build ``Statements`` from records keyed by table name. Omitted tables are empty."""
    return Statements(lambda table: make_dataframe(spark, table, tables.get(table, [])))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def append_stream_file(
    source_dir: Path, table: str, part: int, records: Iterable[dict]
) -> None:
    """Add a Parquet part file to a streaming source table."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table], records),
        table_dir / f"part-{part}.parquet",
    )


def read_records(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
