"""Compare query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from foliotrail.plans.catalog import load_sql_statement
from foliotrail.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_sql(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> pa.Table:
    """Run the named SQL statement from the catalog and return the result as an Arrow table."""
    return connection.sql(load_sql_statement(query_name)).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable, *columns: str) -> list[tuple]:
    """Return rows as tuples sorted with nulls last, optionally selecting ``columns`` from a DataFrame or Arrow table."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(result[name].to_pylist() for name in columns or result.column_names)
        )
    return sorted(
        map(tuple, result), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a 1e-9 tolerance; other values must be equal."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
