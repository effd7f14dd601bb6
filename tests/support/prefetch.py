"""Run small queries concurrently, since a single query leaves most cores idle."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from foliotrail.plans.catalog import queries

_DECLARATIONS = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
RESULT_COLUMNS = dict(line.split(": ") for line in _DECLARATIONS)


def _run_query(spark: SparkSession, data_dir: str, name: str) -> pa.Table:
    result_df = queries()[name](spark, data_dir)
    columns = ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
    assert columns == RESULT_COLUMNS.get(name), f"{name}: {columns}"
    return result_df.toArrow()


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Return a completed future per query; ``result()`` returns an Arrow table or raises on failure or schema mismatch."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(_run_query, spark, data_dir, name) for name in names}
