"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from foliotrail.plans.catalog import list_sql_queries
from tests.support.compare import assert_rows_equal, connect_duckdb, run_reference_sql
from tests.support.prefetch import run_queries


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, data_dir, list_sql_queries())


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(results, data_dir, odd_dir, name):
    actual = results[name].result()
    expected = run_reference_sql(connect_duckdb(data_dir), name)
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
    assert (
        expected.num_rows or data_dir != odd_dir
    ), "the odd book should give every query something to do"
