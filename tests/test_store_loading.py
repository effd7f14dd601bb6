"""Loading a store shuffles each payload and statement line once, regardless of duplicates and replacements."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from foliotrail.feeds import MARKET_DATA
from foliotrail.jobs import digest
from foliotrail.jobs.weekday import run_weekday
from foliotrail.schemas import DATE, LONG, build_schema
from foliotrail.sources.stored import StoredTable
from foliotrail.sources.tables import read_table
from tests.support.builders import (
    make_html_table,
    make_statement_line,
    make_snapshot_name,
    make_snapshot,
    make_statements,
    write_tables,
)
from tests.support.compare import rows

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 9, day) for day in range(12, 15))


def test_initial_load_shuffles_payloads_and_lines_once_each(
    spark, tmp_path, monkeypatch
):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path, *args)

    replacement_snapshot = make_snapshot(
        MARKET_DATA.name,
        make_snapshot_name(MONDAY),
        make_html_table(["Code"], ["NEW"], ["Total"]),
    )
    empty_snapshot = make_snapshot(
        MARKET_DATA.name,
        make_snapshot_name(TUESDAY),
        make_html_table(["Code"], ["Total"]),
    )
    superseded_lines = [
        make_statement_line(MONDAY, row_no=2, code="OLD"),
        make_statement_line(MONDAY, row_no=3, file_date=TUESDAY, code="OLD"),
    ]
    retained_lines = [
        make_statement_line(TUESDAY, code="AAA"),
        make_statement_line(TUESDAY, row_no=2, file_date=WEDNESDAY, code="BBB"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_snapshots=[replacement_snapshot, empty_snapshot] * 2,
        market_data=(superseded_lines + retained_lines) * 2,
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    run_weekday(
        spark, partial(read_table, spark, data_dir), str(tmp_path), WEDNESDAY, MONDAY
    )
    stored_rows = rows(
        read_table(spark, str(tmp_path), "market_data"), "file_date", "code"
    )
    assert stored_rows == [(MONDAY, "NEW"), (TUESDAY, "AAA"), (WEDNESDAY, "BBB")]
    for table in ("snapshots", MARKET_DATA.table):
        assert (
            plans[table].count("REPARTITION") == 1
            and "REBALANCE" not in plans[table]
            and "Join" not in plans[table]
        )
    assert plans[MARKET_DATA.table].count("Exchange") == 1
    assert (
        "LeftSemi"
        not in plans["balances"] + plans["last_sightings"] + plans["capture_dates"]
    )


def test_arrange_splits_large_date_partition_into_multiple_files(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), build_schema(portfolio_id=LONG, file_date=DATE)
    )
    lines_df = spark.range(1000).selectExpr(
        "id AS portfolio_id", f"DATE '{MONDAY}' AS file_date"
    )
    table.append(table.arrange(lines_df, rows_per_task=100))
    assert len(list(tmp_path.glob("*/*.parquet"))) > 3 and table.read().count() == 1000


@pytest.mark.parametrize("portfolios", [30, 90, 700])
def test_arrange_limits_rows_per_task(spark, tmp_path, portfolios):
    table = StoredTable(
        spark, str(tmp_path), build_schema(portfolio_id=LONG, file_date=DATE)
    )
    date_expr = f"DATE '{MONDAY}' + int(id % 20) AS file_date"
    lines_df = spark.range(20 * portfolios).selectExpr(
        "id div 20 AS portfolio_id", date_expr
    )
    partition_sizes = [
        row["count"]
        for row in table.arrange(lines_df, 100)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    # Rows within a date are hash-partitioned by portfolio, so allow for some skew.
    assert sum(partition_sizes) == 20 * portfolios and max(partition_sizes) <= (
        100 if portfolios <= 100 else 130
    )


@pytest.mark.parametrize(
    "keys",
    [[], [(1, MONDAY), (1, None), (None, MONDAY), (None, None)]],
    ids=["none", "nulls"],
)
def test_arrange_colocates_duplicates_including_null_keys(spark, tmp_path, keys):
    table = StoredTable(
        spark, str(tmp_path), build_schema(portfolio_id=LONG, file_date=DATE)
    )
    repartitioned_df = table.arrange(
        spark.createDataFrame(keys * 3, table.schema), rows_per_task=2
    )
    duplicate_counts_df = repartitioned_df.withColumn(
        "copies", count("*").over(table.window(["portfolio_id"]))
    )
    assert rows(duplicate_counts_df, "copies") == [(3,)] * 3 * len(keys)
    table.append(repartitioned_df)
    assert table.read().count() == 3 * len(keys)


def test_latest_observations_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(digest, "_LINES_PER_TASK", 2)
    num_portfolios = spark.sparkContext.defaultParallelism + 5
    holdings = [
        make_statement_line(day, portfolio, code="AAA", units=1)
        for portfolio in range(num_portfolios)
        for day in (MONDAY, TUESDAY)
    ]
    observations_df = digest._get_latest_observations(
        make_statements(spark, market_data=holdings)
    )
    assert observations_df.rdd.getNumPartitions() == num_portfolios
    assert (
        rows(observations_df, "file_date", "units") == [(TUESDAY, 1)] * num_portfolios
    )
