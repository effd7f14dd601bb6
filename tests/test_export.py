"""Test that export files have a bounded size and are read back in few tasks with strict validation."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from foliotrail.jobs.exchange import export_history_files, read_export
from tests.support.builders import make_dataframe, make_statement_line
from tests.support.compare import rows

HEADER = ",Code,Security Name,Units,Price,Market Value,Security Ratio,Security Value,File Date\n"
RECORD = "0,AAA,,3.0000,,,,,2022-09-12\n"


def write_partitioned_files(base_dir, contents):
    for portfolio_id, content in enumerate(contents):
        (base_dir / "marketdata" / f"portfolio_id={portfolio_id}").mkdir(parents=True)
        (
            base_dir / "marketdata" / f"portfolio_id={portfolio_id}" / "part-0.csv"
        ).write_text(content)


def test_read_export_packs_small_files_into_few_partitions(spark, tmp_path):
    write_partitioned_files(tmp_path, [HEADER + RECORD] * 1200)
    exported_df = read_export(spark, str(tmp_path))
    assert exported_df.where("units = 3 AND price IS NULL").count() == 1200
    assert exported_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_large_portfolio_is_split_into_contiguous_row_ranges(spark, tmp_path):
    lines = [
        make_statement_line(date(2022, 9, 12), row_no=row_no) for row_no in range(7)
    ]
    export_history_files(
        make_dataframe(spark, "market_data", lines), str(tmp_path), lines_per_file=3
    )
    records_by_file = [
        file.read_text().splitlines()[1:]
        for file in tmp_path.glob("marketdata/*/*.csv")
    ]
    assert sorted(
        "".join(record[0] for record in records) for records in records_by_file
    ) == ["012", "345", "6"]


def test_small_portfolios_export_with_one_shuffle_and_no_staging(
    spark, tmp_path, monkeypatch
):
    plans = []
    staged_rows = []
    write_csv = DataFrameWriter.csv
    write_parquet = DataFrameWriter.parquet

    def csv_spy(writer, *args, **options):
        writer._df.collect()
        plans.append(
            writer._df._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
        write_csv(writer, *args, **options)

    def parquet_spy(writer, *args):
        if "code" in writer._df.columns:
            staged_rows.extend(writer._df.collect())
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    lines = [
        make_statement_line(date(2022, 9, 12), portfolio_id, row_no, code="AAA")
        for portfolio_id in range(5)
        for row_no in range(4)
    ]
    export_history_files(make_dataframe(spark, "market_data", lines * 2), str(tmp_path))
    assert not staged_rows and plans[0].count("Exchange hashpartitioning") == 1
    assert read_export(spark, str(tmp_path)).count() == 20


@pytest.mark.parametrize(
    "lines_per_file", [1, 4, 100], ids=["all large", "mixed", "all small"]
)
def test_duplicates_and_null_keys_are_indexed_consistently_across_portfolio_sizes(
    spark, tmp_path, lines_per_file
):
    monday = date(2022, 9, 12)
    tuesday = date(2022, 9, 13)
    ordered_lines = [
        make_statement_line(monday, file_date=None, code="A"),
        make_statement_line(monday, snapshot_name=None, code="B"),
        make_statement_line(monday, row_no=None, code="C"),
        make_statement_line(monday, row_no=5000),
        make_statement_line(tuesday, row_no=-1, code="D"),
    ]
    duplicate_key_lines = [
        make_statement_line(monday, 2, code="E"),
        make_statement_line(monday, 2, code="F"),
    ]
    input_df = make_dataframe(
        spark,
        "market_data",
        [
            *reversed(ordered_lines),
            *duplicate_key_lines,
            make_statement_line(monday, None, code="G"),
        ]
        * 2,
    )
    export_history_files(input_df, str(tmp_path), lines_per_file=lines_per_file)
    exported_df = read_export(spark, str(tmp_path))
    assert rows(exported_df.where("portfolio_id = 1"), "line_index", "code") == list(
        enumerate([*"ABC", None, "D"])
    )
    assert rows(exported_df.where("portfolio_id = 2"), "line_index") == [(0,), (1,)]
    assert rows(exported_df.where("portfolio_id != 1"), "portfolio_id", "code") == [
        (0, "G"),
        (2, "E"),
        (2, "F"),
    ]


def test_empty_input_produces_empty_export(spark, tmp_path):
    export_history_files(make_dataframe(spark, "market_data", []), str(tmp_path))
    assert read_export(spark, str(tmp_path)).count() == 0


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("text", "fault"),
    [
        (HEADER.replace("Units,Price", "Price,Units") + RECORD, "unexpected header"),
        (HEADER + "0,AAA\n", "malformed line"),
        (HEADER + RECORD.replace("3.0000", "three"), "malformed units"),
    ],
    ids=["header", "length", "value"],
)
def test_read_export_raises_on_malformed_file(spark, tmp_path, text, fault):
    write_partitioned_files(tmp_path, [text])
    with pytest.raises(Exception, match=f"{fault} in .*part-0.csv"):
        read_export(spark, str(tmp_path)).collect()
