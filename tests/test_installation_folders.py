"""Test that history files from many installations are read in a single pass."""

from foliotrail.jobs.exchange import read_history_files


def test_history_from_many_installations_is_compacted_into_few_files(spark, tmp_path):
    for portfolio_id in range(1100):
        for relative_path in (
            "transformed/interest.csv",
            "cmc-holdings/2022-09-12.csv",
        ):
            file = tmp_path / f"portfolio_id={portfolio_id}" / relative_path
            file.parent.mkdir(parents=True)
            file.write_text("text")
    files_df = read_history_files(spark, str(tmp_path))
    assert files_df.count() == 1100
    assert len(files_df.inputFiles()) <= spark.sparkContext.defaultParallelism
