"""Test that named files are written in full, preserve row order and are read back into few partitions."""

from foliotrail.jobs.installations import read_file_lines
from foliotrail.sources.folders import write_files


def test_small_and_large_files_round_trip_with_bounded_partition_count(spark, tmp_path):
    path_expr = "concat('portfolio_id=', least(id, 1200), '/lines.csv') AS path"
    write_files(
        spark.range(30_000).selectExpr(
            "id", path_expr, "concat('É', id, '\\n') AS text"
        ),
        str(tmp_path),
        ["id"],
    )
    large_file_text = "".join(f"É{row_id}\n" for row_id in range(1200, 30_000))
    assert (
        tmp_path / "portfolio_id=1200" / "lines.csv"
    ).read_bytes() == large_file_text.encode()
    lines_df = read_file_lines(spark, str(tmp_path))
    assert (
        lines_df.count()
        == lines_df.where("line = concat('É', portfolio_id + line_no - 1)").count()
        == 30_000
    )
    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
