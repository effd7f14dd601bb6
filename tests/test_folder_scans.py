"""Test bulk scanning and landing of directories with many small files. The corrupt files are synthetic."""

from foliotrail.feeds import MARKET_DATA
from foliotrail.jobs.capture import land_feed_folder
from foliotrail.sources.folders import scan_files
from tests.support.compare import rows


def write_partitioned_files(base_dir, contents):
    for portfolio_id, content in enumerate(contents):
        (base_dir / f"portfolio_id={portfolio_id}").mkdir(parents=True)
        (base_dir / f"portfolio_id={portfolio_id}" / "2022-09-12 a+b.txt").write_bytes(
            content
        )


def test_landing_writes_one_file_per_date_across_listing_batches(spark, tmp_path):
    write_partitioned_files(tmp_path / MARKET_DATA.name, [b"text"] * 6)
    landed_df = land_feed_folder(
        spark,
        str(tmp_path),
        MARKET_DATA.name,
        f"{tmp_path}/out",
        portfolios_per_listing=2,
    )
    assert landed_df.count() == 6
    assert len(list(tmp_path.glob("out/snapshots/*/*/*.parquet"))) == 1


def test_hadoop_filesystem_scan_matches_local_scan(spark, tmp_path):
    write_partitioned_files(tmp_path, [b"fine", b"", b"caf\xe9"])
    (tmp_path / "portfolio_id=0" / "_draft.txt").write_text("hidden")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.statements.link./in", tmp_path.as_uri()
    )
    input_dirs = (str(tmp_path), "viewfs://statements/in")
    local_rows, viewfs_rows = (
        rows(scan_files(spark, input_dir, "*.txt", 2).drop("path"))
        for input_dir in input_dirs
    )
    assert len(local_rows) == 3 and viewfs_rows == local_rows
