import shutil
from datetime import date
from pathlib import Path

import pytest

from foliotrail.schemas import DATE, TEXT, build_schema
from foliotrail.sources.stored import StoredTable
from tests.support.compare import assert_rows_equal

FIRST, SECOND, THIRD = (date(2022, 1, day) for day in (1, 2, 3))
SCHEMA = build_schema(key=TEXT, value=TEXT, file_date=DATE)
INITIAL_ROWS = [
    ("a", "1", FIRST),
    ("a", "2", FIRST),
    ("b", "3", FIRST),
    (None, "4", SECOND),
    ("c", "5", None),
]


@pytest.fixture
def given(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, given):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA)
    stored_table.overwrite(given(*INITIAL_ROWS))
    return stored_table


def list_partition_files(table: StoredTable, file_date: date) -> set[Path]:
    return set(Path(table.path, f"file_date={file_date}").glob("*.parquet"))


def test_missing_or_empty_table_reads_as_empty_dataframe(spark, tmp_path, given):
    stored_table = StoredTable(spark, str(tmp_path / "new"), SCHEMA)
    assert stored_table.read().isEmpty()
    stored_table.upsert(given(), ["key"])
    assert stored_table.read().isEmpty()
    assert stored_table.read().dtypes == given().dtypes


def test_upsert_replaces_all_matching_rows_and_rewrites_only_their_partitions(
    table, given
):
    original_files = list_partition_files(table, SECOND)
    incoming_rows = [("a", "new", FIRST), ("d", "6", SECOND), ("e", "7", THIRD)]
    table.upsert(given(*incoming_rows), ["key"])
    assert_rows_equal(table.read(), INITIAL_ROWS[2:] + incoming_rows)
    assert original_files < list_partition_files(table, SECOND)
    table.upsert(given(*incoming_rows), ["key"])
    assert_rows_equal(table.read(), INITIAL_ROWS[2:] + incoming_rows)


def test_upsert_deletes_rows_in_scope_even_if_partition_becomes_empty(table, given):
    table.upsert(given(), ["key"], scope=given(*INITIAL_ROWS[2:]))
    assert_rows_equal(table.read(), INITIAL_ROWS[:2])


def test_append_new_skips_existing_keys(table, given):
    table.append_new(
        given((None, "again", SECOND), ("b", "other day", SECOND)), ["key"]
    )
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("b", "other day", SECOND)])


def test_replace_partitions_clears_partitions_without_new_rows(table, given):
    table.replace_partitions(given(("z", "9", FIRST)), [(FIRST,), (SECOND,)])
    assert_rows_equal(table.read(), [("z", "9", FIRST), INITIAL_ROWS[-1]])


def test_interrupted_partition_rewrite_recovers_without_data_loss(
    table, given, monkeypatch
):
    def fail_between_delete_and_rename(*_):
        shutil.rmtree(Path(table.path, f"file_date={FIRST}"))
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(StoredTable, "_publish", fail_between_delete_and_rename)
        table.upsert(given(("a", "new", FIRST)), ["key"])
    for value in ("new", "newer"):
        table.upsert(given(("a", value, FIRST)), ["key"])
    table.recover()
    assert_rows_equal(table.read(), [("a", "newer", FIRST), *INITIAL_ROWS[2:]])


def test_orphaned_task_output_is_not_committed(table, given):
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202201010000_0001_m_000000", f"file_date={FIRST}"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        list_partition_files(table, FIRST).pop(),
        orphaned_task_dir / "part-00000-killed.parquet",
    )
    table.append_new(given(("d", "6", THIRD)), ["key"])
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("d", "6", THIRD)])
