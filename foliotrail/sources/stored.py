"""Partitioned Parquet tables whose writes can be safely retried after a failure at any point.

Each table is a plain directory readable with ``spark.read.parquet``. Concurrent writers are not supported.
"""

import math
import secrets
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from foliotrail.conventions import PORTFOLIO_KEY
from foliotrail.relational.joins import skew_safe_join, union_by_name
from foliotrail.sources.filesystem import FileSystem
from foliotrail.sources.scratch import materialise, scratch_scope

# One value for each partition column.
Partition = Sequence[object]

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Holds the task ID that StoredTable.arrange assigns to each row.
_TASK_COLUMN = "_task"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so joins against it can be eliminated."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table with an explicit schema.

    Partition columns must have simple, low-cardinality values (dates, feeds, hash buckets), because the list
    of partitions affected by a write is collected to the driver. Data rows are never collected.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("file_date",)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions referenced by ``df``. Runs recovery, so only the table's writer may call it."""
        if not self.exists():
            return self.read()
        self.recover()
        return self.read().where(self._within(self._partitions_of(df)))

    def read_matching(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Read the rows matching ``df`` on partition and ``key_cols``. Only the table's writer may call it."""
        join_keys = self._match_columns(key_cols)
        return skew_safe_join(
            self.read_near(df), df.select(join_keys).distinct(), join_keys, "left_semi"
        )

    def arrange(self, df: DataFrame, rows_per_task: int) -> DataFrame:
        """Repartition ``df`` to match the storage layout, so :meth:`window` and the write need no further shuffle.

        Large partitions are split by portfolio. Tasks are assigned by size, because hash partitioning
        would put several full splits in one task and leave other tasks empty.
        """
        partition_hash = xxhash64(*self.partition_by)
        row_counts = dict(df.groupBy(partition_hash).count().collect())
        task_ranges = _assign_tasks_to_partitions(
            row_counts, rows_per_task, self.spark.sparkContext.defaultParallelism
        )
        map_entries = ", ".join(
            f"{key}L, sequence({ids[0]}, {ids[-1]})" for key, ids in task_ranges.items()
        )
        task_ids = expr(f"map({map_entries})").cast("map<bigint, array<int>>")[
            partition_hash
        ]
        task_id = get(
            task_ids, pmod(xxhash64(*PORTFOLIO_KEY), array_size(task_ids)).cast("int")
        )
        task_count = max((ids.stop for ids in task_ranges.values()), default=1)
        return df.withColumn(_TASK_COLUMN, task_id).repartitionById(
            task_count, _TASK_COLUMN
        )

    def window(self, key_cols: Sequence[str]) -> WindowSpec:
        """Return a window over the partition columns and ``key_cols``, for use after :meth:`arrange`.

        ``key_cols`` must start with the portfolio key.
        """
        return Window.partitionBy(
            *dict.fromkeys([*self.partition_by, *key_cols]), _TASK_COLUMN
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite")

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        partition_dirs = (
            [self._folder_of(partition) for partition in partitions]
            if self.exists()
            else []
        )
        old_files = {
            directory: next(self._files.children(directory), None)
            for directory in partition_dirs
        }
        self._write(df, "overwrite", only_own_partitions=True)
        # Dynamic overwrite skips partitions with no new rows. Detect them by a leftover file and truncate them.
        for directory, file in old_files.items():
            if file and self._files.exists(file):
                create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                ).write.parquet(directory, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. Readers of the table must tolerate duplicates."""
        self._write(df, "append")

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key does not yet exist in their partition. ``df`` must be unique on ``key_cols``."""
        join_keys = self._match_columns(key_cols)
        self._write(
            skew_safe_join(
                df, self.read_near(df).select(join_keys), join_keys, "left_anti"
            ),
            "append",
        )

    @scratch_scope()
    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match ``scope`` on partition and ``key_cols``.

        ``scope`` defaults to ``df``; keys in ``scope`` but not in ``df`` are deleted. Only partitions
        with rows to replace or delete are rewritten, and the others are appended to.
        """
        if not self.exists():
            self._write(df, "append")
            return
        self.recover()
        df = materialise(df.select(self.schema.names))
        target_df = self.read()
        join_keys = self._match_columns(key_cols)
        scope = materialise(
            (df if scope is None else scope).select(join_keys).distinct()
        )
        pruned_df = target_df.where(self._within(self._partitions_of(scope)))
        stale_partitions = self._partitions_of(
            skew_safe_join(pruned_df, scope, join_keys, "left_semi")
        )
        # Append first so that a failure between the two writes cannot lose a key that changed partition.
        self._write(df.where(~self._within(stale_partitions)), "append")
        if stale_partitions:
            unchanged_df = skew_safe_join(target_df, scope, join_keys, "left_anti")
            self._rewrite(
                unchanged_df.unionByName(df).where(self._within(stale_partitions)),
                stale_partitions,
            )

    @scratch_scope()
    def revise(
        self, old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
    ) -> None:
        """Diff the existing rows ``old_df`` against ``new_df`` and apply only the changes. Keys must be unique."""
        columns = self.schema.names
        is_new = col("_is_new")
        combined_df = union_by_name(
            [
                old_df.select(columns),
                new_df.select(*columns, lit(True).alias("_is_new")),
            ]
        )
        counts_df = combined_df.groupBy(columns).agg(
            F.max(is_new).alias("_is_new"), count("*").alias("_sides")
        )
        changes_df = materialise(counts_df.where(col("_sides") == 1))
        self.upsert(changes_df.where(is_new), key_cols, scope=changes_df)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while publishing its staged partitions.

        Writers that derive their output from :meth:`read` must call this first.
        """
        for staging_dir in self._files.children(f"{self.path}/_staged"):
            if self._files.exists(f"{staging_dir}/_READY") and not self._files.exists(
                f"{staging_dir}/_PUBLISHED"
            ):
                self._publish(staging_dir, [])
                self._files.touch(f"{staging_dir}/_PUBLISHED")

    def _rewrite(self, df: DataFrame, partitions: Sequence[Partition]) -> None:
        """Rewrite partitions, staging all new data first because partition overwrite is not atomic."""
        staging_dir = f"{self.path}/_staged/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        self._files.touch(f"{staging_dir}/_READY")
        self._publish(staging_dir, partitions)
        self._files.remove(f"{staging_dir}/_READY")
        self._files.remove(staging_dir)

    def _publish(self, staging_dir: str, partitions: Sequence[Partition]) -> None:
        self.replace_partitions(
            self.spark.read.schema(self.schema).parquet(staging_dir), partitions
        )

    def _write(
        self, df: DataFrame, mode: str, only_own_partitions: bool = False
    ) -> None:
        # Rebalance to write one file per small partition and split large ones. Sort to enable page skipping.
        sort_cols = [
            *self.partition_by,
            *(column for column in PORTFOLIO_KEY if column in self.schema.names),
        ]
        output_df = df.select(self.schema.names)
        if _TASK_COLUMN not in df.columns:
            output_df = output_df.hint("rebalance", *self.partition_by)
        (
            output_df.sortWithinPartitions(sort_cols)
            .write.mode(mode)
            .option(
                "partitionOverwriteMode", "dynamic" if only_own_partitions else "static"
            )
            # With the default attempt ID, leftover task output from a killed write would also be committed.
            .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _match_columns(self, key_cols: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*key_cols, *self.partition_by]))

    def _partitions_of(self, df: DataFrame) -> list[Partition]:
        return df.select(*self.partition_by).distinct().collect()

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            [
                self.path,
                *map(
                    "{}={}".format,
                    self.partition_by,
                    _format_partition_values(partition),
                ),
            ]
        )

    def _within(self, partitions: Sequence[Partition]) -> Column:
        """Build a filter for ``partitions`` that uses only partition columns, to enable partition pruning."""
        values = [
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        ]
        return concat_ws("/", *values).isin(
            ["/".join(_format_partition_values(partition)) for partition in partitions]
        )


def _assign_tasks_to_partitions(
    row_counts: Mapping[int, int], rows_per_task: int, parallelism: int
) -> dict[int, range]:
    """Map each partition to a range of task IDs, splitting large partitions and bin-packing small ones."""
    task_capacity = min(rows_per_task, sum(row_counts.values()) / parallelism)
    task_ranges, task_id, assigned_rows = {}, 0, 0
    for partition, row_count in sorted(row_counts.items()):
        if assigned_rows and assigned_rows + row_count > task_capacity:
            task_id, assigned_rows = task_id + 1, 0
        task_ranges[partition] = range(
            task_id, task_id + math.ceil(row_count / rows_per_task)
        )
        task_id = task_ranges[partition][-1]
        assigned_rows = assigned_rows + row_count
    return task_ranges


def _format_partition_values(partition: Partition) -> list[str]:
    return [_NULL_PARTITION if value is None else str(value) for value in partition]
