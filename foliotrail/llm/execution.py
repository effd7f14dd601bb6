"""Shared Spark execution helpers: Arrow batch size limits, checkpointed phases with disk cleanup, and ID filters."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import wraps
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from foliotrail.llm.arrays import iter_chunk_slices
from foliotrail.relational.joins import broadcast_if_small
from foliotrail.sources.scratch import materialise, scratch_scope

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast variable that uses cloudpickle, so executors can load this package's objects without importing it."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._loaded = []

    @property
    def value(self) -> Value:
        if not self._loaded:
            self._loaded.append(cloudpickle.loads(self._pickled.value))
        return self._loaded[0]

    def destroy(self) -> None:
        self._pickled.destroy()


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    Spark's default suits small rows. With documents, it would send each Python worker 64 MB of text at once.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "4m")
    return df


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (via :func:`sanitize_text`), so other columns cannot affect an operator."""
    return limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def release_unused_memory() -> None:
    """Release memory freed by Arrow and NumPy in this process back to the OS."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, releasing unused memory at the end of each task so that idle workers do not retain it."""

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        release_unused_memory()

    return df.mapInArrow(transform_and_release, schema)


def map_chunks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``transform`` to chunks of consecutive rows, each containing about 512 KB of ``text``."""

    def transform_chunks(batches: Batches) -> Batches:
        return (
            transform(batch[chunk_slice])
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        )

    return map_batches(df, transform_chunks, schema)


def phase(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to checkpoint its result to shared storage and clean up its intermediate files.

    This limits a job's peak disk usage to that of its largest phase, and recomputation after executor loss to one phase.
    """

    @wraps(build)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        conf = df.sparkSession.conf
        outer_context = copy_context()
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                return outer_context.run(materialise, build(df, *args))
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)

    return wrapper


def filter_by_id(docs: DataFrame, doc_ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents listed in ``doc_ids``. Text is shuffled only if the ID set is too large to broadcast."""
    distinct_ids = broadcast_if_small(materialise(doc_ids.select("doc_id").distinct()))
    return docs.join(
        distinct_ids,
        docs["doc_id"] == distinct_ids["doc_id"],
        "left_semi" if keep else "left_anti",
    )
