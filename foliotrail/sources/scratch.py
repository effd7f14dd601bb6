"""Store intermediate results in the cluster's shared scratch directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from foliotrail.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="foliotrail-")


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, for output with no explicit destination."""
    return f"{_get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data written by :func:`materialise` within this scope. Also works as a decorator."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action to limit disk usage in long-running jobs."""
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP) == "false":
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP, "false")
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        yield


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and read them back, to avoid recomputing a reused result.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is
    none. Parquet is used instead of a checkpoint to give the optimiser accurate size statistics. A checkpoint
    retains the original plan's estimate, which would prevent even a small set of keys from being broadcast.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(scratch_path)
    fs = FileSystem(spark, scratch_path)
    stack = _cleanup_stack.get()
    if stack is None:
        fs.remove_at_exit(scratch_path)
    else:
        stack.callback(fs.remove, scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)
