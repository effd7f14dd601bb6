"""Read and write statements stored as one file per statement.

A portfolio's files can be at any depth under a ``portfolio_id=<n>`` directory. Single-portfolio installations
have no such directory, so their files are assigned to portfolio 0.
"""

import math
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from posixpath import basename, dirname

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import BinaryType

from foliotrail.functions.dates import date_from_name
from foliotrail.relational.joins import union_by_name
from foliotrail.schemas import LONG, TEXT, build_schema
from foliotrail.sources.filesystem import FileSystem
from foliotrail.sources.scratch import materialise
from foliotrail.sources.stored import create_empty_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PORTFOLIO_FOLDER_PREFIX = "portfolio_id="
_DATED_NAME_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*"
_CONTENT_SCHEMA = build_schema(path=TEXT, content=BinaryType())

# Estimated cost of opening a file, target input size per task, and target Arrow batch size.
_OPENING_BYTES = 4 << 10
_TASK_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20

# Maximum number of portfolios per file listing. Each portfolio adds about 260 files per feed per year.
PORTFOLIOS_PER_LISTING = 1000

# Filters the rows of a file listing. Must preserve all columns.
FileFilter = Callable[[DataFrame], DataFrame]


def _select_all_files(listing: DataFrame) -> DataFrame:
    return listing


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _with_path_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``portfolio_id``, ``file_name`` and ``file_date`` columns parsed from ``path``."""
    portfolio_id = regexp_extract(
        "path", f".*/{_PORTFOLIO_FOLDER_PREFIX}(-?[0-9]+)/", 1
    ).try_cast(LONG)
    name = substring_index("path", "/", -1)
    return files_df.withColumns(
        {
            "portfolio_id": coalesce(portfolio_id, lit(0)),
            "file_name": name,
            "file_date": date_from_name(name),
        }
    )


def _walk(
    fs: ArrowFileSystem, entries: Iterable[FileInfo], pattern: str, deep: bool
) -> Iterator[FileInfo]:
    """Recursively yield matching files. If ``deep`` is false, yield portfolio directories without listing them."""
    for entry in entries:
        if _is_hidden(entry.base_name):
            continue
        if entry.type != FileType.Directory:
            if fnmatchcase(entry.base_name, pattern):
                yield entry
        elif deep or not entry.base_name.startswith(_PORTFOLIO_FOLDER_PREFIX):
            yield from _walk(
                fs, fs.get_file_info(FileSelector(entry.path)), pattern, deep
            )
        else:
            yield entry


def _list_files(
    uri: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = ArrowFileSystem.from_uri(uri)
    entries = (
        entry
        for batch in batches
        for entry in fs.get_file_info(batch["path"].to_pylist())
    )
    matching_files = _walk(fs, entries, pattern, deep=True)
    while files := list(islice(matching_files, _BATCH_BYTES // _OPENING_BYTES)):
        yield pa.record_batch(
            {
                "path": [file.path for file in files],
                "size": [file.size for file in files],
            }
        )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = ArrowFileSystem.from_uri(uri)
    records, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with fs.open_input_file(path) as file:
            records.append({"path": path, "content": file.read()})
        buffered_bytes += len(records[-1]["content"]) + _OPENING_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _is_arrow_accessible(uri: str) -> bool:
    try:
        fs, base_path = ArrowFileSystem.from_uri(uri)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _scan_on_executors(
    spark: SparkSession,
    uri: str,
    pattern: str,
    paths_per_listing: int,
    choose: FileFilter,
) -> DataFrame:
    """Discover portfolio directories on the driver, then list, filter and read their files on the executors."""
    fs, base_path = ArrowFileSystem.from_uri(uri)
    scan_paths = [
        entry.path
        for entry in _walk(
            fs, fs.get_file_info(FileSelector(base_path)), pattern, deep=False
        )
    ]
    min_partitions = max(min(spark.sparkContext.defaultParallelism, len(scan_paths)), 1)
    listing = (
        spark.createDataFrame(pa.table({"path": pa.array(scan_paths, pa.string())}))
        .repartition(
            max(min_partitions, math.ceil(len(scan_paths) / paths_per_listing))
        )
        .mapInArrow(partial(_list_files, uri, pattern), "path string, size long")
    )
    selected_df = choose(_with_path_metadata(materialise(listing)))
    estimated_bytes = (
        selected_df.agg(F.sum(col("size") + _OPENING_BYTES)).first()[0] or 0
    )
    paths_df = selected_df.select("path").repartition(
        max(min_partitions, math.ceil(estimated_bytes / _TASK_BYTES)), "path"
    )
    return paths_df.sortWithinPartitions("path").mapInArrow(
        partial(_read_files, uri), _CONTENT_SCHEMA
    )


def _list_scan_paths(fs: FileSystem, directory: str, pattern: str) -> Iterator[str]:
    for path, is_dir in fs.entries(directory):
        name = basename(path)
        if _is_hidden(name):
            continue
        if is_dir and not name.startswith(_PORTFOLIO_FOLDER_PREFIX):
            yield from _list_scan_paths(fs, path, pattern)
        elif is_dir or fnmatchcase(name, pattern):
            yield path


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _read_whole_files(
    spark: SparkSession, paths: Sequence[str], pattern: str
) -> DataFrame:
    """Return the ``path`` and binary ``content`` of each matching file under ``paths``."""
    # Read as binary so that Spark does not infer a compression codec from the file extension.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    files_df = reader.load([re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths])
    if not (uris := files_df.inputFiles()):
        return create_empty_df(spark, _CONTENT_SCHEMA)
    path = _decode_uri(regexp_replace("uri", "^([a-z0-9]+):/+", "$1:/")).alias("path")
    nonempty_files_df = files_df.withColumn("uri", col("_metadata.file_path")).select(
        path, "content"
    )
    # Spark lists zero-byte files but returns no rows for them, so add them back.
    empty_files_df = (
        spark.createDataFrame(pa.table({"uri": uris}))
        .select(path)
        .subtract(nonempty_files_df.select("path"))
    )
    return nonempty_files_df.union(empty_files_df.select("path", lit(b"")))


def _scan_through_hadoop(
    spark: SparkSession,
    directory: str,
    pattern: str,
    paths_per_listing: int,
    choose: FileFilter,
) -> DataFrame:
    """Scan storage that Arrow cannot access, in batches because Spark holds file listings in driver memory."""
    scan_paths = _list_scan_paths(FileSystem(spark, directory), directory, pattern)
    dfs = [create_empty_df(spark, _CONTENT_SCHEMA)]
    while paths := list(islice(scan_paths, paths_per_listing)):
        dfs.append(
            materialise(
                choose(
                    _with_path_metadata(_read_whole_files(spark, paths, pattern))
                ).select("path", "content")
            )
        )
    return union_by_name(dfs)


def scan_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    portfolios_per_listing: int = PORTFOLIOS_PER_LISTING,
    choose: FileFilter = _select_all_files,
) -> DataFrame:
    """Read the files under ``directory`` whose names match the glob, optionally filtered by ``choose``.

    ``choose`` receives a listing with ``portfolio_id``, ``path``, ``file_name`` and ``file_date`` (parsed from the
    file name prefix). The result adds the file content as ``payload``. Invalid UTF-8 is replaced with U+FFFD, in
    which case the raw content is preserved in ``damaged``.
    """
    if _is_arrow_accessible(uri := FileSystem(spark, directory).uri(directory)):
        files_df = _scan_on_executors(
            spark, uri, pattern, portfolios_per_listing, choose
        )
    else:
        files_df = _scan_through_hadoop(
            spark, directory, pattern, portfolios_per_listing, choose
        )
    text = col("content").cast(TEXT)
    return _with_path_metadata(files_df).select(
        "portfolio_id",
        "path",
        "file_name",
        "file_date",
        make_valid_utf8(text).alias("payload"),
        when(~is_valid_utf8(text), col("content")).alias("damaged"),
    )


def scan_snapshot_files(
    spark: SparkSession,
    directory: str,
    feed: str,
    portfolios_per_listing: int = PORTFOLIOS_PER_LISTING,
    choose: FileFilter = _select_all_files,
) -> DataFrame:
    """Read the date-prefixed files under any directory named ``feed``. See :func:`scan_files`."""

    def with_snapshot_columns(files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("feed", lit(feed)).withColumnRenamed(
            "file_name", "snapshot_name"
        )

    def filter_snapshots(listing: DataFrame) -> DataFrame:
        return choose(
            with_snapshot_columns(
                listing.where(
                    col("file_date").isNotNull() & col("path").contains(f"/{feed}/")
                )
            )
        )

    return with_snapshot_columns(
        scan_files(
            spark, directory, _DATED_NAME_GLOB, portfolios_per_listing, filter_snapshots
        )
    ).drop("path")


def portfolio_folder() -> Column:
    """Return the ``portfolio_id=<n>`` directory name for each row."""
    return concat(lit(_PORTFOLIO_FOLDER_PREFIX), col("portfolio_id").cast(TEXT))


def _concat_text_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the text of consecutive rows with the same path."""
    runs = pc.run_end_encode(batch["path"])
    texts = pa.ListArray.from_arrays(
        [0, *runs.run_ends.to_pylist()], batch["text"].cast(pa.string())
    )
    return zip(
        runs.values.to_pylist(),
        (text.as_buffer() for text in pc.binary_join(texts, "")),
    )


def _write_sorted(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it when complete, so task failures and retries are safe."""
    fs, base_path = ArrowFileSystem.from_uri(root)
    for path, chunks in groupby(
        (chunk for batch in batches for chunk in _concat_text_by_path(batch)),
        itemgetter(0),
    ):
        parent_dir = dirname(f"{base_path}/{path}")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path, compression=None) as file:
            for _, text in chunks:
                file.write(text)
        fs.move(temp_path, f"{base_path}/{path}")
    yield from ()


def write_files(chunks_df: DataFrame, root: str, order_by: Sequence[str] = ()) -> None:
    """Create or overwrite one file per relative ``path``, concatenating its ``text`` values sorted by ``order_by``.

    Spark's built-in writers generate their own file names, so the executors stream each file directly instead.
    """
    sorted_df = (
        chunks_df.repartition("path")
        .sortWithinPartitions("path", *order_by)
        .select("path", "text")
    )
    # Use a fully qualified URI: Arrow resolves a path without a scheme against each executor's local disk.
    write_partition = partial(
        _write_sorted, FileSystem(chunks_df.sparkSession, root).uri(root)
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "overwrite"
    ).save()
