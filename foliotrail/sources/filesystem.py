"""File operations missing from the DataFrame API, for any storage that Spark supports."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and authority, as Spark would resolve it."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def entries(self, directory: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_directory)`` for each child, paginating if the storage supports it."""
        listing = (
            self._system.listStatusIterator(self._path(directory))
            if self.exists(directory)
            else None
        )
        while listing and listing.hasNext():
            entry = listing.next()
            yield entry.getPath().toString(), entry.isDirectory()

    def children(self, directory: str) -> Iterator[str]:
        return (path for path, _ in self.entries(directory))

    def touch(self, path: str) -> None:
        self._system.create(self._path(path)).close()

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing, so a mistyped input is not read as empty."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no such input: {path}")
