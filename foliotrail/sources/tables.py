"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

If a typed input table is missing, fall back to the curated table that the library wrote to the same directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error

from foliotrail.feeds import ALL_FEEDS
from foliotrail.schemas import INPUT_SCHEMAS
from foliotrail.sources.filesystem import FileSystem, require_path


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _find_curated_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    fs = FileSystem(spark, data_dir)
    if fs.exists(table_path(data_dir, table)):
        return None
    curated_names = [feed.table for feed in ALL_FEEDS if feed.history == table]
    candidate_paths = (
        f"{data_dir}/{prefix}{name}"
        for name in curated_names
        for prefix in ("", "curated/")
    )
    return next(filter(fs.exists, candidate_paths), None)


def read_table(
    spark: SparkSession, data_dir: str, table: str, as_declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if ``as_declared`` is false.

    Curated tables always use the declared schema, with ``loaded_at`` set to the file modification time.
    """
    schema = INPUT_SCHEMAS[table]
    curated_path = _find_curated_path(spark, data_dir, table)
    if curated_path is None:
        return (spark.read.schema(schema) if as_declared else spark.read).parquet(
            table_path(data_dir, table)
        )
    missing_name_error = raise_error(
        f"{curated_path} was imported from CSV files, which do not tell a day's snapshots apart"
    )
    modified_at = col("_metadata.file_modification_time")
    curated_df = (
        spark.read.schema(schema)
        .parquet(curated_path)
        .withColumn("loaded_at", modified_at)
    )
    return curated_df.withColumn(
        "snapshot_name", coalesce("snapshot_name", missing_name_error)
    ).select(schema.names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    require_path(spark, table_path(data_dir, table))
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source requires a literal path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))


def require_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaMismatch` if ``df`` does not match the declared schema of ``table``.

    Extra columns are allowed. ``loaded_at`` is not checked because newly curated rows do not have it.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in INPUT_SCHEMAS[table]
        if field.name != "loaded_at"
        and actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
