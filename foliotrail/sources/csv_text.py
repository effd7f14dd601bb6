"""Parse CSV file contents stored in a DataFrame column.

Spark's CSV source applies one schema by position to every file, so it would silently swap the columns
of an export whose layout has drifted. These expressions preserve each file's header with its records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD = rf"{_QUOTED}[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(rf",({_QUOTED}[^,]*+)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_records(text: Column) -> Column:
    """Parse ``text`` into an array of records, including the header. Each record is an array of fields.

    Lines end in LF or CRLF; quoted fields may contain commas, line breaks and doubled quotes. A leading
    byte order mark and empty lines are skipped.
    """
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    # Fast path: without quotes, each line is a record, so the record regex is not needed.
    lines = array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")
    quoted_records = transform(
        regexp_extract_all(without_bom, lit(_RECORD), 0), _split_fields
    )
    return when(text.contains('"'), quoted_records).otherwise(
        transform(lines, lambda line: split(line, ","))
    )


def _raise_parse_error(message: str) -> Column:
    return raise_error(concat(lit(f"{message} in "), "path"))


def _cast_field(text: Column, field: StructField) -> Column:
    value = coalesce(
        text.try_cast(field.dataType), _raise_parse_error(f"malformed {field.name}")
    )
    return when(text != "", value).alias(field.name)


def parse_csv_with_schema(
    files: DataFrame, header: Sequence[str], schema: StructType
) -> DataFrame:
    """Explode each file's ``payload`` into rows cast to ``schema``. Empty fields become null.

    A ``header`` mismatch, wrong field count or failed cast raises an error that includes the file's ``path``.
    """
    records = col("_records")
    fields = col("_fields")
    metadata_cols = files.drop("payload").columns
    data_rows = when(
        get(records, 0) != lit(list(header)), _raise_parse_error("unexpected header")
    )
    data_rows = data_rows.otherwise(F.slice(records, 2, array_size(records)))
    return (
        files.withColumn("_records", parse_csv_records(col("payload")))
        .select(*metadata_cols, explode(data_rows).alias("_fields"))
        .withColumn(
            "_fields",
            when(array_size(fields) == len(schema), fields).otherwise(
                _raise_parse_error("malformed line")
            ),
        )
        .select(
            *metadata_cols,
            *(
                _cast_field(get(fields, index), field)
                for index, field in enumerate(schema)
            ),
        )
    )
