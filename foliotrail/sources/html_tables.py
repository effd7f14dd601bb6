"""Parse the first table in each HTML fragment.

About 90% of statements are plain, well-formed tables that can be parsed in the JVM with string replacements.
The rest (spans, hidden or nested elements, omitted tags, uncommon entities) fall back to a Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from foliotrail.sources.markup import irregular_table

# Replace "&amp;" last to avoid double-decoding sequences such as "&amp;lt;".
_ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&amp;": "&"}
_CELL_END, _ROW_END = "\x1f", "\x1e"

# Applied in order, these leave single-character cell and row delimiters, so splitting needs no regex matching.
_DELIMITER_REPLACEMENTS = {
    f" {_CELL_END}": _CELL_END,
    f"{_CELL_END} ": _CELL_END,
    f"{_ROW_END} ": _ROW_END,
    _CELL_END + _ROW_END: _ROW_END,
}

# Grammar for plain tables. Possessive quantifiers keep matching linear and avoid stack overflows.
_ATTRIBUTES = (
    r"""(?:\s++(?!style|colspan|rowspan)[a-z-]++=(?:"[^"<]*+"|'[^'"<>]*+'|[\w-]++))*+"""
)
_TEXT = rf"[^<&\x1c-\x1f]++|{'|'.join(_ENTITIES)}"
_CONTENT = rf"(?:{_TEXT}|<br>|</?(?:span|div|a|b|i|p|em|strong|h[1-6]){_ATTRIBUTES}>)*+"
_CELL = rf"(?:<td{_ATTRIBUTES}>{_CONTENT}</td>|<th{_ATTRIBUTES}>{_CONTENT}</th>)\s*+"
_ROW = rf"<tr{_ATTRIBUTES}>\s*+(?:{_CELL})++</tr>\s*+"
_HEAD = rf"<thead{_ATTRIBUTES}>\s*+{_ROW}</thead>\s*+"
_BODY = rf"(?:<tbody{_ATTRIBUTES}>\s*+)?+(?:{_ROW})*+(?:</tbody>\s*+)?+"
_PLAIN_TABLE = rf"\A{_CONTENT}<table{_ATTRIBUTES}>\s*+((?:{_HEAD})?+{_BODY})</table>"


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _parse_plain_table(inner_html: Column) -> Column:
    delimited_html = _replace_each(
        inner_html,
        {"</td>": _CELL_END, "</th>": _CELL_END, "</tr>": _ROW_END, "<br>": " "},
    )
    text = _replace_each(
        regexp_replace(delimited_html, r'<[^>"]*+(?:"[^"]*+"[^>"]*+)*+>', ""), _ENTITIES
    )
    text = ltrim(regexp_replace(text, r"(?U)\s{2,}+|[^\S ]", " "))
    lines = split(_replace_each(text, _DELIMITER_REPLACEMENTS), _ROW_END)
    return struct(
        (
            inner_html.startswith("<thead")
            | ~substring_index(inner_html, "</tr>", 1).contains("<td")
        ).alias("headed"),
        transform(
            F.slice(lines, 1, regexp_count(inner_html, lit("</tr>"))),
            lambda line: split(line, _CELL_END),
        ).alias("rows"),
    )


def _expand_spans(spans: Column) -> Column:
    """Expand a row's spans into one text value per column. If spans overlap, the last takes precedence."""

    def get_cell_text(col_index: Column) -> Column:
        matching_spans = F.filter(
            spans, lambda span: (span["start"] <= col_index) & (col_index < span["end"])
        )
        return try_element_at(matching_spans, lit(-1))["text"]

    return transform(sequence(lit(0), array_max(spans["end"]) - 1), get_cell_text)


def with_first_table(df: DataFrame, html: Column, output_col: str) -> DataFrame:
    """Parse the first table in ``html`` into the struct column ``output_col``.

    The struct contains ``headed`` (whether the table has a header row) and ``rows``. Each row is an array of
    cell text, with null for any column that no cell covers.
    """
    inner_html = col("_plain_rows")
    span_table = col("_spanned")
    expanded_table = struct(
        span_table["headed"].alias("headed"),
        transform(span_table["rows"], _expand_spans).alias("rows"),
    )
    return (
        df.withColumn("_plain_rows", regexp_extract(html, _PLAIN_TABLE, 1))
        .withColumn("_spanned", irregular_table(when(inner_html == "", html)))
        .withColumn(
            output_col,
            when(inner_html != "", _parse_plain_table(inner_html)).when(
                inner_html == "", expanded_table
            ),
        )
        .drop("_plain_rows", "_spanned")
    )
