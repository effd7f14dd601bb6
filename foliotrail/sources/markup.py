"""Arrow UDFs for the two HTML parsing steps that must track nesting and so cannot use JVM regular expressions.

The module is pickled by value with the UDFs, so it does not need to be installed on the executors.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from foliotrail.schemas import BOOLEAN, LONG, TEXT, build_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Comments, scripts, style sheets and a truncated tag at the end of the page match no named group.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
      | </?[a-z].*
      | (?P<text>[^<]++|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_HIDDEN = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.IGNORECASE)

# From the HTML standard: void elements, elements implicitly closed by a sibling's start tag,
# and the nesting depth of table elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("p li dt dd option".split())
_TABLE_TAG_DEPTH = {
    "table": 0,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}

# A cell within a row: (start column, exclusive end column, text).
Span = tuple[int, int, str]


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Return attribute values keyed by lowercase name, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def extract_outer_html(page: str, element_id: str) -> str | None:
    """Return the outer HTML of the first element with the given ID, or None if it is missing or unclosed."""
    tags = (token for token in _TOKEN.finditer(page) if token["tag"])
    for start_tag in tags:
        raw_attrs = start_tag["attributes"]
        if (
            element_id in raw_attrs
            and not start_tag["end"]
            and _parse_attributes(raw_attrs).get("id") == element_id
        ):
            tag_name, depth = start_tag["tag"].lower(), 1
            for token in tags:
                if token["tag"].lower() == tag_name:
                    depth += -1 if token["end"] else 1
                    if depth == 0:
                        return page[start_tag.start() : token.end()]
    return None


class _VisibleTree:
    """An HTML fragment parsed into an element tree under ``root``, excluding hidden elements."""

    def __init__(self, fragment: str):
        self.root = Element("fragment")
        self._stack = [self.root]
        # Stack indices of open elements by tag. Keeps parsing linear even with many unmatched end tags.
        self._open_at: dict[str, list[int]] = defaultdict(lambda: [0])
        for _, closing_slash, tag, attributes, text in _TOKEN.findall(fragment):
            if text:
                SubElement(self._stack[-1], "text").text = unescape(text)
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(
                    tag.lower(), _parse_attributes(attributes) if attributes else {}
                )

    def _pop(self) -> None:
        self._open_at[self._stack.pop().tag].pop()

    def _close(self, tag: str) -> None:
        """Close the nearest open ``tag``, unless it is outside the innermost table."""
        index = self._open_at[tag][-1]
        if index and index >= self._open_at["table"][-1]:
            while len(self._stack) > index:
                self._pop()

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        """Open an element, inferring omitted optional tags. Hidden elements are not attached to the tree."""
        stack = self._stack
        if depth := _TABLE_TAG_DEPTH.get(tag):
            if not self._open_at["table"][-1]:
                return
            while _TABLE_TAG_DEPTH.get(stack[-1].tag, depth) >= depth:
                self._pop()
            if _TABLE_TAG_DEPTH[stack[-1].tag] < depth - 1:
                self._open("tbody" if tag == "tr" else "tr", {})
        elif tag in _CLOSED_BY_SIBLING and stack[-1].tag == tag:
            self._pop()
        element = Element(tag, attributes)
        element.text = " " if tag == "br" else None
        if not _HIDDEN.search(attributes.get("style", "")):
            stack[-1].append(element)
        if tag not in _VOID_TAGS:
            self._open_at[tag].append(len(stack))
            stack.append(element)


def _parse_span(cell: Element, attr_name: str) -> int:
    digits = (
        re.match(r"\s*([0-9]{1,9})", cell.get(attr_name))
        if attr_name in cell.attrib
        else None
    )
    return max(int(digits[1]), 1) if digits else 1


def _iter_section_rows(section: Element) -> Iterator[tuple[bool, list[Span]]]:
    """Yield ``(is_header, spans)`` for each row that has cells, listing spans inherited via rowspan first."""
    rows = section.findall("tr")
    spans_by_row: list[list[Span]] = [[] for _ in rows]
    for row_index, row in enumerate(rows):
        cells = [child for child in row if child.tag in ("td", "th")]
        inherited_spans = sorted(spans_by_row[row_index], reverse=True)
        col_index = 0
        for cell in cells:
            while inherited_spans and inherited_spans[-1][0] <= col_index:
                col_index = max(col_index, inherited_spans.pop()[1])
            span = (
                col_index,
                col_index + _parse_span(cell, "colspan"),
                " ".join("".join(cell.itertext()).split()),
            )
            for row_spans in spans_by_row[
                row_index : row_index + _parse_span(cell, "rowspan")
            ]:
                row_spans.append(span)
            col_index = span[1]
        if cells:
            yield section.tag == "thead" or all(
                cell.tag == "th" for cell in cells
            ), spans_by_row[row_index]


def first_table(fragment: str) -> dict:
    """Parse the first visible table into ``rows`` of spans (footer last) and a header row flag, ``headed``."""
    table = _VisibleTree(fragment).root.find(".//table")
    sections = sorted(
        () if table is None else table, key=lambda section: section.tag == "tfoot"
    )
    rows = [row for section in sections for row in _iter_section_rows(section)]
    return {"headed": bool(rows) and rows[0][0], "rows": [spans for _, spans in rows]}


@arrow_udf(TEXT)
def element_by_id(pages: pa.Array, element_ids: pa.Array) -> pa.Array:
    """Apply :func:`extract_outer_html` to each page."""
    pairs = zip(pages.to_pylist(), element_ids.to_pylist())
    return pa.array(
        [extract_outer_html(page or "", element_id) for page, element_id in pairs],
        pa.string(),
    )


@arrow_udf(
    build_schema(
        headed=BOOLEAN,
        rows=ArrayType(ArrayType(build_schema(start=LONG, end=LONG, text=TEXT))),
    )
)
def irregular_table(fragments: pa.Array) -> pa.Array:
    """Apply :func:`first_table` to each non-null fragment."""
    tables = [
        None if fragment is None else first_table(fragment)
        for fragment in fragments.to_pylist()
    ]
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "text": pa.string()})
    return pa.array(
        tables, pa.struct({"headed": pa.bool_(), "rows": pa.list_(pa.list_(span_type))})
    )
