"""Standard-library reference implementations of capture and curation, run file by file to validate the Spark jobs."""

import csv
import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from html.parser import HTMLParser
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
from pyspark.sql.types import DataType

from foliotrail.feeds import ALL_FEEDS, LENDER_FEEDS, REPORT_FEEDS, Feed
from foliotrail.schemas import INT, MONEY, TEXT
from tests.support.builders import make_arrow_table
from tests.support.compare import run_reference_sql

FEEDS_BY_NAME = {feed.name: feed for feed in ALL_FEEDS}


class _ElementFinder(HTMLParser):
    def __init__(self, page: str, element_id: str):
        super().__init__()
        self.page = page
        self.element_id = element_id
        self.name = None
        self.depth = 0
        self.found = None
        self.feed(page.replace("\n", " "))

    def handle_starttag(self, tag, attrs):
        if self.name is None and dict(reversed(attrs)).get("id") == self.element_id:
            self.name, self.start = tag, self.getpos()[1]
        self.depth += tag == self.name

    def handle_endtag(self, tag):
        self.depth -= tag == self.name
        if tag == self.name and self.depth == 0 and self.found is None:
            self.found = self.page[
                self.start : self.page.index(">", self.getpos()[1]) + 1
            ]


class _TableReader(HTMLParser):
    """HTML table parser. Hidden elements other than cells must have end tags."""

    def __init__(self, fragment: str):
        super().__init__()
        self.rows = []
        self.cell = None
        self.section = "tbody"
        self.hidden = []
        self.nesting = 0
        self.finished = False
        self.feed(fragment)
        self.close()

    def end_hidden_cell(self, tag):
        if self.hidden == ["td"] and tag in ("td", "tr", "tbody", "tfoot"):
            self.hidden = []

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        self.end_hidden_cell(tag)
        if (
            self.hidden
            or tag == "script"
            or "display:none" in attrs.get("style", "").replace(" ", "")
        ):
            self.hidden += [tag] if self.hidden[:1] in ([], [tag]) else []
        elif tag == "table":
            self.nesting += 1
        elif tag == "br":
            self.handle_data(" ")
        elif self.nesting == 1 and not self.finished:
            if tag in ("thead", "tbody", "tfoot"):
                self.section, self.cell = tag, None
            elif tag == "tr":
                self.rows.append((self.section, []))
                self.cell = None
            elif tag in ("td", "th"):
                self.cell = {**attrs, "tag": tag, "text": ""}
                self.rows[-1][1].append(self.cell)

    def handle_endtag(self, tag):
        self.end_hidden_cell(tag)
        if self.hidden:
            self.hidden = self.hidden[: -1 if tag == self.hidden[0] else None]
            return
        if self.nesting == 1 and tag in (
            "td",
            "th",
            "tr",
            "thead",
            "tbody",
            "tfoot",
            "table",
        ):
            self.cell, self.finished = None, self.finished or tag == "table"
            self.section = "tbody" if tag == self.section else self.section
        self.nesting -= tag == "table"

    def handle_data(self, data):
        if self.cell and not self.hidden:
            self.cell["text"] += data


def _normalize_null(text: str | None) -> str | None:
    return None if text in ("", "N/A") else text


@cache
def html_grid(fragment: str, has_header: bool = True) -> tuple[dict | None, list[dict]]:
    """Parse an HTML table into a header and data rows, each mapping column number to cell text."""
    parsed_rows = sorted(
        (row for row in _TableReader(fragment).rows if row[1]),
        key=lambda row: row[0] == "tfoot",
    )
    rows = [{} for _ in parsed_rows]
    for index, (section, cells) in enumerate(parsed_rows):
        for cell in cells:
            start_column = min(set(range(1, len(rows[index]) + 2)) - set(rows[index]))
            for spanned_index in range(
                index, min(index + int(cell.get("rowspan", 1)), len(rows))
            ):
                for column in range(
                    start_column, start_column + int(cell.get("colspan", 1))
                ):
                    if parsed_rows[spanned_index][0] == section:
                        rows[spanned_index][column] = _normalize_null(
                            " ".join(cell["text"].split())
                        )
    if (
        has_header
        and parsed_rows
        and (
            parsed_rows[0][0] == "thead"
            or all(cell["tag"] == "th" for cell in parsed_rows[0][1])
        )
    ):
        return rows[0], rows[1:]
    return None, rows


@cache
def csv_grid(text: str) -> tuple[dict | None, list[dict]]:
    records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    rows = [
        dict(enumerate(map(_normalize_null, record), 1)) for record in records if record
    ]
    return (rows[0] if rows else None), rows[1:]


@cache
def iso_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


@cache
def _parse_number(
    text: str | None, dtype: DataType, formatted: bool
) -> Decimal | int | None:
    is_integer = dtype == INT
    text = (
        re.sub("," if is_integer else "[$,]", "", text or "")
        if formatted
        else text or ""
    )
    if not re.fullmatch(
        r"[+-]?\d+" if is_integer and formatted else r" *[+-]?(\d+\.?\d*|\.\d+) *",
        text,
        re.ASCII,
    ):
        return None
    value = Decimal(text).quantize(
        Decimal(1).scaleb(0 if is_integer else -dtype.scale),
        ROUND_HALF_UP,
        Context(999),
    )
    if is_integer:
        return int(value) if -(2**31) <= value < 2**31 else None
    return value if abs(value) < 10 ** (dtype.precision - dtype.scale) else None


def parse_money(text: str | None) -> Decimal | None:
    return _parse_number(text, MONEY, formatted=True)


def _parse_row(feed: Feed, header: dict, row: dict, formatted: bool) -> dict:
    parsed = {"bad_cells": 0}
    for field in feed.fields:
        text = row.get(
            min(
                (column for column in header if header[column] == field.header),
                default=None,
            )
        )
        text = None if formatted and text == feed.notice else text
        parsed[field.column] = (
            text
            if field.dtype == TEXT
            else _parse_number(text, field.dtype, formatted or field.derived)
        )
        parsed["bad_cells"] += (
            text is not None and parsed[field.column] is None and not field.derived
        )
    return parsed


def _deduplicate(records: Iterable[dict], *key_columns: str) -> list[dict]:
    return list(
        {
            tuple(record[column] for column in key_columns): record
            for record in records
        }.values()
    )


def deduplicate_and_date_snapshots(snapshots: Iterable[dict]) -> list[dict]:
    """Deduplicate snapshots by portfolio, feed and name, keeping the last occurrence, and add ``file_date``."""
    snapshots = _deduplicate(snapshots, "portfolio_id", "feed", "snapshot_name")
    return [
        {**snapshot, "file_date": iso_date(snapshot["snapshot_name"][:10])}
        for snapshot in snapshots
    ]


def parse_snapshot_tables(
    snapshots: Iterable[dict], feed: Feed
) -> Iterator[tuple[dict, dict | None, list[dict]]]:
    for snapshot in deduplicate_and_date_snapshots(snapshots):
        if (
            snapshot["feed"] == feed.name
            and snapshot["file_date"]
            and snapshot["payload"]
        ):
            yield snapshot, *(
                html_grid(snapshot["payload"], feed.has_header)
                if feed.is_html
                else csv_grid(snapshot["payload"])
            )


def curate_feed(
    snapshots: Iterable[dict], feed: Feed, keep_footer: bool = False
) -> list[dict]:
    """Parse the feed's snapshots into typed statement lines, each with a ``bad_cells`` count."""
    lines = []
    for snapshot, header, rows in parse_snapshot_tables(snapshots, feed):
        header = (
            (header or {})
            if feed.has_header
            else dict(enumerate((f.header for f in feed.fields), 1))
        )
        for row_no, row in enumerate(
            rows[:-1] if feed.has_footer and not keep_footer else rows, 1
        ):
            lines.append(
                {
                    **snapshot,
                    "row_no": row_no,
                    **_parse_row(feed, header, row, feed.is_html),
                }
            )
    return lines


def import_history_files(files: Iterable[dict], feed: Feed) -> list[dict]:
    """Parse the feed's full-history CSV files into statement lines. An invalid ``file_date`` becomes None."""
    lines = []
    for file in _deduplicate(files, "portfolio_id", "file_name"):
        if file["file_name"] == f"{feed.table}.csv" and file["payload"]:
            header, rows = csv_grid(file["payload"])
            date_column = min(
                (column for column in header if header[column] == "File Date"),
                default=None,
            )
            for row_no, row in enumerate(rows, 1):
                keys = {
                    "row_no": row_no,
                    "file_date": iso_date(row.get(date_column)),
                    "snapshot_name": "",
                }
                lines.append(
                    {**file, **keys, **_parse_row(feed, header, row, formatted=False)}
                )
    return lines


def build_manifest(tables: dict[Feed, list[dict]]) -> list[tuple]:
    snapshot_names = defaultdict(set)
    row_counts = Counter()
    control_totals = Counter()
    for feed, lines in tables.items():
        for line in lines:
            key = (feed.table, line["portfolio_id"], line["file_date"])
            snapshot_names[key].add(line["snapshot_name"])
            row_counts[key] += 1
            control_totals[key] += line.get(feed.control) or 0
    return [
        (*key, len(snapshot_names[key]), row_counts[key], control_totals[key])
        for key in row_counts
    ]


def group_fragments_by_run(pages: Iterable[dict]) -> dict[tuple, dict[str, str | None]]:
    """Extract the HTML fragment of each feed with a saved page, grouped by portfolio and capture time."""
    runs = {}
    for page in pages:
        fragments = runs.setdefault((page["portfolio_id"], page["captured_at"]), {})
        for feed in LENDER_FEEDS:
            if feed.page_kind == page["page_kind"]:
                fragments[feed.name] = _ElementFinder(
                    page["html"] or "", feed.element_id
                ).found
    return runs


def build_lender_captures(pages: Iterable[dict]) -> list[dict]:
    captures = []
    for (portfolio_id, captured_at), fragments in sorted(
        group_fragments_by_run(pages).items()
    ):
        snapshot_name = captured_at.astimezone(
            ZoneInfo("Australia/Melbourne")
        ).strftime("%Y-%m-%d--%H-%M-%p.txt")
        if len(fragments) == 5 and all(fragments.values()):
            keys = {"portfolio_id": portfolio_id, "snapshot_name": snapshot_name}
            captures += [
                {**keys, "feed": feed, "payload": text}
                for feed, text in fragments.items()
            ]
    return deduplicate_and_date_snapshots(captures)


def upsert_snapshots(history: Iterable[dict], incoming: list[dict]) -> list[dict]:
    """Upsert whole incoming snapshots into the history, tagging each line with its ``origin``."""

    def get_snapshot_key(line: dict) -> tuple:
        return line["portfolio_id"], line["snapshot_name"]

    history = _deduplicate(history, "portfolio_id", "snapshot_name", "row_no")
    existing_keys = set(map(get_snapshot_key, history))
    incoming_keys = set(map(get_snapshot_key, incoming))
    unchanged = [
        {**line, "origin": "kept"}
        for line in history
        if get_snapshot_key(line) not in incoming_keys
    ]
    return unchanged + [
        {
            **line,
            "origin": (
                "replaced" if get_snapshot_key(line) in existing_keys else "inserted"
            ),
        }
        for line in incoming
    ]


def run_report_sql(
    tables: dict[Feed, list[dict]], query_name: str = "daily_report"
) -> pa.Table:
    """Run the SQL for the daily report, or one of its sections, against ``tables`` in DuckDB."""
    connection = duckdb.connect()
    for feed in REPORT_FEEDS:
        connection.register(feed.history, make_arrow_table(feed.schema, tables[feed]))
    return run_reference_sql(connection, query_name)


def select_columns(records: Iterable[dict], columns: Iterable[str]) -> list[tuple]:
    return [tuple(record[column] for column in columns) for record in records]
