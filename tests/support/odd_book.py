"""Generate a small random dataset covering data quality edge cases. All data, including malformed markup, is synthetic.

Values are sampled from short lists so that ties, zero denominators and rounding midpoints are common.
"""

import csv
import io
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from html import escape
from pathlib import Path
from random import Random

from foliotrail.feeds import ALL_FEEDS, BROKER_HOLDINGS, LENDER_FEEDS, Feed
from tests.support.builders import (
    make_html_table,
    make_statement_line,
    make_snapshot_name,
    make_snapshot,
    write_tables,
)

SNAPSHOT_DATES = [
    date(2022, 9, 10) + timedelta(n)
    for n in (*range(5), *range(48, 53), *range(66, 99))
]

_VALUES_BY_COLUMN = {
    "code": ["AAA", "AAA", "BBB", "BBB", "CCC", "DDD", "aaa", "AAA ", "É物", "", None],
    "security_name": [
        'A "B", C & <D>',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#1",
        "",
        None,
    ],
    "units": ["10", "10", "10", "25", "2.5", "0.0003", "0", "-4", None],
    "price": ["10", "10", "10.5", "10.51", "0.005", "0", None],
    "market_value": [
        "100",
        "100",
        "101",
        "101.01",
        "250.5",
        "1999.5",
        "0.4",
        "0",
        "-40",
        None,
    ],
    "security_ratio": ["75%", "", None],
    "security_value": ["75", "150", "0", None],
    "account_number": ["001", "1", "002", "", None],
    "fx_rate": ["1", "1", "1.010001", None],
    "measure_name": ["Loan Value"] * 6 + ["Credit Limit", "loan value", None],
    "measure_value": ["$100.00"] * 4
    + ["$200", " $1,000.505 ", "$0.00", "-$2.50", "1e3", "($5)", None],
    "interest_rate": ["5.75%", "6%"] * 3
    + ["5.750", "6.4%", "0%", "6.10% p.a.", "123456%", None],
    "repayments_remaining": [1, 2, 12, 600, 601, 0, None],
    "txn_date": [
        "30/11/2022",
        "01/12/2022",
        "10/12/2022",
        "31/11/2022",
        "1/12/2022",
        "Pending",
        None,
    ],
    "details": ["Interest for the month", "Repayment 7", "?", None],
    "debit": ["$28.75", "-", None, None],
    "credit": ["100", None],
    "balance": ["-100", None],
    "interest_charged": ["1.5", "20", None],
}
_CELL_STYLES = [
    "<td>{}</td>",
    "<TD class=x>\n {} ",
    "<td><span> {}&nbsp;</span></td>",
    '<td><a title="a > z">{}</a><!-- <td>old</td> --></td>',
    '<td style="display: none">9</td><td><i style="color:red;display:none"><i>x</i>y</i>{}</td>',
    '<td style="display:none">9<td>{}',
    "<td><table><tr><td>{}</table></td>",
]
_SPANNING_STYLES = ['<td rowspan="2">{}</td>', "<td colspan=2>{}<br>&#36;</td>"]


def _generate_field_values(rng: Random, feed: Feed) -> dict:
    return {
        field.column: rng.choice(_VALUES_BY_COLUMN.get(field.column, [None]))
        for field in feed.source_fields
    }


def _generate_capture_times(rng: Random) -> list[str]:
    return rng.sample(
        ["09-05-AM", "17-30-PM", "23-59-PM"], rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])
    )


def _generate_typed_history(rng: Random, feed: Feed, portfolio_id: int) -> list[dict]:
    lines, snapshot_rows = [], []
    for day in SNAPSHOT_DATES[
        rng.choice([0, 0, 0, 9]) : rng.choice([None, None, None, -4])
    ]:
        for capture_time in _generate_capture_times(rng):
            if not snapshot_rows or rng.random() < 0.6:
                snapshot_rows = [
                    _generate_field_values(rng, feed) for _ in range(rng.randint(1, 6))
                ]
            for row_no, values in zip(
                sorted(rng.sample([-1, 0, 1, 2, 3, 1024, 5000, 2**31 - 1], 6)),
                snapshot_rows,
            ):
                load_delay = timedelta(seconds=rng.choice([0] * 12 + [1, 10**6]))
                loaded_at = datetime.combine(day, time(6, 40), UTC) + load_delay
                lines.append(
                    make_statement_line(
                        day,
                        portfolio_id,
                        row_no,
                        capture_time,
                        **values,
                        loaded_at=loaded_at,
                    )
                )
    return lines


def _generate_table_cells(rng: Random, feed: Feed) -> tuple[list[str], list[list[str]]]:
    fields = feed.source_fields
    if feed.has_header and rng.random() < 0.15:
        fields = rng.choices(fields, k=len(fields))
    rows = []
    for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 4])):
        values = _generate_field_values(rng, feed)
        cells = [
            "" if values[field.column] is None else str(values[field.column])
            for field in fields
        ]
        if rng.random() < 0.15:
            cells[rng.randrange(len(cells))] = rng.choice(
                ["N/A", "--", "$1,234.565", "7.0", "9" * 30]
            )
        rows.append(
            rng.choice(
                [cells] * 10 + [cells[:-1], [*cells, "extra"], [feed.notice or "Total"]]
            )
        )
    return [field.header for field in fields], rows


def _generate_csv(rng: Random, records: list[list[str]]) -> str:
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return (
        rng.choice(["", "", "\N{BYTE ORDER MARK}", line_end])
        + buffer.getvalue()
        + rng.choice(["", line_end])
    )


def _generate_payload(rng: Random, feed: Feed) -> str:
    header, rows = _generate_table_cells(rng, feed)
    if not feed.is_html:
        return _generate_csv(rng, [header, *rows])
    rows = [[escape(text, quote=False) for text in row] for row in rows]
    if rng.random() < 0.6:
        return make_html_table(
            header if feed.has_header else None,
            *rows,
            attributes=f' id="{feed.element_id}"',
        )
    styles = _CELL_STYLES * 4 + _SPANNING_STYLES
    html_rows = [
        "<tr>" + "".join(rng.choice(styles).format(text) for text in row)
        for row in rows
    ]
    head = (
        "<thead><tr>" + "".join(f"<th>{text}" for text in header)
        if feed.has_header
        else ""
    )
    table = f"<TABLE>{head}<tfoot>{''.join(html_rows[-1:])}<tbody>{''.join(html_rows[:-1])}</TABLE>"
    script_with_markup = '<script>"<table><tr><td>0</td></tr></table></div>"</script>'
    return f"<div ID={feed.element_id}>{script_with_markup}<div>{table}</div>{make_html_table(None, ['legend'])}</div>"


def _generate_snapshots(
    rng: Random, feed: Feed, portfolio_id: int, days: list[date]
) -> list[dict]:
    snapshots = []
    for day in days:
        for capture_time in _generate_capture_times(rng):
            payload = _generate_payload(rng, feed)
            payload = rng.choice(
                [payload] * 25
                + [None, "", "<p>Closed</p>", payload.rpartition("</tr>")[0]]
            )
            name = rng.choice(
                [make_snapshot_name(day, capture_time)] * 30
                + [f"copy of {day}{capture_time}", f"2022-02-30-{day}{capture_time}"]
            )
            stored_at = datetime.combine(day, time(6, 35), UTC) + timedelta(
                seconds=rng.choice([0] * 9 + [1])
            )
            feed_name = rng.choice([feed.name] * 40 + [feed.name.upper()])
            snapshots.append(
                {
                    **make_snapshot(feed_name, name, payload, portfolio_id),
                    "stored_at": stored_at,
                }
            )
    return snapshots


def _generate_history_file(rng: Random, feed: Feed) -> str:
    records = [["", *(field.header for field in feed.source_fields), "File Date"]]
    for day in SNAPSHOT_DATES:
        for _ in range(rng.randint(0, 4)):
            file_date = rng.choice([day] * 20 + ["", "2022-13-01", f"{day} "])
            records.append(
                [
                    len(records) - 1,
                    *_generate_field_values(rng, feed).values(),
                    file_date,
                ]
            )
    return _generate_csv(rng, records)


def _generate_capture_run(rng: Random, run_keys: dict) -> tuple[list[dict], list[dict]]:
    pages = defaultdict(
        lambda: '<!-- <p id="interest"> --><a data-id="market-data" title=\'id="interest"\'></a>'
    )
    for feed in LENDER_FEEDS:
        pages[feed.page_kind] += _generate_payload(rng, feed)
    page_records = [
        {
            **run_keys,
            "page_kind": kind,
            "html": rng.choice([html] * 25 + [None, html[:-3]]),
        }
        for kind, html in [*pages.items(), ("sign_in", "<form>")]
        if rng.random() < 0.97
    ]
    export = _generate_payload(rng, BROKER_HOLDINGS).encode()
    file_names = rng.sample(
        ["StockHoldings-1.csv", "StockHoldings-2.csv", "stockholdings-3.csv", "log"], 2
    )
    payloads = [export] * 5 + [None, b"", b"\xff"]
    return page_records, [
        {**run_keys, "file_name": name, "payload": rng.choice(payloads)}
        for name in file_names
    ]


def write_edge_case_dataset(data_dir: Path, seed: int = 11) -> None:
    """Write all ten input tables: ten portfolios with typed history, two with archived snapshots, two with CSV history."""
    rng, tables = Random(seed), defaultdict(list)
    for feed in ALL_FEEDS:
        for portfolio_id in (-1, *range(8), 2**62):
            tables[feed.history] += _generate_typed_history(rng, feed, portfolio_id)
        for portfolio_id, days in (
            (1, SNAPSHOT_DATES[-6:]),
            (10, SNAPSHOT_DATES[-12:]),
            (11, [*SNAPSHOT_DATES[2:4], date(2030, 1, 1)]),
        ):
            tables["raw_snapshots"] += _generate_snapshots(
                rng, feed, portfolio_id, days
            )
    for portfolio_id in (20, 21):
        tables["raw_snapshots"] += _generate_snapshots(
            rng, BROKER_HOLDINGS, portfolio_id, SNAPSHOT_DATES[-12:]
        )
        files = {
            f"{feed.table}.csv": _generate_history_file(rng, feed)
            for feed in LENDER_FEEDS
        }
        files.update(
            {"notes.csv": "a,b"} if portfolio_id == 20 else {"loandetails.csv": None}
        )
        tables["curated_files"] += [
            {"portfolio_id": portfolio_id, "file_name": name, "payload": text}
            for name, text in files.items()
        ]
    for portfolio_id in (1, 10, 30):
        for day in SNAPSHOT_DATES[-4:]:
            for capture_time in (time(6, 30, 5), time(6, 30, 40), time(13, 30)):
                run_keys = {
                    "portfolio_id": portfolio_id,
                    "captured_at": datetime.combine(day, capture_time, UTC),
                }
                pages, downloads = _generate_capture_run(rng, run_keys)
                tables["lender_pages"] += pages
                tables["broker_downloads"] += downloads
    for records in tables.values():
        records += rng.choices(records, k=len(records) // 5)
        rng.shuffle(records)
    write_tables(data_dir, **tables)
