"""Tests for HTML and CSV parsing. All malformed markup and files here are synthetic."""

import csv
import io
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from foliotrail.sources.csv_text import parse_csv_records
from foliotrail.sources.html_tables import with_first_table
from foliotrail.sources.markup import first_table, extract_outer_html
from tests.support.builders import make_html_table

HTML_TABLE_CASES = {
    "<p>No table</p>": [],
    "<table></table><table><tr><td>second</td></tr></table>": [],
    "<table><tr><td> a <b>b</b><br>c&nbsp; </td><td></td></tr></table>": [
        ["a b c", ""]
    ],
    "<table><tr><td>&amp;lt; &lt;td&gt;</td></tr></table>": [["&lt; <td>"]],
    "<table><tr><td>&#36;1 &Eacute; 1 < 2</td></tr></table>": [["$1 É 1 < 2"]],
    "<TABLE><TR><TD>a<TD>b<TR><TD>c</TABLE>": [["a", "b"], ["c"]],
    "<table><td>no row tag</table>": [["no row tag"]],
    "<table><caption>title<tr></tr><tr><td>a</table>": [["a"]],
    "<table><tfoot><tr><td>total</tfoot><tbody><tr><td>a</table>": [["a"], ["total"]],
    "<table><tr><td colspan=2>a<td rowspan='3'>b<tr><td>c<tr><td>d<td>e<td>f</table>": [
        ["a", "a", "b"],
        ["c", None, "b"],
        ["d", "e", "b", "f"],
    ],
    "<table><tr><td colspan=1200 rowspan=99999999>a<td>b<tr><td>c</table>": [
        ["a"] * 1200 + [last_cell] for last_cell in "bc"
    ],
    "<table><tr><td colspan=x>a<td colspan=0>b</table>": [["a", "b"]],
    "<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>": [["abcd", "e"]],
    '<table><tr style="display : none"><td>x<tr><td style="display:none">y<td>a</table>': [
        ["a"]
    ],
    '<table><tr><td><img style="display:none">a<p style="display:none">x<p>b</table>': [
        ["ab"]
    ],
    '<div style="display:none"><table><tr><td>x</table></div><table><tr><td>a</table>': [
        ["a"]
    ],
    "<!-- <table><tr><td>x --><script>'<table><tr><td>y'</script><table><tr><td>a</table>": [
        ["a"]
    ],
    '<table><tr><td><a title="a > z">a</a></td></tr></table>': [["a"]],
    "<table><tr><td>a</td><td>cut off</td><td cla": [["a", "cut off"]],
    "<table><tr><td>a\x1fb</td></tr></table>": [["a b"]],
}


def parse_html_tables(spark, fragments) -> list[dict]:
    html_df = spark.createDataFrame([(html,) for html in fragments], "html string")
    return (
        with_first_table(html_df, col("html"), "table").toArrow()["table"].to_pylist()
    )


def parse_csv_texts(spark, texts) -> list:
    csv_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return csv_df.select(parse_csv_records(col("text"))).toArrow().column(0).to_pylist()


def test_parses_html_edge_cases(spark):
    assert (
        dict(
            zip(
                HTML_TABLE_CASES,
                (table["rows"] for table in parse_html_tables(spark, HTML_TABLE_CASES)),
            )
        )
        == HTML_TABLE_CASES
    )


def test_first_row_is_header_when_in_thead_or_all_cells_are_th(spark):
    first_rows = [
        "<thead><tr><td>a</td></tr></thead>",
        "<tr><th>a</th></tr>",
        "<tr><th>a</th><td>b</td></tr>",
    ]
    tables = parse_html_tables(
        spark,
        [f"<table>{first_row}<tr><td>1</td></tr></table>" for first_row in first_rows],
    )
    assert [table["headed"] for table in tables] == [True, True, False]


def test_jvm_parser_matches_python_parser_on_simple_tables(spark):
    rng = Random(2)
    whitespace_tokens = [
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "&nbsp;",
        "<br>",
    ]
    tokens = [
        "a",
        "É",
        ">",
        '"',
        "&amp;",
        "&lt;",
        "lt;",
        "<b>",
        "</b>",
        *whitespace_tokens,
    ]

    def make_random_row() -> str:
        tags = rng.choices(["td", "th"], k=rng.randint(1, 3))
        cells = (
            f"<{tag} class='x'>{''.join(rng.choices(tokens, k=rng.randint(0, 4)))}</{tag}>"
            for tag in tags
        )
        return "<tr> " + rng.choice(["", "\n "]).join(cells) + "</tr>\n"

    fragments = [
        f"<div><table>{''.join(make_random_row() for _ in range(rng.randint(1, 3)))}</table>"
        for _ in range(500)
    ]
    python_results = [
        {
            "headed": table["headed"],
            "rows": [[text for *_, text in spans] for spans in table["rows"]],
        }
        for table in map(first_table, fragments)
    ]
    assert parse_html_tables(spark, fragments) == python_results


def test_parses_large_files_without_truncation(spark):
    records = [
        [str(row_id), "x " * (100_000 if row_id == 7 else 1) + "y"]
        for row_id in range(20_000)
    ]
    plain_html = make_html_table(None, *records)
    assert [
        table["rows"]
        for table in parse_html_tables(spark, [plain_html, f"<!-- -->{plain_html}"])
    ] == [records] * 2
    assert parse_csv_texts(
        spark, ["\n".join(f'{row_id},"{text}"' for row_id, text in records)]
    ) == [records]


def test_parses_cell_with_many_unclosed_and_unmatched_tags():
    malformed_html = "<b>x" * 50_000 + "</i></div>" * 50_000
    assert first_table(f"<div><table><tr><td>{malformed_html}<td>y</table>")[
        "rows"
    ] == [[(0, 1, "x" * 50_000), (1, 2, "y")]]


@pytest.mark.parametrize(
    ("page", "element"),
    [
        ("<div id=x><div>a</div>b</div>c</div>", "<div id=x><div>a</div>b</div>"),
        ("<P ID = 'x'>a</p ><p id=x>b</p>", "<P ID = 'x'>a</p >"),
        (
            '<b id="X"></b><b data-id="x"></b><b title=" id=x "></b>id="x"<i id="x"></i>',
            '<i id="x"></i>',
        ),
        (
            "<!-- <b id=x></b> --><script>'<b id=x></b>'</script><i id=x></i>",
            "<i id=x></i>",
        ),
        (
            '<b id=x><!-- </b> --><i title="</b>"></i><br></b>',
            '<b id=x><!-- </b> --><i title="</b>"></i><br></b>',
        ),
        ("<div id=x><div id=x></div>", None),
        ("<div id=x></div", None),
        ("", None),
    ],
)
def test_extract_outer_html_preserves_original_markup(page, element):
    assert extract_outer_html(page, "x") == element


def test_parses_csv_edge_cases(spark):
    cases = {
        "\N{BYTE ORDER MARK}a,b\r\n\r\n\n1,\r\n": [["a", "b"], ["1", ""]],
        '"a,""b""\r\nc",5" pipe, d ': [['a,"b"\r\nc', '5" pipe', " d "]],
        ',\n""\n \n': [["", ""], [""], [" "]],
        'a,"cut,\noff': [["a", "cut,\noff"]],
        "": [],
        None: None,
    }
    assert dict(zip(cases, parse_csv_texts(spark, cases))) == cases


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é', max_size=5), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert parse_csv_texts(spark, [buffer.getvalue()]) == [records]
