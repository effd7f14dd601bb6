"""Test article extraction from semantic, non-semantic and malformed HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliotrail.llm.main_text import extract_main_text, html_to_main_text
from foliotrail.llm.queries import page_main_texts
from tests.llm.corpus import get_executed_plan, generate_text
from tests.support.compare import rows

FIRST, SECOND, THIRD, REMARK = (generate_text(seed, 60) for seed in range(4))
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
BODY = f"<p>{FIRST}</p><h2>Next</h2><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
COMMENT = f'<div><a href="/user">Ann</a><span>today</span><p>{REMARK}</p></div>'
FRAGMENTS = [
    *"<>/=\"'& x",
    "<p>",
    "</p>",
    "<a href>",
    "<div ",
    "<td>",
    "<!--",
    "<h1>",
    "</b>",
    "<b>",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>
        {BODY}<div class="adSlot">Buy now</div><footer>Tags</footer></article>
        <section id="comments">{COMMENT * 9}</section></main><aside><p>{REMARK}</aside><footer>Legal</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="header"><h1>Site</h1></div>
        <div class="cookie-bar">{REMARK}</div>
        <div class="post">{ARTICLE}<form><label>Mail</label></form></div><div class="sidebar">{REMARK}</div></div>""",
    "unnamed": f"""<div><div>{LINKS}</div><div>We use cookies to serve you.</div><div>{ARTICLE}<div>{LINKS}</div></div>
        <div>{COMMENT * 2}</div><div>All rights reserved.</div></div>""",
    "headline apart": f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div>{BODY}</div><div>{COMMENT}</div></div>",
    "sections": f"""{LINKS}<div><h1>Title</h1><section><p>{FIRST}</section>
        <section><h2>Next</h2><p>{SECOND}<p>{THIRD}</section></div><div>Imprint</div>""",
    "table": f"<TABLE><TR><TD>{LINKS}<TD><H1>Title</H1>{FIRST}<BR><B>Next</B><BR>{SECOND}<BR><BR>{THIRD}<TR><TD>Legal",
    "within a form": f"<form action=/>{LINKS}<div>{ARTICLE}<p hidden>x</p><p style='display: none'>y</p></div></form>",
    "bare": f"<title>Site</title><script>let end = '</p>';</script>{LINKS}{ARTICLE}<!-- <p>old</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert html_to_main_text(LAYOUTS[layout]).split("\n") == [
        "Title",
        FIRST,
        "Next",
        SECOND,
        THIRD,
    ]


def test_handles_inline_markup_entities_and_whitespace():
    page = '<div><p title="a > b"> A\n  <b>bo</b>ld &amp;lt; <a href=/x>link</a>&nbsp;&#233; 1 < 2 '
    assert (
        html_to_main_text(f"{page}<ul><li>one<li>two</div>")
        == "A bold &lt; link é 1 < 2\none\ntwo"
    )


@pytest.mark.parametrize(
    "page", ["", "<p>", "<nav>Home</nav>", LINKS, "<script>never closed"]
)
def test_page_without_article_returns_empty_text(page):
    assert html_to_main_text(page) == ""


@pytest.mark.parametrize("noise", ["<div>", "</div>", "<b>", "<p><b>"])
def test_handles_deeply_nested_and_unmatched_tags(noise):
    assert html_to_main_text(noise * 20_000 + "text") == "text"


def test_out_of_range_character_reference_is_replaced():
    assert html_to_main_text(f"a&#{'9' * 5000};b") == "a\N{REPLACEMENT CHARACTER}b"


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None, 0),
        (2, "", 0),
        (None, "<p>\N{GRINNING FACE}", 0),
        (4, "<p>x", 0),
        (4, "<p>x", 0),
    ]
    extracted = extract_main_text(
        spark.createDataFrame(pages, "page_id long, html string, text int")
    )
    expected = [
        (1, "", 0),
        (2, "", 0),
        (4, "x", 1),
        (4, "x", 1),
        (None, "\N{GRINNING FACE}", 1),
    ]
    assert rows(extracted, "page_id", "text", "n_chars") == expected
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_query_returns_text_of_each_article_element(spark, corpus_dir):
    expected = []
    for page in pq.read_table(corpus_dir / "pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_main_texts(spark, str(corpus_dir))
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert get_executed_plan(result).count("extracted(") == 1
    assert rows(result) == rows(expected)
