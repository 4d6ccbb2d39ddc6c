"""Tests for HTML main text extraction, using synthetic pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrival_stability.llm import html_text, queries
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import make_text

PAGES_SCHEMA = "page_id long, url string, html string"

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p > a {}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies, and this notice is longer than the article itself is, by a good deal.</div>
<ARTICLE class="comments-open"><header><h1>Fish &amp; chips</h1></header><!-- <p>gone</p> -->
<p title="a > b">One   <b>bold</b>ly
   <a href=x>linked</a>&nbsp;line &#8364;5 &lt;p&gt; 1 < 2<p>Second<br>third<script>var p = "</p>";</script>
<div class="ad slot-3">Buy</div><ul><li>First item<li>Second item</ul><span hidden>secret</span>
<form><label>Name</label></form><section id="comments"><article><p>A reader writes.</p></article></section></ARTICLE>
<aside>Elsewhere</aside><footer>&copy; Nobody</footer>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            PAGE_WITH_BOILERPLATE,
            "Fish & chips\nOne boldly linked line €5 <p> 1 < 2\nSecond\nthird\nFirst item\nSecond item",
        ),
        ("", ""),
        ("just text", "just text"),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        ("<div><a href=a>Only</a> <a href=b>links</a></div>", ""),
        ("<article><p>Cut off in a <a href='x", "Cut off in a"),
        (
            "<form><div>Search</div><main><p>Inside a form</p></main></form>",
            "Inside a form",
        ),
        (
            "<div><a>Home</a></div><div><div><p>Part one</p></div><div><p>Part two</p></div></div>",
            "Part one\nPart two",
        ),
        ("</div></p><table><tr><td>Left<td>Right</table>", "Left\nRight"),
    ],
)
def test_selects_main_text_from_single_page(page, text):
    assert html_text.main_text(page)["text"] == text


@pytest.mark.parametrize(
    "markup", ["<div>", "<b>", "<a b='", "<", "<!--", "</i>", "<p>x", "&#1"]
)
def test_parses_pathological_markup_in_linear_time(markup):
    assert html_text.main_text("start " + markup * 50_000 + "1" * 5000)[
        "content_path"
    ].startswith("body")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <li> <td> <b> </b> <br> <main> </main> word".split()
        )
    )
)
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_words(parts):
    page = f"<article>{' '.join(parts)}</article>"
    assert html_text.main_text(page, ["body/article"])["text"].split() == [
        "word"
    ] * parts.count("word")


def test_host_consensus_overrides_incorrect_page_selection(spark):
    def make_page(page_id, num_words):
        return f'<div class="txt n{page_id}">{make_text(num_words, page_id)}</div><div class="box">{make_text(5, "box")}</div>'

    rows = [
        (n, f"https://user@News.example:80/{n}", make_page(n, 400)) for n in range(5)
    ]
    rows += [
        (5, "http://news.example/short", make_page(5, 2)),
        (6, "http://other.example/", make_page(6, 2)),
    ]
    rows += [
        (
            7,
            "http://news.example/new-layout",
            "<nav>Menu</nav><article>Redesigned</article>",
        )
    ]
    actual = {
        row.page_id: row
        for row in html_text.extract_main_text(
            create_small_df(spark, rows, PAGES_SCHEMA)
        ).collect()
    }

    assert actual[5][3:] == (make_text(2, 5), "body/div.n#.txt", True)
    assert make_text(5, "box") in actual[6].text and not actual[6].by_consensus
    assert actual[7][3:] == ("Redesigned", "body/article", False)


def test_preserves_edge_case_rows(spark):
    long_text = make_text(200_000, "long")
    rows = [
        (1, None, "<p>No URL"),
        (2, "no host", None),
        (None, "", ""),
        *[(3, "//a", f"<main>{long_text}</main>")] * 2,
    ]
    actual = html_text.extract_main_text(
        create_small_df(spark, rows, PAGES_SCHEMA)
    ).collect()
    assert sorted(row.text for row in actual) == [
        "",
        "",
        "No URL",
        long_text,
        long_text,
    ]


def test_query_returns_article_text_for_each_page(spark, medium_folder):
    expected = set()
    for page in read_table(spark, medium_folder, "pages").collect():
        blocks = re.split(
            "<[^>]*>", page.html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page.page_id, page.url, text, len(text)))
    assert {
        row[:4] for row in queries.page_main_text(spark, medium_folder).collect()
    } == expected
