"""Unit tests for the HTML parser. All markup is synthetic test data."""

import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from newsloom.functions.markup import PageParser, ElementQuery, Selector
from tests.brute_force import tree

PARAGRAPHS = ElementQuery(Selector("p"), text="runs")
ANCHORS = ElementQuery(Selector("a"), ("href",))
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<P id=x>",
    "<p/>",
    "<b>",
    "</b>",
    "<nav>",
    "</nav >",
    "<br>",
    "</br>",
    "<!-- <p> -->",
]
HTML_FRAGMENTS += [
    "<a href='1&amp;2'>",
    '<A title=">" HREF="3" href=4>',
    "<a>",
    "</a>",
    " x ",
    "&lt;y&nbsp;",
    " < ",
    "\n",
]
HTML_FRAGMENTS += [
    "<script>'</p><p>'</script>",
    "<style>p>a{}</style>",
    "<!DOCTYPE html>",
    "<script/>",
    "<SCRIPT></script>",
]
HTML_FRAGMENTS += [
    "<abbr title='<a href=5>'>",
    "<script><a href=6></script>",
    "<!-- <a href=7> -->",
]
HTML_FRAGMENTS += [
    "<?xml version?>",
    "<![CDATA[z]]>",
    "<!-- c --!>",
    "<!-->",
    "<!--->",
    "é",
]


def extract_elements(html, query):
    return PageParser([query]).read(html)[0]


def extract_paragraph_texts(html):
    paragraphs, runs = extract_elements(html, PARAGRAPHS)
    texts = ["".join(runs[start : start + n_runs]) for start, n_runs, _ in paragraphs]
    assert [n_bytes for _, _, n_bytes in paragraphs] == [
        len(text.encode()) for text in texts
    ]
    return texts


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>Hello <b>big</b> world</p>", ["Hellobigworld"]),
        ("<article><p><b>A<br><p>B</p></article>C", ["AB", "B"]),
        ("<p>a &amp; b < c</p>", ["a & b < c"]),
        ("<p>a<script>never closed <p>", ["a"]),
        ("<p>a<!-- never closed <p>", ["a"]),
        ("<p>a<b", ["a<b"]),
        ("<p class=x/>a</p>", ["a"]),
        (f"<p>&#{'9' * 5000};&#00000000065;", ["\ufffdA"]),
        ("<p>a<!-->b</p><p>c</p><!-- d -->", ["ab", "c"]),
        ("<p>a<!--->b</p><p>c</p><!-- d -->", ["ab", "c"]),
        ("<p>a<!-- x --!>b</p><p>c</p><!-- d -->", ["ab", "c"]),
    ],
    ids=range(11),
)
def test_paragraph_text(html, expected):
    assert extract_paragraph_texts(html) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
@example("<p> x <!DOCTYPE html> x ")
@example("<p> x <?xml version?> x ")
@example("<p> x <![CDATA[z]]> x ")
@example("<p>a<!-->b</p><p>c</p><a href=1>")
@example("<p>a<!--->b</p><p>c</p><a href=1>")
@example("<p>a<!-- x --!>b</p><p>c</p><a href=1>")
def test_parser_matches_reference_tree_on_arbitrary_markup(html):
    nav_links_query = ElementQuery(
        Selector("a"), ("href",), text="raw", within=Selector("nav")
    )
    page = tree(html)
    assert extract_paragraph_texts(html) == [node.stripped() for node in page.all("p")]
    assert extract_elements(html, nav_links_query) == [
        (a.attrs.get("href"), a.text()) for a in page.first("nav").all("a")
    ]
    assert extract_elements(html, ANCHORS) == [
        (a.attrs.get("href"), None) for a in page.all("a")
    ]
    assert extract_elements(html, ElementQuery(Selector("script"), text="raw")) == [
        (script.text(),) for script in page.all("script")
    ]


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<a x='", '<p x="y', "<!--", "<!", "<i></u>", "<script", "<p a  = "],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    extract_paragraph_texts(piece * 200_000)
    extract_elements(piece * 200_000, ANCHORS)
    assert time.perf_counter() - start_time < 10


def test_nested_paragraphs_share_text_runs():
    paragraphs, runs = extract_elements("<p>word" * 200_000, PARAGRAPHS)
    assert runs == ["word"] * 200_000
    assert (paragraphs[0], paragraphs[-1]) == ((0, 200_000, 800_000), (199_999, 1, 4))
