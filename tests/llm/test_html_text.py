"""Tests for text extraction and layout on handwritten HTML pages, many of them deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, table, add_conflicting_columns
from tests.support import read_rows, records
from tickloom.llm.html_text import extract_text, render
from tickloom.llm.html_tree import Document
from tickloom.llm.queries import page_texts

LAYOUT_CASES = {
    "white space": ("  a \n <b> b </b> c<i>d</i>&nbsp;&nbsp;e ", "a b cd  e"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#x41; 1 < 2 &nope;",
        "<p> &amp; © A 1 < 2 &nope;",
    ),
    "blocks": (
        "<h1>T</h1><p>a<p>b</p><div>c</div><div><div>d</div></div>e",
        "T\n\na\n\nb\n\nc\nd\ne",
    ),
    "line breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied head": ("<title>T</title><meta charset=x><style>p{}</style>text", "text"),
    "raw text": (
        "<script>if (a<b) x='</p><p>'</script >a<!-- <p>no</p> -->b<?pi?><!-->c",
        "abc",
    ),
    "quoted bracket": ("<a title='a>b' href=x/y>link</a><img alt=\"<p>\">", "link"),
    "hidden": (
        'a<p hidden>x<p>b<span style="color:red; DISPLAY : none !important">y<b>z</b></span>',
        "a\n\nb",
    ),
    "hidden void": ("<input hidden><img style=display:none>shown", "shown"),
    "visibility": (
        "<div style=visibility:hidden>x<b style=visibility:visible>a</b><i>y</i></div>",
        "a",
    ),
    "closed parts": (
        "<details><summary>a</summary>x<p>y</details><details open>b</details><dialog>z</dialog><template><p>w",
        "a\nb",
    ),
    "display": (
        "<div style=display:inline>a</div>b<span style=display:block>c</span>",
        "ab\nc",
    ),
    "foreign": ("<svg><title/><defs/><text>a</text><desc>x</desc></svg>b", "ab"),
    "misnested": ("<b>a<p>b</b>c</p>d</i></div></td>e", "a\n\nbc\n\nde"),
    "stray paragraph end": ("a</p>b", "a\n\nb"),
    "preformatted": (
        "x<pre>\n  a   b\n\n\t<b>c</b>\n</pre>y",
        "x\n\n  a   b\n\n\tc\n\ny",
    ),
    "nested lists": (
        "x<ul><li>a<ol start=9><li>b<br>c<li>d<li value=20>e</ol><li><p>f</ul>y",
        "x\n\n* a\n  9. b\n     c\n  10. d\n  20. e\n* f\n\ny",
    ),
    "reversed list": ("<ol reversed><li>a<li hidden>x<li>b</ol>", "2. a\n1. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n    b\nc\n    d\n\n    e",
    ),
    "options": ("<select><option>a<option>b</select>", "a\nb"),
    "table": (
        "<table><caption>C</caption><tfoot><td>sum<td>3<tbody><th>name<th>n<tr><td>語語語<td>1<tr><td><td>2</table>x",
        "C\nname    n\n語語語  1\n        2\nsum     3\n\nx",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<br>b<td colspan=2>wide cell<td>z<tr><td>c<td>d<td>e</table>",
        "a  wide cell  z\nb\n   c  d       e",
    ),
    "nested table": (
        "<table>x<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "x\na  b   c  f\n   dd  e",
    ),
    "wide cell": (
        f"<table><td>{'w' * 90}<td>a<tr><td>b<td>c</table>",
        f"{'w' * 90}  a\n{'b':92}c",
    ),
    "hidden page": ("<body hidden>x<p>y", ""),
    "invisible page": (
        "<html style=visibility:hidden><body>x<b style=visibility:visible>a</b>",
        "a",
    ),
    "cut off": ("a<p class='b", "a"),
}
TAGS = "p div li ul ol dd table tr td caption tbody b a h1 pre br select option blockquote body".split()


@pytest.mark.parametrize("unclosed", ["", "<font>", "<section><em>"])
@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name, unclosed):
    page, expected = LAYOUT_CASES[name]
    assert render(Document(unclosed * 2000 + page)) == expected


def test_deeply_nested_tables_align_innermost_table_and_omit_hidden_text():
    page = (
        "<table><td>" * 2000
        + "<div hidden><b>x</b>no</div><table><td>1<td>34<tr><td>56<td>78"
    )
    assert render(Document(page)) == "1   34\n56  78"


def test_deep_misnesting_takes_linear_time():
    assert (
        render(
            Document("<b>" * 50_000 + "<div>" * 50_000 + "</b></i></ul>" * 50_000 + "x")
        )
        == "x"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=40,
    )
)
def test_tag_soup_does_not_drop_or_duplicate_text(tags):
    text = render(
        Document("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))
    )
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999>", "<pre>"],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render(Document("<table>" + f"{opening}x" * 3000)).count("x") == 3000


def test_sample_pages_preserve_every_visible_character(spark, sample_dir):
    actual = collect_by_id(page_texts(spark, sample_dir), "page_id")
    for page in read_rows(sample_dir, "pages"):
        visible_text = re.sub(
            r"(?s)<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", "", page["html"]
        )
        assert "".join(
            actual[page["page_id"]]["text"].replace("*", "").split()
        ) == "".join(html.unescape(visible_text).replace("*", "").split())


def test_edge_case_rows(spark):
    duplicate_row = (3, "<title> A\n&amp; B</title>é")
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (4, "<p>long" * 200_000),
        (None, "&#" + "9" * 5000),
    ]
    pages = add_conflicting_columns(table(spark, "page_id long, html string", rows))
    assert [tuple(row.values()) for row in records(extract_text(pages), "page_id")] == [
        (1, None, "", 0),
        (2, None, "", 0),
        (3, "A & B", "é", 1),
        (3, "A & B", "é", 1),
        (4, None, "\n\n".join(["long"] * 200_000), 1_199_998),
        (None, None, "\N{REPLACEMENT CHARACTER}", 1),
    ]
    assert extract_text(pages.limit(0)).count() == 0
