"""Tests for HTML visible text extraction and layout, checked against hand-written expected output."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, get_physical_plan
from tierwise.llm.html_text import extract_text, render_page

CASES = {
    "inline": ("a <b>b</b><i>c</i>\n\t <a href='x>y'> d</a> 1 < 2", "a bc d 1 < 2"),
    "blocks": (
        "<h1>T</h1><p>one<p>two<div>x</div><div>y<br>z<br><br>w</div>",
        "T\n\none\n\ntwo\n\nx\ny\nz\n\nw",
    ),
    "references": (
        "&copy; &lt;p&gt; &#x41;&#0066 &amp &nope; &#" + "9" * 5_000 + ";",
        "© <p> AB & &nope; \ufffd",
    ),
    "raw text": (
        "<script>a='</p><p>'</script ><style>p{}</style><!-- <p>no --><textarea><b>&lt;</textarea>",
        "<b><",
    ),
    "unclosed head": (
        "<!DOCTYPE html><html><head><title>t</title><meta charset=utf-8><p>body",
        "body",
    ),
    "unclosed comment": ("seen<!-- <p>not", "seen"),
    "stray end tags": ("a</div></b>b</p>c</br>d</td>", "ab\n\nc\nd"),
    "misnesting": ("<b>1<p>2</b>3</p>4", "1\n\n23\n\n4"),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none'>c<b>d</b></span><template><p>e</template>",
        "b",
    ),
    "only looks hidden": ("<p class=hidden aria-hidden=true title='hidden'>a", "a"),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "style sheet": (
        "<p class='x ad'>a<p id=k class=ad>b<p class=ad style='display:block'>c<p class=m>d"
        "<style>/* } */ #k{display:block} i, .ad {display:none} @media print{.m{display:none}}</style>",
        "b\n\nc\n\nd",
    ),
    "closed widgets": (
        "<details>a<summary>s</summary></details><details open>b</details><dialog>c</dialog>",
        "s\nb",
    ),
    "display": (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\nc d",
    ),
    "lists": (
        "x<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li hidden>f<li>g</ul>y",
        "x\n\n  * a\n      9. b\n         c\n      10. d\n      3. e\n  * g\n\ny",
    ),
    "reversed": ("<ol reversed><li>a<li>b</ol>", "  2. a\n  1. b"),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li type=A>z<li value=0>w</ol>",
        "  z. x\n  aa. y\n  AB. z\n  0. w",
    ),
    "roman": (
        "<ol type=I start=1994><li>x<li type=i value=9>y<li value=4000>z",
        "  MCMXCIV. x\n  ix. y\n  4000. z",
    ),
    "definitions": (
        "<dl><dt>t<dd>d<dt>u</dl><blockquote><p>q<p>r</blockquote>",
        "t\n  d\nu\n\n  q\n\n  r",
    ),
    "preformatted": (
        "a<pre>\n  if <b>x</b>:\n\n\ty</pre>b",
        "a\n\n  if x:\n\n        y\n\nb",
    ),
    "table": (
        "<table><caption>Stock</caption><tr><th>Name<th>Count<tr><td>語é<td align=right>7<tr><td><td>12</table>",
        "Stock\nName  Count\n語é       7\n      12",
    ),
    "spans": (
        "<table><td rowspan=2>a<br>b<td colspan=2>a wide cell<td>z<tr><td>c<td>d<td>e</table>",
        "a  a wide cell  z\nb\n   c  d         e",
    ),
    "table order": (
        "<table><tfoot><tr><td>f<tbody><tr><td>b</td>stray<thead><tr><td>h</table>",
        "stray\nh\nb\nf",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table></table>",
        "a  b   c\n   dd  e",
    ),
    "long cell": (
        f"<table><tr><td>{'long ' * 20}<br>more<td>b<tr><td>c<td>d</table>",
        f"{'long ' * 16} b\nlong long long long\nmore\n{'c':81}d",
    ),
    "wide table": (
        f"<table><tr>{'<td>aa' * 499}<td rowspan=2>b<td>c<tr>{'<td>d' * 499}<td>e</table>",
        f"{'aa  ' * 499}b  c\n{'d   ' * 499}   e",
    ),
    "shown again": (
        "<style>.tab,.sub,.wide{display:none} .tab.active,.menu>li .sub,[hidden].on{display:block}"
        "@media screen and (min-width:40em){.wide{display:block}} @media (max-width:600px){b{display:none}}</style>"
        "<div class='tab active'>a</div><div class=tab>x</div><div class=menu><li><i><u class=sub>b</u></i></div>"
        "<div class=menu><b><li><u class=sub>x</u></li></b></div><div class=wide><b>c</b></div><i hidden class=on>d",
        "a\n* b\nc\nd",
    ),
    "hidden by context": (
        "<html class=js><style>.nav .ad,.js [data-x^=o]:not(.open),a:hover{display:none}</style>"
        "<style media=print>a{display:none}</style><p class=nav>a<b><i class=ad>x</i></b><p class=ad>b<i data-x=on>x</i>"
        "<a data-x=on class=open>c",
        "a\n\nbc",
    ),
    "hidden body": ("<html><body hidden><p>x", ""),
    "deep": (
        "<font>" * 5_000 + "<div hidden><p>x</p></div><ol><li>a<li>b</ol>",
        "  1. a\n  2. b",
    ),
    "form": (
        "Find<input placeholder=name><input type=HIDDEN value=x><input type=submit value=Go>",
        "Find name Go",
    ),
    "graphics": (
        "<svg><title>icon</title><path d='M0'/><text>label</text></svg>",
        "label",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_renders_expected_layout(name):
    html, expected = CASES[name]
    assert render_page(html)[1] == expected


TAGS = "p div b a ul ol li dl dd table tbody caption tr td th h1 h2 pre br select option button".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
            + ["<td colspan=3 rowspan=0>"]
        )
    )
)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(tags):
    html = "".join(f"{tag}[{i}]" for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"\[(\d+)\]", render_page(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x", "<ul><li>x", "<table><td>x", "<table><td colspan=999>x</table>"],
)
def test_deep_nesting_preserves_all_text(unit):
    assert render_page(unit * 3_000)[1].count("x") == 3_000


def test_edge_case_rows_preserve_columns(table):
    schema = "page_id bigint, html string, text int"
    long_html = "<p>word" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp;\nB </title>c"),
        (3, "<"),
        (3, "<"),
        (4, long_html),
    ]
    extracted_df = extract_text(table(schema, [(*row, 0) for row in rows]))
    assert extracted_df.columns == [
        "page_id",
        "html",
        "text",
        "title",
    ] and "Exchange" not in get_physical_plan(extracted_df)
    expected = [
        (1, "", None),
        (2, "", None),
        (None, "c", "A & B"),
        (3, "<", None),
        (3, "<", None),
    ]
    assert_rows_equal(
        extracted_df.drop("html"),
        [*expected, (4, "\n\n".join(["word"] * 200_000), None)],
    )
    assert extract_text(table(schema, [])).collect() == []
