"""Test HTML rendering with hand-written cases, and check that random tag soup loses no text."""

import random
import re

import pytest

from landfall.llm.html_text import extract_text, render_html
from tests.llm.support import generate_random_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

LAYOUTS = {
    "blocks": (
        "<h1>Title</h1><p>one\n  <b>t</b>wo<p>three<br>four<div>five</div><div>six</div>",
        "Title\n\none two\n\nthree\nfour\n\nfive\nsix",
    ),
    "preformatted": ("a<pre>\n  b\n\n\tc &lt; d</pre>e", "a\n\n  b\n\n\tc < d\n\ne"),
    "entities": (
        "1 < 2 &amp;&nbsp;&eacute;&#x1F600; &#" + "9" * 5000 + ";",
        "1 < 2 & é😀 �",
    ),
    "nested_lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=2>e</ol><li>f<ul><li>g</ul></ul>h",
        "* a\n  9. b\n     c\n  10. d\n  2. e\n* f\n  - g\n\nh",
    ),
    "countdown": ("<ol reversed><li>a<li hidden>x<li>b</ol>", "2. a\n1. b"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>Stock<tfoot><tr><td>all<td align=right>112"
        "<tbody><th>item<th>count<tr><td>漢字漢<td align=right>7<tr><td><td>x</table>",
        "Stock\nitem    count\n漢字漢      7\n        x\nall       112",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<br>d<td>e<td>f</table>",
        "a  wide cell  b\n   c  e       f\n   d",
    ),
    "table_in_table": (
        "<table>stray<tr><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>",
        "stray\na   b  e\ncc  d",
    ),
    "never_shown": (
        "<!DOCTYPE html><head><title>x</title><script>'</p><p>x'</script><style>p{}</style>"
        "<body>a<!-- <p>x --><template><p>x</template><noscript>x</noscript><a title='>x'>b</a>",
        "ab",
    ),
    "hidden": (
        "<p hidden>x<p style='color:red; DISPLAY: none'>x<p style='visibility:hidden'>x"
        "<i style='visibility:visible'>a</i><dialog>x</dialog><details><summary>b</summary>x",
        "a\n\nb",
    ),
    "style_sheet": (
        "<i class='big ad'>x</i><i id=pop>x</i><i class=menu>a</i><i class=ad style=display:block>b"
        "</i><style>/* c */ .ad, #pop {display: none} @media print {.menu {display: none}}</style>",
        "a\nb",
    ),
    "unfinished": ("a</p>b</div><svg><title/><path/></svg>c<a href='x", "a\n\nbc"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_renders_expected_layout(name):
    html, expected = LAYOUTS[name]
    assert render_html(html) == expected


def test_tag_soup_renders_each_word_exactly_once():
    rng = random.Random(7)
    names = "p div b a ul ol li table tr td th tbody caption h1 h2 pre dl dd br form select option"
    tags = [f"<{prefix}{name}>" for name in names.split() for prefix in ("", "", "/")]
    for _ in range(400):
        words = [f"w{n}" for n in range(60)]
        html = "".join("".join(rng.choices(tags, k=2)) + f" {word} " for word in words)
        assert sorted(re.findall(r"w\d+", render_html(html))) == sorted(words), html


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_deep_nesting_preserves_all_words(opening):
    assert render_html(f"{opening} word " * 3000).count("word") == 3000


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "<script>x"),
        (4, f"<p>{long_text}"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    expected = [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, ""), (4, long_text)]
    assert_same_rows(extract_text(pages).collect(), expected)
    assert extract_text(pages.limit(0)).isEmpty()
