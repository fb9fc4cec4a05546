"""Test how CSS rules affect text visibility in rendered HTML."""

import pytest

from landfall.llm.html_text import render_html

PAGE = (
    '<body class="home"><div id="menu" class="bar wide">a <span class="tip">b <i>c</i></span></div>'
    '<p class="tip" data-ad>d</p> <i style="display:inline">e</i>'
)


@pytest.mark.parametrize(
    "sheet, shown",
    [
        ("span.tip {display: none}", "ade"),
        (".bar.wide {display: none} .tip.wide {display: none}", "de"),
        ("#menu i {display: none}", "abde"),
        ("#menu > i {display: none}", "abcde"),
        ("body.home>DIV>*>i, [data-ad] {display: none}", "abe"),
        ("body.other p, p p {display: none}", "abcde"),
        # The later rule takes precedence, regardless of the element's class order.
        (".wide {display: none} .bar {display: block}", "abcde"),
        (".wide {display: block} .bar {display: none}", "de"),
        # Higher specificity takes precedence, and !important overrides even inline styles.
        ("#menu .tip {display: inline} .tip {display: none}", "abce"),
        ("i {display: none}", "abde"),
        ("i {display: none ! important} #menu i {display: inline}", "abd"),
        (".bar {visibility: hidden} .bar i {visibility: visible}", "cde"),
        # Rules that depend on the device or on user interaction are ignored.
        (
            "@media print, screen {p {display: none}} @media print {div {display: none}}",
            "abce",
        ),
        ("@media screen and (max-width: 40em) {p {display: none}}", "abcde"),
        ("p:hover, div + p, b:not(a, p, u), > p, , p > {display: none}", "abcde"),
        (
            "@import 'x.css'; } /* div {display: none} */ p {color: red; display: none",
            "abce",
        ),
    ],
)
def test_css_cascade_determines_visible_text(sheet, shown):
    assert "".join(render_html(f"<style>{sheet}</style>{PAGE}").split()) == shown


@pytest.mark.parametrize(
    "media, shown", [("print", "a"), ("screen, print", ""), ("", "")]
)
def test_stylesheet_applies_only_for_screen_media(media, shown):
    assert (
        render_html(f'<p>a</p><style media="{media}">p {{display: none}}</style>')
        == shown
    )


def test_long_selector_does_not_backtrack_on_deep_nesting():
    sheet = "<style>section " + "div " * 40 + "{display: none}</style>"
    assert render_html(sheet + "<div>" * 100 + "a") == "a"
