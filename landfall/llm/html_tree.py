"""Parse HTML into an element tree, inferring omitted tags and removing hidden elements."""

import re
from collections.abc import Container
from html import unescape

from landfall.llm.html_styles import Element, StyleSheet


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("ul ol menu dir")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | _tag_set("p pre xmp blockquote table dl figure hr")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
_NON_RENDERED_TAGS = _tag_set(
    "script style title iframe noembed noframes noscript template datalist rp audio video canvas "
    "desc defs metadata annotation"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("tr caption colgroup")
_SCOPE_TAGS = CELL_TAGS | _tag_set("table caption template object button")
_DOCUMENT_TAGS = _tag_set("html head body")
_FOREIGN_TAGS = _tag_set("svg math")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rt", "rp"], ({"rt", "rp"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    **dict.fromkeys(_TABLE_PART_TAGS, (_TABLE_PART_TAGS, {"table", "template"})),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(
        CELL_TAGS, (_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, {"table", "template"})
    ),
}
# As in browsers, elements nested deeper than this are flattened into siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def build_tree(html: str) -> Element:
    """Parse a page or fragment into a single tree of displayed elements, tolerating malformed HTML."""
    builder = _TreeBuilder()
    stylesheet = StyleSheet()
    pos = 0
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "").lstrip("﻿")
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["name"] or "").lower()
        if tag == "body":
            builder.open[0].attributes = (
                _parse_attributes(markup["attributes"]) | builder.open[0].attributes
            )
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if markup["end"]:
            builder.end(tag)
            continue
        builder.start(tag, markup["attributes"])
        if tag in ("pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if tag in _RAW_TEXT_TAGS and builder.open[-1].name == tag:
            content = html[pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            pos += len(content)
            builder.add_text(
                _decode_entities(content) if tag == "textarea" else content
            )
            if tag == "style":
                stylesheet.read(content, builder.open[-1].attributes.get("media", ""))
    builder.add_text(_decode_entities(html[pos:]))
    root = builder.open[0]
    _remove_hidden(root, [root.marks()], stylesheet)
    return root


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._find({"table"}, ()):
            return self.add_text(" ")
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and not self._find({"tr"}, {"table"}):
            self.start("tr")
        element = Element(tag, _parse_attributes(attributes))
        del self.open[_MAX_DEPTH:]
        self.open[-1].children.append(element)
        is_self_closing = attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS, ())
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].name:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag in ("table", "template"):
            self._close({tag}, {"template"})
        elif tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag not in BLOCK_TAGS and tag not in _SCOPE_TAGS:
            self._close({tag}, _SCOPE_TAGS | BLOCK_TAGS)
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS)
            and tag == "p"
        ):
            self.open[-1].children.append(Element("p"))

    def _find(self, tags: Container[str], boundary_tags: Container[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in tags:
                return depth
            if self.open[depth].name in boundary_tags:
                break
        return 0

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
        return depth > 0


def _remove_hidden(
    parent: Element, selector_path: list[set[str]], stylesheet: StyleSheet
) -> None:
    """Apply styles to the descendants of `parent` and remove those that are not displayed."""
    is_collapsed = parent.name == "details" and "open" not in parent.attributes
    displayed_children: list[Element | str] = []
    for child in parent.children:
        if isinstance(child, str):
            displayed_children += [] if is_collapsed else [child]
        elif (
            not is_collapsed or child.name == "summary"
        ) and child.name not in _NON_RENDERED_TAGS:
            attributes = child.attributes
            child_path = [*selector_path, child.marks()]
            if (
                "hidden" in attributes
                or child.name == "dialog"
                and "open" not in attributes
            ):
                child.style["display"] = "none"
            child.style |= stylesheet.style(child_path, attributes.get("style", ""))
            if child.style.get("display") != "none":
                _remove_hidden(child, child_path, stylesheet)
                displayed_children.append(child)
    parent.children = displayed_children


def _parse_attributes(attributes: str) -> dict[str, str]:
    # Iterate in reverse to keep the first occurrence of a duplicate attribute.
    return {
        key.lower(): "".join(value)
        for key, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }


def _decode_entities(text: str) -> str:
    # Truncate numeric entities because Python rejects integers with thousands of digits.
    # Eight digits are already outside the Unicode range.
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text
