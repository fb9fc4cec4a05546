"""Extract visible text from HTML pages, with a layout similar to a text-mode browser's."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from landfall.llm.html_styles import Element
from landfall.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    build_tree,
)
from landfall.llm.text_batches import map_texts

_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_PREFORMATTED_TAGS = frozenset(["pre", "xmp", "textarea"])
_INLINE_BLOCK_TAGS = frozenset(
    ["button", "input", "select", "option", "textarea", "img"]
)
_BLOCK_DISPLAYS = frozenset(
    ["block", "flex", "grid", "list-item", "table", "table-row"]
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BULLETS = "*-+"
_COLUMN_GAP = 2
# These limits only cap padding: a longer cell line overflows and misaligns the following columns.
_MAX_COLUMN_WIDTH = 80
_MAX_TABLE_WIDTH = 400
_MAX_CELL_SPAN = 100


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return `page_id` and `text` by applying `render_html` to the full `html`, without a shuffle.

    Null or empty HTML and pages with no visible content produce an empty string. Duplicate rows
    and rows with a null ID are preserved. Other columns are ignored. Empty input returns no rows.
    """
    return map_texts(
        pages_df, "page_id", "html", lambda html: (render_html(html),), "text string"
    )


def render_html(html: str) -> str:
    """Render all visible content of a page as plain text, including navigation and footers.

    Block elements start on a new line. Paragraphs, headings, lists and tables are surrounded by
    blank lines. Whitespace is collapsed outside preformatted text. List items get bullets or
    numbers and a hanging indent, and table cells are padded to align in columns.
    """
    return "\n".join(_lines(build_tree(html).children, _Inherited()))


class _Inherited(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    list_depth: int = 0

    def within(self, element: Element) -> "_Inherited":
        if not element.style and element.name not in _PREFORMATTED_TAGS:
            return self
        visibility = element.style.get("visibility")
        whitespace_mode = element.style.get(
            "white-space", "pre" * (element.name in _PREFORMATTED_TAGS)
        )
        return _Inherited(
            visibility == "visible"
            or self.visible
            and visibility not in ("hidden", "collapse"),
            (
                whitespace_mode.startswith(("pre", "break"))
                if whitespace_mode
                else self.preformatted
            ),
            self.list_depth,
        )


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def _lines(nodes: Iterable[Element | str], inherited: _Inherited) -> list[str]:
    return _Flow().lay_out(nodes, inherited)


class _Flow:
    """Lays out one box (e.g. a page, list item or cell) without leading or trailing blank lines.

    For ordered lists, `number` is the next item's number and `step` is the increment.
    """

    def __init__(self, number: int | None = None, step: int = 1):
        self._number, self._step = number, step
        self._lines: list[str] = []
        self._line: list[str] = []
        self._wants_blank = False

    def lay_out(
        self, nodes: Iterable[Element | str], inherited: _Inherited
    ) -> list[str]:
        self._add_all(nodes, inherited)
        self._break()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add_all(self, nodes: Iterable[Element | str], inherited: _Inherited) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node, inherited.within(node))
            elif inherited.visible and inherited.preformatted:
                for line_index, line in enumerate(node.split("\n")):
                    if line_index:
                        self._end_line()
                    self._line += [line] if line else []
            else:
                self._add_words(node if inherited.visible else " ")

    def _add_words(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_element(self, element: Element, inherited: _Inherited) -> None:
        tag = element.name
        display = element.style.get("display")
        is_block = (
            display in _BLOCK_DISPLAYS
            if display
            else tag in BLOCK_TAGS or tag == "caption"
        )
        if tag == "br":
            self._end_line()
        elif is_block or tag == "table":
            needs_blank_line = tag in SPACED_BLOCK_TAGS and not (
                tag in LIST_TAGS and inherited.list_depth
            )
            self._break(needs_blank_line)
            self._add_block(element, inherited)
            self._break(needs_blank_line)
        else:
            padding = " " * (
                tag in _INLINE_BLOCK_TAGS
                or tag in BLOCK_TAGS
                or display == "table-cell"
            )
            self._add_words(padding)
            self._add_all(element.children, inherited)
            self._add_words(padding)

    def _add_block(self, element: Element, inherited: _Inherited) -> None:
        if element.name == "table":
            self._add_lines(_render_table_lines(element, inherited))
        elif element.name in LIST_TAGS:
            child_inherited = inherited._replace(list_depth=inherited.list_depth + 1)
            self._add_lines(
                _create_list_flow(element).lay_out(element.children, child_inherited)
            )
        elif element.name == "li":
            self._add_lines(
                _lines(element.children, inherited), self._marker(element, inherited)
            )
        elif element.name in _INDENTS:
            self._add_lines(_lines(element.children, inherited), _INDENTS[element.name])
        else:
            self._add_all(element.children, inherited)

    def _marker(self, item: Element, inherited: _Inherited) -> str:
        if self._number is None:
            return _BULLETS[max(inherited.list_depth - 1, 0) % len(_BULLETS)] + " "
        number = _parse_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _add_lines(self, lines: Iterable[str], marker: str = "") -> None:
        for line in lines:
            self._line, marker = [marker, line], " " * len(marker)
            self._end_line()

    def _break(self, needs_blank_line: bool = False) -> None:
        if self._line:
            self._end_line()
        self._wants_blank |= needs_blank_line

    def _end_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip(" ")
        if self._wants_blank and line and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._line, self._wants_blank = [], False


def _create_list_flow(element: Element) -> _Flow:
    if element.name != "ol":
        return _Flow()
    if "reversed" not in element.attributes:
        return _Flow(_parse_int_attribute(element, "start", 1))
    item_count = sum(
        isinstance(child, Element) and child.name == "li" for child in element.children
    )
    return _Flow(_parse_int_attribute(element, "start", item_count), step=-1)


def _render_table_lines(table: Element, inherited: _Inherited) -> Iterator[str]:
    """Yield the caption and other non-cell content first, as browsers do, followed by the rows."""
    grid = _Grid()
    grid.read(table, inherited)
    yield from grid.outside
    column_starts = grid.column_starts()
    for row in grid.rows:
        lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        line_ends = [-_COLUMN_GAP] * len(lines)
        for cell in row:
            cell_width = (
                column_starts[cell.column + cell.span]
                - column_starts[cell.column]
                - _COLUMN_GAP
            )
            for i, text in enumerate(cell.lines):
                padding = max(cell_width - _display_width(text), 0)
                offset = {"right": padding, "center": padding // 2}.get(cell.align, 0)
                start = max(
                    min(column_starts[cell.column] + offset, _MAX_TABLE_WIDTH),
                    line_ends[i] + _COLUMN_GAP,
                )
                lines[i] += [" " * (start - max(line_ends[i], 0)), text]
                line_ends[i] = start + _display_width(text)
        yield from map("".join, lines)


class _Grid:
    """Table cells grouped by row, each placed in the first column not occupied by a rowspan."""

    def __init__(self) -> None:
        self.rows: list[list[_Cell]] = [[]]
        self.outside: list[str] = []
        self._spanned_to_row: Counter[int] = Counter()

    def read(self, element: Element, inherited: _Inherited) -> None:
        non_cell_nodes: list[Element | str] = []
        for child in sorted(
            element.children, key=lambda node: getattr(node, "name", "") == "tfoot"
        ):
            if not _contains_cells(child):
                non_cell_nodes.append(child)
            elif child.name in CELL_TAGS:
                self._place(child, inherited.within(child))
            else:
                if child.name == "tr":
                    self.rows.append([])
                elif child.name in ROW_GROUP_TAGS:
                    self._spanned_to_row.clear()
                self.read(child, inherited.within(child))
        self.outside += _lines(non_cell_nodes, inherited)

    def column_starts(self) -> list[int]:
        cells = sorted(
            (cell for row in self.rows for cell in row), key=lambda cell: cell.span
        )
        widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
        for column, span, lines, _ in cells:
            if lines:
                required_width = (
                    min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
                    + _COLUMN_GAP
                )
                widths[column + span - 1] += max(
                    required_width - sum(widths[column : column + span]), 0
                )
        return [0, *accumulate(widths)]

    def _place(self, cell: Element, inherited: _Inherited) -> None:
        row = self.rows[-1]
        column = row[-1].column + row[-1].span if row else 0
        while self._spanned_to_row[column] > len(self.rows):
            column += 1
        span = min(max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN)
        for spanned_column in range(column, column + span):
            self._spanned_to_row[spanned_column] = len(
                self.rows
            ) + _parse_int_attribute(cell, "rowspan", 1)
        align = cell.style.get("text-align", cell.attributes.get("align", "").lower())
        row.append(_Cell(column, span, _lines(cell.children, inherited), align))


def _contains_cells(node: Element | str) -> bool:
    """Return whether the node is, or contains, a row or cell of the enclosing table."""
    if isinstance(node, str) or node.name == "table":
        return False
    return (
        node.name in CELL_TAGS
        or node.name == "tr"
        or any(map(_contains_cells, node.children))
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
