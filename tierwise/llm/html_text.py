"""Extract all visible text from HTML pages, using the layout of a text-mode browser.

Block elements start new lines, paragraphs and headings are separated by blank lines, lists get markers and
indentation, and table cells are aligned in columns. Boilerplate is not removed. Extraction is a row-wise map.
"""

import re
import unicodedata
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.html_styles import AncestorMatchState, StyleResolver
from tierwise.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    HtmlDocument,
    tag_set,
)
from tierwise.llm.tasks import with_computed_columns

# Wrap width for text in multi-column tables.
CELL_WIDTH = 80

# Cap indentation and column padding so that one very long word cannot blow up the output size.
MAX_PADDING = 1_000
COLUMN_GAP = 2
INDENT = "  "

# Element defaults from the browser's user-agent stylesheet.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video"
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("optgroup option")
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_INDENTED_TAGS = LIST_TAGS | tag_set("blockquote dd")
_NON_TEXT_INPUT_TYPES = tag_set("checkbox color file hidden image password radio range")

# Roman numerals, which browsers use up to 3,999.
_ROMAN_NUMERALS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}

# The largest ``colspan`` that the HTML standard allows.
_MAX_COLSPAN = 1_000

_LINE_WRAP_RE = re.compile(rf"[^ ].{{0,{CELL_WIDTH - 1}}}(?= |\Z)|[^ ]+")
_PRESERVED_SPACE = "\0"

# A generator that lays out an element. It yields child layouts, each of which must be exhausted before it resumes.
_Layout = Iterator["_Layout"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``title`` and visible ``text`` columns, extracted from each row's full ``html``.

    Null or empty HTML produces empty text, and a missing title is null. Malformed markup is repaired. The text excludes
    non-rendered elements such as scripts, closed dialogs and details, and content hidden by the ``hidden`` attribute
    or by ``display`` or ``visibility`` in inline styles or the page's stylesheets. There is no limit on page length
    or nesting depth. Empty input returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> list[pa.Array]:
        rendered = [render_page(html or "") for html in html_batch.to_pylist()]
        return [pa.array(column, pa.string()) for column in zip(*rendered, strict=True)]

    return with_computed_columns(
        pages, F.make_valid_utf8("html"), render_batch, "title string, text string"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    page = HtmlDocument(html)
    box = _TextBox(StyleResolver(page.style_sheets), wraps=False)
    layout_stack = [box.fill([page.root], _InheritedStyle())]
    while layout_stack:
        if child_layout := next(layout_stack[-1], None):
            layout_stack.append(child_layout)
        else:
            layout_stack.pop()
    return page.title, "\n".join(box.finish())


class _InheritedStyle(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    markers: "_Markers | None" = None
    ancestry: AncestorMatchState = AncestorMatchState()


class _Markers:
    """Generates the item markers (bullets, numbers or letters) for a list."""

    def __init__(self, parent: Element):
        attributes = parent.attributes()
        self._is_ordered = parent.tag == "ol"
        self._step = -1 if "reversed" in attributes else 1
        self._next = _get_int_attribute(
            attributes,
            "start",
            len(_find_children(parent, {"li"})) if self._step < 0 else 1,
        )
        self._kind = attributes.get("type", "1")

    def for_item(self, item: Element) -> str:
        if not self._is_ordered:
            return "* "
        attributes = item.attributes()
        number = _get_int_attribute(attributes, "value", self._next)
        self._next = number + self._step
        return f"{_format_list_number(number, attributes.get('type', self._kind))}. "


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (``a``, ``A``) or Roman numerals (``i``, ``I``), falling back to decimal."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for value, symbol in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += symbol * count
    return (text.upper() if list_type.isupper() else text) or str(number)


class _Cell(NamedTuple):
    column: int
    span: int
    is_right_aligned: bool
    lines: list[str]


class _TextBox:
    """Accumulates the rendered lines of a page or table cell."""

    def __init__(self, style_resolver: StyleResolver, wraps: bool):
        self._styles = style_resolver
        self._wraps = wraps
        self._lines = []
        self._inline = []
        self._wants_gap = False
        self._indent, self._waiting_markers = 0, []

    def fill(self, nodes: list[Element | str], inherited: _InheritedStyle) -> _Layout:
        for node in nodes:
            if not isinstance(node, str):
                if resolved := self._shown(node, inherited):
                    yield self._place(node, *resolved)
            elif not inherited.visible:
                self._inline.append(" ")
            elif inherited.preformatted:
                for line_index, line in enumerate(re.split("\r\n?|\n", node)):
                    if line_index:
                        self._end_line(even_if_empty=not self._wants_gap)
                    self._inline.append(
                        line.expandtabs().replace(" ", _PRESERVED_SPACE)
                    )
            else:
                self._inline.append(node)

    def finish(self) -> list[str]:
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        self._wants_gap = False
        return self._lines

    def _shown(
        self, element: Element, inherited: _InheritedStyle
    ) -> tuple[dict[str, str], _InheritedStyle] | None:
        """Return the element's style and the style its children inherit, or None if it is excluded from layout."""
        style, ancestor_state = self._styles.of(element, inherited.ancestry)
        is_closed = element.tag == "dialog" and "open" not in element.attributes()
        if element.tag in _HIDDEN_TAGS or is_closed or style.get("display") == "none":
            return None
        if ancestor_state is not inherited.ancestry:
            inherited = inherited._replace(ancestry=ancestor_state)
        if style.get("visibility") in ("collapse", "hidden", "visible"):
            inherited = inherited._replace(visible=style["visibility"] == "visible")
        if "white-space" in style or element.tag in _PREFORMATTED_TAGS:
            inherited = inherited._replace(
                preformatted=style.get("white-space", "pre").startswith(
                    ("pre", "break")
                )
            )
        return style, inherited

    def _place(
        self, element: Element, style: dict[str, str], inherited: _InheritedStyle
    ) -> _Layout:
        tag = element.tag
        display = style.get(
            "display", "block" if element.tag in _LINE_BREAK_TAGS else "inline"
        )
        if tag == "br":
            self._end_line(even_if_empty=True)
        elif tag == "input":
            if (attributes := element.attributes()).get(
                "type", ""
            ).lower() not in _NON_TEXT_INPUT_TYPES:
                yield self.fill(
                    [
                        f" {attributes.get('value') or attributes.get('placeholder', '')} "
                    ],
                    inherited,
                )
        elif display.startswith(("inline", "contents")):
            padding = " " if tag in _LINE_BREAK_TAGS else ""
            yield self.fill([padding, *element.children, padding], inherited)
        else:
            needs_blank_line = tag in _PARAGRAPH_BREAK_TAGS and not (
                tag in LIST_TAGS and inherited.markers
            )
            self._end_line(gap=needs_blank_line)
            if tag == "table":
                yield self._place_table(element, inherited)
            elif tag == "li":
                marker = (
                    inherited.markers.for_item(element) if inherited.markers else "* "
                )
                yield self._place_indented(marker, element, inherited)
            elif tag in _INDENTED_TAGS:
                inherited = (
                    inherited._replace(markers=_Markers(element))
                    if tag in LIST_TAGS
                    else inherited
                )
                yield self._place_indented(INDENT, element, inherited)
            elif tag == "details" and "open" not in element.attributes():
                yield self.fill(_find_children(element, {"summary"})[:1], inherited)
            else:
                yield self.fill(element.children, inherited)
            self._end_line(gap=needs_blank_line)

    def _place_indented(
        self, marker: str, element: Element, inherited: _InheritedStyle
    ) -> _Layout:
        """Lay out the element with ``marker`` before its first line and a hanging indent on the remaining lines."""
        self._indent += len(marker)
        self._waiting_markers.append(marker)
        yield self.fill(element.children, inherited)
        self._end_line()
        if self._waiting_markers:
            self._waiting_markers.pop()
        else:
            self.finish()
        self._indent -= len(marker)

    def _place_table(self, table: Element, inherited: _InheritedStyle) -> _Layout:
        """Lay out a table, starting with captions and other non-row content. Cells skip columns occupied by rowspans."""
        yield self.fill(
            [
                child
                for child in table.children
                if isinstance(child, str) or child.tag not in ROW_GROUP_TAGS
            ],
            inherited,
        )
        self._end_line()
        row_groups = sorted(
            _find_children(table, ROW_GROUP_TAGS),
            key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
        )
        is_multi_column = any(
            len(_find_children(row, CELL_TAGS)) > 1
            for group in row_groups
            for row in _find_children(group, {"tr"})
        )
        rows = []
        for group, _, group_inherited in self._shown_among(row_groups, inherited):
            spans_by_column = {}
            for row, _, row_inherited in self._shown_among(
                _find_children(group, {"tr"}), group_inherited
            ):
                cells, column = [], 0
                for cell, style, cell_inherited in self._shown_among(
                    _find_children(row, CELL_TAGS), row_inherited
                ):
                    while (prior_span := spans_by_column.get(column)) and prior_span[
                        0
                    ] > len(rows):
                        column += prior_span[1]
                    box = _TextBox(self._styles, self._wraps or is_multi_column)
                    attributes = cell.attributes()
                    yield box.fill(cell.children, cell_inherited)
                    colspan = min(
                        max(_get_int_attribute(attributes, "colspan", 1), 1),
                        _MAX_COLSPAN,
                    )
                    is_right_aligned = (
                        style.get("text-align", attributes.get("align", "").lower())
                        == "right"
                    )
                    cells.append(_Cell(column, colspan, is_right_aligned, box.finish()))
                    rowspan = _get_int_attribute(attributes, "rowspan", 1) or len(
                        group.children
                    )
                    spans_by_column[column] = len(rows) + rowspan, colspan
                    column += colspan
                rows.append([cell for cell in cells if cell.lines])
        self._add(_align_table_rows(rows))

    def _shown_among(
        self, elements: list[Element], inherited: _InheritedStyle
    ) -> Iterator[tuple[Element, dict[str, str], _InheritedStyle]]:
        return (
            (element, *resolved)
            for element in elements
            if (resolved := self._shown(element, inherited))
        )

    def _end_line(self, gap: bool = False, even_if_empty: bool = False) -> None:
        if self._inline or even_if_empty:
            line = (
                "".join(self._inline)
                .replace("\n", " ")
                .replace("\r", " ")
                .replace("\t", " ")
                .replace("\f", " ")
            )
            line = (re.sub("  +", " ", line) if "  " in line else line).lstrip(" ")
            segments = (
                _LINE_WRAP_RE.findall(line)
                if self._wraps and len(line) > CELL_WIDTH
                else [line]
            )
            lines = [
                segment.replace(_PRESERVED_SPACE, " ").rstrip() for segment in segments
            ]
            self._inline.clear()
            if any(lines) or (
                even_if_empty and self._lines and not self._waiting_markers
            ):
                self._add(lines)
        self._wants_gap |= gap and not self._waiting_markers

    def _add(self, lines: list[str]) -> None:
        if not lines:
            return
        if self._wants_gap and self._lines and self._lines[-1]:
            self._lines.append("")
        self._wants_gap, margin = False, " " * min(self._indent, MAX_PADDING)
        first_index = len(self._lines)
        self._lines += (
            [margin + line if line else "" for line in lines] if margin else lines
        )
        if self._waiting_markers:
            self._lines[first_index] = (
                "".join(self._waiting_markers).rjust(len(margin)) + lines[0]
            )
            self._waiting_markers.clear()


def _align_table_rows(rows: list[list[_Cell]]) -> list[str]:
    """Render table rows as lines of text, padding each column to the width of its widest cell."""
    cells = sorted(
        (cell for row in rows for cell in row),
        key=lambda cell: -cell.column - cell.span,
    )
    lines = []
    if not any(cell.column or cell.is_right_aligned for cell in cells):
        for row in filter(None, rows):
            lines += row[0].lines
        return lines

    column_offsets, offset = {}, 0
    for column in sorted(
        {column for cell in cells for column in (cell.column, cell.column + cell.span)}
    ):
        while cells and cells[-1].column + cells[-1].span == column:
            ending_cell = cells.pop()
            offset = max(
                offset,
                column_offsets[ending_cell.column]
                + min(max(map(_width, ending_cell.lines)), MAX_PADDING)
                + COLUMN_GAP,
            )
        column_offsets[column] = offset
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            left = column_offsets[cell.column]
            right = column_offsets[cell.column + cell.span] - COLUMN_GAP
            for line_index, text in enumerate(cell.lines):
                start = (
                    max(left, right - _width(text)) if cell.is_right_aligned else left
                )
                padding = max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_parts[line_index] else 0,
                )
                line_parts[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _width(text)
        lines += ["".join(line).rstrip() for line in line_parts]
    return lines


def _width(text: str) -> int:
    """Return the terminal display width of ``text``, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _find_children(element: Element, tags: Collection[str]) -> list[Element]:
    return [
        node
        for node in element.children
        if not isinstance(node, str) and node.tag in tags
    ]


def _get_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", attributes.get(name, ""))
    return int(match[1]) if match else default
