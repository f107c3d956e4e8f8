"""Extract all visible text from HTML, with browser-like layout of blocks, lists and tables."""

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from orderloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    Page,
    parse_page,
)
from orderloom.llm.tasks import Columns, map_texts

# Number of line breaks around an element; two produce a blank line.
_MARGINS = dict.fromkeys(
    (*BLOCKS, "caption", "legend", "optgroup", "option"), 1
) | dict.fromkeys(
    (
        *HEADINGS,
        *LISTS,
        "blockquote",
        "dl",
        "figure",
        "hr",
        "listing",
        "p",
        "pre",
        "table",
    ),
    2,
)
_PREFORMATTED = ("listing", "pre", "textarea", "xmp")
_INDENTED = ("blockquote", "dd")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_COLUMN_GAP = 2
# Wider cells are not truncated but misalign their row, and columns past the table width get only
# the minimum gap. Without these limits, a full-page layout table would be mostly padding.
_MAX_COLUMN_WIDTH, _MAX_TABLE_WIDTH = 60, 400


def extract_visible_text(markup: Column | str) -> Column:
    """Return a struct column with the page's `title` and visible `text`.

    Blocks start new lines, and blank lines surround paragraphs, headings, lists and tables.
    List items get markers and indents, table cells are padded into columns, and preformatted text
    keeps its spacing. Scripts, comments, and elements hidden by an attribute, an inline style or a
    simple CSS rule are removed. Navigation and footers are visible, so they are kept.

    Any string is accepted: missing tags are inferred, and truncated tags are dropped. Null or
    empty input gives empty text. A page without a title element has a null title.
    """

    def extract(pages: pa.Array) -> Columns:
        return [list(values) for values in zip(*map(render_page, pages.to_pylist()))]

    return map_texts(markup, extract, "title string, text string")


def render_page(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = parse_page(markup)
    return page.title, "\n".join(_LineBuffer(page).render(page.root, _Inherited()))


class _Inherited(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element, style: dict[str, str]) -> "_Inherited":
        visible = self.visible
        preformatted = self.preformatted or element.tag in _PREFORMATTED
        if "visibility" in style:
            visible = style["visibility"] not in ("hidden", "collapse")
        if "white-space" in style:
            preformatted = style["white-space"].startswith(("pre", "break-spaces"))
        return _Inherited(visible, preformatted, self.in_list or element.tag == "li")


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _LineBuffer:
    """A buffer of rendered lines. Spaces and line breaks are deferred until more text follows."""

    def __init__(self, page: Page):
        self._page = page
        self._lines: list[list[str]] = []
        self._owed_ends, self._owes_space = 0, False
        # Prefix for the next line: one indent or pending list marker per enclosing element.
        self._indents: list[str] = []
        # (next number, step) for each enclosing list; None for unordered lists.
        self._numberings: list[tuple[int, int] | None] = [None]

    def render(self, element: Element, inherited: _Inherited) -> list[str]:
        self._add_element(element, inherited)
        return ["".join(line).rstrip(" \t") for line in self._lines]

    def _add_element(self, element: Element, inherited: _Inherited) -> None:
        tag = element.tag
        style = self._page.style(element)
        display = style.get("display")
        if display == "none":
            return
        margin = 1 if tag in LISTS and inherited.in_list else _MARGINS.get(tag, 0)
        if display:
            margin = 0 if display.startswith(("inline", "contents")) else max(margin, 1)
        inherited = inherited.within(element, style)

        self._end_line(margin)
        if tag == "br":
            self._owed_ends += 1
        elif tag == "table":
            self._add_table(element, inherited)
        elif tag in LISTS:
            self._numberings.append(_get_list_numbering(element))
            self._add_all(element.children, inherited)
            self._numberings.pop()
        elif tag == "li" or tag in _INDENTED:
            self._indents.append(self._marker(element) if tag == "li" else "  ")
            self._add_all(element.children, inherited)
            self._indents.pop()
        elif tag == "details" and "open" not in element.attributes:
            self._add_all(_find_children(element, ("summary",))[:1], inherited)
        else:
            self._add_all(element.children, inherited)
        self._end_line(margin)

    def _add_all(self, nodes: Iterable[Element | str], inherited: _Inherited) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._add_element(node, inherited)
            elif not inherited.visible:
                self._owes_space = True
            elif inherited.preformatted:
                self._add_lines(
                    node.removeprefix("\n" if self._owed_ends > 1 else "").split("\n")
                )
            else:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", node)
                self._owes_space |= text.startswith(" ")
                self._write(text.strip(" "))
                self._owes_space |= text.endswith(" ")

    def _add_lines(self, lines: Sequence[str]) -> None:
        for line_idx, line in enumerate(lines):
            self._owed_ends += line_idx > 0
            self._write(line)

    def _end_line(self, num_breaks: int) -> None:
        self._owed_ends = max(self._owed_ends, num_breaks)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._owed_ends or not self._lines:
            if self._lines:
                self._lines += [[]] * (self._owed_ends - 1)
            self._lines.append(self._indents)
            self._indents = [" " * len(indent) for indent in self._indents]
        elif self._owes_space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text.replace("\xa0", " ").replace("\xad", ""))
        self._owed_ends, self._owes_space = 0, False

    def _marker(self, item: Element) -> str:
        if self._numberings[-1] is None:
            return "- "
        number, step = self._numberings[-1]
        number = _parse_int_attribute(item, "value", number)
        self._numberings[-1] = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element, inherited: _Inherited) -> None:
        rows, rowspan_ends = [], {}
        for row_idx, cells in enumerate(self._rows(table, inherited)):
            row, column = [], 0
            for cell, row_state in cells:
                while rowspan_ends.get(column, 0) > row_idx:
                    column += 1
                span = max(
                    min(
                        _parse_int_attribute(cell, "colspan", 1),
                        _MAX_TABLE_WIDTH - column,
                    ),
                    1,
                )
                if (
                    rowspan := _parse_int_attribute(cell, "rowspan", 1)
                ) > 1 and column < _MAX_TABLE_WIDTH:
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + span), row_idx + rowspan
                    )
                row.append(
                    _Cell(column, span, _LineBuffer(self._page).render(cell, row_state))
                )
                column += span
            rows.append([cell for cell in row if cell.lines])
        self._end_line(1)
        self._add_lines(list(_align_table_rows(rows)))

    def _rows(self, element: Element, inherited: _Inherited) -> Iterator[list]:
        """Yield each row's displayed cells. Captions and non-table nodes render above the table."""
        cells = []
        for node in element.children:
            if isinstance(node, str) or node.tag not in (*CELLS, *ROW_GROUPS, "tr"):
                self._add_all([node], inherited)
            elif (style := self._page.style(node)).get("display") == "none":
                continue
            elif node.tag in CELLS:
                cells.append((node, inherited))
            else:
                yield from self._rows(node, inherited.within(node, style))
        if element.tag == "tr":
            yield cells


def _align_table_rows(rows: Sequence[Sequence[_Cell]]) -> Iterator[str]:
    """Yield the table's lines, padded so each column starts after the cells that end before it."""
    cells_by_end: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end.setdefault(cell.column, [])
        cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
    column_offsets, offset = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offset = max(offset, column_offsets[cell.column] + width + _COLUMN_GAP)
        column_offsets[column] = min(offset, _MAX_TABLE_WIDTH)

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                min_padding = _COLUMN_GAP if widths[line_idx] else 0
                padding = max(
                    column_offsets[cell.column] - widths[line_idx], min_padding
                )
                lines[line_idx] += " " * padding, text
                widths[line_idx] += padding + _display_width(text)
        yield from map("".join, lines)


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _find_children(element: Element, tags: Sequence[str]) -> list[Element]:
    return [
        node
        for node in element.children
        if not isinstance(node, str) and node.tag in tags
    ]


def _get_list_numbering(element: Element) -> tuple[int, int] | None:
    if element.tag != "ol":
        return None
    if "reversed" in element.attributes:
        return (
            _parse_int_attribute(
                element, "start", len(_find_children(element, ("li",)))
            ),
            -1,
        )
    return _parse_int_attribute(element, "start", 1), 1


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?\d{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
