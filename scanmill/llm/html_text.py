"""Extract all visible text from HTML with a text browser's layout: block spacing, list markers and aligned tables."""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.llm.annotation import annotate
from scanmill.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Cap the padded column width and each cell's colspan and rowspan to keep the output size proportional to the markup.
# Wider cells are not truncated; they shift the rest of their own row to the right.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 64

_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_PREFORMATTED = frozenset(("listing", "plaintext", "pre", "textarea", "xmp"))
_INDENTED = ("blockquote", "dd")
_COLUMN_GAP = 2
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
# Placeholder for a space that must not be collapsed. Safe because the parser strips this character from the page.
_HARD_SPACE = "\0"


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from each full ``html`` document. See ``render``.

    Null HTML yields nulls, a page with no visible text yields an empty string, and a missing title yields a null
    title. Rows are rendered independently, so duplicate rows get identical results. Malformed markup never fails.
    """

    def kernel(html_batch: pa.Array) -> list[list]:
        rendered = [
            (_extract_title(body), _render_body(body))
            for body in map(parse, html_batch.to_pylist())
        ]
        return list(map(list, zip(*rendered)))

    extracted_df = annotate(pages, "html", lambda: kernel, "title string, text string")
    return extracted_df.withColumn(
        "text", F.when(F.col("html").isNotNull(), F.col("text"))
    )


def render(html: str) -> str:
    """Return the visible text of a page, including menus and footers.

    Scripts, styles, templates, comments, closed dialogs and content hidden by ``hidden``, ``display`` or ``visibility``
    are omitted. Inline styles and embedded style sheets are applied (see ``html_style``); linked sheets are not
    fetched, and styles never hide the body itself. Whitespace is collapsed except in preformatted text. Paragraphs,
    headings, lists and tables are surrounded by blank lines, and other blocks by line breaks.
    """
    return _render_body(parse(html))


def _render_body(body: Element) -> str:
    return "\n".join(_render_lines(body.children, _Inherited()))


def _extract_title(body: Element) -> str | None:
    titles = (
        child
        for child in body.children
        if isinstance(child, Element) and child.tag == "title"
    )
    return next((" ".join("".join(title.children).split()) for title in titles), None)


class _Inherited(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element) -> "_Inherited":
        if not element.style and element.tag not in _PREFORMATTED:
            return self
        visibility = element.style.get("visibility")
        wrapping = element.style.get("white-space")
        return self._replace(
            visible={"visible": True, "hidden": False, "collapse": False}.get(
                visibility, self.visible
            ),
            preformatted=(
                wrapping.startswith("pre")
                if wrapping
                else self.preformatted or element.tag in _PREFORMATTED
            ),
        )


def _render_lines(nodes: Iterable[Element | str], inherited: _Inherited) -> list[str]:
    builder = _LineBuilder()
    builder.add(nodes, inherited)
    builder.end_line()
    return builder.lines


class _LineBuilder:
    """Collects completed lines and buffers the current line's text. Blank lines are deferred until more text follows."""

    def __init__(self):
        self.lines: list[str] = []
        self._inline: list[str] = []
        self._owed = 0
        self._next_number: int | None = None

    def add(self, nodes: Iterable[Element | str], inherited: _Inherited) -> None:
        for node in nodes:
            if not isinstance(node, str):
                if node.is_rendered():
                    self._add_element(node, inherited.within(node))
            elif inherited.visible and inherited.preformatted:
                self._add_preformatted(node)
            elif inherited.visible:
                self._inline.append(node)

    def end_line(self) -> bool:
        line, self._inline = (
            " ".join("".join(self._inline).split()).replace(_HARD_SPACE, " ").rstrip(),
            [],
        )
        return self._add_lines([line] if line else [])

    def _add_lines(self, lines: list[str]) -> bool:
        if lines:
            self.lines += [""] * self._owed + lines if self.lines else lines
            self._owed = 0
        return bool(lines)

    def _break_line(self) -> None:
        if not self.end_line():
            self._owed += 1

    def _add_preformatted(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            if i:
                self._break_line()
            self._inline.append(line.expandtabs().replace(" ", _HARD_SPACE))

    def _add_element(self, element: Element, inherited: _Inherited) -> None:
        tag = element.tag
        display = element.style.get("display")
        if tag == "br":
            self._break_line()
        elif tag != "table" and (
            display.startswith(("inline", "contents"))
            if display
            else tag not in _LINE_BREAK_TAGS
        ):
            # Approximate the margins between side-by-side menu items or boxes with a space.
            needs_padding = (
                tag == "li" or tag in _LINE_BREAK_TAGS and display != "inline"
            )
            self.add(
                [" ", *element.children, " "] if needs_padding else element.children,
                inherited,
            )
        else:
            has_margin = tag in _BLANK_LINE_TAGS and not (
                tag in LISTS and inherited.in_list
            )
            self._leave_margin(has_margin)
            self._add_block(element, inherited)
            self._leave_margin(has_margin)

    def _leave_margin(self, has_margin: bool) -> None:
        if self._inline:
            self.end_line()
        self._owed = max(self._owed, has_margin)

    def _add_block(self, element: Element, inherited: _Inherited) -> None:
        tag, children = element.tag, element.children
        if tag in LISTS:
            outer_number, self._next_number = self._next_number, (
                _number(element, "start", 1) if tag == "ol" else None
            )
            self.add(children, inherited._replace(in_list=True))
            self._next_number = outer_number
        elif tag == "li":
            self._add_lines(
                _apply_hanging_indent(
                    self._marker(element), _render_lines(children, inherited)
                )
            )
        elif tag in _INDENTED:
            self._add_lines(
                _apply_hanging_indent("  ", _render_lines(children, inherited))
            )
        elif tag == "table":
            self._add_lines(
                _align_table_rows(list(self._table_rows(element, inherited)))
            )
        elif tag in _PREFORMATTED and children and isinstance(children[0], str):
            self.add([children[0].removeprefix("\n"), *children[1:]], inherited)
        else:
            self.add(children, inherited)

    def _marker(self, item: Element) -> str:
        if self._next_number is None:
            return "* "
        number = _number(item, "value", self._next_number)
        self._next_number = number + 1
        return f"{number}. "

    def _table_rows(
        self, parent: Element, inherited: _Inherited
    ) -> Iterator[list[tuple[Element, list[str]]]]:
        """Yield each row as ``(cell, lines)`` pairs. Captions and content outside cells are emitted above the table."""
        cells = []
        for node in parent.children:
            if isinstance(node, str) or not node.is_rendered():
                self.add([node], inherited)
            elif node.tag in CELLS:
                cells.append(
                    (node, _render_lines(node.children, inherited.within(node)))
                )
            elif node.tag in ROW_GROUPS or node.tag == "tr":
                yield from self._table_rows(node, inherited.within(node))
            else:
                self.add([node], inherited)
        self.end_line()
        if cells or parent.tag == "tr":
            yield cells


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _assign_cell_columns(
    rows: list[list[tuple[Element, list[str]]]],
) -> Iterator[list[_Cell]]:
    """Assign each cell to the first column not occupied by a cell to its left or a rowspan from above."""
    next_free_row: dict[int, int] = {}
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for element, lines in row:
            while next_free_row.get(column, 0) > row_idx:
                column += 1
            colspan, rowspan = (
                min(max(_number(element, name, 1), 1), MAX_SPAN)
                for name in ("colspan", "rowspan")
            )
            next_free_row |= dict.fromkeys(
                range(column, column + colspan), row_idx + rowspan
            )
            cells.append(_Cell(column, colspan, lines))
            column += colspan
        yield [cell for cell in cells if cell.lines]


def _align_table_rows(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    grid = list(_assign_cell_columns(rows))
    cells = sorted((cell for row in grid for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, span, lines in cells:
        required_width = (
            min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[column + span - 1] += max(
            required_width - sum(widths[column : column + span]), 0
        )
    column_offsets = [0, *accumulate(widths)]
    return [
        _format_table_line([column_offsets[cell.column] for cell in row], texts)
        for row in grid
        for texts in zip_longest(*(cell.lines for cell in row))
    ]


def _format_table_line(column_offsets: list[int], texts: tuple[str | None, ...]) -> str:
    parts, line_width = [], 0
    for offset, text in zip(column_offsets, texts):
        if text:
            padding = max(offset - line_width, _COLUMN_GAP if parts else 0)
            parts.append(" " * padding + text)
            line_width += padding + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a fixed-width font."""
    return (
        len(text)
        if text.isascii()
        else sum(1 + (east_asian_width(c) in "WF") for c in text if not combining(c))
    )


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    return [
        line and (" " * len(marker) if i else marker) + line
        for i, line in enumerate(lines)
    ]


def _number(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
