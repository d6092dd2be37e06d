"""Extract visible text from HTML, laid out as in a text-mode browser without line wrapping."""

import re
import string
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gridlens.llm.html_style import remove_hidden_elements
from gridlens.llm.html_tree import (
    CELL_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    MARGIN_TAGS,
    Element,
    parse,
)

INDENTS = {"blockquote": "  ", "dd": "  "}
BULLET = "* "
CELL_GAP = 2
# Roman numeral templates for the digits 0-9, written with the symbols for one, five and ten.
ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")

_WHITESPACE_RE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# A generator that lays out an element. It yields a subtask per nested element and resumes once that completes.
Work = Iterator["Work"]


def extract_text(pages: DataFrame, max_indent: int = sys.maxsize) -> DataFrame:
    """Replace the ``html`` column with ``text``, the page's visible text. Requires no shuffle.

    Blocks start on new lines, and paragraphs, headings, lists and tables are separated by blank lines. List
    items get bullets or numbers, table cells are aligned, and preformatted text preserves its whitespace.
    Alignment is exact at any depth and width, so output size can grow quadratically on adversarial input.
    ``max_indent`` prevents this by capping padding at that column, without dropping any text.

    Null or empty HTML produces an empty string. Malformed markup is repaired, invalid UTF-8 is replaced with
    U+FFFD, and pages are never truncated. All rows and other columns are preserved, except that an existing
    ``text`` column is replaced. Empty input returns an empty result.
    """

    @arrow_udf("string")
    def render_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (render(page.as_py() or "", max_indent) for page in html),
            pa.string(),
            size=len(html),
        )

    return (
        pages.drop("text")
        .withColumn("text", render_udf(make_valid_utf8("html")))
        .drop("html")
    )


def render(html: str, max_indent: int = sys.maxsize) -> str:
    """Return the visible text of a single page."""
    flow = _TextFlow(max_indent)
    stack = [flow.box(remove_hidden_elements(parse(html)))]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return "\n".join(flow.lines).strip("\n")


class _TextFlow:
    """Accumulates the output lines of a page or table cell. Adjacent margins collapse into one blank line.

    ``markers`` holds the pending markers of open boxes that have not emitted a line yet.
    """

    def __init__(self, max_indent: int):
        self.max_indent, self.indent = max_indent, 0
        self.lines: list[str] = []
        self.line: list[str] = []
        self.markers: list[str] = []
        self.in_item = self.owes_margin = False
        self.numbering: _ListCounter | None = None

    def box(self, element: Element, marker: str = "") -> Work:
        """Lay out an element with ``marker`` on its first line, a matching hanging indent and no outer margins."""
        saved_state = self.indent, self.in_item, self.numbering
        self.indent, self.in_item, self.numbering = (
            self.indent + len(marker),
            element.tag == "li",
            None,
        )
        self.markers.append(marker)
        yield self._nodes(element.children, element.keeps_space)
        self._end_line()
        if self.markers:
            self.markers.pop()
        else:
            self.owes_margin = False
        self.indent, self.in_item, self.numbering = saved_state

    def _nodes(
        self, nodes: list[Element | str], preserve_whitespace: bool = False
    ) -> Work:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node, preserve_whitespace)
            elif node.tag == "br":
                self._end_line(even_if_empty=True)
            elif node.is_block or node.tag == "table":
                self._pass_edge(node)
                yield self._block(node)
                self._pass_edge(node)
            else:
                yield self._nodes(node.children, node.keeps_space)

    def _block(self, block: Element) -> Work:
        if block.tag == "li":
            return self.box(
                block, self.numbering.marker(block) if self.numbering else BULLET
            )
        if block.tag in INDENTS:
            return self.box(block, INDENTS[block.tag])
        if block.tag in LIST_TAGS:
            return self._list(block)
        return (
            self._table(block)
            if block.tag == "table"
            else self._nodes(block.children, block.keeps_space)
        )

    def _list(self, items: Element) -> Work:
        saved_numbering, self.numbering = self.numbering, (
            _ListCounter(items) if items.tag == "ol" else None
        )
        yield self._nodes(items.children, items.keeps_space)
        self.numbering = saved_numbering

    def _table(self, table: Element) -> Work:
        """Lay out a table, placing its caption and any other content outside cells above it."""
        non_cell_nodes: list[Element | str] = []
        rows = _assign_cell_columns(
            [
                list(_parts(row, CELL_TAGS, non_cell_nodes))
                for row in _parts(table, ("tr",), non_cell_nodes)
            ]
        )
        yield self._nodes(non_cell_nodes)
        self._end_line()
        cells = [cell for row in rows for cell in row]
        # A single column needs no alignment. Rendering it directly avoids copying lines in nested layout tables.
        if all(cell.first_column == 0 for cell in cells):
            yield from (self.box(cell.element) for cell in cells)
            return
        for cell in cells:
            flow = _TextFlow(self.max_indent)
            yield flow.box(cell.element)
            cell.lines = flow.lines
        for line in _format_table(rows, self.max_indent):
            self._add_line(line)

    def _pass_edge(self, block: Element) -> None:
        self._end_line()
        if (
            block.tag in MARGIN_TAGS
            and not self.markers
            and not (self.in_item and block.tag in LIST_TAGS)
        ):
            self.owes_margin = True

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self.line or even_if_empty:
            self._add_line("".join(self.line).replace("\N{NO-BREAK SPACE}", " "))
            self.line = []

    def _add_line(self, text: str) -> None:
        line = (
            "".join(self.markers).rjust(min(self.indent, self.max_indent)) + text
        ).rstrip(" ")
        if self.owes_margin and line and self.lines and self.lines[-1]:
            self.lines.append("")
        self.lines.append(line)
        self.markers, self.owes_margin = [], False

    def _add_text(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.line.append(line)
                self._end_line()
        else:
            text = _WHITESPACE_RE.sub(" ", text)
            if not self.line or self.line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self.line.append(text)


class _ListCounter:
    """Tracks item numbering for an ordered list."""

    def __init__(self, items: Element):
        self.style = items.attributes.get("type", "1")
        self.step = -1 if "reversed" in items.attributes else 1
        n_items = sum(getattr(child, "tag", None) == "li" for child in items.children)
        self.following = _parse_int_attribute(
            items, "start", n_items if self.step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        """Count an item. A number that letters or Roman numerals can't express is given in digits."""
        number = _parse_int_attribute(item, "value", self.following)
        style = item.attributes.get("type", self.style)
        self.following, label = number + self.step, ""
        if style in ("i", "I") and 0 < number < 4000:
            for digit, letters in zip(
                f"{number:04d}", ("m??", "cdm", "xlc", "ivx"), strict=True
            ):
                label += ROMAN_DIGITS[int(digit)].translate(
                    str.maketrans("ivx", letters)
                )
        while style in ("a", "A") and number > 0:
            number, letter_index = divmod(number - 1, 26)
            label = string.ascii_lowercase[letter_index] + label
        return f"{(label.upper() if style.isupper() else label) or number}. "


@dataclass
class _Cell:
    element: Element
    first_column: int
    end_column: int
    end_row: int
    lines: list[str] = field(default_factory=list)


def _parts(
    parent: Element, tags: Container[str], non_cell_nodes: list[Element | str]
) -> Iterator[Element]:
    """Yield the rows of a table or the cells of a row, appending any other content to ``non_cell_nodes``."""
    stack = parent.children[::-1]
    while stack:
        child = stack.pop()
        tag = getattr(child, "tag", None)
        if tag in tags:
            yield child
        elif tag in ROW_GROUP_TAGS or tag == "form":
            stack += child.children[::-1]
        else:
            non_cell_nodes.append(child)


def _assign_cell_columns(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by rowspans from earlier rows."""
    cell_rows: list[list[_Cell]] = []
    active_spans: list[_Cell] = []
    for row_index, row in enumerate(rows):
        active_spans = sorted(
            (cell for cell in active_spans if cell.end_row > row_index),
            key=lambda cell: cell.first_column,
        )
        cells, column, span_index = [], 0, 0
        for element in row:
            while (
                span_index < len(active_spans)
                and active_spans[span_index].first_column <= column
            ):
                column = max(column, active_spans[span_index].end_column)
                span_index = span_index + 1
            colspan = max(_parse_int_attribute(element, "colspan", 1), 1)
            rowspan = _parse_int_attribute(element, "rowspan", 1) or len(rows)
            cells.append(_Cell(element, column, column + colspan, row_index + rowspan))
            column += colspan
        cell_rows.append(cells)
        active_spans += cells
    return cell_rows


def _format_table(rows: list[list[_Cell]], max_indent: int) -> Iterator[str]:
    """Yield a table's lines, aligned so that each column starts after the widest preceding cell."""
    columns, offsets = [0], [0]

    def get_offset(cell: _Cell) -> int:
        return offsets[bisect_right(columns, cell.first_column) - 1]

    for cell in sorted(
        (cell for row in rows for cell in row if cell.lines),
        key=lambda cell: cell.end_column,
    ):
        offsets.append(
            max(
                offsets[-1],
                min(
                    get_offset(cell) + max(map(_display_width, cell.lines)) + CELL_GAP,
                    max_indent,
                ),
            )
        )
        columns.append(cell.end_column)

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for index, text in enumerate(cell.lines):
                padding = max(
                    get_offset(cell) - widths[index], CELL_GAP if widths[index] else 0
                )
                parts[index].append(" " * padding + text)
                widths[index] += padding + _display_width(text)
        yield from map("".join, parts)


def _display_width(text: str) -> int:
    """Return the width of ``text`` in terminal columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
