"""Fixed-width text layout: inline flow, hanging indents and tables.

A box stores its parts by offset, and the text is rendered only once, at the end. Nesting a box therefore takes
constant time regardless of its contents.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

CELL_GAP = 2
# Alignment padding can far exceed the size of the page itself. Above this total, every gap is capped at CELL_GAP.
MAX_PADDING = 2**26

_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")


@dataclass(slots=True, eq=False, repr=False)
class Box:
    """A layout box. Each entry in ``parts`` is a line number, a column, and the text or nested box starting there."""

    parts: list[tuple[int, int, "str | Box"]] = field(default_factory=list)
    width: int = 0
    height: int = 0

    @classmethod
    def hanging(cls, marker: str, content: "Box") -> "Box":
        """Return ``content`` with a hanging indent after ``marker``, or an empty box if ``content`` is empty."""
        box = cls()
        if content.height:
            box.place(0, 0, marker.rstrip())
            box.place(0, len(marker), content)
        return box

    def place(self, line: int, column: int, part: "str | Box") -> None:
        """Add a part at the given position. Parts on the same line must be added from left to right."""
        self.parts.append((line, column, part))
        self.width = max(self.width, column + _width(part))
        self.height = max(
            self.height, line + (1 if isinstance(part, str) else part.height)
        )

    def text(self) -> str:
        lines = [[] for _ in range(self.height)]
        line_ends = [0] * self.height
        stack = [(0, 0, self)]
        while stack:
            line, column, part = stack.pop()
            if isinstance(part, str):
                lines[line].append((column - line_ends[line], part))
                line_ends[line] = column + _width(part)
            else:
                stack += [
                    (line + line_offset, column + column_offset, child)
                    for line_offset, column_offset, child in reversed(part.parts)
                ]
        max_gap = (
            CELL_GAP
            if sum(gap for segments in lines for gap, _ in segments) > MAX_PADDING
            else math.inf
        )
        return "\n".join(
            "".join(" " * min(gap, max_gap) + text for gap, text in segments)
            for segments in lines
        )


class Flow:
    """Builds a box from inline text and blocks. Adjacent block margins collapse to the larger one."""

    def __init__(self):
        self._box = Box()
        self._line = []
        self._empty_lines = 0
        self._has_margin = False

    def finish(self) -> Box:
        """Flush the current line and return the box, without leading or trailing blank lines."""
        self.end_line()
        return self._box

    def add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def add_box(self, box: Box) -> None:
        self.end_line()
        if box.height:
            self._place(box)

    def add_margin(self, blank_line: bool) -> None:
        self.end_line()
        self._has_margin |= blank_line

    def end_line(self, even_if_empty: bool = False) -> None:
        line, self._line = "".join(self._line).replace("\xa0", " ").rstrip(), []
        if line:
            self._place(line)
        else:
            self._empty_lines += even_if_empty

    def _place(self, part: str | Box) -> None:
        gap = max(self._empty_lines, self._has_margin) if self._box.height else 0
        self._box.place(self._box.height + gap, 0, part)
        self._empty_lines, self._has_margin = 0, False


class Cell(NamedTuple):
    """A table cell with colspan ``across`` and rowspan ``down``; a rowspan of 0 spans the rest of the row group.

    ``alignment`` is the fraction of the cell's unused width that goes before its content.
    """

    content: Box
    across: int
    down: int
    alignment: float


def layout_table(row_groups: list[list[list[Cell]]]) -> Box:
    """Lay out row groups as a table, sizing each column to fit its cells. Empty rows take up no lines."""
    rows = [row for group in row_groups for row in _assign_columns(group)]
    table = Box()
    offsets = _column_offsets([placed_cell for row in rows for placed_cell in row])
    for row in rows:
        top = table.height
        for start, stop, cell in row:
            for line, _, part in cell.content.parts:
                unused_width = offsets[stop] - offsets[start] - CELL_GAP - _width(part)
                table.place(
                    top + line,
                    offsets[start] + int(cell.alignment * unused_width),
                    part,
                )
    return table


def _assign_columns(rows: list[list[Cell]]) -> Iterator[list[tuple[int, int, Cell]]]:
    """Yield each row's cells with their half-open column ranges, skipping columns occupied by earlier rowspans."""
    # Occupied column intervals, from right to left, each with the first row in which it is free again.
    rowspans: list[tuple[int, int, int]] = []
    for row_idx, cells in enumerate(rows):
        placed_cells, carried_spans, column = [], [], 0
        for cell in cells:
            while rowspans and rowspans[-1][0] <= column:
                if (interval := rowspans.pop())[2] > row_idx:
                    carried_spans.append(interval)
                    column = max(column, interval[1])
            placed_cells.append((column, column := column + cell.across, cell))
            if cell.down != 1:
                carried_spans.append(
                    (
                        placed_cells[-1][0],
                        column,
                        min(row_idx + (cell.down or len(rows)), len(rows)),
                    )
                )
        for start, stop, stop_row in reversed(carried_spans):
            if rowspans and rowspans[-1][::2] == (stop, stop_row):
                stop = rowspans.pop()[1]
            rowspans.append((start, stop, stop_row))
        yield placed_cells


def _column_offsets(cells: list[tuple[int, int, Cell]]) -> dict[int, int]:
    """Map each column where a cell starts or stops to a character offset, such that every cell fits in its span."""
    spans_by_stop = defaultdict(list)
    offsets = {}
    offset = 0
    for start, stop, cell in cells:
        if cell.content.height:
            spans_by_stop[stop].append((start, cell.content.width + CELL_GAP))
    for column in sorted(
        {column for start, stop, _ in cells for column in (start, stop)}
    ):
        offsets[column] = offset = max(
            [
                offset,
                *(offsets[start] + width for start, width in spans_by_stop[column]),
            ]
        )
    return offsets


def _width(part: str | Box) -> int:
    if not isinstance(part, str):
        return part.width
    if part.isascii():
        return len(part)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in part
    )
