"""Renders tables as plain text with aligned columns."""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

COLUMN_GAP = 2
# Wider cells are word-wrapped, unless they are in the last column.
COLUMN_WIDTH = 60
# Columns that would start beyond this offset wrap to a new band of lines, starting at the left margin.
PAGE_WIDTH = 400

_WORD = re.compile(" *+[^ ]++")


class Cell(NamedTuple):
    """A table cell's text lines, column span and row span."""

    lines: list[str]
    columns: int
    rows: int


class _ColumnStart(NamedTuple):
    band: int
    offset: int


def render_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as text lines, left-aligning every line of each cell to its column offset."""
    grid = [
        [(column, cell) for column, cell in row if cell.lines]
        for row in _assign_columns(rows)
    ]
    starts = _compute_column_starts([entry for row in grid for entry in row])
    last_column, lines = max(starts, default=0), []
    for row in grid:
        for _, band in groupby(row, key=lambda entry: starts[entry[0]].band):
            lines += _render_row(
                (
                    starts[column].offset,
                    (
                        _wrap_lines(cell.lines)
                        if column + cell.columns <= last_column
                        else cell.lines
                    ),
                )
                for column, cell in band
            )
    return lines


def display_width(text: str) -> int:
    """Return the monospace width of ``text``. Wide characters count as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _assign_columns(rows: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Pair each cell with its starting column index, skipping columns occupied by row spans from earlier rows."""
    span_ends = {}
    for row_index, row in enumerate(rows):
        column, entries = 0, []
        for cell in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            entries.append((column, cell))
            span_ends[column] = row_index + cell.rows, column + cell.columns
            column += cell.columns
        yield entries


def _compute_column_starts(cells: list[tuple[int, Cell]]) -> dict[int, _ColumnStart]:
    columns = sorted({column for column, _ in cells})
    starts = [_ColumnStart(0, 0)] * (len(columns) + 1)
    for column, cell in sorted(cells, key=lambda entry: entry[0]):
        index = bisect_left(columns, column)
        next_index = bisect_left(columns, column + cell.columns)
        band, offset = starts[index] = max(starts[max(index - 1, 0) : index + 1])
        offset += min(max(map(display_width, cell.lines)), COLUMN_WIDTH) + COLUMN_GAP
        min_start = (
            _ColumnStart(band, offset)
            if offset <= PAGE_WIDTH
            else _ColumnStart(band + 1, 0)
        )
        starts[next_index] = max(starts[next_index], min_start)
    return dict(zip(columns, starts, strict=False))


def _wrap_lines(lines: list[str]) -> Iterator[str]:
    """Wrap lines at word boundaries. Words wider than ``COLUMN_WIDTH`` are not split."""
    for line in lines:
        if display_width(line) <= COLUMN_WIDTH:
            yield line
            continue
        current_line = ""
        for word in _WORD.findall(line):
            if current_line and display_width(current_line + word) > COLUMN_WIDTH:
                yield current_line
                current_line, word = "", word.lstrip(" ")
            current_line += word
        yield current_line


def _render_row(cells: Iterator[tuple[int, Iterator[str]]]) -> list[str]:
    """Render one row. If a long word overflows into the next column, the remaining cells continue on a new line."""
    line_groups = []
    for offset, lines in cells:
        for line_index, text in enumerate(lines):
            if line_index == len(line_groups):
                line_groups.append([""])
            group = line_groups[line_index]
            if text and group[-1] and display_width(group[-1]) + COLUMN_GAP > offset:
                group.append("")
            group[-1] += text and " " * (offset - display_width(group[-1])) + text
    return [line for group in line_groups for line in group]
