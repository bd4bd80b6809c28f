"""Renders the visible text of an element tree as lines of plain text."""

import re
from collections.abc import Iterator

from platewatch.llm.markup import elements
from platewatch.llm.markup.styles import Style, StyleResolver
from platewatch.llm.markup.tables import COLUMN_GAP, Cell, render_table
from platewatch.llm.markup.tree import Element, Page

BULLET, INDENT = "- ", "  "
# Boxes nested deeper than this get no further padding, or the whitespace could grow without bound relative to the
# page size. Their list items still get markers, and their cells stay in their rows.
PADDED_DEPTH = 32

_COLLAPSIBLE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# An element's layout generator yields one generator per child, to be run first. This avoids Python's recursion limit.
Steps = Iterator["Steps"]


def render_text(page: Page) -> str:
    """Render a page's visible text.

    Blocks start a new line. Paragraphs, headings, lists and tables are separated by blank lines.
    """
    box = _TextBox()
    styles = StyleResolver(page.style_sheets)
    stack = [_Layout(styles).children(page.root, styles.of_page(), box)]
    while stack:
        if (child_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_steps)
    return "\n".join(box.finish())


class _TextBox:
    """Collects the lines of one box, such as the page, a list item or a cell. Drops leading and trailing blank lines."""

    def __init__(self, nesting: int = 0, is_item: bool = False) -> None:
        self.nesting = nesting
        self.is_item = is_item
        # The next item number of each open list (None if bulleted), and the rows of each open table.
        self.counters: list[int | None] = [None]
        self.tables: list[list[list[Cell]]] = []
        # Markers to prepend to the next non-empty line.
        self.markers: list[str] = []
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._empty_lines = 0

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.break_line()
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._pieces.append(text)

    def leave_gap(self) -> None:
        if self._pieces:
            self._pieces[-1] = self._pieces[-1].rstrip(" ") + " " * COLUMN_GAP

    def end_table(self) -> None:
        self.separate(0)
        self.add_lines(render_table(self.tables.pop()))

    def break_line(self) -> None:
        if not self._end_line():
            self._empty_lines += 1

    def separate(self, empty_lines: int) -> None:
        """End the current line and add a margin of ``empty_lines``. Margins of adjacent blocks collapse."""
        self._end_line()
        self._empty_lines = max(self._empty_lines, empty_lines)

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            self._lines += [""] * self._empty_lines if self._lines else []
            self._lines += lines
            self._empty_lines = 0

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def _end_line(self) -> bool:
        line = "".join(self._pieces).replace("\xa0", " ").rstrip()
        self._pieces.clear()
        if line:
            self.add_lines(["".join(self.markers) + line])
            self.markers.clear()
        return bool(line)


class _Layout:
    def __init__(self, styles: StyleResolver) -> None:
        self._styles = styles

    def children(self, parent: Element, style: Style, box: _TextBox) -> Steps:
        """Lay out the children of ``parent``. Consecutive rows and cells outside a table form an implicit table."""
        in_implicit_table = False
        for child, child_style in self._styles.of_children(parent, style):
            is_text = isinstance(child, str)
            is_tabular = (
                not child.strip()
                if is_text
                else child_style.block in elements.TABLE_PARTS
            )
            if in_implicit_table and not is_tabular:
                box.end_table()
                in_implicit_table = False
            elif is_tabular and not is_text and not box.tables:
                box.tables.append([[]])
                in_implicit_table = True

            if is_text:
                box.write(
                    child if style.visible else " ",
                    style.preformatted and style.visible,
                )
            elif child.tag == "br":
                box.break_line()
            elif child_style.block in elements.CELLS:
                yield self._cell(child, child_style, box)
            else:
                yield (
                    self._block(child, child_style, box)
                    if child_style.block
                    else self.children(child, child_style, box)
                )
        if in_implicit_table:
            box.end_table()

    def _block(self, element: Element, style: Style, box: _TextBox) -> Steps:
        tag = style.block
        margin = int(
            element.tag in elements.SPACED_BLOCKS
            and not (box.is_item and tag in elements.LISTS)
        )
        box.separate(margin)
        if tag in elements.LISTS:
            box.counters.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield self.children(element, style, box)
            box.counters.pop()
        elif tag in ("li", "dd", "blockquote"):
            yield self._indented(
                element,
                style,
                box,
                _list_marker(element, box) if tag == "li" else INDENT,
            )
        elif tag == "table":
            # The caption and any text outside the cells are rendered above the table.
            box.tables.append([[]])
            yield self.children(element, style, box)
            box.end_table()
        else:
            if tag == "tr":
                box.tables[-1].append([])
            yield self.children(element, style, box)
        box.separate(margin)

    def _indented(
        self, element: Element, style: Style, box: _TextBox, marker: str
    ) -> Steps:
        if box.nesting >= PADDED_DEPTH:
            box.markers.append(marker.lstrip())
            yield self.children(element, style, box)
            box.separate(0)
            del box.markers[-1:]
            return
        inner_box = _TextBox(box.nesting + 1, is_item=element.tag == "li")
        yield self.children(element, style, inner_box)
        lines = inner_box.finish()
        hanging_indent = " " * len(marker)
        box.add_lines(
            [
                line and (hanging_indent if index else marker) + line
                for index, line in enumerate(lines)
            ]
        )

    def _cell(self, element: Element, style: Style, box: _TextBox) -> Steps:
        if box.nesting >= PADDED_DEPTH:
            box.leave_gap()
            yield self.children(element, style, box)
            box.leave_gap()
            return
        cell_box = _TextBox(box.nesting + 1)
        yield self.children(element, style, cell_box)
        spans = (
            max(_parse_int_attribute(element, name, 1), 1)
            for name in ("colspan", "rowspan")
        )
        box.separate(0)
        box.tables[-1][-1].append(Cell(cell_box.finish(), *spans))


def _list_marker(item: Element, box: _TextBox) -> str:
    if box.counters[-1] is None:
        return BULLET
    number = _parse_int_attribute(item, "value", box.counters[-1])
    box.counters[-1] = number + 1
    return f"{number}. "


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
