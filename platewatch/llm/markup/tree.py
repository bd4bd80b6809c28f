"""Parses HTML into an element tree, inferring omitted tags. Accepts any input and runs in linear time."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise

from platewatch.llm.markup import elements

# As in browsers, an unterminated construct consumes the rest of the input, so nothing is ever rescanned.
_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in elements.RAW_TEXT
}
# Truncate to eight digits, already beyond the Unicode range, because int() rejects strings with thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# Browsers also stop recovering from a misnested end tag after this many levels.
_MAX_REPARENT_DEPTH = 8


@dataclass
class Element:
    """An HTML element. Its children are elements and entity-decoded text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its element tree, title and style sheet sources."""

    root: Element
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse_html(source: str) -> Page:
    """Parse an HTML page, dropping comments, declarations and unmatched end tags."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.text(_decode_entities(source[position : markup.start()]))
        position = markup.end()
        slash, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if slash:
            builder.end(tag)
        elif tag:
            builder.start(
                tag, _parse_attributes(attribute_text), attribute_text.endswith("/")
            )
            if tag in elements.RAW_TEXT and builder.current.tag == tag:
                end = _RAW_TEXT_END[tag].search(source, position).start()
                builder.raw_text(source[position:end])
                position = end
    builder.text(_decode_entities(source[position:]))
    return builder.page


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): _decode_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Depths are indexed by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self.page = Page(Element("#page"))
        self._stack = [self.page.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def current(self) -> Element:
        return self._stack[-1]

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if self.current.tag == "head" and tag not in elements.HEAD_CONTENT:
            self._close_from(len(self._stack) - 1)
        if tag in elements.BLOCKS:
            self._close_nearest({"p"}, elements.SCOPE)
        if tag in elements.HEADINGS and self.current.tag in elements.HEADINGS:
            self._close_from(len(self._stack) - 1)
        while tag in elements.IMPLIED_ENDS and self._close_nearest(
            *elements.IMPLIED_ENDS[tag]
        ):
            pass
        if tag in elements.TABLE_PARTS and (
            parent_depth := self._nearest(elements.TABLE_PARENTS[tag])
        ):
            self._close_from(parent_depth + 1)
            if tag in elements.CELLS and self.current.tag != "tr":
                self.start("tr", {})
            elif tag == "tr" and self.current.tag == "table":
                self.start("tbody", {})

        element = Element(tag, attributes)
        self.current.children.append(element)
        is_empty = self_closing and (
            tag in elements.FOREIGN or self._nearest(elements.FOREIGN)
        )
        if tag not in elements.VOID and not is_empty:
            self._open(element)

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self.current.tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self.start(tag, {})
        elif tag == "template":
            self._close_nearest({tag}, ())
        elif tag == "table" or tag in elements.TABLE_PARTS:
            self._close_nearest({tag}, elements.TABLE_SCOPE)
        elif tag not in elements.INLINE_SCOPE:
            if (
                not self._close_nearest({tag}, elements.INLINE_SCOPE)
                and tag in elements.FORMATTING
            ):
                self._lift_blocks(self._nearest({tag}))
        elif not self._close_nearest(
            elements.HEADINGS if tag in elements.HEADINGS else {tag}, elements.SCOPE
        ):
            if tag == "p":
                self.current.children.append(Element(tag))

    def text(self, text: str) -> None:
        if self.current.tag == "head" and text.strip():
            self._close_from(len(self._stack) - 1)
        if self.current.tag in elements.PREFORMATTED and not self.current.children:
            text = text.removeprefix("\n")
        self.current.children.append(text)

    def raw_text(self, text: str) -> None:
        tag = self.current.tag
        if tag == "style":
            self.page.style_sheets.append(
                f"@media {self.current.attributes.get('media', 'all')} {{{text}}}"
            )
        elif (
            tag == "title"
            and self.page.title is None
            and not self._nearest(elements.FOREIGN)
        ):
            self.page.title = " ".join(_decode_entities(text).split())
        self.text(_decode_entities(text) if tag == "textarea" else text)

    def _open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _lift_blocks(self, depth: int) -> None:
        """Close a misnested formatting element: reparent its open blocks and wrap their children in clones of it."""
        if (
            depth <= self._nearest(elements.SCOPE)
            or len(self._stack) - depth > _MAX_REPARENT_DEPTH + 1
        ):
            return
        open_elements = self._stack[depth:]
        self._close_from(depth)
        for parent, block in pairwise(open_elements):
            if block.tag in elements.BLOCKS:
                container = (
                    parent.children[0] if parent.tag in elements.BLOCKS else parent
                )
                self.current.children.append(container.children.pop())
                block.children = [
                    Element(
                        open_elements[0].tag,
                        open_elements[0].attributes,
                        block.children,
                    )
                ]
                self._open(block)

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with a tag in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_nearest(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._nearest(tags)
        if not depth or depth < self._nearest(scope_tags):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
