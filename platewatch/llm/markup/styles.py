"""Resolves an element's visibility from its tag, attributes, inline style and the page's style sheets."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from platewatch.llm.markup import elements
from platewatch.llm.markup.selectors import (
    SelectorMatcher,
    Matches,
    Surroundings,
    parse_selectors,
)
from platewatch.llm.markup.tree import Element

# Viewport width and default font size, in pixels, used to evaluate media queries.
SCREEN_WIDTH, EM_PIXELS = 1_280, 16

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|opacity)\s*+:\s*+([\w.-]++)\s*+(!\s*important)?"
)
_MEDIA_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]{1,9}(?:\.[0-9]{1,9})?)(px|r?em|)\s*\)"
)
_HIDDEN_VALUES = {
    "display": ("none",),
    "visibility": ("hidden", "collapse"),
    "opacity": ("0", "0.0"),
}
_BLOCK_DISPLAYS = frozenset({"block", "flex", "grid", "flow-root", "list-item"})
# Maps each table display value to the tag with the equivalent layout.
_TABLE_DISPLAYS = {
    "table": "table",
    "inline-table": "table",
    "table-caption": "caption",
    "table-header-group": "thead",
    "table-row-group": "tbody",
    "table-footer-group": "tfoot",
    "table-row": "tr",
    "table-cell": "td",
}
_INLINE_SPECIFICITY = 2**30


class Style(NamedTuple):
    """An element's computed style. ``block`` is the tag whose block layout it uses, or None if it is inline.

    Children inherit ``visible`` and ``preformatted`` but may override them. ``inside`` is the selector match context
    for the first child.
    """

    inside: Surroundings
    visible: bool = True
    preformatted: bool = False
    block: str | None = None


class StyleResolver:
    """Applies a page's CSS rules for screen media. Rules with inexact selectors can show text but never hide it."""

    def __init__(self, sheets: Iterable[str]) -> None:
        self._matcher = SelectorMatcher()
        self._declarations = {}
        for rule_index, (selectors, body) in enumerate(
            rule for sheet in sheets for rule in _iter_screen_rules(sheet)
        ):
            declarations = _declared(body)
            for selector in parse_selectors(selectors) if declarations else ():
                self._declarations[self._matcher.add(selector)] = [
                    (important, selector.specificity, rule_index, position, name, value)
                    for important, position, name, value in declarations
                    if selector.is_exact or value not in _HIDDEN_VALUES.get(name, ())
                ]

    def of_page(self) -> Style:
        """Return the root style. ``html`` and ``body`` are implied ancestors even if the source omits their tags."""
        context = Surroundings()
        for tag in ("html", "body"):
            context = context.inside(self._matcher.matches(Element(tag), context))
        return Style(context)

    def of_children(
        self, parent: Element, style: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        """Yield each child node of ``parent`` with its style, skipping elements whose entire subtree is hidden."""
        context, children = style.inside, parent.children
        if parent.tag == "details" and "open" not in parent.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        for child in children:
            if isinstance(child, str):
                yield child, style
                continue
            matches = self._matcher.matches(child, context)
            if child_style := _compute_style(
                child, self._cascade(child, matches), style, context.inside(matches)
            ):
                yield child, child_style
            context = context.after(matches)

    def _cascade(self, element: Element, matches: Matches) -> dict[str, str]:
        declarations = [
            declaration
            for index in matches
            for declaration in self._declarations.get(index, ())
        ]
        if inline := element.attributes.get("style"):
            declarations += [
                (important, _INLINE_SPECIFICITY, 0, *rest)
                for important, *rest in _declared(inline)
            ]
        return {name: value for *_, name, value in sorted(declarations)}


def _compute_style(
    element: Element, values: dict[str, str], parent: Style, child_context: Surroundings
) -> Style | None:
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = values.get("display", "none" if is_hidden else None)
    if (
        tag in elements.UNRENDERED
        or display == "none"
        or values.get("opacity") in _HIDDEN_VALUES["opacity"]
    ):
        return None
    visibility = values.get("visibility")
    whitespace = values.get("white-space")
    is_block = (
        display in _BLOCK_DISPLAYS
        if display and tag != "table"
        else tag in elements.OWN_LINE
    )
    return Style(
        child_context,
        visible=visibility == "visible"
        or (parent.visible and visibility not in _HIDDEN_VALUES["visibility"]),
        preformatted=(
            whitespace.startswith("pre")
            if whitespace
            else parent.preformatted or tag in elements.PREFORMATTED
        ),
        block=_TABLE_DISPLAYS.get(display, tag if is_block else None),
    )


def _declared(body: str) -> list[tuple[bool, int, str, str]]:
    """Return ``(important, position, property, value)`` for each supported declaration in a rule body."""
    declarations = _DECLARATION.findall(body.lower())
    return [
        (bool(important), index, name, value)
        for index, (name, value, important) in enumerate(declarations)
    ]


def _iter_screen_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each rule at the top level or inside at-rules that apply to screens."""
    parts = re.split(r"([{}])", _COMMENT.sub("", sheet))
    # Stack of open blocks, each with its prelude and whether its nested rules apply.
    blocks = [("", True)]
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            blocks.append(
                (prelude, blocks[-1][1] and _at_rule_applies(prelude.lower()))
            )
        elif len(blocks) > 1:
            prelude, _ = blocks.pop()
            if blocks[-1][1] and not prelude.startswith("@"):
                yield prelude, text


def _at_rule_applies(prelude: str) -> bool:
    if prelude.startswith("@media"):
        return any(
            map(_matches_screen_media, prelude.removeprefix("@media").split(","))
        )
    return prelude.startswith(("@layer", "@supports")) and not prelude.startswith(
        "@supports not"
    )


def _matches_screen_media(query: str) -> bool:
    def is_satisfied(condition: str) -> bool:
        if not (width := _MEDIA_WIDTH.fullmatch(condition)):
            return condition in ("", "all", "screen")
        pixels = float(width[2]) * (EM_PIXELS if width[3].endswith("em") else 1)
        return pixels <= SCREEN_WIDTH if width[1] == "min" else pixels >= SCREEN_WIDTH

    query = " ".join(query.split()).removeprefix("only ")
    return all(
        map(is_satisfied, query.removeprefix("not ").split(" and "))
    ) != query.startswith("not ")
