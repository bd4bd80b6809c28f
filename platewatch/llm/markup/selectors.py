"""CSS selector parsing and matching. Selectors match left to right during tree traversal, without backtracking."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from platewatch.llm.markup.tree import Element

_NAME = r"(?:[\w-]|\\.)++"
_SELECTOR_TOKEN = re.compile(
    rf"(?P<combinator>\s*+[>+~]\s*+|\s++)|\*|(?P<mark>[.#]?)(?P<name>{_NAME})"
    r"""|\[\s*+(?P<attribute>[\w:-]++)\s*+"""
    r"""(?:(?P<operator>[~|^$*]?=)\s*+(?P<value>"[^"]*+"|'[^']*+'|[^\s\]]++))?\s*+\]"""
    r"|(?P<pseudo>::?[\w-]++)(?:\((?P<argument>(?:[^()]++|\([^()]*+\))*+)\))?"
)
_SELECTOR_LIST_ITEM = re.compile(
    r"(?:[^,(\[]++|\((?:[^()]++|\([^()]*+\))*+\)?|\[[^\]]*+\]?)++"
)
# Pseudo-classes that require user interaction, and pseudo-elements, which do not select the element itself.
_NEVER_MATCHING_PSEUDOS = frozenset(
    ":active :focus :focus-visible :focus-within :hover :target :visited "
    ":after :before :first-letter :first-line".split()
)
_ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": lambda actual, expected: actual == expected,
    "~=": lambda actual, expected: expected in actual.split(),
    "|=": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^=": lambda actual, expected: actual.startswith(expected),
    "$=": lambda actual, expected: actual.endswith(expected),
    "*=": lambda actual, expected: expected in actual,
}
_TAG, _CLASS, _ID = 1, 2**10, 2**20

Test = Callable[[Element], bool]
# Indices of matched compound selectors. A compound only matches if all compounds to its left have matched too.
Matches = frozenset[int]


class CompoundSelector(NamedTuple):
    """Predicates on one element, plus the preceding combinator. ``key`` is the tag, class or id used for indexing."""

    combinator: str
    key: str = "*"
    tests: tuple[Test, ...] = ()


class Selector(NamedTuple):
    """A parsed selector. If ``is_exact`` is false, it has an unsupported condition and may match too many elements."""

    compounds: list[CompoundSelector]
    specificity: int
    is_exact: bool


class Surroundings(NamedTuple):
    """An element's match context: the matches of its ancestors, parent, preceding siblings and previous sibling."""

    ancestors: Matches = frozenset()
    parent: Matches = frozenset()
    siblings: Matches = frozenset()
    neighbour: Matches = frozenset()

    def inside(self, matches: Matches) -> "Surroundings":
        """Return the context for the element's first child."""
        return Surroundings(
            self.ancestors | matches if matches else self.ancestors, matches
        )

    def after(self, matches: Matches) -> "Surroundings":
        """Return the context for the element's next sibling."""
        return (
            self._replace(siblings=self.siblings | matches, neighbour=matches)
            if matches or self.neighbour
            else self
        )


class SelectorMatcher:
    """Matches elements against a set of selectors, indexed by compound selector key."""

    def __init__(self) -> None:
        self._compounds: list[CompoundSelector] = []
        self._by_key: dict[str, list[int]] = defaultdict(list)

    def add(self, selector: Selector) -> int:
        """Register a selector and return the index that ``matches`` includes exactly when the full selector matches."""
        for compound in selector.compounds:
            self._by_key[compound.key].append(len(self._compounds))
            self._compounds.append(compound)
        return len(self._compounds) - 1

    def matches(self, element: Element, context: Surroundings) -> Matches:
        if not self._compounds:
            return frozenset()
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        keys = ("*", element.tag, f"#{element.attributes.get('id', '')}", *classes)
        by_combinator = {
            " ": context.ancestors,
            ">": context.parent,
            "~": context.siblings,
            "+": context.neighbour,
        }

        def is_match(index: int) -> bool:
            combinator, _, tests = self._compounds[index]
            return (not combinator or index - 1 in by_combinator[combinator]) and all(
                test(element) for test in tests
            )

        return frozenset(
            index
            for key in keys
            for index in self._by_key.get(key, ())
            if is_match(index)
        )


def parse_selectors(text: str) -> Iterator[Selector]:
    """Parse a comma-separated selector list, skipping malformed selectors."""
    return filter(
        None,
        (_parse_selector(item.strip()) for item in _SELECTOR_LIST_ITEM.findall(text)),
    )


def _parse_selector(text: str) -> Selector | None:
    compounds = [CompoundSelector("")]
    specificity = 0
    is_exact = True
    position = 0
    while token := _SELECTOR_TOKEN.match(text, position):
        position = token.end()
        if token["combinator"]:
            compounds.append(CompoundSelector(token["combinator"].strip() or " "))
        elif token[0] != "*":
            key, test, weight = _parse_simple_selector(token)
            combinator, previous_key, tests = compounds.pop()
            compounds.append(
                CompoundSelector(
                    combinator, key or previous_key, (*tests, test) if test else tests
                )
            )
            specificity = specificity + weight
            is_exact = is_exact and test is not None
    return (
        Selector(compounds, specificity, is_exact)
        if 0 < position == len(text)
        else None
    )


def _parse_simple_selector(token: re.Match) -> tuple[str | None, Test | None, int]:
    """Return the index key, predicate and specificity of a simple selector."""
    if token["attribute"]:
        return (
            None,
            _make_attribute_test(
                token["attribute"].lower(),
                token["operator"],
                (token["value"] or "").strip("\"'"),
            ),
            _CLASS,
        )
    if token["pseudo"]:
        return None, *_parse_pseudo_class(
            token["pseudo"].lower(), token["argument"] or ""
        )
    name = re.sub(r"\\(.)", r"\1", token["name"])
    if token["mark"] == "#":
        return f"#{name}", _make_attribute_test("id", "=", name), _ID
    if token["mark"] == ".":
        return f".{name}", _make_attribute_test("class", "~=", name), _CLASS
    return name.lower(), lambda element: element.tag == name.lower(), _TAG


def _make_attribute_test(attribute: str, operator: str | None, expected: str) -> Test:
    compare = _ATTRIBUTE_OPERATORS[operator]
    return lambda element: attribute in element.attributes and compare(
        element.attributes[attribute], expected
    )


def _parse_pseudo_class(name: str, argument: str) -> tuple[Test | None, int]:
    if name in _NEVER_MATCHING_PSEUDOS or name.startswith("::"):
        return lambda element: False, _CLASS
    if name in (":checked", ":disabled"):
        return _make_attribute_test(name[1:], None, ""), _CLASS
    selectors = (
        list(parse_selectors(argument)) if name in (":is", ":not", ":where") else []
    )
    if not selectors or not all(
        selector.is_exact and len(selector.compounds) == 1 for selector in selectors
    ):
        return None, _CLASS

    def is_match(element: Element) -> bool:
        return any(
            all(test(element) for test in selector.compounds[0].tests)
            for selector in selectors
        ) != (name == ":not")

    return is_match, (
        0 if name == ":where" else max(selector.specificity for selector in selectors)
    )
