"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII match, with offsets in code points from the start of the text. The end is exclusive."""

    kind: str
    start: int
    end: int


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


# Maps each kind to its prefilter characters (a text must contain at least one), regex and validator. Where a regex has
# a second alternative, it consumes a run in which the first cannot start, to avoid retrying at every position.
_PATTERNS = {
    "email": (
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": ("0123456789", re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _is_ip),
    "card": ("0123456789", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    "phone": ("+", re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then by start."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]
