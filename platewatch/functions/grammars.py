"""Two grammars for parsing a record's violations text, e.g. ``4. HAND BASINS - Comments: RUSTED. | 40. FLOORS ...``.

``TAGGED`` extracts coded entries by regex and title-cases their descriptions. It skips an entry whose description
contains a hyphen, and merges an entry without a comment into the next one. ``DELIMITED`` splits on the separator and
keeps every entry verbatim. Existing warehouses contain rows parsed by both, so these quirks are preserved.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substring_index,
    transform,
    when,
)

from platewatch.functions.text import SPACE, after, strip_prose, title_case
from platewatch.rules import MISSING_CODE

_CODE = r"[0-9]++\."
_TAGGED_HEAD = rf"{_CODE}(?>[^-]+)-{SPACE}*+Comments:"
_UNTIL_NEXT_ENTRY = rf"[^|]*(?:\|(?!{SPACE}*+{_CODE})[^|]*)*+"
# Every code before a hyphen without a "Comments:" tag fails to match. Consuming that span keeps the search linear.
_UNMATCHED_CODE = r"[0-9]++(?:\.[^-]*)?"
_TAGGED_ENTRY = rf"({_TAGGED_HEAD}{_UNTIL_NEXT_ENTRY})|{_UNMATCHED_CODE}"
_UNTAGGED_ENTRY = rf"(?<![0-9]){_CODE}[^|]+"

_ENTRY_SEPARATOR = r" \| "
_COMMENT_TAG = " - Comments:"


@dataclass(frozen=True)
class Grammar:
    """``entries`` splits a text into a non-null array; ``fields`` parses an entry into its description and comment."""

    entries: Callable[[Column], Column]
    fields: Callable[[Column], tuple[Column, Column]]


def entry_code(entry: Column) -> Column:
    """Extract the leading violation code from an entry of either grammar; 0 if it is missing or overflows 32 bits."""
    return coalesce(
        when(_has_code(entry), substring_index(entry, ".", 1).try_cast("int")),
        lit(MISSING_CODE),
    )


def _has_code(entry: Column) -> Column:
    return entry.contains(".") & substring_index(entry, ".", 1).rlike(r"^[0-9]++\z")


def _split_tagged_entries(text: Column) -> Column:
    tagged = array_remove(regexp_extract_all(text, lit(_TAGGED_ENTRY), 1), "")
    untagged = regexp_extract_all(text, lit(_UNTAGGED_ENTRY), 0)
    return coalesce(nullif(tagged, array()), untagged, array())


def _parse_tagged_fields(entry: Column) -> tuple[Column, Column]:
    body = after(entry, ".")
    is_tagged = entry.rlike(f"^{_TAGGED_HEAD}")
    description = when(is_tagged, substring_index(body, "-", 1)).otherwise(body)
    comment = when(is_tagged, after(after(entry, "-"), ":")).otherwise("")
    return title_case(strip_prose(description)), strip_prose(comment)


def _split_delimited_entries(text: Column) -> Column:
    raw_entries = split(coalesce(text, lit("")), _ENTRY_SEPARATOR)
    return array_remove(transform(raw_entries, strip_prose), "")


def _parse_delimited_fields(entry: Column) -> tuple[Column, Column]:
    body = when(_has_code(entry), after(entry, ".")).otherwise(entry)
    return strip_prose(substring_index(body, _COMMENT_TAG, 1)), strip_prose(
        after(body, _COMMENT_TAG)
    )


TAGGED = Grammar(_split_tagged_entries, _parse_tagged_fields)
DELIMITED = Grammar(_split_delimited_entries, _parse_delimited_fields)
