"""Tests for the two violation grammars. All input texts, including the malformed ones, are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from platewatch.functions.grammars import DELIMITED, TAGGED
from platewatch.operators.citations import parse_citations, with_tier_counts
from platewatch.schemas import COUNT_COLUMNS
from tests.support import make_feed, sorted_tuples


def parse_citation_texts(spark, grammar, texts):
    """Parse each text into an ordered list of (code, description, comment) entries."""
    df = parse_citations(
        make_feed(spark, *({"violations": text} for text in texts)),
        ["record_no"],
        grammar,
    )
    entries = [[] for _ in texts]
    for row in df.orderBy("record_no", "entry_no").collect():
        entries[row.record_no - 1].append(
            (row.violation_code, row.violation_description, row.inspector_comment)
        )
        assert row.entry_no == len(entries[row.record_no - 1])
    return entries


def split_code(text):
    """Return the leading code of ``text`` and the remainder after its dot, or None if there is no code."""
    digits, dot, rest = text.partition(".")
    return (
        (int(digits) if int(digits) < 2**31 else 0, rest)
        if dot and digits.isascii() and digits.isdigit()
        else None
    )


def scan_tagged(text):
    """Parse the tagged grammar one position at a time, as a regex-free reference implementation."""
    tagged, untagged, rest = [], [], text
    while rest:
        code, body = split_code(rest) or (None, "")
        description, _, tail = body.partition("-")
        if not description or not tail.lstrip().startswith("Comments:"):
            rest = rest[1:]
            continue
        tail = tail.lstrip().removeprefix("Comments:")
        boundaries = (
            pos
            for pos, char in enumerate(tail)
            if char == "|" and split_code(tail[pos + 1 :].lstrip())
        )
        end = next(boundaries, len(tail))
        tagged.append((code, description.strip().title()[:255], tail[:end].strip()))
        rest = tail[end:]
    for segment in text.split("|"):
        matches = [
            parsed
            for pos in range(len(segment))
            if (parsed := split_code(segment[pos:])) and parsed[1]
        ]
        untagged += [
            (code, body.strip().title()[:255], "") for code, body in matches[:1]
        ]
    return tagged or untagged


def scan_delimited(text):
    segments = [
        split_code(segment) or (0, segment)
        for segment in map(str.strip, text.split(" | "))
        if segment
    ]
    entries = [(code, body.partition(" - Comments:")) for code, body in segments]
    return [
        (code, description.strip()[:255], comment.strip())
        for code, (description, _, comment) in entries
    ]


@pytest.mark.parametrize(
    ("text", "tagged", "delimited"),
    [
        (
            "3. SINKS - Comments: NO SOAP | 40. FLOORS - Comments: WET",
            [(3, "Sinks", "NO SOAP"), (40, "Floors", "WET")],
            [(3, "SINKS", "NO SOAP"), (40, "FLOORS", "WET")],
        ),
        (
            "3. SINKS | 40. FLOORS",
            [(3, "Sinks", ""), (40, "Floors", "")],
            [(3, "SINKS", ""), (40, "FLOORS", "")],
        ),
        (
            "3. SINKS | 40. FLOORS - Comments: WET",
            [(3, "Sinks | 40. Floors", "WET")],
            [(3, "SINKS", ""), (40, "FLOORS", "WET")],
        ),
        (
            "47. NON-FOOD - Comments: RUST | 3. SINKS - Comments: DRY",
            [(3, "Sinks", "DRY")],
            [(47, "NON-FOOD", "RUST"), (3, "SINKS", "DRY")],
        ),
        (
            "47. NON-FOOD - Comments: RUST",
            [(47, "Non-Food - Comments: Rust", "")],
            [(47, "NON-FOOD", "RUST")],
        ),
        (
            "3. SINKS - Comments: HOT | COLD",
            [(3, "Sinks", "HOT | COLD")],
            [(3, "SINKS", "HOT"), (0, "COLD", "")],
        ),
        ("TEMP 41.5 F", [(41, "5 F", "")], [(0, "TEMP 41.5 F", "")]),
        ("2147483648. BIG", [(0, "Big", "")], [(0, "BIG", "")]),
        ("NONE", [], [(0, "NONE", "")]),
        (" ", [], []),
        (None, [], []),
    ],
)
def test_parses_known_examples(spark, text, tagged, delimited):
    assert parse_citation_texts(spark, TAGGED, [text]) == [tagged]
    assert parse_citation_texts(spark, DELIMITED, [text]) == [delimited]


@pytest.mark.parametrize(
    ("grammar", "scan"), [(TAGGED, scan_tagged), (DELIMITED, scan_delimited)]
)
def test_random_texts_match_reference_parser(spark, grammar, scan):
    rng = random.Random(1)
    separators = [".", " ", "\n", "\xa0", "-", "|", " | ", "Comments:", " - Comments:"]
    tokens = ["3", "20.", "4.", *separators, "ab", "É🍜", "9" * 10]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(18))) for _ in range(6_000)]
    assert parse_citation_texts(spark, grammar, texts) == [scan(text) for text in texts]


def test_parses_large_texts_without_truncation(spark):
    # A quadratic search that restarted at every code would take about 10**11 steps on each of the last two texts.
    comment = "x | " * 200_000 + "END"
    texts = [f"3. SINKS - Comments: {comment}", "5. A | " * 200_000, "7" * 1_000_000]
    long_comment, many_entries, only_digits = parse_citation_texts(spark, TAGGED, texts)
    assert long_comment == [(3, "Sinks", comment)]
    assert many_entries == [(5, "A", "")] * 200_000
    assert only_digits == []


def test_tier_counts_include_duplicates_and_default_to_zero(spark):
    feed = make_feed(
        spark, {"violations": "1. A | 1. A | 15. B | 0. C | 30. D | 99999999999. E"}, {}
    )
    counts_df = with_tier_counts(feed, TAGGED.entries(col("violations")))
    assert sorted_tuples(counts_df, *COUNT_COLUMNS) == [(0, 0, 0, 0), (2, 1, 3, 6)]
