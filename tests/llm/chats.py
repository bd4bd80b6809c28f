"""Synthetic test conversations and pure-Python reference implementations of the conversation operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import table, with_conflicting_columns

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
CONFLICTING_COLUMNS = (
    "place segment rows high low depth parent tree path shape content".split()
)


def conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (conv_id, turn, role, text) tuples, with extra columns to test name collisions."""
    turns = with_conflicting_columns(
        table(
            spark,
            rows,
            conv_id=pa.int64(),
            turn=pa.int64(),
            role=pa.string(),
            text=pa.string(),
        )
    )
    return turns.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def random_turns(rng: random.Random, conv_id: int, length: int) -> list[tuple]:
    """Generate mostly alternating turns, including blank, truncated and duplicate turns and numbering gaps."""
    turns = []
    for i in range(length):
        role = rng.choice(
            [("user", "assistant")[i % 2]] * 5 + ["user", "assistant", "system", "tool"]
        )
        text = rng.choice(
            [f"Line {i}."] * 6 + [f"Line {i}", "Really? \n", "Yes!", " \t"]
        )
        turns.append((conv_id, i + i // 7, role, text))
    return turns


def edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, empty and very long texts, tied turn numbers and a duplicate row."""
    return [
        (900, None, "system", "Be brief."),
        (900, 0, None, "Who is there?"),
        (900, 1, "assistant", None),
        (900, 5, "", ""),
        (901, None, None, None),
        (902, 0, "user", "Second by its text."),
        (902, 0, "user", "First by its text."),
        (902, 0, "assistant", "First by its role."),
        (903, 0, "user", "Ünï 漢字 😀"),
        (903, 0, "user", "Ünï 漢字 😀"),
        (903, 1, "agent", "On and on. " * 200_000),
        (-904, -2, "user", "Closed by a no-break space. "),
        (None, 0, "user", "Whose is this?"),
    ]


def group_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return the sorted (turn, role, text) tuples of each conversation, keyed by ``conv_id``."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in grouped.items()
    }


def faults(turns: list[tuple]) -> Iterator[str | None]:
    seen = set()
    for _, role, text in turns:
        if not text.strip(WHITESPACE_CHARS):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if text.rstrip(WHITESPACE_CHARS)[-1] in ".!?" else "truncated"
        seen.add((role, text))


def extend_edit_script(
    script: tuple, row: tuple | None, defect: str | None
) -> Iterator[tuple]:
    """Yield every extension of a (cost, audit, turns) script: up to two insertions, then an edit of ``row``, if any."""
    for inserted_roles in (
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    ):
        cost, audit = script[0] + 3 * len(inserted_roles), script[1] + "I" * len(
            inserted_roles
        )
        turns = (*script[2], *((role, "") for role in inserted_roles))
        if row is None:
            yield cost, audit, turns
            continue
        yield cost + 4, audit + "D", turns
        if defect in (None, "truncated"):
            cost += 3 * (defect == "truncated")
            yield cost, audit + "K", (*turns, row[1:])
            yield from (
                (cost + 3, audit + "R", (*turns, (role, row[2])))
                for role in ("user", "assistant")
            )


def role_initials(script: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in script[2])


def find_best_repair(turns: list[tuple], exhaustive: bool = False) -> tuple:
    """Return the minimum (cost, audit, turns) script. Unless ``exhaustive``, prune to the best script per last role."""
    scripts = [(0, "", ())]
    for row, defect in [*zip(turns, faults(turns), strict=True), (None, None)]:
        scripts = [
            extended
            for script in scripts
            for extended in extend_edit_script(script, row, defect)
        ]
        scripts = [
            script
            for script in scripts
            if re.fullmatch("s?(ua)*u?", role_initials(script))
        ]
        if not exhaustive:
            scripts = list(
                {
                    role_initials(script)[-1:]: script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    return min(
        script
        for script in scripts
        if VALID_ROLE_SEQUENCE.fullmatch(role_initials(script))
    )


def count_defects(turns: list[tuple]) -> tuple:
    """Count missing turn numbers, blank, duplicate and truncated rows, and invalid role transitions."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    defects = list(faults(turns))
    transitions = (
        first[1][:1] + second[1][:1]
        for first, second in zip(turns, turns[1:], strict=False)
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
    )


def reference_trie(turns_by_conv: dict[int, list[tuple]]) -> list[tuple]:
    """Build a trie of (role, text) turns. Return each node's ``PrefixTrie.nodes`` values and the ids that end there."""
    root = {"ids": [], "children": {}, "bytes": 0, "depth": 0, "parent": None}
    nodes = [root] if turns_by_conv else []
    for conv_id in sorted(turns_by_conv):
        node = root
        node["ids"].append(conv_id)
        for turn in turns_by_conv[conv_id]:
            if turn not in node["children"]:
                size = len(turn[1].encode())
                depth = node["depth"] + 1
                nodes.append(
                    {
                        "ids": [],
                        "children": {},
                        "bytes": size,
                        "depth": depth,
                        "parent": node["ids"][0],
                    }
                )
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["ids"].append(conv_id)

    rows = []
    for node in reversed(nodes):
        ids, children = node["ids"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (
            sum(child["saved"] for child in children) + (len(ids) - 1) * node["bytes"]
        )
        terminal_ids = [
            conv_id for conv_id in ids if len(turns_by_conv[conv_id]) == node["depth"]
        ]
        node_fields = (ids[0], node["depth"], node["parent"], len(ids), len(children))
        rows.append((*node_fields, node["leaves"], node["saved"], terminal_ids))
    return rows
