import random
from itertools import product

import pytest

from platewatch.llm.chats.edit_search import (
    CLOSED,
    EMPTY,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    edit_rows,
)
from platewatch.llm.chats.repair import METRIC_COLUMNS, Repair
from platewatch.session import SEGMENT_ROWS, settings
from tests.llm.chats import (
    find_best_repair,
    group_by_conversation,
    conversations,
    count_defects,
    edge_case_turns,
    random_turns,
)
from tests.llm.corpus import sorted_rows


def assert_repairs_are_optimal(repair, rows):
    expected_reports, expected_turns = [], []
    for conv_id, turns in group_by_conversation(rows).items():
        cost, audit, repaired = find_best_repair(turns)
        expected_reports.append((conv_id, *count_defects(turns), cost, audit))
        expected_turns += [(conv_id, i, *turn) for i, turn in enumerate(repaired)]
    assert sorted_rows(
        repair.report(), "conv_id", *METRIC_COLUMNS, "audit"
    ) == sorted_rows(expected_reports)
    assert sorted_rows(
        repair.turns(), "conv_id", "turn", "role", "text"
    ) == sorted_rows(expected_turns)


@pytest.mark.parametrize(
    ("shape", "cost", "audit"),
    [
        ("s.u.a.", 0, "KKK"),
        ("u.", 3, "KI"),
        ("s.", 4, "D"),
        ("u~", 4, "D"),
        ("u.u.", 3, "KR"),
        ("u.a.a.", 3, "KKIK"),
        ("u.axu.a.", 7, "KDIKK"),
        ("?.a~", 6, "RK"),
    ],
)
def test_edit_search_returns_expected_cost_and_audit(shape, cost, audit):
    assert edit_rows(shape, EMPTY, CLOSED)[:2] == (cost, audit)


def test_edit_search_matches_brute_force():
    text_templates = {SOUND: "{}.", TRUNCATED: "{}", UNUSABLE: ""}
    for length in (1, 2, 3):
        for rows in product(product("sua?", text_templates), repeat=length):
            turns = [
                (i, role, text_templates[status].format(i))
                for i, (role, status) in enumerate(rows)
            ]
            expected = find_best_repair(turns, exhaustive=True)
            assert (
                edit_rows("".join(map("".join, rows)), EMPTY, CLOSED)[:2]
                == expected[:2]
            )
            assert find_best_repair(turns) == expected


@pytest.mark.parametrize("segment_turns", [3, 16])
def test_repair_is_optimal_regardless_of_segment_size(spark, segment_turns):
    rng = random.Random(segment_turns)
    rows = edge_case_turns() + [
        row
        for conv_id in range(150)
        for row in random_turns(rng, conv_id, conv_id % 50)
    ]
    # In these conversations, whether to keep the leading system prompt depends only on the last segment.
    for conv_id, last_text in ((200, " "), (201, "At last.")):
        rows += [
            (conv_id, 0, "system", "Wait."),
            *[(conv_id, 1, "user", "")] * 40,
            (conv_id, 2, "user", last_text),
        ]
    rng.shuffle(rows)
    assert_repairs_are_optimal(Repair(conversations(spark, rows), segment_turns), rows)


def test_skewed_conversation_is_segmented_and_repaired_optimally(spark, tmp_path):
    rng = random.Random(1)
    rows = random_turns(rng, 1, 700) + random_turns(rng, 2, 5)
    conversations(spark, rows).write.parquet(str(tmp_path / "turns"))
    with settings(spark, {SEGMENT_ROWS.key: 20}):
        repair = Repair(spark.read.parquet(str(tmp_path / "turns")))
        assert_repairs_are_optimal(repair, rows)
    assert repair.segments.where("conv_id = 1").count() == 44


def test_repaired_turns_include_original_turn_number(spark):
    rows = [(1, 4, "assistant", "Hello."), (1, 7, "assistant", "Hello.")]
    assert sorted_rows(
        Repair(conversations(spark, rows)).turns(), "turn", "role", "original_turn"
    ) == [
        (0, "user", None),
        (1, "assistant", 4),
    ]


def test_empty_input_returns_empty_results(spark):
    repair = Repair(conversations(spark, []))
    assert repair.report().isEmpty() and repair.turns().isEmpty()
