import random

import numpy as np
import pytest

from platewatch.llm.chats import centroids
from platewatch.llm.chats.centroids import COMPONENT_NODES
from platewatch.llm.chats.prefix_trie import PrefixTrie
from platewatch.session import SEGMENT_ROWS, settings
from tests.llm.chats import (
    group_by_conversation,
    conversations,
    edge_case_turns,
    reference_trie,
)
from tests.llm.corpus import sorted_rows

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def branching_turns():
    """Generate synthetic conversations that diverge at every depth, plus a long one with a few deep branches."""
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "assistant"]),
            rng.choice(["Hi.", "Hi.", "Ça va?"]),
        )
        for conv_id in range(100)
        for turn in range(rng.randrange(1, 7))
    ]
    for conv_id, prefix_length in ((100, 120), (101, 90), (102, 30), (103, 120)):
        rows += [
            (
                conv_id,
                turn,
                "user",
                f"Step {turn if turn < prefix_length else -conv_id}.",
            )
            for turn in range(120)
        ]
    return rows + edge_case_turns()


def expected_nodes(rows, turnless=()):
    turns_by_conv_id = {
        conv_id: [row[1:] for row in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    turns_by_conv_id.pop(None, None)
    return reference_trie(turns_by_conv_id | dict.fromkeys(turnless, []))


def test_nodes_match_hand_computed_trie(spark):
    texts_by_conv_id = {
        1: ["Hi", "Yo"],
        2: ["Hi", "Yo"],
        3: ["Hi", "Hé"],
        4: ["Hi"],
        5: ["Yo", "Hi"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_conv_id.items()
        for turn, text in enumerate(texts)
    ]
    assert sorted_rows(
        PrefixTrie(conversations(spark, rows)).nodes(), *NODE_COLUMNS
    ) == [
        (1, 0, None, 5, 2, 3, 8),
        (1, 1, 1, 4, 2, 2, 8),
        (1, 2, 1, 2, 0, 1, 2),
        (3, 2, 1, 1, 0, 1, 0),
        (5, 1, 1, 1, 1, 1, 0),
        (5, 2, 5, 1, 0, 1, 0),
    ]


def test_nodes_and_endings_match_reference_trie(spark):
    rows = branching_turns()
    trie = PrefixTrie(
        conversations(spark, rows), conversations(spark, [(-1000,), (5,), (None,)])
    )
    expected = expected_nodes(rows, turnless=[-1000])
    nodes_df = trie.nodes()
    assert sorted_rows(nodes_df, *NODE_COLUMNS) == sorted_rows(
        row[:-1] for row in expected
    )
    endings_df = (
        trie.endings().withColumnRenamed("conv_id", "member").join(nodes_df, "node")
    )
    assert sorted_rows(endings_df, "member", "conv_id", "depth") == sorted_rows(
        (member_id, *row[:2]) for row in expected for member_id in row[-1]
    )


def test_large_components_are_halved_by_joins_until_they_fit_in_one_task(
    spark, monkeypatch
):
    max_component_sizes = []
    original_split = centroids._split

    def spy_split(nodes_df, *args):
        max_component_sizes.append(
            max(size for (size,) in sorted_rows(nodes_df, "members"))
        )
        return original_split(nodes_df, *args)

    monkeypatch.setattr(centroids, "_split", spy_split)
    rows = branching_turns()
    with settings(
        spark,
        {
            COMPONENT_NODES.key: 40,
            SEGMENT_ROWS.key: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        nodes_df = PrefixTrie(conversations(spark, rows)).nodes()
        assert sorted_rows(nodes_df, *NODE_COLUMNS) == sorted_rows(
            row[:-1] for row in expected_nodes(rows)
        )
    assert max_component_sizes[0] == 240 and len(max_component_sizes) > 1
    assert all(
        2 * current <= previous
        for previous, current in zip(
            max_component_sizes, max_component_sizes[1:], strict=False
        )
    )


@pytest.mark.parametrize("reach", [1, 3, 1_000], ids=["chain", "deep", "bushy"])
def test_centroid_decomposition_matches_naive_subtree_sums(reach):
    rng = np.random.default_rng(reach)
    parents = np.maximum(np.arange(1_000) - rng.integers(1, reach + 1, 1_000), 0)
    parents[700] = 700
    weights = rng.integers(-(2**52), 2**52, (1_000, 2))
    expected = weights.copy()
    for node in reversed(range(1_000)):
        if parents[node] != node:
            expected[parents[node]] += expected[node]
    assert np.array_equal(centroids._decompose_by_centroid(parents, weights), expected)


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = conversations(spark, [])
    assert PrefixTrie(empty_df).nodes().isEmpty()
    assert sorted_rows(
        PrefixTrie(empty_df, conversations(spark, [(8,), (7,)])).nodes(), *NODE_COLUMNS
    ) == [(7, 0, None, 2, 0, 1, 0)]
