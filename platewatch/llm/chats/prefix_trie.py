"""Build a trie of conversation turns to measure how much text a prefix cache would save.

A node's id is derived from a 128-bit sum of the hashes of its turns and their positions. This running sum can be
computed in parallel even within one long conversation, and texts are hashed in place instead of being shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from platewatch.llm.chats.centroids import compute_subtree_sums
from platewatch.llm.chats.turns import CONTENT_HASH_COLUMNS, number_turns
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import union_all
from platewatch.operators.salting import salted_join
from platewatch.operators.sequences import with_window_columns

# Sum the hashes in 32-bit lanes to avoid bigint overflow.
_HASH_LANES = 4
_ROLLUP_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie:
    """A trie with one node per distinct conversation prefix (a sequence of roles and texts), under an empty root.

    Nulls and tied turns are handled as in ``number_turns``, and a duplicate row counts as another turn. Rows with a
    null ``conv_id`` are dropped. ``conversations`` may list additional ids, which have no turns and end at the root.
    Texts of any length are compared in full by hash. Other columns are ignored. If there are no conversations, the
    trie is empty and has no root.
    """

    def __init__(
        self, turns: DataFrame, conversations: DataFrame | None = None
    ) -> None:
        self._scratch = Workspace(turns.sparkSession, "trie")
        conv_ids = union_all(
            df.select("conv_id") for df in (turns, conversations) if df is not None
        ).distinct()
        root_id = _hash_node_id([lit(0)] * _HASH_LANES)
        zero = lit(0).cast("bigint")
        root_rows = conv_ids.withColumns(
            {
                "node": root_id,
                "tree": _hash_node_id([lit("root")]),
                "depth": zero,
                "n_bytes": zero,
            }
        )
        path_rows = union_all(
            [
                _build_trie_edges(turns.dropna(subset="conv_id")),
                root_rows.dropna(subset="conv_id"),
            ]
        )
        self._paths = self._scratch.keep(path_rows.withColumnRenamed("conv_id", "path"))

    def nodes(self) -> DataFrame:
        """Return each ``node`` with its ``parent``, ``depth`` and metrics for the conversations that share its prefix.

        ``conv_id`` is the minimum id of those conversations, ``parent_conv_id`` is the same for the parent node, and
        ``n_convs`` is their count. ``n_children`` counts the distinct next turns. Over the node's whole subtree,
        ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` the UTF-8 bytes of text repeated by conversations
        after the first.
        """
        scratch, paths = self._scratch, self._paths
        conv_aggs = (F.min("path").alias("path"), count("*").alias("n_convs"))
        nodes = scratch.keep(
            paths.groupBy("node", "parent", "tree", "depth", "n_bytes").agg(*conv_aggs)
        )

        child_counts = nodes.groupBy(col("parent").alias("node")).agg(
            count("*").alias("n_children")
        )
        with_counts = nodes.join(child_counts, "node", "left").fillna(0, ["n_children"])
        parents = nodes.select(
            col("node").alias("parent"), col("path").alias("parent_conv_id")
        )
        node_weights = {
            "n_leaves": (col("n_children") == 0).cast("bigint"),
            "saved_tokens": (col("n_convs") - 1) * col("n_bytes"),
        }
        weighted = scratch.keep(
            salted_join(
                with_counts, parents, ["parent"], "left", "node", like=nodes
            ).withColumns(node_weights)
        )

        grand_totals = (
            weighted.agg(*(F.sum(name).alias(name) for name in _ROLLUP_COLUMNS))
            .first()
            .asDict()
        )
        root_overrides = {
            name: when(col("depth") == 0, total).otherwise(col(name))
            for name, total in grand_totals.items()
        }
        rolled_up = compute_subtree_sums(
            weighted, paths, _ROLLUP_COLUMNS, scratch
        ).withColumns(root_overrides)
        node_columns = (
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_ROLLUP_COLUMNS,
        )
        return rolled_up.select(
            "node", "parent", col("path").alias("conv_id"), *node_columns
        )

    def endings(self) -> DataFrame:
        """Return the terminal ``node`` of each ``conv_id``. Conversations that end at the same node are duplicates."""
        terminal_node = F.max(struct("depth", "node"))["node"].alias("node")
        return self._paths.groupBy(col("path").alias("conv_id")).agg(terminal_node)


def _build_trie_edges(turns: DataFrame) -> DataFrame:
    """Build one edge per turn, from ``parent`` to ``node``. ``tree`` identifies the conversation's first turn."""
    numbered = number_turns(turns).select(
        "conv_id", col("place").alias("depth"), *CONTENT_HASH_COLUMNS, "n_bytes"
    )
    lanes = {
        f"lane_{lane}": shiftright(
            xxhash64(lit(lane), "depth", *CONTENT_HASH_COLUMNS), 32
        )
        for lane in range(_HASH_LANES)
    }
    first_turn_hashes = {
        f"first_{name}": when(col("depth") == 1, col(name)).otherwise(0)
        for name in CONTENT_HASH_COLUMNS
    }
    return with_window_columns(
        numbered, "conv_id", ["depth"], totals=lanes | first_turn_hashes
    ).select(
        "conv_id",
        "depth",
        "n_bytes",
        _hash_node_id(
            col(prefix_sum) + value for prefix_sum, value in lanes.items()
        ).alias("node"),
        _hash_node_id(map(col, lanes)).alias("parent"),
        _hash_node_id(
            col(prefix_sum) + value for prefix_sum, value in first_turn_hashes.items()
        ).alias("tree"),
    )


def _hash_node_id(values: Iterable[Column]) -> Column:
    return unhex(md5(concat_ws(" ", *values)))
