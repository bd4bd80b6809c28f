"""Distributed union-find over bigint nodes using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from platewatch.files import Scratch
from platewatch.operators.relational import lookup
from platewatch.session import estimate_input_bytes

# Input bytes per task and output file in each iteration. Forests are often tiny and are rewritten frequently.
_TASK_BYTES = 2**20


def union(forest: DataFrame | None, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge the sets in ``forest`` along ``edges``, whose ``left`` and ``right`` endpoints are roots or new nodes.

    A forest maps every non-root ``node`` to its ``root``. In each iteration, every root with an edge is hooked onto
    its lowest-ranked neighbour, and the forest and edges are relabelled with the new parents. Ranks are hashes, so
    even a single long chain shrinks by a constant factor per iteration.
    """
    forest = (
        edges.limit(0)
        if forest is None
        else forest.select("node", "root").toDF("left", "right")
    )
    # Store the forest and edges in one table so that each iteration needs a single write.
    state = _tag_pairs(forest, False).unionByName(
        _tag_pairs(edges.where(col("left") != col("right")), True)
    )
    while not state.where("is_link").isEmpty():
        state = scratch.keep(
            _hook_and_shortcut(state).coalesce(
                estimate_input_bytes(state) // _TASK_BYTES + 1
            )
        )
    return state.select(col("left").alias("node"), col("right").alias("root"))


def find_roots(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``."""
    return lookup(df, forest, ["node"]).withColumn("root", coalesce("root", "node"))


def _tag_pairs(pairs: DataFrame, is_link: bool) -> DataFrame:
    return pairs.select("left", "right", lit(is_link).alias("is_link"))


def _hook_and_shortcut(state: DataFrame) -> DataFrame:
    left = col("left")
    right = col("right")
    edges = state.where("is_link")
    left_is_parent = xxhash64(left) < xxhash64(right)
    parent = when(left_is_parent, left).otherwise(right)
    child = when(left_is_parent, right).otherwise(left)
    parents = edges.groupBy(child.alias("child")).agg(
        min_by(parent, xxhash64(parent)).alias("parent")
    )

    def relabel(pairs: DataFrame, endpoint: str) -> DataFrame:
        joined = lookup(pairs, parents.withColumnRenamed("child", endpoint), [endpoint])
        return joined.withColumn(endpoint, coalesce("parent", endpoint)).drop("parent")

    relabelled = relabel(
        relabel(edges, "left").unionByName(state.where(~col("is_link"))), "right"
    )
    # A node that is both parent and child in one iteration is hooked again later, which can duplicate its forest row.
    return (
        relabelled.where(left != right)
        .unionByName(_tag_pairs(parents.toDF("left", "right"), False))
        .distinct()
    )
