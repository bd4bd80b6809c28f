"""Finds connected components of similar items that share buckets, without enumerating all pairs in a bucket.

Each pass picks a few pivots per bucket, compares them with the members outside their component, and removes them from
the bucket. A bucket is done once its remaining members belong to one component. The result is the same as for an
all-pairs comparison within each bucket, but a bucket of n duplicates costs only n comparisons.
Members that share a bucket but match nothing must still be compared with all others. A ``PairPrefilter`` makes those
comparisons cheap, and oversized buckets of such members are rebucketed if that separates them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from platewatch.files import Scratch
from platewatch.llm.union_find import find_roots, union
from platewatch.operators.relational import lookup, union_all
from platewatch.operators.salting import detect_hot_keys

# Factor by which the number of pivots per bucket grows with each pass.
PIVOT_GROWTH = 32
# A bucket's members are joined to its pivots in salted slices of about this size, each with its own join key.
SLICE_MEMBERS = 256
# A bucket is oversized if it still needs more than this many pivots after two passes.
CROWD_PIVOTS = 512

# Filters candidate pairs to those whose ``pivot`` and ``node`` are actually similar.
PairVerifier = Callable[[DataFrame], DataFrame]
# Assigns each ``node`` new ``bucket`` entries, such that two similar nodes share one where either has ``leads`` set.
Rebucketer = Callable[[DataFrame], DataFrame]


class PairPrefilter(NamedTuple):
    """A cheap pair filter with no false negatives. ``sketch`` computes a small ``sketch`` column for each ``node``."""

    sketch: Callable[[DataFrame], DataFrame]
    may_link: Callable[[Column, Column], Column]


def find_shared_buckets(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the entries of buckets with more than one member, with each bucket's lowest node as its ``pivot``.

    ``entries`` must hold distinct bigint ``bucket``-``node`` pairs. Nearly all buckets are singletons, so map-side
    aggregation would save nothing. Only hot buckets, too large for one task, are aggregated that way; their stats
    are broadcast, so their entries are not shuffled.
    """
    aggs = {"pivot": F.min("node"), "members": count("*")}
    is_hot = detect_hot_keys(entries, "bucket").is_hot()
    bucket_window = Window.partitionBy("bucket")
    cold_entries = entries.where(~is_hot).withColumns(
        {name: agg.over(bucket_window) for name, agg in aggs.items()}
    )
    hot_stats = (
        entries.where(is_hot)
        .groupBy("bucket")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    hot_entries = entries.join(broadcast(hot_stats), "bucket")
    return scratch.keep(cold_entries.unionByName(hot_entries).where(col("members") > 1))


def linked_components(
    shared_buckets: DataFrame,
    verify: PairVerifier,
    scratch: Scratch,
    prefilter: PairPrefilter | None = None,
    rebucket: Rebucketer | None = None,
) -> DataFrame:
    """Return the union-find forest of verified links among the entries from ``find_shared_buckets``."""
    non_pivots = shared_buckets.where(col("node") != col("pivot"))
    links = (
        verify(non_pivots.select("pivot", "node").distinct())
        .select("pivot", "node")
        .toDF("left", "right")
    )
    forest = union(None, scratch.keep(links), scratch)

    pending = non_pivots.where(col("members") > 2).withColumn("leads", lit(True))
    pivot_quota = PIVOT_GROWTH
    sketches = None
    while True:
        members = scratch.keep(
            _get_pending_members(
                find_roots(pending.select("bucket", "node", "leads"), forest),
                pivot_quota,
            )
        )
        if members.isEmpty():
            return forest
        oversized = members.where(col("needed") > CROWD_PIVOTS)
        if rebucket and pivot_quota > PIVOT_GROWTH and not oversized.isEmpty():
            entries = scratch.keep(
                find_roots(rebucket(oversized.select("node").distinct()), forest)
            )
            rebucketed = scratch.keep(_get_pending_members(entries, pivot_quota))
            split_buckets = scratch.keep(_find_buckets_to_split(oversized, rebucketed))
            reassigned = rebucketed.join(
                oversized.join(split_buckets, "bucket", "left_semi"),
                "node",
                "left_semi",
            )
            pending = union_all(
                [lookup(members, split_buckets, ["bucket"], "left_anti"), reassigned]
            )
            rebucket = None
            continue
        if prefilter:
            sketches = sketches or scratch.keep(
                prefilter.sketch(members.select("node").distinct())
            )
            pairs = _pivot_pairs(members.join(sketches, "node"))
            pairs = pairs.where(
                prefilter.may_link(col("first.sketch"), col("second.sketch"))
            )
        else:
            pairs = _pivot_pairs(members)
        endpoints = pairs.select(
            "first.node", "second.node", "first.root", "second.root"
        )
        candidates = endpoints.toDF("pivot", "node", "left", "right").distinct()
        links = (
            _verify_component_pairs(candidates, verify, scratch)
            if prefilter
            else verify(candidates)
        )
        forest = union(forest, scratch.keep(links.select("left", "right")), scratch)
        pending = members.where(~col("is_pivot"))
        pivot_quota = pivot_quota * PIVOT_GROWTH


def _verify_component_pairs(
    candidates: DataFrame, verify: PairVerifier, scratch: Scratch
) -> DataFrame:
    """Verify one candidate per pair of components, and the rest only if it fails, since one link merges them."""
    candidates = scratch.keep(candidates)
    root_cols = ["left", "right"]
    first_pairs = (
        candidates.groupBy(root_cols)
        .agg(F.min(struct("pivot", "node")).alias("pair"))
        .select("pair.*", *root_cols)
    )
    verified = scratch.keep(verify(first_pairs))
    return verified.unionByName(
        verify(lookup(candidates, verified.select(root_cols), root_cols, "left_anti"))
    )


def _get_pending_members(members: DataFrame, pivot_quota: int) -> DataFrame:
    """Return the members of buckets with pairs left to compare, sampling about ``pivot_quota`` pivots per bucket.

    Every such pair has a member with ``leads`` set and a member outside the largest component. Pivots are sampled
    from the smaller of these two groups, whose size is ``needed``.
    """
    components = members.groupBy("bucket", "root").agg(
        count("*").alias("count"), count_if("leads").alias("leaders")
    )
    bucket_stats = components.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.sum("leaders").alias("leaders"),
        F.max(struct("count", "root")).alias("main"),
    )
    pivots_needed = least(col("size") - col("main.count"), "leaders")
    is_eligible = when(pivots_needed == col("leaders"), col("leads")).otherwise(
        col("root") != col("main.root")
    )
    is_sampled = (
        pmod(
            xxhash64("node", lit(pivot_quota)),
            greatest(ceil(pivots_needed / pivot_quota), lit(1)),
        )
        == 0
    )
    return lookup(
        members, bucket_stats.where(pivots_needed > 0), ["bucket"], "inner"
    ).select(
        *members.columns,
        pivots_needed.alias("needed"),
        (is_eligible & is_sampled).alias("is_pivot"),
        ceil(col("size") / SLICE_MEMBERS).alias("slices"),
    )


def _find_buckets_to_split(oversized: DataFrame, rebucketed: DataFrame) -> DataFrame:
    """Return each oversized ``bucket`` whose members would need fewer pivot comparisons after rebucketing.

    Lines that only share a template benefit. Near-duplicates of one line would collide again in dozens of new buckets.
    """
    comparison_deltas = oversized.select("node", "needed").union(
        rebucketed.select("node", -col("needed"))
    )
    node_savings = comparison_deltas.groupBy("node").agg(F.sum("needed").alias("saved"))
    bucket_savings = (
        oversized.join(node_savings, "node")
        .groupBy("bucket")
        .agg(F.sum("saved").alias("saved"))
    )
    return bucket_savings.where(col("saved") > 0).select("bucket")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each pivot (``first``) with the members of its bucket that are in other components (``second``)."""
    pivots = members.where("is_pivot").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    salted_members = members.withColumn("slice", pmod(xxhash64("node"), "slices"))
    # The slices are already balanced. Repartition explicitly, or Spark splits both sides into thousands of tiny tasks.
    join_keys = ["bucket", "slice"]
    pairs = (
        pivots.repartition(*join_keys)
        .alias("first")
        .join(salted_members.repartition(*join_keys).alias("second"), join_keys)
    )
    is_reverse_pair = col("second.is_pivot") & (col("second.node") < col("first.node"))
    return pairs.where((col("first.root") != col("second.root")) & ~is_reverse_pair)
