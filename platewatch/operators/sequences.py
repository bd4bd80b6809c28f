"""Skew-tolerant lags and running totals over ordered groups.

A standard window sorts each group in a single task, which creates a straggler when one establishment has a third
of all visits. This module splits skewed groups into consecutive segments. Each segment is a separate window
partition and receives carry-over state from the preceding segments: their totals and their last few rows. The
result is exact for any choice of split points, and input without skewed groups uses a standard window.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewatch.operators.relational import lookup
from platewatch.operators.salting import SAMPLES_PER_SEGMENT, detect_hot_keys
from platewatch.session import SEGMENT_ROWS

# Caps the split points and per-segment carry-over rows, which are the only data collected or broadcast.
MAX_SPLIT_POINTS = 16_384


class Lag(NamedTuple):
    """Specifies the value of ``column`` from ``distance`` rows earlier."""

    column: str
    distance: int = 1


class _SplitPoints(NamedTuple):
    """Sorted split points (``_cuts``) and their ``_count`` per skewed group, with the maximum count in ``most``."""

    points: DataFrame
    most: int


def with_window_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    lags: Mapping[str, Lag] | None = None,
    totals: Mapping[str, Column] | None = None,
    groups: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add row number, lag and running total columns, partitioned by ``key``. Null keys form one group.

    ``order_by`` is ascending and must be unique within a group. ``place`` is the 1-based row number in the group.
    Each ``lags`` column is null if there is no row at that offset. Each ``totals`` column sums an expression over
    all preceding rows, starting at 0. ``groups`` is an optional table with one row per key, joined with join type
    ``how`` on the window's partitioning to avoid another shuffle.

    This eagerly scans the key column to detect skewed groups, then their ordering columns to compute split points.
    """
    lags, totals = lags or {}, totals or {}
    with_sort_key = df.withColumn("_position", struct(*order_by))
    split_points = _compute_split_points(with_sort_key, key)
    if split_points is None:
        df = df.withColumns(_window_columns([key], order_by, lags, totals))
        return df if groups is None else df.join(groups, key, how)

    segment_keys = [key, "_segment"]
    segmented = _with_segment(with_sort_key, key, split_points)
    windowed = segmented.drop("_position", "_is_cut").withColumns(
        _window_columns(segment_keys, order_by, lags, totals)
    )
    if groups is not None:
        windowed = windowed.join(
            _replicate_per_segment(groups, key, split_points), segment_keys, how
        )
    carry_over = _compute_carry_over(
        segmented.where("_is_cut"), key, lags, {**totals, "place": lit(1)}
    )

    adjusted_cols = {
        name: col(name) + coalesce(f"_before.{name}", lit(0))
        for name in (*totals, "place")
    }
    for name, lag in lags.items():
        tail_index = lag.distance - col("place").cast("int")
        adjusted_cols[name] = when(tail_index < 0, col(name)).otherwise(
            get("_before.tail", tail_index)[lag.column]
        )
    return (
        lookup(windowed, broadcast(carry_over), segment_keys)
        .withColumns(adjusted_cols)
        .drop("_segment", "_before")
    )


def _window_columns(
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    lags: Mapping[str, Lag],
    totals: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "place": row_number().over(window).cast("bigint"),
        **{
            name: F.lag(lag.column, lag.distance).over(window)
            for name, lag in lags.items()
        },
        **{
            name: coalesce(F.sum(expr).over(preceding_window), lit(0))
            for name, expr in totals.items()
        },
    }


def _compute_split_points(df: DataFrame, key: str) -> _SplitPoints | None:
    """Compute split points for the skewed groups, or return None if there are none.

    Split points are evenly spaced over a sorted sample, as in range partitioning. They follow the data
    distribution, so even a group whose rows all share one date is split. They are collected to the driver so that
    every use sees the same values.
    """
    hot_keys = detect_hot_keys(df, key)
    if not hot_keys.sizes:
        return None

    segment_rows = max(
        SEGMENT_ROWS.get(df.sparkSession),
        sum(hot_keys.sizes.values()) // MAX_SPLIT_POINTS,
    )
    stride = min(SAMPLES_PER_SEGMENT, segment_rows)
    boundaries = F.filter(
        sort_array(collect_list("_position")), lambda _, index: index % stride == 0
    )
    points = (
        df.where(hot_keys.is_hot())
        .select(key, "_position")
        .sample(stride / segment_rows, seed=0)
        .orderBy(xxhash64(key, "_position"))
        .limit(MAX_SPLIT_POINTS * stride)
        .groupBy(key)
        .agg(boundaries.alias("_cuts"))
        .withColumn("_count", size("_cuts"))
    )
    arrow_table = points.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return _SplitPoints(
        broadcast(df.sparkSession.createDataFrame(arrow_table, points.schema)),
        max(arrow_table["_count"].to_pylist()),
    )


def _with_segment(df: DataFrame, key: str, split_points: _SplitPoints) -> DataFrame:
    """Add ``_is_cut`` (whether the group is split) and ``_segment`` (the count of split points at or before the row)."""
    df = lookup(df, split_points.points, [key]).withColumns(
        {"_is_cut": col("_count").isNotNull(), "_segment": lit(0)}
    )
    # Unrolled binary search over the split points.
    for bit in reversed(range(split_points.most.bit_length())):
        candidate_segment = col("_segment") + 2**bit
        reaches_split_point = get("_cuts", candidate_segment - 1) <= col("_position")
        df = df.withColumn(
            "_segment",
            when(reaches_split_point, candidate_segment).otherwise(col("_segment")),
        )
    # explode is an optimizer barrier. Inlined into a filter or join key, the expression would triple in size per step.
    return df.withColumn("_segment", explode(array("_segment"))).drop("_cuts", "_count")


def _replicate_per_segment(
    groups: DataFrame, key: str, split_points: _SplitPoints
) -> DataFrame:
    segment_ids = sequence(lit(0), coalesce("_count", lit(0)))
    with_split_count = groups.join(split_points.points.drop("_cuts"), key, "left")
    return with_split_count.withColumn("_segment", explode(segment_ids)).drop("_count")


def _compute_carry_over(
    skewed_rows: DataFrame,
    key: str,
    lags: Mapping[str, Lag],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute each segment's ``_before`` struct: the totals and last rows (newest first) of the preceding segments."""
    segment_window = Window.partitionBy(key).orderBy("_segment")
    agg_exprs = [F.sum(expr).alias(name) for name, expr in totals.items()]
    carry_over_cols = [
        F.sum(name)
        .over(segment_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias(name)
        for name in totals
    ]

    if lags:
        max_lag = max(lag.distance for lag in lags.values())
        descending_window = Window.partitionBy(key, "_segment").orderBy(
            desc("_position")
        )
        skewed_rows = skewed_rows.withColumn(
            "_from_end", row_number().over(descending_window)
        )
        lag_values = struct("_position", *sorted({lag.column for lag in lags.values()}))
        agg_exprs.append(
            collect_list(when(col("_from_end") <= max_lag, lag_values)).alias("tail")
        )
        preceding_tails = flatten(
            collect_list("tail").over(segment_window.rowsBetween(-max_lag, -1))
        )
        carry_over_cols.append(
            F.slice(sort_array(preceding_tails, asc=False), 1, max_lag).alias("tail")
        )

    per_segment = skewed_rows.groupBy(key, "_segment").agg(*agg_exprs)
    return per_segment.select(
        key, "_segment", struct(*carry_over_cols).alias("_before")
    )
