"""Repair conversations at minimum cost into an optional system prompt followed by user/assistant turn pairs.

Turns are grouped into segments of bounded length, and only a segment's shape (two characters per turn) is passed to
the Python search. A short conversation is a single segment. For a longer one, each segment is searched for every pair
of entry and goal states. The same search then merges these paths with a bounded fan-in, and the overall optimum is
propagated back down to the segments. The edits are identical to those of a single search over the whole conversation.
"""

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from platewatch.llm.chats import edit_search
from platewatch.llm.chats.edit_search import (
    CLOSED,
    EMPTY,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    SegmentPath,
)
from platewatch.llm.chats.turns import CONTENT_HASH_COLUMNS, number_turns
from platewatch.llm.documents import ASCII_WHITESPACE
from platewatch.llm.workspace import Workspace
from platewatch.operators.relational import lookup
from platewatch.operators.sequences import Lag, with_window_columns

SEGMENT_TURNS = 16
FAULT_COLUMNS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_COLUMNS, "illegal", "cost")
# Allowed pairs of consecutive roles, by their initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")

_SEGMENT_KEYS = ["conv_id", "segment"]
_SEGMENT_PATHS_SCHEMA = (
    "array<struct<entry int, goal int, cost bigint, states array<int>>>"
)
_EDITS_SCHEMA = (
    "struct<cost bigint, audit string, turns array<struct<row int, role string>>>"
)
_SHAPE_CACHE_SIZE = 2**14


class Repair:
    """The minimum-cost repair of each conversation in ``turns``.

    A row is assigned the first fault that applies: *blank*, *duplicate* (same role and text as an earlier row) or
    *truncated* (no final ``.``, ``!`` or ``?``). Keeping a row (K) is free, changing its role (R) costs 3, deleting it
    (D) costs 4, and inserting an empty turn (I) costs 3. Blank and duplicate rows are always deleted, and retaining a
    truncated row adds 3. Ties are broken by the ASCII order of the edit codes. Roles are matched by their initials.

    Nulls and tied turns are handled as in ``number_turns``, so a repeated row counts as a duplicate. Texts of any
    length are preserved in full, and a task holds ``segment_turns`` of them at a time. Other columns are ignored, and
    empty input gives empty results.

    ``segments`` has one row per ``conv_id`` and ``segment``, with the repaired ``turns``, the segment's part of the
    ``METRIC_COLUMNS`` and ``audit``, and ``is_whole``, which can only be true for a single-segment conversation.
    """

    def __init__(self, turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> None:
        if segment_turns < 2:
            raise ValueError("A segment needs room for two turns.")
        spark = turns.sparkSession
        with Workspace(spark, "segments") as scratch:
            segments = scratch.keep(_split_into_segments(turns, segment_turns))
            planned = _plan_short_conversations(segments.where("is_whole"))
            partial_segments = segments.where(~col("is_whole"))
            if (
                max_segment := partial_segments.agg(F.max("segment")).first()[0]
            ) is not None:
                planned = planned.unionByName(
                    _plan_long_conversations(
                        partial_segments, max_segment, segment_turns, scratch
                    )
                )
            self.segments = Workspace(spark, "repairs").keep(_apply_edits(planned))

    def report(self) -> DataFrame:
        """Return the ``METRIC_COLUMNS`` and ``audit`` (the edit codes in order) for each ``conv_id``.

        ``gaps`` counts the turn numbers missing between the lowest and highest, and ``illegal`` counts the pairs of
        adjacent rows with an invalid role sequence.
        """
        audits = sort_array(collect_list(struct("segment", "audit")))["audit"]
        sums = (F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
        return self.segments.groupBy("conv_id").agg(
            *sums, array_join(audits, "").alias("audit")
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns, with ``turn`` renumbered from 0. Inserted turns have a null ``original_turn``."""
        segment_sizes = self.segments.where(~col("is_whole")).select(
            *_SEGMENT_KEYS, size("turns").alias("size")
        )
        offsets = with_window_columns(
            segment_sizes, "conv_id", ["segment"], totals={"offset": col("size")}
        ).select(*_SEGMENT_KEYS, "offset")
        exploded = lookup(self.segments, offsets, _SEGMENT_KEYS).select(
            "conv_id", "offset", posexplode("turns")
        )
        return exploded.select(
            "conv_id", (coalesce("offset", lit(0)) + col("pos")).alias("turn"), "col.*"
        )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group turns into segments of ordered ``rows``, counting turn number gaps and invalid role pairs per segment."""
    numbered = number_turns(
        turns, {"role_before": Lag("role"), "turn_before": Lag("turn")}
    )
    role_pair = concat(substring("role_before", 1, 1), substring("role", 1, 1))
    gap_size = greatest(col("turn").cast("bigint") - col("turn_before") - 1, lit(0))
    # Trim only when needed: trimming decodes the whole text, and few texts have trailing whitespace.
    is_trimmed = substring(col("text").cast("binary"), -1, 1) > lit(b" ")
    trimmed = when(is_trimmed, col("text")).otherwise(
        rtrim("text", lit(ASCII_WHITESPACE))
    )
    last_byte = substring(trimmed.cast("binary"), -1, 1).alias("ending")
    row = struct(
        "place",
        struct(*CONTENT_HASH_COLUMNS).alias("content"),
        last_byte,
        "turn",
        "role",
        "text",
    )
    segments = numbered.groupBy(
        "conv_id", expr(f"(place - 1) DIV {segment_turns}").alias("segment")
    ).agg(
        sort_array(collect_list(row)).alias("rows"),
        F.sum(gap_size).alias("gaps"),
        count_if(~role_pair.isin(*VALID_ROLE_PAIRS)).alias("illegal"),
    )
    return segments.withColumn(
        "is_whole", (col("segment") == 0) & (size("rows") < segment_turns)
    )


def _plan_short_conversations(segments: DataFrame) -> DataFrame:
    content_hashes = col("rows.content")
    first_positions = F.filter(
        "rows", lambda row, i: array_position(content_hashes, row["content"]) > i
    )["place"]
    with_faults = _with_faults(segments.withColumn("firsts", first_positions))
    return with_faults.withColumns({"entry": lit(EMPTY), "goal": lit(CLOSED)})


def _plan_long_conversations(
    segments: DataFrame, max_segment: int, fan_in: int, scratch: Workspace
) -> DataFrame:
    """Add each segment's faults and its ``entry`` and ``goal`` states in the conversation's optimal repair."""
    content_hashes = segments.select(
        *_SEGMENT_KEYS, inline(arrays_zip("rows.content", "rows.place"))
    )
    first_occurrences = content_hashes.groupBy("conv_id", "content").agg(
        F.min("segment").alias("segment"), F.min("place").alias("place")
    )
    first_positions = first_occurrences.groupBy(_SEGMENT_KEYS).agg(
        collect_list("place").alias("firsts")
    )
    with_faults = scratch.keep(
        _with_faults(lookup(segments, first_positions, _SEGMENT_KEYS))
    )

    def merge_paths(segment_paths: list[list[dict]]) -> list[SegmentPath]:
        return edit_search.merge_segment_paths(
            [SegmentPath(**path) for path in paths] for paths in segment_paths
        )

    levels = []
    level = with_faults.select(
        *_SEGMENT_KEYS,
        _apply_cached_udf(edit_search.cross_rows, _SEGMENT_PATHS_SCHEMA, "shape").alias(
            "ways"
        ),
    )
    while not levels or max_segment >= fan_in ** len(levels):
        child_paths = sort_array(collect_list(struct("segment", "ways")))["ways"].alias(
            "parts"
        )
        grouped = level.groupBy(
            "conv_id", expr(f"segment DIV {fan_in}").alias("segment")
        ).agg(child_paths)
        level = scratch.keep(
            grouped.select(
                *_SEGMENT_KEYS,
                _apply_cached_udf(
                    merge_paths, _SEGMENT_PATHS_SCHEMA, "parts", memory=0
                ).alias("ways"),
            )
        )
        levels.append(level)

    boundary_states = _propagate_boundary_states(
        levels.pop().withColumns({"entry": lit(EMPTY), "goal": lit(CLOSED)}), fan_in
    )
    for level in reversed(levels):
        boundary_states = _propagate_boundary_states(
            lookup(level, boundary_states, _SEGMENT_KEYS), fan_in
        )
    return lookup(with_faults, boundary_states, _SEGMENT_KEYS)


def _propagate_boundary_states(parent_segments: DataFrame, fan_in: int) -> DataFrame:
    """Derive the ``entry`` and ``goal`` states of each child segment from those of its parent."""
    selected_path = F.filter(
        "ways",
        lambda path: (path["entry"] == col("entry")) & (path["goal"] == col("goal")),
    )[0]
    states = parent_segments.select(
        *_SEGMENT_KEYS, selected_path["states"].alias("states")
    ).select("*", posexplode("states"))
    return states.where(col("pos") > 0).select(
        "conv_id",
        (col("segment") * fan_in + col("pos") - 1).alias("segment"),
        get("states", col("pos") - 1).alias("entry"),
        col("col").alias("goal"),
    )


def _with_faults(segments: DataFrame) -> DataFrame:
    """Replace ``firsts``, the positions of first occurrences, with the ``FAULT_COLUMNS`` counts and the ``shape``."""

    def classify_fault(row: Column) -> Column:
        is_first_occurrence = coalesce(
            array_contains("firsts", row["place"]), lit(False)
        )
        has_end_punctuation = row["ending"].isin(b".", b"!", b"?")
        return (
            when(row["ending"] == b"", "blank")
            .when(~is_first_occurrence, "duplicate")
            .when(~has_end_punctuation, "truncated")
        )

    def encode_row(role: Column, fault: Column) -> Column:
        status = (
            when(fault.isNull(), SOUND)
            .when(fault == "truncated", TRUNCATED)
            .otherwise(UNUSABLE)
        )
        role_initial = substring(role, 1, 1)
        return concat(
            when(role_initial.isin("s", "u", "a"), role_initial).otherwise("?"), status
        )

    def count_faults(fault_type: str) -> Column:
        return size(F.filter("faults", lambda fault: fault == fault_type))

    shape = array_join(zip_with("rows.role", "faults", encode_row), "")
    classified = segments.withColumn("faults", transform("rows", classify_fault))
    return classified.withColumns(
        {
            "shape": shape,
            **{fault_type: count_faults(fault_type) for fault_type in FAULT_COLUMNS},
        }
    ).drop("firsts", "faults")


def _apply_edits(segments: DataFrame) -> DataFrame:
    def build_turn(edit: Column) -> Column:
        row = get("rows", edit["row"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            role.alias("role"), text.alias("text"), row["turn"].alias("original_turn")
        )

    with_edits = segments.withColumn(
        "edits",
        _apply_cached_udf(
            edit_search.edit_rows, _EDITS_SCHEMA, "shape", "entry", "goal"
        ),
    )
    repaired = with_edits.select(
        "*",
        "edits.cost",
        "edits.audit",
        transform("edits.turns", build_turn).alias("turns"),
    )
    return repaired.select(
        *_SEGMENT_KEYS, "is_whole", *METRIC_COLUMNS, "audit", "turns"
    )


def _apply_cached_udf(
    func: Callable,
    return_type: str,
    *input_columns: str,
    memory: int = _SHAPE_CACHE_SIZE,
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF. Shapes often repeat, so each batch has an LRU cache of results."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(lru_cache(memory)(func), *(column.to_pylist() for column in columns)),
            arrow_type,
        )

    return arrow_udf(apply, return_type)(*input_columns)
