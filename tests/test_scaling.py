"""Test physical plans and the code paths for large or skewed data, forcing those paths on small inputs."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    nullif,
    rand,
    sha1,
    spark_partition_id,
    when,
)

from platewatch.files import Scratch
from platewatch.operators.components import connected_components
from platewatch.operators.relational import (
    top_n_per_key,
    lookup,
    filter_new_rows,
    repartition_if_small,
    find_existing_keys,
    with_surrogate_keys,
)
from platewatch.operators.salting import equi_join, salted_join, split_matched_unmatched
from platewatch.operators.screening import accepted, deduplicate_with_bitmap
from platewatch.operators.sequences import Lag, with_window_columns
from platewatch.plans import feed, loads, quality, reports, risk
from platewatch.session import SEGMENT_ROWS, settings
from tests.support import assert_same_rows, get_executed_plan, sorted_tuples

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    ("segment_rows", "partitions"),
    [(1, 8), (2, 8), (40, 2), (40, 4), (40, 8), (40, 16)],
)
def test_segmented_window_matches_python_reference(spark, segment_rows, partitions):
    rng = random.Random(segment_rows)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, str(n % 90)]),
            "day": rng.randrange(3),
            "n": n,
            "value": value,
        }
        for n, value in enumerate(rng.choices([None, 1, 2, 5], k=3_000))
    ]
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: (row["day"], -row["n"])):
        prior_values = values_by_key.setdefault(row["key"], [None] * 3)
        window_values = {
            "last": prior_values[-1],
            "third": prior_values[-3],
            "sum": sum(filter(None, prior_values)),
        }
        expected.append({**row, **window_values, "place": len(prior_values) - 2})
        prior_values.append(row["value"])

    with settings(spark, {SEGMENT_ROWS.key: segment_rows}):
        lags = {"last": Lag("value"), "third": Lag("value", 3)}
        df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(
            partitions, "n"
        )
        result_df = with_window_columns(
            df, "key", ["day", -col("n")], lags, {"sum": col("value")}
        )
    assert "_segment" in get_executed_plan(result_df)
    assert_same_rows(result_df, pa.Table.from_pylist(expected))


@pytest.mark.parametrize("segment_rows", [1, 100])
def test_skewed_window_group_is_distributed_across_tasks(spark, segment_rows):
    skewed_df = spark.range(40_000).withColumns({"key": lit(1), "day": lit(7)})
    with settings(spark, {SEGMENT_ROWS.key: segment_rows, **NO_COALESCING}):
        numbered_df = with_window_columns(skewed_df, "key", ["day", "id"])
        rows = numbered_df.select(
            spark_partition_id(), col("place") == col("id") + 1
        ).collect()
    assert all(has_correct_row_number for _, has_correct_row_number in rows)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 10_000


def test_window_joins_groups_table_without_extra_shuffle(spark):
    df = spark.range(4_000).withColumn("key", col("id") % 2)
    with settings(spark, {SEGMENT_ROWS.key: 100, **NO_BROADCASTS}):
        numbered_df = with_window_columns(
            df, "key", ["id"], groups=spark.range(1, 3).toDF("key")
        )
        assert sorted_tuples(numbered_df, "id", "place") == [
            (2 * row_number - 1, row_number) for row_number in range(1, 2_001)
        ]
        join_input = get_executed_plan(numbered_df).partition("SortMergeJoin")[2]
    assert join_input.index("Window") < join_input.index("Exchange")


@pytest.mark.parametrize("join", [equi_join, lookup])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(
    spark, join, how
):
    # A matched hot key, an unmatched hot key and null keys each account for a quarter of the rows.
    id_col = col("id")
    key = (
        when(id_col % 4 == 0, 0).when(id_col % 4 == 1, -1).when(id_col % 4 == 2, id_col)
    )
    skewed_df = spark.range(12_000).withColumn("key", key)
    lookup_df = spark.range(6_000).select(
        nullif(id_col, lit(1)).alias("key"), (id_col * 7).alias("value")
    )
    with settings(spark, {SEGMENT_ROWS.key: 20, **NO_BROADCASTS, **NO_COALESCING}):
        salted_df = salted_join(skewed_df, lookup_df, ["key"], how, "id", join=join)
        assert_same_rows(salted_df, join(skewed_df, lookup_df, ["key"], how))
        rows_per_task = Counter(salted_df.select(spark_partition_id()).collect())
    assert max(rows_per_task.values()) < 2_500


def test_salted_join_skips_skew_detection_for_broadcastable_table(spark):
    large_df = spark.range(10**15).withColumn("key", col("id") % 2)
    assert "_salt" not in get_executed_plan(
        salted_join(large_df, spark.range(2).toDF("key"), ["key"], "inner", "id")
    )


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(100, False), (10**6, True), (10**9, False)]
)
def test_repartitions_only_inputs_with_too_few_splits(spark, rows, is_shuffled):
    assert (
        "Exchange" in get_executed_plan(repartition_if_small(spark.range(rows), "id"))
    ) == is_shuffled


def test_connected_components_of_long_chains_hubs_and_cycles(spark):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 1_400)
    chain = nodes[:800]
    hub = nodes[800:1_390]
    cycle = nodes[1_390:]
    sorted_chain = list(range(600))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(sorted_chain[1:], sorted_chain, strict=False),
        *((hub[0], spoke) for spoke in hub * 2),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    with Scratch(spark, "test") as scratch:
        components = sorted_tuples(
            connected_components(
                spark.createDataFrame(edges, "source bigint, target bigint"), scratch
            )
        )
    members = {}
    for node, component in components:
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, [chain, hub, cycle, sorted_chain])
    )
    assert all(component in group for component, group in members.items())


@pytest.mark.parametrize(
    ("edges", "groups"),
    [([], []), ([(1, 1)], []), ([(1, 2), (3, 2), (7, 8)], [[1, 2, 3], [7, 8]])],
)
def test_small_graph_is_not_coalesced_to_single_partition(spark, edges, groups):
    with Scratch(spark, "test") as scratch:
        components = connected_components(
            spark.createDataFrame(edges, "source bigint, target bigint"), scratch
        )
        assert "Coalesce 1" not in get_executed_plan(
            components
        ) and "MapInArrow" not in get_executed_plan(components)
        members = (
            components.groupBy("component")
            .agg(collect_list("node").alias("nodes"))
            .collect()
        )
    assert sorted(sorted(row.nodes) for row in members) == groups


def test_surrogate_keys_are_contiguous_and_deterministic(spark):
    def assign_keys(seed):
        df = spark.range(1_000).repartition(7, "id").sortWithinPartitions(rand(seed))
        return sorted_tuples(
            with_surrogate_keys(df, "key", above=2**31 - 1, order=["id"]), "key", "id"
        )

    keys = [key for key, _ in assign_keys(1)]
    assert keys == list(range(2**31, 2**31 + 1_000))
    assert assign_keys(1) == assign_keys(2)


@pytest.mark.parametrize(
    "query",
    [feed.establishment_dimension, risk.risk_mart_compact, risk.inspection_history],
    ids=name_of,
)
def test_recomputation_after_executor_loss_is_deterministic(spark, data_root, query):
    with settings(spark, {SEGMENT_ROWS.key: 5, **NO_BROADCASTS, **NO_COALESCING}):
        df = query(spark, str(data_root / "sf0.01"))
        expected = Counter(df.collect())
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert Counter(df.collect()) == expected


def test_lookup_against_unmaterialized_aggregate_uses_aqe_skew_join(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") > 5, col("id"))
    payload = sha1(col("id").cast("string"))
    df = spark.range(90_000, numPartitions=8).select(
        key.alias("key"), payload.alias("load")
    )
    low_skew_threshold_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_threshold_conf | NO_BROADCASTS):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_key(
            spark.range(100).withColumn("key", col("id") % 3), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_batch_filters_large_table_before_shuffle(spark):
    large_df = spark.range(10**12).select((col("id") * 2).alias("key"))
    plan = get_executed_plan(
        find_existing_keys(large_df, spark.range(10).toDF("key"), "key")
    )
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_filter_new_rows_avoids_shuffle_when_few_keys_overlap(spark):
    existing_df = spark.range(2_000_000)
    batch_df = spark.range(1_999_990, 4_000_000)
    with Scratch(spark, "test") as scratch:
        new_df = filter_new_rows(existing_df, batch_df, "id", scratch)
        assert "hashpartitioning" not in get_executed_plan(new_df)
        assert tuple(new_df.agg(F.min("id"), count("*")).first()) == (
            2_000_000,
            2_000_000,
        )


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (feed.clean_inspections, "Comments:[^|]"),
        (feed.parse_violations_direct, "Comments:[^|]"),
        (quality.route_reconciliation, "Comments:[^|]"),
        (quality.feed_quality_profile, "Comments:[^|]"),
        (quality.parser_loss_report, "Comments:[^|]"),
        (feed.date_dimension, "(?!0000)"),
        (risk.risk_mart_compact, "Exchange hashpartitioning"),
    ],
    ids=name_of,
)
def test_expensive_steps_run_once_without_python_udfs(
    spark, hostile_dir, query, costly_step
):
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1_000}):
        plan = get_executed_plan(query(spark, hostile_dir))
    assert plan.count(costly_step) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (feed.establishment_dimension, "violations#"),
        (reports.kpi_report, "inspector_comment"),
    ],
    ids=["dimension", "report"],
)
def test_unused_text_columns_are_pruned(spark, hostile_dir, query, unread):
    assert unread not in get_executed_plan(query(spark, hostile_dir))


def test_split_matched_unmatched_avoids_shuffle_when_few_keys_are_unmatched(spark):
    keys_df = spark.range(2_000_000).toDF("key")
    df = spark.range(2_000_010).withColumn("key", nullif("id", lit(7)))
    with Scratch(spark, "test") as scratch:
        matched_df, unmatched_df = split_matched_unmatched(
            df, keys_df, "key", "id", scratch
        )
        assert "hashpartitioning" not in get_executed_plan(
            matched_df
        ) + get_executed_plan(unmatched_df)
        assert matched_df.count() == 1_999_999
        assert sorted_tuples(unmatched_df, "id") == [
            (2_000_000 + offset,) for offset in range(10)
        ]


def test_bitmap_deduplication_ranks_only_records_with_duplicate_ids(spark, monkeypatch):
    captured_dfs = []
    select_exprs = (
        "id AS record_no",
        "string(id % 990) AS inspection_id",
        "if(id % 7 = 0, 'x', null) AS inspection_date",
    )
    records = spark.range(1_000).selectExpr(*select_exprs)
    with Scratch(spark, "test") as scratch, settings(spark, NO_BROADCASTS):
        assert_same_rows(deduplicate_with_bitmap(records, scratch), accepted(records))
        monkeypatch.setattr(
            "platewatch.operators.screening.best_versions",
            lambda df: captured_dfs.append(df) or df,
        )
        deduplicate_with_bitmap(records, scratch)
        assert [df.count() for df in captured_dfs] == [20]
