"""Tests that deletes and corrections rewrite only the affected files and recover from a failure at any step."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from platewatch.jobs.loading import load_feed
from platewatch.jobs.maintenance import apply_corrections, delete_inspections
from platewatch.operators.star import flatten
from platewatch.plans import loads_sql
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_TABLES,
    FACT_VIOLATIONS,
    VOIDED_INSPECTIONS,
)
from platewatch.sources.changes import Change
from platewatch.sources.layout import FLAT_LAYOUT, Layout
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    Outage,
    assert_same_rows,
    make_feed,
    get_executed_plan,
    run_sql,
    inject_rename_failure,
    read_data_files,
    sorted_tuples,
    unreadable,
)

LAYOUTS = {
    "flat": FLAT_LAYOUT,
    "partitioned": Layout(block_bits=4),
    "bucketed": Layout(block_bits=5, buckets=2),
}


def populate_warehouse(warehouse, layout=FLAT_LAYOUT):
    """Write inspections 0 to 63 across four files, with two citations per inspection."""
    warehouse.create(FACT_TABLES, layout)
    spark = warehouse.spark
    warehouse.append(
        FACT_INSPECTIONS, spark.range(64, numPartitions=4).toDF("inspection_id")
    )
    citations = spark.range(128, numPartitions=4).selectExpr(
        "id AS violation_id", "id DIV 2 AS inspection_id"
    )
    warehouse.append(
        FACT_VIOLATIONS,
        citations.withColumn("inspector_comment", F.hex("violation_id")),
    )


def void_ids(warehouse, *ids):
    return delete_inspections(
        warehouse.spark.range(1).select(explode(lit([*ids])).alias("inspection_id")),
        warehouse,
    )


def assert_remaining_inspections(warehouse, ids):
    assert sorted_tuples(warehouse.read(FACT_INSPECTIONS), "inspection_id") == [
        (key,) for key in sorted(ids)
    ]
    citations = sorted_tuples(
        warehouse.read(FACT_VIOLATIONS), "violation_id", "inspector_comment"
    )
    assert citations == [(key, f"{key:X}") for key in range(128) if key // 2 in ids]


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_deleting_one_inspection_rewrites_one_file_per_table(warehouse, layout):
    populate_warehouse(warehouse, layout)
    before = read_data_files(warehouse, *FACT_TABLES)
    assert void_ids(warehouse, 20, 20, 900, None) == (1, 2)

    after = read_data_files(warehouse, *FACT_TABLES)
    assert after.keys() == before.keys() and len(after.items() - before.items()) == 2
    assert_remaining_inspections(warehouse, set(range(64)) - {20})
    assert (
        void_ids(warehouse, 20) == (0, 0)
        and read_data_files(warehouse, *FACT_TABLES) == after
    )


def test_delete_prunes_unaffected_partitions(warehouse):
    populate_warehouse(warehouse, LAYOUTS["partitioned"])
    with unreadable(
        file
        for file in read_data_files(warehouse, *FACT_TABLES)
        if file.parent.name != "id_block=1"
    ):
        void_ids(warehouse, 20)
    assert_remaining_inspections(warehouse, set(range(64)) - {20})


def test_delete_recovers_from_failure_at_every_rename(warehouse, monkeypatch):
    populate_warehouse(warehouse)
    before = read_data_files(warehouse, *FACT_TABLES)
    ids_to_delete = [*range(16), 40]
    with monkeypatch.context() as patch, pytest.raises(Outage):
        inject_rename_failure(patch, 1)
        void_ids(warehouse, *ids_to_delete)
    assert read_data_files(warehouse, *FACT_TABLES) == before

    # Each retry completes one more rename before failing.
    for _ in range(7):
        with monkeypatch.context() as patch, pytest.raises(Outage):
            inject_rename_failure(patch, 2)
            void_ids(warehouse, *ids_to_delete)
    assert void_ids(warehouse, *ids_to_delete) == (0, 0)
    assert_remaining_inspections(warehouse, set(range(64)) - set(ids_to_delete))


def test_load_first_recovers_interrupted_change_with_missing_file(
    spark, warehouse, monkeypatch
):
    populate_warehouse(warehouse)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        inject_rename_failure(patch, 5)
        void_ids(warehouse, 20)
    assert warehouse.read(FACT_INSPECTIONS).count() == 48
    assert (
        load_feed(make_feed(spark, {"inspection_id": "21"}), warehouse).inserted[
            "fact_inspections"
        ]
        == 0
    )
    assert_remaining_inspections(warehouse, set(range(64)) - {20})


def test_stream_does_not_reprocess_rewritten_files(warehouse, tmp_path):
    def run_stream():
        writer = warehouse.stream(FACT_INSPECTIONS).writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()

    batch_sizes = []
    populate_warehouse(warehouse, LAYOUTS["partitioned"])
    run_stream()
    void_ids(warehouse, 20)
    run_stream()
    assert batch_sizes == [64]


def test_can_delete_all_rows_from_single_file_tables(spark, warehouse, hostile_dir):
    shutil.copytree(hostile_dir, warehouse.location)
    delete_inspections(warehouse.read(VOIDED_INSPECTIONS), warehouse)
    remaining_sql = f"SELECT row_id AS violation_id FROM ({loads_sql.CASCADE_DELETE}) WHERE table_name = 'fact_violations'"
    assert_same_rows(
        warehouse.read(FACT_VIOLATIONS).select("violation_id"),
        run_sql(remaining_sql, hostile_dir),
    )

    delete_inspections(Warehouse(spark, hostile_dir).read(FACT_INSPECTIONS), warehouse)
    empty_df = warehouse.read_as_stored(FACT_INSPECTIONS.name)
    assert empty_df.schema == FACT_INSPECTIONS.schema and empty_df.isEmpty()


def test_correcting_one_inspection_rewrites_only_its_partition(spark, warehouse):
    warehouse.create(FACT_TABLES, LAYOUTS["partitioned"])
    inspections = [
        {"inspection_id": key, "results": "Pass", "violations": "40. LABELS"}
        for key in ("1", "20", "21")
    ]
    load_feed(make_feed(spark, *inspections), warehouse)
    before = read_data_files(warehouse, *FACT_TABLES)
    apply_corrections(
        make_feed(
            spark,
            {**inspections[1], "results": "Fail", "violations": "3. SINKS | 4. TAPS"},
        ),
        warehouse,
    )

    changed_files = read_data_files(warehouse, *FACT_TABLES).items() ^ before.items()
    assert {file.parent.name for file, _ in changed_files} == {"id_block=1"}
    expected = [(1, "Pass", 1), (20, "Fail", 6), (21, "Pass", 1)]
    assert (
        sorted_tuples(
            flatten(warehouse.star()), "inspection_id", "results", "severity_points"
        )
        == expected
    )
    assert sorted_tuples(
        warehouse.read(FACT_VIOLATIONS).where("inspection_id = 20"), "violation_id"
    ) == [(4,), (5,)]


def test_rewrite_does_not_compute_or_hash_file_names_per_row(spark, warehouse):
    populate_warehouse(warehouse)
    plans = []

    def transform(df):
        plans.append(get_executed_plan(df))
        return df.where("inspection_id != 20")

    with Change(warehouse) as change:
        for table in FACT_TABLES:
            change.rewrite(table, spark.range(20, 21).toDF("inspection_id"), transform)
    assert_remaining_inspections(warehouse, set(range(64)) - {20})
    assert len(plans) == 2 and not any(
        expr in plan for plan in plans for expr in ("regexp_replace", "sha2")
    )
