"""Test partition pruning during loads and shuffle-free joins on bucketed tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when, xxhash64

from platewatch.files import Scratch
from platewatch.jobs import loading, maintenance
from platewatch.jobs.stock import WarehouseSnapshot
from platewatch.operators.audits import stored_count_audit
from platewatch.operators.previews import most_cited_facilities
from platewatch.operators.staging import with_staged_counts
from platewatch.operators.star import flatten, find_uncited_inspections
from platewatch.plans import loads_sql, quality_sql, staging_sql
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    INSPECTION_FEED,
    INSPECTION_TABLES,
    STAGING_TABLES,
    STAR_TABLES,
)
from platewatch.session import settings
from platewatch.sources.layout import FLAT_LAYOUT, PARTITIONED, Layout
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_feed,
    get_executed_plan,
    run_sql,
    sorted_tuples,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
PARTITIONED_BUCKETED_LAYOUT = Layout(block_bits=9, buckets=3)


def test_load_prunes_partitions_by_batch_ids(spark, warehouse):
    loading.load_feed(
        make_feed(
            spark, *({"inspection_id": str(block * 2**24)} for block in range(5))
        ),
        warehouse,
    )
    assert warehouse.layout(FACT_INSPECTIONS) == PARTITIONED
    with Scratch(spark, "test") as scratch:
        batch = spark.range(3 * 2**24, 3 * 2**24 + 2).toDF("inspection_id")
        new_df = WarehouseSnapshot(warehouse, STAR_TABLES, scratch).not_in(
            FACT_INSPECTIONS, batch
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*id_block#\d+ = 3", get_executed_plan(new_df)
        )
        assert sorted_tuples(new_df) == [(3 * 2**24 + 1,)]


def test_sparse_ids_respect_partition_limit_and_write_one_file_per_partition(
    spark, warehouse
):
    warehouse.create([FACT_VIOLATIONS], Layout(block_bits=4, folders=12))
    ids = spark.range(1_000, numPartitions=8).select(
        when(col("id") > 9, xxhash64("id")).alias("inspection_id")
    )
    snapshot_df = warehouse.read(FACT_VIOLATIONS)
    warehouse.append(FACT_VIOLATIONS, ids)
    assert (
        len(list(Path(warehouse.path(FACT_VIOLATIONS.name)).glob("id_block=*"))) == 12
    )
    assert len(warehouse.added_since(FACT_VIOLATIONS, snapshot_df).inputFiles()) == 12
    assert_same_rows(
        warehouse.read_near(FACT_VIOLATIONS, ids).select("inspection_id"), ids
    )


def test_load_into_partitioned_bucketed_tables_matches_reference_sql(
    spark, warehouse, hostile_dir
):
    source = Warehouse(spark, hostile_dir)
    warehouse.create(STAR_TABLES, PARTITIONED_BUCKETED_LAYOUT)
    warehouse.copy_from(source, STAR_TABLES)
    snapshot_df = warehouse.read(FACT_INSPECTIONS)
    with settings(spark, NO_BROADCASTS):
        loading.load_feed(source.read(INSPECTION_FEED), warehouse)

    expected = run_sql(loads_sql.INCREMENTAL_STAR_LOAD, hostile_dir).drop_columns(
        "is_new"
    )
    assert_same_rows(flatten(warehouse.star()), expected)
    assert_same_rows(snapshot_df, source.read(FACT_INSPECTIONS))
    assert spark.catalog.listTables("default", "platewatch*") == []


@pytest.mark.parametrize(
    "layout",
    [Layout(buckets=4), PARTITIONED_BUCKETED_LAYOUT],
    ids=["bucketed", "partitioned too"],
)
def test_bucketed_inspections_join_citations_without_shuffle(
    spark, warehouse, hostile_dir, layout
):
    source = Warehouse(spark, hostile_dir)
    warehouse.create(INSPECTION_TABLES, layout)
    for remainder in (0, 1):
        batches = {
            table: source.read(table).where(f"pmod({table.key}, 2) = {remainder}")
            for table in INSPECTION_TABLES
        }
        warehouse.append_all(batches)

    staging_dfs = list(map(warehouse.read, STAGING_TABLES))
    star = warehouse.star()
    uncited_sql = "SELECT inspection_id FROM fact_inspections ANTI JOIN fact_violations USING (inspection_id)"
    with settings(spark, NO_BROADCASTS):
        for df, reference_sql in (
            (
                with_staged_counts(
                    staging_dfs[0].select("inspection_id"), staging_dfs[1]
                ),
                staging_sql.STAGED_TIER_COUNTS,
            ),
            (most_cited_facilities(*staging_dfs), staging_sql.MOST_CITED_FACILITIES),
            (find_uncited_inspections(star), uncited_sql),
            (stored_count_audit(star), quality_sql.STORED_COUNT_AUDIT),
        ):
            _, join_node, join_inputs = get_executed_plan(df).partition("SortMergeJoin")
            assert join_node and "Exchange" not in join_inputs
            assert_same_rows(df, run_sql(reference_sql, hostile_dir))


def test_compaction_changes_layout_only_when_requested(spark, warehouse, hostile_dir):
    citations = Warehouse(spark, hostile_dir).read(FACT_VIOLATIONS)
    warehouse.append(FACT_VIOLATIONS, citations)
    for requested, expected, max_files in (
        (PARTITIONED_BUCKETED_LAYOUT, PARTITIONED_BUCKETED_LAYOUT, 12),
        (None, PARTITIONED_BUCKETED_LAYOUT, 12),
        (FLAT_LAYOUT, FLAT_LAYOUT, 1),
    ):
        stats = maintenance.compact(warehouse, [FACT_VIOLATIONS], layout=requested)
        assert (
            warehouse.layout(FACT_VIOLATIONS) == expected
            and stats["fact_violations"].files_after <= max_files
        )
        assert_same_rows(warehouse.read(FACT_VIOLATIONS), citations)


def test_register_rejects_partitioned_table(warehouse):
    warehouse.create([FACT_INSPECTIONS], PARTITIONED)
    with pytest.raises(ValueError, match="layout"):
        warehouse.register("unsafe", [FACT_INSPECTIONS])


def test_append_skips_shuffle_when_each_task_writes_few_partitions(
    spark, warehouse, monkeypatch
):
    warehouse.create([FACT_VIOLATIONS], Layout(block_bits=4))
    plans, original_write = [], Layout.write

    def spy_write(layout, table, df, path):
        plans.append(get_executed_plan(df))
        original_write(layout, table, df, path)

    monkeypatch.setattr(Layout, "write", spy_write)
    ids = spark.range(320, numPartitions=5).toDF("inspection_id")
    warehouse.append(FACT_VIOLATIONS, ids)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert_same_rows(
        warehouse.read_near(FACT_VIOLATIONS, ids).select("inspection_id"), ids
    )
