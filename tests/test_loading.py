"""Test that loads insert only new rows and recover from a failure at any write."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, reverse

from platewatch.files import Scratch
from platewatch.functions.grammars import DELIMITED
from platewatch.jobs import direct_route, downloads, loading, maintenance, staged_route
from platewatch.jobs.stock import WarehouseSnapshot
from platewatch.operators import dimensions
from platewatch.operators.audits import constraint_audit, count_rows
from platewatch.operators.relational import key_range_predicate
from platewatch.operators.screening import accepted
from platewatch.operators.star import flatten
from platewatch.plans import loads_sql
from platewatch.rules import DEFAULT_RULES, BoundingBox
from platewatch.schemas import (
    DIM_ESTABLISHMENT,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
    FACT_TABLES,
    FACT_VIOLATIONS,
    FEED_PAGES,
    INSPECTION_FEED,
    RAW_INSPECTIONS,
    RAW_VIOLATIONS,
    STAGING_TABLES,
    STAR_TABLES,
    VOIDED_INSPECTIONS,
)
from platewatch.session import settings
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    Outage,
    assert_same_rows,
    date_row,
    with_failing_append,
    make_feed,
    make_df,
    run_sql,
    sorted_tuples,
)

SHOP = {
    "dba_name": "Shop",
    "license_": "5",
    "address": "1 Elm Rd",
    "inspection_date": "2024-01-05",
}


def test_incremental_load_is_insert_only(spark, warehouse):
    loading.load_feed(
        make_feed(
            spark, {**SHOP, "inspection_id": "1", "risk": "low", "results": "Pass"}
        ),
        warehouse,
    )
    second_batch = make_feed(
        spark,
        {
            **SHOP,
            "inspection_id": "1",
            "results": "Fail",
            "violations": "3. SINKS | 3. SINKS",
        },
        {**SHOP, "inspection_id": "2", "risk": "high", "inspection_date": "2024-02-01"},
    )
    report = loading.load_feed(second_batch, warehouse)

    assert list(report.inserted.values()) == [1, 0, 0, 0, 1, 2]
    columns = (
        "results",
        "risk_level",
        "last_inspection_date",
        "total_violations_count",
        "stored_violations",
    )
    assert sorted_tuples(flatten(warehouse.star()), *columns) == [
        ("Pass", "Low", date(2024, 1, 5), 0, 2),
        ("Unknown", "Low", date(2024, 1, 5), 0, 0),
    ]
    assert not any(loading.load_feed(second_batch, warehouse).inserted.values())


def test_duplicate_natural_key_does_not_fan_out_facts(spark, warehouse):
    duplicates = [
        {"establishment_key": key, "license_number": 5, "dba_name": "SHOP"}
        for key in (4, 9)
    ]
    warehouse.append(DIM_ESTABLISHMENT, make_df(spark, DIM_ESTABLISHMENT, duplicates))
    loading.load_feed(make_feed(spark, {**SHOP, "inspection_id": "1"}), warehouse)
    assert sorted_tuples(
        warehouse.read(FACT_INSPECTIONS), "inspection_id", "establishment_key"
    ) == [(1, 4)]


def test_new_dimension_row_does_not_reuse_orphaned_foreign_key(spark, warehouse):
    warehouse.append(
        FACT_INSPECTIONS,
        make_df(
            spark, FACT_INSPECTIONS, [{"inspection_id": 1, "establishment_key": 1}]
        ),
    )
    loading.load_feed(make_feed(spark, {**SHOP, "inspection_id": "2"}), warehouse)
    assert sorted_tuples(flatten(warehouse.star()), "inspection_id", "dba_name") == [
        (1, None),
        (2, "SHOP"),
    ]


def test_dimension_upsert_and_append_do_not_reuse_orphaned_foreign_key(
    spark, warehouse, tmp_path
):
    warehouse.create([DIM_ESTABLISHMENT])
    warehouse.append(
        FACT_INSPECTIONS,
        make_df(
            spark, FACT_INSPECTIONS, [{"inspection_id": 1, "establishment_key": 7}]
        ),
    )
    feed = make_feed(spark, {**SHOP, "inspection_id": "2"})
    target = Warehouse(spark, tmp_path / "target")
    maintenance.upsert_establishments(feed, warehouse, target)
    loading.append_dimensions(feed, warehouse)
    assert [
        sorted_tuples(wh.read(DIM_ESTABLISHMENT), "establishment_key")
        for wh in (target, warehouse)
    ] == [[(8,)]] * 2


def test_late_arriving_record_does_not_cause_full_scan(spark, warehouse):
    warehouse.append(
        FACT_INSPECTIONS, spark.range(200_000, numPartitions=20).toDF("inspection_id")
    )
    batch = spark.range(199_000, 201_000).union(spark.range(5, 6)).toDF("inspection_id")
    pruned_df = warehouse.read(FACT_INSPECTIONS).where(
        key_range_predicate(batch, "inspection_id")
    )
    assert len(pruned_df.collect()) == 1_001
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_already_loaded_violation_text_is_nulled_before_shuffle(spark, warehouse):
    records = [
        {**SHOP, "inspection_id": inspection_id, "violations": "3. SINKS"}
        for inspection_id in "123"
    ]
    loading.load_feed(
        make_feed(spark, records[0], {**records[1], "violations": None}), warehouse
    )
    warehouse.append(FACT_INSPECTIONS, spark.range(10, 200_000).toDF("inspection_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}), Scratch(
        spark, "test"
    ) as scratch:
        snapshot = WarehouseSnapshot(warehouse, STAR_TABLES, scratch)
        result_df = loading.blank_loaded_violations(
            make_feed(spark, *records), snapshot
        )
        assert sorted_tuples(result_df, "inspection_id", "violations") == [
            ("1", None),
            ("2", "3. SINKS"),
            ("3", "3. SINKS"),
        ]
        assert (snapshot.size(FACT_INSPECTIONS), snapshot.highest("geography_key")) == (
            199_992,
            1,
        )


def test_date_dimension_handles_day_skipped_by_session_time_zone(spark):
    skipped_date = date(1994, 12, 31)
    inspections = accepted(
        make_feed(
            spark, {"inspection_id": "1", "inspection_date": skipped_date.isoformat()}
        )
    )
    assert sorted_tuples(dimensions.dates(inspections)) == [
        tuple(date_row(skipped_date).values())
    ]


def test_load_with_custom_city_rules_and_grammar(spark, warehouse):
    rules = replace(
        DEFAULT_RULES,
        city="PORT TOWN",
        box=BoundingBox(0, 1, 0, 1),
        priority_codes=(40, 49),
    )
    record = {
        "inspection_id": "1",
        "latitude": "1",
        "longitude": "0",
        "violations": "47. NON-FOOD - Comments: X | Y",
    }
    loading.load_feed(make_feed(spark, record), warehouse, rules, DELIMITED)
    assert sorted_tuples(warehouse.read(DIM_GEOGRAPHY), "city", "latitude") == [
        ("PORT TOWN", 1)
    ]
    citations = warehouse.read(FACT_VIOLATIONS)
    assert sorted_tuples(citations, "violation_description", "severity_weight") == [
        ("NON-FOOD", 3),
        ("Y", 1),
    ]
    assert sorted_tuples(
        warehouse.read(FACT_INSPECTIONS),
        "priority_violations_count",
        "total_violations_count",
    ) == [(1, 2)]


def test_load_recovers_from_failure_at_each_step(spark, warehouse, hostile_dir):
    feed = Warehouse(spark, hostile_dir).read(INSPECTION_FEED)
    warehouse.create(STAR_TABLES)
    for table in (DIM_GEOGRAPHY, FACT_INSPECTIONS, FACT_VIOLATIONS):
        with pytest.raises(Outage):
            loading.load_feed(feed, with_failing_append(warehouse, table))
    loading.load_feed(feed.repartition(5, reverse("dba_name")), warehouse)

    assert_same_rows(
        flatten(warehouse.star()), run_sql(loads_sql.DIRECT_STAR_BUILD, hostile_dir)
    )
    assert sorted_tuples(constraint_audit(warehouse.star()).where("bad_rows > 0")) == []


def test_skips_already_loaded_downloads(spark, warehouse):
    first = {**SHOP, "inspection_id": "1"}
    second = {**SHOP, "inspection_id": "2", "batch_no": 4}
    downloads.load_downloads(make_feed(spark, first), warehouse)
    writes = []
    downloads.load_downloads(
        make_feed(spark, first, second),
        warehouse,
        on_written=lambda *args: writes.append(args),
    )
    assert writes == [(4, table) for table in STAR_TABLES]
    fact_history = downloads.get_load_history(warehouse).where(
        "table_name = 'fact_inspections'"
    )
    assert sorted_tuples(fact_history, "batch_no", "rows_added", "rows_after") == [
        (1, 1, 1),
        (4, 1, 2),
    ]


def test_rejects_download_that_grew_after_loading(spark, warehouse):
    passed_record = {**SHOP, "inspection_id": "7", "results": "Pass"}
    downloads.load_downloads(make_feed(spark, passed_record), warehouse)
    with pytest.raises(ValueError, match="Download 1 has changed"):
        downloads.load_downloads(
            make_feed(
                spark, passed_record, {**passed_record, "violations": "3. SINKS"}
            ),
            warehouse,
        )
    assert sorted_tuples(
        flatten(warehouse.star()), "total_violations_count", "stored_violations"
    ) == [(0, 0)]


def test_backlog_load_with_failures_matches_sequential_loads(
    spark, tmp_path, hostile_dir
):
    feed = Warehouse(spark, hostile_dir).read(INSPECTION_FEED)
    bulk_warehouse = Warehouse(spark, tmp_path / "together")
    sequential_warehouse = Warehouse(spark, tmp_path / "apart")
    bulk_warehouse.create(STAR_TABLES)
    for table in (DIM_GEOGRAPHY, FACT_VIOLATIONS):
        with pytest.raises(Outage):
            downloads.load_downloads(feed, with_failing_append(bulk_warehouse, table))
    downloads.load_downloads(feed, bulk_warehouse)

    expected = []
    for (batch_no,) in sorted_tuples(feed.select("batch_no").distinct()):
        inserted = loading.load_feed(
            feed.where(col("batch_no") == batch_no), sequential_warehouse
        ).inserted
        row_counts = count_rows(sequential_warehouse.read_all(STAR_TABLES))
        expected += [
            (batch_no, name, inserted[name], row_count)
            for name, row_count in row_counts.items()
        ]
    assert sorted_tuples(downloads.get_load_history(bulk_warehouse)) == sorted(expected)
    assert count_rows(bulk_warehouse.read_all(STAR_TABLES)) == row_counts
    assert_same_rows(
        flatten(bulk_warehouse.star()), flatten(sequential_warehouse.star())
    )


@pytest.mark.parametrize("stop_at", STAGING_TABLES, ids=lambda table: table.name)
def test_staging_retry_distinguishes_own_citations_from_existing_orphans(
    spark, warehouse, stop_at
):
    orphan = {
        "violation_id": 70,
        "inspection_id": 1,
        "violation_code": 3,
        "violation_description": "SINKS",
    }
    warehouse.create(STAGING_TABLES)
    warehouse.append(RAW_VIOLATIONS, make_df(spark, RAW_VIOLATIONS, [orphan]))
    warehouse.append(
        RAW_INSPECTIONS, make_df(spark, RAW_INSPECTIONS, [{"inspection_id": 2}])
    )
    feed = make_feed(
        spark,
        *(
            {"inspection_id": inspection_id, "violations": "3. SINKS | 4. TAPS"}
            for inspection_id in "12"
        ),
    )

    with pytest.raises(Outage):
        staged_route.stage_feed(feed, with_failing_append(warehouse, stop_at))
    for _ in range(2):
        assert staged_route.stage_feed(feed, warehouse) == {
            "raw_inspections": 2,
            "raw_violations": 3,
        }
    assert sorted_tuples(
        warehouse.read(RAW_VIOLATIONS), "inspection_id", "violation_code"
    ) == [(1, 3), (1, 3), (1, 4)]


def test_staged_route_is_idempotent(spark, warehouse, hostile_dir):
    feed = Warehouse(spark, hostile_dir).read(INSPECTION_FEED)
    row_counts = staged_route.run_staged_route(feed, warehouse, warehouse)
    assert (
        len(row_counts) == 8
        and row_counts["fact_violations"] == row_counts["raw_violations"] > 0
    )
    assert staged_route.run_staged_route(feed, warehouse, warehouse) == row_counts
    assert sorted_tuples(constraint_audit(warehouse.star()).where("bad_rows > 0")) == []


def test_direct_route_is_idempotent(spark, warehouse, hostile_dir):
    responses = Warehouse(spark, hostile_dir).read(FEED_PAGES)

    def run_and_collect():
        result = direct_route.run_direct_route(responses, warehouse, date(2026, 1, 1))
        return replace(
            result,
            reports={name: sorted_tuples(df) for name, df in result.reports.items()},
        )

    first_result = run_and_collect()
    assert (
        first_result.rejected
        and first_result.superseded
        and len(first_result.reports) == 9
    )
    assert run_and_collect() == first_result


def test_append_missing_citations_is_idempotent(spark, warehouse, hostile_dir):
    source = Warehouse(spark, hostile_dir)
    warehouse.copy_from(source, FACT_TABLES)
    added_counts = [
        loading.append_missing_citations(
            source.read(INSPECTION_FEED), warehouse
        ).count()
        for _ in range(2)
    ]
    assert added_counts[0] > 0 == added_counts[1]
    assert (
        warehouse.read(FACT_VIOLATIONS).count()
        == source.read(FACT_VIOLATIONS).count() + added_counts[0]
    )


def test_compaction_rewrites_rows_into_fewer_sorted_files(
    spark, warehouse, hostile_dir
):
    citations = Warehouse(spark, hostile_dir).read(FACT_VIOLATIONS)
    warehouse.append(FACT_VIOLATIONS, citations.repartition(20))
    row_count = citations.count()
    assert maintenance.compact(warehouse, [FACT_VIOLATIONS], row_count // 3 + 1) == {
        "fact_violations": (20, row_count, 3, row_count)
    }

    compacted = pq.read_table(warehouse.path(FACT_VIOLATIONS.name))
    assert (
        compacted.to_pylist() == citations.orderBy("violation_id").toArrow().to_pylist()
    )


def test_maintenance_does_not_overwrite_existing_table(spark, warehouse, hostile_dir):
    warehouse.create([FACT_INSPECTIONS])
    with pytest.raises(FileExistsError):
        maintenance.backfill_history(Warehouse(spark, hostile_dir), warehouse)
