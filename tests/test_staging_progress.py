"""Tests that incremental star schema builds read each staged file once without losing citations."""

from datetime import date

import pytest

from platewatch.jobs.loading import load_feed
from platewatch.jobs.maintenance import compact, delete_inspections
from platewatch.jobs.staged_route import build_star
from platewatch.jobs.staging_progress import CONSUMED_FILES, StagingProgress
from platewatch.operators.star import flatten
from platewatch.plans import loads_sql
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    RAW_INSPECTIONS,
    RAW_VIOLATIONS,
    STAGING_TABLES,
)
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    Outage,
    assert_same_rows,
    make_feed,
    make_df,
    run_sql,
    read_data_files,
    sorted_tuples,
    unreadable,
)

CITATION_COUNT_COLUMNS = (
    "inspection_id",
    "total_violations_count",
    "stored_violations",
)


@pytest.fixture
def staging(spark, tmp_path):
    return Warehouse(spark, tmp_path / "sta ging")


def stage(staging, inspection_ids=(), citations=()):
    """Append inspections (by id) and citations (as (violation_id, inspection_id) pairs) to staging."""
    inspection_rows = (
        {
            "inspection_id": inspection_id,
            "inspection_date": date(2024, 1, inspection_id),
        }
        for inspection_id in inspection_ids
    )
    violation_rows = (
        {"violation_id": violation_id, "inspection_id": inspection_id}
        for violation_id, inspection_id in citations
    )
    tables = {RAW_INSPECTIONS: inspection_rows, RAW_VIOLATIONS: violation_rows}
    staging.append_all(
        {table: make_df(staging.spark, table, rows) for table, rows in tables.items()}
    )


def test_incremental_build_reads_only_new_files_and_matches_full_build(
    spark, staging, warehouse, hostile_dir
):
    source = Warehouse(spark, hostile_dir)
    staging.append(
        RAW_INSPECTIONS, source.read(RAW_INSPECTIONS).where("inspection_id < 100")
    )
    staging.copy_from(source, [RAW_VIOLATIONS])
    build_star(staging, warehouse)

    consumed_files = read_data_files(staging, *STAGING_TABLES)
    staging.append(
        RAW_INSPECTIONS, source.read(RAW_INSPECTIONS).where("inspection_id >= 100")
    )
    with unreadable(consumed_files):
        build_star(staging, warehouse)
    assert_same_rows(
        flatten(warehouse.star()), run_sql(loads_sql.STAGED_STAR_BUILD, hostile_dir)
    )


def test_citations_match_inspections_regardless_of_arrival_order_or_load_route(
    spark, staging, warehouse
):
    stage(staging, [1, 2], [(10, 2), (11, 3), (12, 4), (13, None), (14, 9)])
    build_star(staging, warehouse)
    assert sorted_tuples(
        StagingProgress(staging, warehouse).waiting(), "violation_id"
    ) == [(11,), (12,), (14,)]

    load_feed(make_feed(spark, {"inspection_id": "4"}), warehouse)
    stage(staging, [3], [(5, 1), (6, 2), (7, 3)])
    build_star(staging, warehouse)
    assert sorted_tuples(flatten(warehouse.star()), *CITATION_COUNT_COLUMNS) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 2, 2),
        (4, 0, 1),
    ]
    assert sorted_tuples(
        StagingProgress(staging, warehouse).waiting(), "violation_id"
    ) == [(14,)]


def test_write_failures_and_staging_compaction_do_not_lose_or_duplicate_rows(
    staging, warehouse, monkeypatch
):
    stage(staging, [1], [(10, 2), (11, 3)])
    build_star(staging, warehouse)
    stage(staging, [2], [(12, 2), (13, 3)])

    original_append = Warehouse.append
    for failing_table in (FACT_VIOLATIONS, CONSUMED_FILES):

        def failing_append(self, table, df, failing_table=failing_table):
            if table is failing_table:
                raise Outage
            original_append(self, table, df)

        with monkeypatch.context() as patch, pytest.raises(Outage):
            patch.setattr(Warehouse, "append", failing_append)
            build_star(staging, warehouse)

    stage(staging, [3])
    compact(staging, STAGING_TABLES)
    build_star(staging, warehouse)
    assert sorted_tuples(flatten(warehouse.star()), *CITATION_COUNT_COLUMNS) == [
        (1, 0, 0),
        (2, 2, 2),
        (3, 2, 2),
    ]


def test_deleted_inspection_is_reloaded_only_when_staging_is_reprocessed_from_start(
    spark, staging, warehouse
):
    stage(staging, [1, 2])
    build_star(staging, warehouse)
    delete_inspections(spark.range(1, 2).toDF("inspection_id"), warehouse)
    row_counts = [
        build_star(staging, warehouse, from_start=from_start)[FACT_INSPECTIONS.name]
        for from_start in (False, True)
    ]
    assert row_counts == [1, 2]
