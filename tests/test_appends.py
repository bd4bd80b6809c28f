"""Tests that citation appends are atomic: an inspection gets all its citations or none, wherever the append fails."""

from pathlib import Path

import pytest

from platewatch.jobs.loading import load_feed
from platewatch.operators.star import flatten
from platewatch.schemas import FACT_TABLES, FACT_VIOLATIONS, RAW_VIOLATIONS
from platewatch.sources.layout import FLAT_LAYOUT, Layout
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    Outage,
    make_feed,
    inject_rename_failure,
    sorted_tuples,
    write_tables,
)

LAYOUTS = {
    "flat": FLAT_LAYOUT,
    "partitioned": Layout(block_bits=1),
    "bucketed": Layout(block_bits=1, buckets=2),
}


@pytest.fixture
def citations(spark):
    """Citations for four inspections, each with one citation in each of three partitions."""
    return spark.range(12, numPartitions=3).selectExpr(
        "id AS violation_id", "id % 4 AS inspection_id"
    )


def unfinished(warehouse):
    return [
        path
        for directory in ("_drafts", "_appends")
        for path in Path(warehouse.location).glob(f"{directory}/*")
    ]


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
@pytest.mark.parametrize("move", [1, 2, 3])
def test_first_rename_commits_append(warehouse, citations, monkeypatch, layout, move):
    warehouse.create([FACT_VIOLATIONS], layout)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        inject_rename_failure(patch, move)
        warehouse.append(FACT_VIOLATIONS, citations)
    for _ in range(2):
        warehouse.recover()
    assert sorted_tuples(warehouse.read(FACT_VIOLATIONS), *citations.columns) == (
        sorted_tuples(citations) if move > 1 else []
    )
    assert not unfinished(warehouse)


def test_failed_write_leaves_no_partial_output(warehouse, citations):
    with pytest.raises(Exception, match="broken"):
        warehouse.append(
            RAW_VIOLATIONS,
            citations.where("violation_id < 11 OR raise_error('broken') IS NULL"),
        )
    assert not warehouse.has(RAW_VIOLATIONS) and not unfinished(warehouse)


def test_appends_to_both_citation_tables_concurrently(warehouse, citations):
    tables = (RAW_VIOLATIONS, FACT_VIOLATIONS)
    warehouse.append_all(dict.fromkeys(tables, citations))
    assert [warehouse.read(table).count() for table in tables] == [
        12,
        12,
    ] and not unfinished(warehouse)


def test_append_to_single_file_table_is_rejected_before_commit(
    spark, tmp_path, citations
):
    warehouse = Warehouse(spark, write_tables(tmp_path, {}))
    with pytest.raises(NotADirectoryError):
        warehouse.append(FACT_VIOLATIONS, citations)
    assert not unfinished(warehouse)


def test_next_load_recovers_interrupted_citation_append(spark, warehouse, monkeypatch):
    warehouse.create(FACT_TABLES, LAYOUTS["partitioned"])
    inspections = [
        {"inspection_id": inspection_id, "violations": "3. SINKS | 4. TAPS"}
        for inspection_id in "159"
    ]
    with monkeypatch.context() as patch, pytest.raises(Outage):
        inject_rename_failure(patch, 2, within=FACT_VIOLATIONS.name)
        load_feed(make_feed(spark, *inspections[:2]), warehouse)
    assert warehouse.read(FACT_VIOLATIONS).count() == 2

    load_feed(make_feed(spark, inspections[2]), warehouse)
    assert sorted_tuples(
        flatten(warehouse.star()), "inspection_id", "stored_violations"
    ) == [(1, 2), (5, 2), (9, 2)]
    assert sorted_tuples(warehouse.read(FACT_VIOLATIONS), "violation_id") == [
        (key,) for key in range(1, 7)
    ]
