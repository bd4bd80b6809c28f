"""Test that a download is loaded only once it is complete, regardless of how it was split when landed."""

from datetime import date
from pathlib import Path

import pytest

from platewatch.jobs import downloads
from platewatch.jobs.downloads import get_download_states, load_finished
from platewatch.operators.star import flatten
from platewatch.plans import loads_sql
from platewatch.schemas import (
    FACT_VIOLATIONS,
    INSPECTION_FEED,
    LANDED_RECORDS,
    QUARANTINED_RECORDS,
    STAR_TABLES,
)
from platewatch.sources.inbox import Inbox
from platewatch.sources.warehouse import Warehouse
from tests.support import (
    Outage,
    assert_same_rows,
    with_failing_append,
    make_feed,
    get_executed_plan,
    run_sql,
    read_data_files,
    sorted_tuples,
    unreadable,
)

PASSED_RECORD = {
    "inspection_id": "7",
    "inspection_date": "2024-01-01",
    "results": "Pass",
}
FAILED_RECORD = {
    "inspection_id": "7",
    "inspection_date": "2024-02-01",
    "results": "Fail",
    "violations": "3. SINKS",
}
OUTCOME_COLUMNS = (
    "full_date",
    "results",
    "total_violations_count",
    "stored_violations",
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "in box")


def test_download_split_between_record_versions_is_not_loaded_until_manifest_exists(
    spark, inbox, warehouse
):
    feed = make_feed(spark, PASSED_RECORD, FAILED_RECORD, {"inspection_id": "x"})
    for predicate, expected_count in (
        ("record_no = 1", 1),
        ("record_no > 1", 3),
        ("record_no > 1", 3),
    ):
        inbox.land(feed.where(predicate))
        assert (
            load_finished(inbox, warehouse) == []
            and not Path(warehouse.location).exists()
        )
        assert sorted_tuples(get_download_states(inbox, warehouse)) == [
            (1, expected_count, "landing")
        ]

    for _ in range(2):
        inbox.finish({1: 3})
    assert sorted_tuples(get_download_states(inbox, warehouse)) == [(1, 3, "finished")]
    assert load_finished(inbox, warehouse) == [1]
    assert sorted_tuples(flatten(warehouse.star()), *OUTCOME_COLUMNS) == [
        (date(2024, 2, 1), "Fail", 1, 1)
    ]
    assert sorted_tuples(warehouse.read(QUARANTINED_RECORDS), "inspection_id") == [
        ("x",)
    ]

    files_before = read_data_files(warehouse, *STAR_TABLES)
    with unreadable(read_data_files(inbox.folder, LANDED_RECORDS)):
        assert load_finished(inbox, warehouse) == []
    assert read_data_files(warehouse, *STAR_TABLES) == files_before


def test_finish_validates_record_counts_and_excludes_late_records(spark, inbox):
    inbox.land(make_feed(spark, PASSED_RECORD))
    for record_counts in ({1: 2}, {1: 1, 2: 5}):
        with pytest.raises(ValueError, match="instead of"):
            inbox.finish(record_counts)
    assert inbox.manifests().isEmpty()

    inbox.finish({1: 1, 2: 0})
    with pytest.raises(ValueError, match="Download 1 is finished"):
        inbox.land(make_feed(spark, FAILED_RECORD))
    # Simulate a late append from a zombie writer.
    make_feed(spark, FAILED_RECORD).write.parquet(
        f"{inbox.folder.path(LANDED_RECORDS.name)}/download=1", mode="append"
    )
    assert sorted_tuples(
        inbox.records(inbox.manifests().collect()), "batch_no", "results"
    ) == [(1, "Pass")]


def test_interrupted_load_resumes_before_late_lower_numbered_download(
    spark, inbox, warehouse
):
    feed = make_feed(
        spark,
        {**PASSED_RECORD, "violations": "40. LABELS | 41. CLOTHS"},
        {**FAILED_RECORD, "batch_no": 2},
    )
    inbox.land(feed.where("batch_no = 1"))
    unfinished_files = read_data_files(inbox.folder, LANDED_RECORDS)
    inbox.deliver(feed.where("batch_no = 2"))
    with unreadable(unfinished_files), pytest.raises(Outage):
        load_finished(inbox, with_failing_append(warehouse, FACT_VIOLATIONS))
    assert sorted_tuples(get_download_states(inbox, warehouse)) == [
        (1, 1, "landing"),
        (2, 1, "loading"),
    ]

    inbox.finish({1: 1, 3: 0})
    assert load_finished(inbox, warehouse) == [2, 1, 3]
    assert sorted_tuples(flatten(warehouse.star()), *OUTCOME_COLUMNS) == [
        (date(2024, 2, 1), "Fail", 1, 1)
    ]
    assert set(sorted_tuples(get_download_states(inbox, warehouse), "state")) == {
        ("loaded",)
    }


def test_backlog_landed_in_interleaved_parts_matches_loading_complete_downloads(
    spark, inbox, warehouse, hostile_dir
):
    feed = Warehouse(spark, hostile_dir).read(INSPECTION_FEED)
    for part in range(3):
        inbox.land(feed.where(f"pmod(record_no, 3) = {part}"))
    inbox.finish(record_counts := dict(feed.groupBy("batch_no").count().collect()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(downloads, "PASS_DOWNLOADS", len(record_counts) - 1)
        assert load_finished(inbox, warehouse) == sorted(record_counts)
    reference_sql = loads_sql.build_post_load_sql(
        loads_sql.build_flat_star_sql(), onto_stored=False, by_download=True
    )
    assert_same_rows(flatten(warehouse.star()), run_sql(reference_sql, hostile_dir))


def test_manifest_lists_files_without_computing_file_name_per_record(spark, inbox):
    inbox.deliver(make_feed(spark, PASSED_RECORD, FAILED_RECORD))
    assert "regexp_replace" not in get_executed_plan(inbox.landed([1]))
    relative_paths = [
        str(file.relative_to(inbox.folder.location))
        for file in read_data_files(inbox.folder, LANDED_RECORDS)
    ]
    assert sorted(inbox.manifests().first().files) == sorted(relative_paths)
