"""Tests that published views match their reports, are visible to other sessions, and reflect later loads."""

from pathlib import Path

import pytest
from platewatch.jobs.loading import load_feed
from platewatch.jobs.maintenance import compact, delete_inspections
from platewatch.plans.serving import lasting_report_catalog
from platewatch.schemas import DIM_DATE, FACT_INSPECTIONS
from platewatch.sources.snapshots import SnapshotStore
from tests.support import sorted_tuples, unreadable


def test_query_is_pinned_to_its_snapshot_and_scans_no_others(spark, warehouse):
    store = SnapshotStore(warehouse, "numbers")
    store.publish(spark.range(1))
    pinned_df = spark.sql(store.query())
    for start in (2, 5):
        store.publish(spark.range(start, 7))
    assert sorted_tuples(pinned_df) == [(0,)]
    with unreadable(
        Path(warehouse.location).glob("numbers.snapshots/rows/snapshot=2/*.parquet")
    ):
        assert sorted_tuples(spark.sql(store.query())) == [(5,), (6,)]


def test_snapshot_is_visible_only_after_publish(spark, warehouse):
    store = SnapshotStore(warehouse, "numbers")
    store.publish(spark.range(1))
    with pytest.raises(Exception, match="broken"):
        store.publish(spark.range(9).where("raise_error('broken') IS NULL"))
    # Simulate a job that crashes after writing its data but before writing the commit marker.
    spark.range(9).write.parquet(
        f"{warehouse.location}/numbers.snapshots/rows/snapshot=2"
    )
    assert (
        sorted_tuples(store.read()) == sorted_tuples(spark.sql(store.query())) == [(0,)]
    )

    store.publish(spark.range(3, 4))
    assert store.versions() == [1, 3] and sorted_tuples(store.read(1)) == [(0,)]
    store.retire(keep=1)
    assert sorted_tuples(spark.sql(store.query())) == [(3,)]
    assert len(list(Path(warehouse.location).glob("_retired/*/snapshot=*"))) == 2
    with pytest.raises(FileNotFoundError):
        store.read(1)
