"""Tests that streaming jobs match batch results across multiple micro-batches, restarts and replays."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platewatch.operators.star import flatten
from platewatch.plans import streams_sql
from platewatch.plans.ingest_sql import VALID_RESPONSES
from platewatch.schemas import (
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    FEED_PAGES,
    INSPECTION_FEED,
)
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.establishments import ChronicAlertsJob, EstablishmentRiskJob
from platewatch.streaming.hotspots import ZipHotspotsJob
from platewatch.streaming.monthly import MonthlyFailuresJob
from platewatch.streaming.pages import PageIngestJob
from platewatch.streaming.star import StarLoadJob
from platewatch.streaming.tables import RangePartitionedTable, id_range
from tests.support import (
    Outage,
    assert_same_rows,
    with_failing_append,
    make_feed,
    run_sql,
    sorted_tuples,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Warehouse(spark, tmp_path / "inbox")


@pytest.fixture
def star(spark, hostile_dir):
    return Warehouse(spark, hostile_dir).star()


def deliver(inbox, table, batch):
    table_dir = Path(inbox.path(table.name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        batch, table_dir / f"portion-{len(list(table_dir.iterdir()))}.parquet"
    )


def make_shuffled_batches(data_dir, table, num_batches=3):
    arrow_table = pq.read_table(f"{data_dir}/{table.name}.parquet")
    shuffled_indices = random.Random(3).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [
        arrow_table.take(shuffled_indices[start::num_batches])
        for start in range(num_batches)
    ]


def run_with_restarts(make_job, inbox, table, batches, after_each=lambda job: None):
    """Run each batch through a new job that fails between write and commit, then replay it with another new job."""
    for batch in batches:
        deliver(inbox, table, batch)
        failing_job = make_job()

        def write_then_fail(batch_df, batch_id, original_write=failing_job.write_batch):
            original_write(batch_df, batch_id)
            raise Outage

        failing_job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="Outage"):
            failing_job.start(inbox.stream(table)).awaitTermination()
        job = make_job()
        job.start(inbox.stream(table)).awaitTermination()
        after_each(job)
    return make_job()


def test_page_ingest(inbox, warehouse, hostile_dir):
    batches = make_shuffled_batches(hostile_dir, FEED_PAGES)
    job = run_with_restarts(
        lambda: PageIngestJob(warehouse), inbox, FEED_PAGES, batches
    )
    assert_same_rows(
        job.records(), run_sql(streams_sql.STREAM_PAGE_INGEST, hostile_dir)
    )
    failed_pages_query = f"SELECT DISTINCT page_id, http_status, body FROM feed_pages ANTI JOIN ({VALID_RESPONSES}) USING (page_id)"
    assert_same_rows(
        job.quarantined().select("page_id", "http_status", "body"),
        run_sql(failed_pages_query, hostile_dir),
    )


def test_monthly_failures(inbox, warehouse, hostile_dir):
    batches = make_shuffled_batches(hostile_dir, INSPECTION_FEED)
    job = run_with_restarts(
        lambda: MonthlyFailuresJob(warehouse), inbox, INSPECTION_FEED, batches
    )
    assert_same_rows(
        job.months(), run_sql(streams_sql.STREAM_MONTHLY_FAILURES, hostile_dir)
    )


def test_correction_moves_inspection_to_new_month_and_drops_empty_month(
    spark, warehouse
):
    job = MonthlyFailuresJob(warehouse)
    versions = [("2024-01-31", "Fail"), ("2024-02-01", "Pass"), ("2023-12-31", "Fail")]
    snapshots = []
    for batch_id, (day, result) in enumerate(versions):
        job.write_batch(
            make_feed(
                spark, {"inspection_id": "1", "inspection_date": day, "results": result}
            ),
            batch_id,
        )
        snapshots.append(sorted_tuples(job.months()))
    assert snapshots == [
        [(2024, 1, 1, 1, 100)],
        [(2024, 2, 1, 0, 0)],
        [(2024, 2, 1, 0, 0)],
    ]


def test_establishment_risk(inbox, warehouse, hostile_dir, star):
    batches = make_shuffled_batches(hostile_dir, FACT_INSPECTIONS)
    job = run_with_restarts(
        lambda: EstablishmentRiskJob(star, warehouse), inbox, FACT_INSPECTIONS, batches
    )
    assert_same_rows(
        job.profiles(), run_sql(streams_sql.STREAM_ESTABLISHMENT_RISK, hostile_dir)
    )


def test_small_micro_batch_writes_only_changed_profiles(warehouse, hostile_dir, star):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.location).rglob("part-*.parquet")
        )

    job = EstablishmentRiskJob(star, warehouse)
    hot_key_filter = "establishment_key <=> 1"
    job.write_batch(star.facts.where(f"NOT {hot_key_filter}"), 0)
    job.write_batch(star.facts.where(f"{hot_key_filter} AND inspection_id > 700"), 1)
    count_before = count_stored_rows()
    for _ in range(2):
        job.write_batch(
            star.facts.where(f"{hot_key_filter} AND inspection_id <= 700"), 2
        )
        assert count_stored_rows() == count_before + 1
    assert_same_rows(
        job.profiles(), run_sql(streams_sql.STREAM_ESTABLISHMENT_RISK, hostile_dir)
    )


def test_zip_hotspots(inbox, warehouse, hostile_dir, star):
    batches = make_shuffled_batches(hostile_dir, FACT_INSPECTIONS)
    job = run_with_restarts(
        lambda: ZipHotspotsJob(star, warehouse), inbox, FACT_INSPECTIONS, batches
    )
    assert_same_rows(
        job.scores(), run_sql(streams_sql.STREAM_ZIP_HOTSPOTS, hostile_dir)
    )


def test_chronic_alerts_are_emitted_incrementally_and_never_retracted(
    inbox, warehouse, hostile_dir, star
):
    alert_snapshots = []
    job = run_with_restarts(
        lambda: ChronicAlertsJob(star, warehouse),
        inbox,
        FACT_INSPECTIONS,
        make_shuffled_batches(hostile_dir, FACT_INSPECTIONS),
        after_each=lambda job: alert_snapshots.append(set(sorted_tuples(job.alerts()))),
    )
    assert any(
        Path(warehouse.location).glob("checkpoints/chronic_alerts/state/**/*.changelog")
    )
    assert set() < alert_snapshots[0] < alert_snapshots[1] < alert_snapshots[2]
    assert_same_rows(
        job.alerts().drop("inspection_id"),
        run_sql(streams_sql.ALERTED_ESTABLISHMENTS, hostile_dir),
    )


def test_star_load(inbox, warehouse, hostile_dir):
    feed = pq.read_table(f"{hostile_dir}/{INSPECTION_FEED.name}.parquet")
    run_with_restarts(
        lambda: StarLoadJob(warehouse),
        inbox,
        INSPECTION_FEED,
        [feed.filter(pc.field("batch_no") == 2)],
    )

    deliver(inbox, INSPECTION_FEED, feed)
    with pytest.raises(StreamingQueryException, match="Outage"):
        StarLoadJob(with_failing_append(warehouse, FACT_VIOLATIONS)).start(
            inbox.stream(INSPECTION_FEED)
        ).awaitTermination()
    job = StarLoadJob(warehouse)
    job.start(inbox.stream(INSPECTION_FEED)).awaitTermination()

    star = warehouse.star()
    loaded_df = flatten(star, star.facts.join(job.sources(), "inspection_id", "left"))
    assert_same_rows(loaded_df, run_sql(streams_sql.STREAM_STAR_LOAD, hostile_dir))


def test_multi_file_download_is_not_split_across_micro_batches(spark, inbox, warehouse):
    for day, result in (("2024-01-01", "Pass"), ("2024-02-01", "Fail")):
        inbox.append(
            INSPECTION_FEED,
            make_feed(
                spark, {"inspection_id": "7", "inspection_date": day, "results": result}
            ),
        )
    with pytest.raises(ValueError, match="paced by files"):
        StarLoadJob(warehouse).follow(inbox, max_files=1)
    StarLoadJob(warehouse).follow(inbox).awaitTermination()
    assert sorted_tuples(warehouse.read(FACT_INSPECTIONS), "date_key", "results") == [
        (20240201, "Fail")
    ]


def test_range_partitioned_table_upserts_by_key_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    table = RangePartitionedTable(
        warehouse, "latest", "key bigint, value int", ["key"], id_range("key")
    )

    def upsert_and_list_files(*rows):
        table.prepare(spark.createDataFrame(rows, "key bigint, value int"))
        table.publish()
        return set(warehouse.read_as_stored("latest").inputFiles())

    (unchanged_file,) = upsert_and_list_files(
        (1, 1), (2, 1), (10**9, 1)
    ) & upsert_and_list_files((1, 2))
    assert "key_range=953" in unchanged_file
    assert sorted_tuples(warehouse.read_as_stored("latest"), "key", "value") == [
        (1, 2),
        (2, 1),
        (10**9, 1),
    ]
