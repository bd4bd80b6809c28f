"""Tests for record classification, quarantining and latest-record selection for limited downloads."""

import random
from datetime import date

import pytest

from platewatch.jobs.loading import quarantine_invalid_records
from platewatch.operators import screening
from platewatch.schemas import QUARANTINED_RECORDS
from tests.support import make_feed, sorted_tuples

RECORDS = (
    {"inspection_id": "7", "inspection_date": "2024-05-01"},
    {"inspection_id": " 007", "inspection_date": "2024-05-01"},
    {"inspection_id": "7", "inspection_date": "2024-04-30"},
    {"inspection_id": "7", "inspection_date": "2024-13-01"},
    {"inspection_id": "7.0", "inspection_date": "never"},
    {"inspection_id": "8"},
)


def test_classify_records_accepts_latest_by_date_then_arrival_order(spark):
    assert sorted_tuples(screening.classify_records(make_feed(spark, *RECORDS))) == [
        (1, 7, date(2024, 5, 1), "superseded"),
        (2, 7, date(2024, 5, 1), "accepted"),
        (3, 7, date(2024, 4, 30), "superseded"),
        (4, 7, None, "bad_date"),
        (5, None, None, "bad_id"),
        (6, 8, date(2000, 1, 1), "accepted"),
    ]


def test_quarantine_preserves_raw_fields_and_is_idempotent(spark, warehouse):
    other_feed = make_feed(spark, {"record_no": 5, "inspection_id": "?"})
    for feed in (make_feed(spark, *RECORDS), make_feed(spark, *RECORDS), other_feed):
        quarantine_invalid_records(feed, warehouse)
    assert sorted_tuples(
        warehouse.read(QUARANTINED_RECORDS),
        "record_no",
        "reason",
        "inspection_id",
        "inspection_date",
    ) == [
        ("4", "bad_date", "7", "2024-13-01"),
        ("5", "bad_id", "7.0", "never"),
        ("5", "bad_id", "?", None),
    ]


def test_get_latest_records_sorts_ids_numerically_and_applies_offset(spark):
    feed = make_feed(
        spark,
        *(
            {"inspection_id": str(inspection_id), "inspection_date": "2024-01-01"}
            for inspection_id in range(7, 13)
        ),
    )
    latest_df = screening.get_latest_records(feed, count=3, page_size=2, offset=1)
    assert sorted_tuples(latest_df, "rank_no", "page_no", "inspection_id") == [
        (2, 1, 11),
        (3, 2, 10),
        (4, 2, 9),
    ]


@pytest.mark.parametrize(
    ("inspections", "count"), [(20_000, 25), (20_000, 0), (10, 25)]
)
def test_get_latest_records_matches_full_sort_on_large_feed(spark, inspections, count):
    rng = random.Random(4)
    days = [f"2024-0{month}-15" for month in range(1, 10)]
    versions = [
        (rng.choice(days), rng.randrange(inspections), record_no)
        for record_no in range(1, 30_001)
    ]
    feed = make_feed(
        spark,
        *(
            {"inspection_date": day, "inspection_id": str(inspection_id)}
            for day, inspection_id, _ in versions
        ),
    )
    latest_by_id = {
        inspection_id: (day, inspection_id, record_no)
        for day, inspection_id, record_no in sorted(versions)
    }
    expected = [
        record_no
        for _, _, record_no in sorted(latest_by_id.values(), reverse=True)[:count]
    ]

    latest_df = screening.get_latest_records(feed, count, page_size=10)
    assert sorted_tuples(latest_df, "rank_no", "record_no") == list(
        enumerate(expected, start=1)
    )
