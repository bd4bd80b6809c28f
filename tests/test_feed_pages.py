"""Tests for downloading the paginated feed and extracting its records. All responses are mocked; no network is used."""

import io
import json
import random
import urllib.error
import urllib.request
from urllib.parse import parse_qs, urlparse

import pyarrow.dataset as ds
import pytest

from platewatch.jobs.extraction import RUN_REPORT, download_feed, extract_feed
from platewatch.operators import pages
from platewatch.schemas import FEED_PAGES
from platewatch.sources.download import Paging, http_transport
from platewatch.sources.landing import LandingZone
from platewatch.streaming.pages import PageIngestJob
from tests.support import FIXED_TIMESTAMP, make_df, sorted_tuples


def make_response_body(*ids):
    return json.dumps([{"inspection_id": inspection_id} for inspection_id in ids])


def make_response_log(spark, *responses):
    """Build a response log from (run, offset, status, body) tuples, using a page size of two."""
    columns = ("run_id", "row_offset", "http_status", "body")
    rows = (
        {
            "page_id": page_id,
            "row_limit": 2,
            "fetched_at": FIXED_TIMESTAMP,
            **dict(zip(columns, response, strict=True)),
        }
        for page_id, response in enumerate(responses)
    )
    return make_df(spark, FEED_PAGES, rows)


def make_flaky_transport(size, failures=0):
    """Return a fake transport that serves ``size`` records and fails the first ``failures`` requests for each page."""
    requested_offsets = []

    def fetch(offset, limit):
        requested_offsets.append(offset)
        if requested_offsets.count(offset) <= failures:
            return [(503, "busy"), (200, '[{"inspection_id"'), (None, None)][
                len(requested_offsets) % 3
            ]
        return 200, json.dumps(
            [{"inspection_id": str(i)} for i in range(size)[offset : offset + limit]]
        )

    return fetch


def test_runs_stop_at_offset_gap_or_after_partial_page(spark):
    responses = make_response_log(
        spark,
        (1, 0, 500, make_response_body(9, 9)),
        (1, 0, 200, make_response_body(1, 2)),
        (1, 0, 200, make_response_body(9, 9)),
        (1, 2, 200, make_response_body(3)),
        (1, 3, 200, make_response_body(9, 9)),
        (2, 0, 200, make_response_body(4, 5)),
        (2, 2, 200, make_response_body(9, 9)[:-3]),
        (2, 4, 200, make_response_body(9)),
        (3, 2, 200, make_response_body(9)),
        (4, 0, 200, "[]"),
    )
    extraction = pages.extract_records(responses.unionAll(responses))
    assert sorted_tuples(
        extraction.records, *pages.RECORD_POSITION_COLUMNS, "inspection_id"
    ) == [
        (1, 0, 1, "1"),
        (1, 0, 2, "2"),
        (1, 2, 1, "3"),
        (2, 0, 1, "4"),
        (2, 0, 2, "5"),
    ]
    expected_runs = [
        (1, 2, 3, "complete"),
        (2, 1, 2, "error"),
        (3, 0, 0, "missing_page"),
        (4, 1, 0, "complete"),
    ]
    assert sorted_tuples(extraction.runs) == expected_runs


def test_random_logs_match_sequential_pagination(spark):
    rng = random.Random(2)
    responses, expected = [], []
    for run_id in range(400):
        offsets = sorted(
            {0, 2, 4, 6} ^ set(rng.sample(range(-1, 12), rng.randrange(3)))
        )
        sizes = rng.choices([2, 2, 2, 2, 2, 2, 0, 1, 3, 4], k=len(offsets))
        responses += [
            (run_id, offset, 200, make_response_body(*range(size)))
            for offset, size in zip(offsets, sizes, strict=True)
        ]
        next_offset = 0
        for offset, size in zip(offsets, sizes, strict=True):
            if offset != next_offset:
                break
            expected += [(run_id, offset, item_no) for item_no in range(1, size + 1)]
            next_offset += size
            if size < 2:
                break
    assert (
        sorted_tuples(
            pages.extract_records(make_response_log(spark, *responses)).records,
            *pages.RECORD_POSITION_COLUMNS,
        )
        == expected
    )


def test_rejects_bodies_that_are_not_valid_json_arrays_of_objects(spark):
    bodies = [
        "{}",
        "[{}] x",
        "[{}],[{}]",
        "[{},null]",
        "[{},1]",
        "[[{}]]",
        "[{},]",
        "[{'zip':1}]",
        '[{"zip":NaN}]',
    ]
    bodies += ['[{"zip":"\\q"}]', '[{"other":"\\q"}]', '[{"zip":"a\nb"}]', "null", ""]
    bodies += [
        '[{"inspection_id":"1"}]],"x":[1',
        "[{}]]} x",
        '[{"zip":01}]',
        '[{"zip":1.}]',
        "[{1:1}]",
        '[{"zip":-}]',
    ]
    responses = make_response_log(
        spark, *((run_id, 0, 200, body) for run_id, body in enumerate(bodies))
    )
    assert pages.explode_records(pages.parse_responses(responses), "run_id").isEmpty()
    assert set(sorted_tuples(pages.extract_records(responses).runs, "ending")) == {
        ("error",)
    }


def test_preserves_numeric_literals_in_records_raw_copy_and_stream(spark, warehouse):
    numbers = ["41.80", "1e3", "12345678.0", "1e400", "-87.627679000000000001", "-0"]
    other_fields = r'"address":{"zip":[1,{"a":"}"}]},"risk":"a\":1.50"'
    body = (
        "["
        + ",".join(f'{{{other_fields},"latitude" : {number}}}' for number in numbers)
        + "]"
    )
    responses = make_response_log(spark, (1, 0, 200, body))
    ingest_job = PageIngestJob(warehouse)
    records, _ = extract_feed(responses, warehouse)
    ingest_job.write_batch(responses, 0)
    expected = [
        (item_no, number, '{"zip":[1,{"a":"}"}]}', 'a":1.50')
        for item_no, number in enumerate(numbers, 1)
    ]
    for df in (
        records,
        LandingZone(spark, warehouse.location).replay(records.schema),
        ingest_job.records(),
    ):
        assert sorted_tuples(df, "item_no", "latitude", "address", "risk") == expected


def test_empty_extraction_preserves_previous_raw_copy(spark, warehouse):
    records, count = extract_feed(
        make_response_log(spark, (1, 0, 200, make_response_body(1))), warehouse
    )
    assert (
        count,
        extract_feed(make_response_log(spark, (2, 0, 500, "")), warehouse)[1],
    ) == (1, 0)
    assert sorted_tuples(
        LandingZone(spark, warehouse.location).replay(records.schema), "inspection_id"
    ) == [("1",)]


@pytest.mark.parametrize(
    ("size", "limit", "expected"),
    [(23, None, 23), (20, None, 20), (23, 12, 12), (0, None, 0)],
)
def test_download_returns_each_record_exactly_once_in_order(
    spark, warehouse, size, limit, expected
):
    paging = Paging(record_limit=limit, page_size=5, connections=3, pause_seconds=0)
    records, _ = extract_feed(
        download_feed(make_flaky_transport(size, failures=2), warehouse, paging),
        warehouse,
    )
    assert [
        row[-1]
        for row in sorted_tuples(
            records, *pages.RECORD_POSITION_COLUMNS, "inspection_id"
        )
    ] == list(map(str, range(expected)))


def test_downloads_are_throttled_and_logged_as_separate_runs(spark, warehouse):
    paging = Paging(page_size=5, connections=1, pause_seconds=0.2)
    for _ in range(2):
        (first,), (second,) = sorted_tuples(
            download_feed(make_flaky_transport(7), warehouse, paging), "fetched_at"
        )
        assert (second - first).total_seconds() >= 0.2
    log_df = warehouse.read(FEED_PAGES)
    assert sorted_tuples(log_df, "run_id", "row_offset") == [
        (1, 0),
        (1, 5),
        (2, 0),
        (2, 5),
    ]
    assert len(set(sorted_tuples(log_df, "page_id"))) == 4


def test_response_log_uses_small_row_groups_to_limit_reader_memory(warehouse):
    download_feed(
        make_flaky_transport(99),
        warehouse,
        Paging(page_size=1, connections=1, pause_seconds=0),
    )
    fragments = ds.dataset(warehouse.path(FEED_PAGES.name)).get_fragments()
    assert [
        row_group.num_rows
        for fragment in fragments
        for row_group in fragment.row_groups
    ] == [32, 32, 32, 4]


@pytest.mark.parametrize("limit", [10, 3])
def test_run_reports_limit_reached_at_record_limit(warehouse, limit):
    extract_feed(
        download_feed(
            make_flaky_transport(99),
            warehouse,
            Paging(limit, page_size=5, pause_seconds=0),
        ),
        warehouse,
    )
    assert sorted_tuples(
        warehouse.read_as_stored(RUN_REPORT), "records_taken", "ending"
    ) == [(limit, "limit_reached")]


def test_download_fails_on_unavailable_page_and_resumes_from_saved_pages(warehouse):
    paging = Paging(page_size=5, connections=2, pause_seconds=0)
    healthy_transport = make_flaky_transport(23)
    with pytest.raises(ConnectionError, match="No usable page at offset 10"):
        download_feed(
            lambda offset, limit: (
                (503, "") if offset == 10 else healthy_transport(offset, limit)
            ),
            warehouse,
            paging,
        )
    failed_run_df = warehouse.read(FEED_PAGES)
    assert sorted_tuples(pages.build_run_report(pages.index_pages(failed_run_df))) == [
        (1, 2, 10, "error")
    ]

    resumed_run_df = download_feed(healthy_transport, warehouse, paging)
    assert sorted_tuples(
        warehouse.added_since(FEED_PAGES, failed_run_df), "row_offset"
    ) == [(10,), (20,)]
    assert sorted_tuples(pages.extract_records(resumed_run_df).runs) == [
        (1, 5, 23, "complete")
    ]


def test_http_transport_requests_latest_records_and_reports_failures(monkeypatch):
    response = io.BytesIO("[é]".encode())
    response.status = 200
    outcomes = [
        response,
        urllib.error.HTTPError("", 503, "", None, io.BytesIO(b"busy")),
        TimeoutError(),
    ]
    requests = []

    def fake_urlopen(url, timeout):
        requests.append((parse_qs(urlparse(url).query), timeout))
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetch = http_transport("https://feed.example/query.json?format=plain")
    assert [fetch(5000, 2500) for _ in range(3)] == [
        (200, "[é]"),
        (503, "busy"),
        (None, None),
    ]
    query = "SELECT * ORDER BY inspection_date DESC, inspection_id DESC LIMIT 2500 OFFSET 5000"
    assert requests[0] == ({"format": ["plain"], "query": [query]}, 30)
