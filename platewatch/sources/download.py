"""Downloads the paginated JSON feed on the executors and records every response."""

import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch.operators.pages import HTTP_OK
from platewatch.schemas import FEED_PAGES

PAGE_SIZE = 2_500
TIMEOUT_SECONDS = 30
# Query template for one page, newest inspections first, in the feed's query language.
PAGE_QUERY = "SELECT * ORDER BY inspection_date DESC, inspection_id DESC LIMIT {limit} OFFSET {offset}"

# Takes an offset and a limit. Returns the HTTP status and body, both None if no response was received.
Transport = Callable[[int, int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Paging:
    """Pagination, rate limit and retry settings. Without ``record_limit``, the whole feed is read.

    Connections are staggered so that together they send at most one request per ``pause_seconds``.
    """

    record_limit: int | None = None
    page_size: int = PAGE_SIZE
    connections: int = 4
    pause_seconds: float = 0.5
    attempts: int = 3


def http_transport(url: str, timeout: float = TIMEOUT_SECONDS) -> Transport:
    """Return a transport that requests pages from the feed's query endpoint at ``url``."""

    def fetch(offset: int, limit: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode(
            {"query": PAGE_QUERY.format(limit=limit, offset=offset)}
        )
        try:
            with urllib.request.urlopen(
                f"{url}{'&' if '?' in url else '?'}{query}", timeout=timeout
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    return fetch


def download_pages(
    spark: SparkSession,
    fetch: Transport,
    paging: Paging,
    first_pages: Sequence[int],
    run_id: int,
    first_page_id: int,
) -> DataFrame:
    """Return a download run's responses as ``feed_pages`` rows. Write them once, as every action repeats the download.

    The feed's length is unknown, so each connection is a task that fetches every n-th page, starting from its entry
    in ``first_pages``. It stops at the first page that is not full or that fails on every attempt.
    """
    record_limit, page_size, connections, pause_seconds, max_attempts = astuple(paging)
    schema = to_arrow_schema(FEED_PAGES.schema)

    def count_records(status: int | None, body: str | None) -> int | None:
        try:
            records = json.loads(body) if status == HTTP_OK and body else None
        except ValueError:
            return None
        return (
            len(records)
            if isinstance(records, list)
            and all(isinstance(item, dict) for item in records)
            else None
        )

    def fetch_pages(connection_index: int) -> Iterator[tuple]:
        time.sleep(pause_seconds * connection_index)
        for page in itertools.count(first_pages[connection_index], connections):
            offset = page * page_size
            limit = (
                page_size
                if record_limit is None
                else min(page_size, record_limit - offset)
            )
            if limit <= 0:
                return
            for attempt in range(max_attempts):
                if attempt or page != first_pages[connection_index]:
                    time.sleep(pause_seconds * connections * 2**attempt)
                status, body = fetch(offset, limit)
                yield first_page_id + page * max_attempts + attempt, run_id, offset, limit, datetime.now(
                    UTC
                ), status, body
                if (record_count := count_records(status, body)) is not None:
                    break
            if record_count is None or record_count < limit:
                return

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for connection_index in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            for response in fetch_pages(connection_index):
                yield pa.record_batch([[value] for value in response], schema=schema)

    return spark.range(len(first_pages), numPartitions=connections).mapInArrow(
        download_partition, FEED_PAGES.schema
    )
