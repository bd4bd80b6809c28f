"""Download the remote feed and extract a raw copy of its records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, when

from platewatch.functions.ratios import total
from platewatch.operators import pages
from platewatch.operators.relational import get_max_key
from platewatch.schemas import FEED_PAGES, FEED_RUNS
from platewatch.sources.download import Paging, Transport, download_pages
from platewatch.sources.landing import LandingZone
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_REPORT = "report_feed_runs"


def download_feed(fetch: Transport, warehouse: Warehouse, paging: Paging) -> DataFrame:
    """Download the feed into the warehouse's response log, and return the stored responses for this run.

    If a page keeps failing, all responses are stored and then ``ConnectionError`` is raised. The next call with the
    same paging config resumes the run and fetches only the missing pages. Records that have since shifted to an
    already fetched page are not picked up until a new run.
    """
    warehouse.create([FEED_PAGES, FEED_RUNS])
    settings = {name: getattr(paging, name) for name in FEED_RUNS.columns[1:]}
    responses = warehouse.read(FEED_PAGES)
    runs = warehouse.read(FEED_RUNS)
    run_id = max(get_max_key(responses, "run_id"), get_max_key(runs, "run_id"))
    last_run = runs.where(col("run_id") == run_id).select(*settings).first()
    pending = (
        _find_missing_pages(warehouse, run_id, paging)
        if last_run and last_run.asDict() == settings
        else []
    )
    if not pending:
        run_id, pending = run_id + 1, range(paging.connections)
        run_columns = {
            name: lit(value) for name, value in {"run_id": run_id, **settings}.items()
        }
        warehouse.append(
            FEED_RUNS,
            warehouse.spark.range(1, numPartitions=1).withColumns(run_columns),
        )

    first_page_id = get_max_key(responses, "page_id") + 1
    warehouse.append(
        FEED_PAGES,
        download_pages(warehouse.spark, fetch, paging, pending, run_id, first_page_id),
    )
    if missing := _find_missing_pages(warehouse, run_id, paging):
        raise ConnectionError(
            f"No usable page at offset {min(missing) * paging.page_size}. Run again to resume."
        )
    return warehouse.read(FEED_PAGES).where(col("run_id") == run_id)


def read_run_settings(warehouse: Warehouse) -> DataFrame | None:
    """Return the settings, including record limits, of this warehouse's download runs, or None if there are none."""
    return warehouse.read(FEED_RUNS) if warehouse.has(FEED_RUNS) else None


def extract_feed(responses: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Extract records from logged responses into the raw JSON copy, and return the records and their count.

    Each run's final status is stored in ``report_feed_runs``. If there are no records, the previous copy is kept.
    """
    extraction = pages.extract_records(responses, read_run_settings(warehouse))
    runs = warehouse.replace(RUN_REPORT, extraction.runs)
    is_successful = col("ending").isin(*pages.SUCCESS_STATUSES)
    record_count, failed_run_count = runs.agg(
        total("records_taken"), count_if(~is_successful)
    ).first()
    if failed_run_count:
        log.warning(
            "%d runs ended on an error or a missing page; see %s.",
            failed_run_count,
            warehouse.path(RUN_REPORT),
        )

    LandingZone(warehouse.spark, warehouse.location).land(
        extraction.records, record_count
    )
    return extraction.records, record_count


def _find_missing_pages(warehouse: Warehouse, run_id: int, paging: Paging) -> list[int]:
    """Return the next page for each connection that has reached neither the end of the feed nor the record limit."""
    index = pages.index_pages(
        warehouse.read(FEED_PAGES).where(col("run_id") == run_id)
    ).dropna(subset="size")
    page = floor(col("row_offset") / paging.page_size)
    last_offset = F.min(when(col("is_last"), col("row_offset")))
    progress = (
        index.groupBy(page % paging.connections).agg(F.max(page), last_offset).collect()
    )

    next_pages = {connection: connection for connection in range(paging.connections)}
    next_pages |= {
        connection: last_page + paging.connections
        for connection, last_page, _ in progress
    }
    end_offsets = [
        end
        for end in (paging.record_limit, *(offset for *_, offset in progress))
        if end is not None
    ]
    return [
        page_no
        for page_no in next_pages.values()
        if all(page_no * paging.page_size < end for end in end_offsets)
    ]
