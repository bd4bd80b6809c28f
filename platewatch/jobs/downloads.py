"""Load a feed one complete download at a time, with a load log that lets an interrupted job resume.

Inspections are deduplicated within their download, and stored facts are immutable. Loading a partial download could
permanently store the wrong version, so downloads in a landing directory are not loaded until their manifest exists.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from platewatch.files import Scratch
from platewatch.jobs.loading import insert_batch, prepare_download_load
from platewatch.operators.batches import BATCH_COLUMN
from platewatch.operators.relational import empty_dataframe, union_all
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    BIGINT,
    DIMENSIONS,
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    INT,
    STAR_TABLES,
    STRING,
    Field,
    Table,
)
from platewatch.sources.inbox import Inbox
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STARTED, FINISHED = "started", "finished"
# Each start or finish event logs the download's record count and the row count of every star table.
_EVENT = (Field(BATCH_COLUMN, INT), Field("event", STRING), Field("records", BIGINT))
LOAD_LOG = Table(
    "load_log", (*_EVENT, *(Field(table.name, BIGINT) for table in STAR_TABLES))
)
# Parent tables are written first. Tables in the same step are written concurrently.
_WRITE_STEPS = (DIMENSIONS, (FACT_INSPECTIONS,), (FACT_VIOLATIONS,))
# Maximum downloads per pass over a backlog. Each pass is compared against the warehouse only once.
PASS_DOWNLOADS = 64

# Called with the download's batch number and the table after every write.
ProgressCallback = Callable[[int, Table], None]


def load_finished(
    inbox: Inbox,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    on_written: ProgressCallback = lambda *_: None,
) -> list[int]:
    """Load pending downloads that have a manifest, in ascending ``batch_no`` order, and return their batch numbers.

    Only their files are read. Other downloads are skipped and do not block later ones.
    """
    loaded = []
    while manifests := _get_pending_downloads(inbox.manifests(), warehouse):
        loaded += _load_download_group(
            inbox.records(manifests), manifests, warehouse, rules, on_written
        )
    log.info("Loaded the downloads %s.", loaded)
    return loaded


def load_downloads(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    on_written: ProgressCallback = lambda *_: None,
) -> None:
    """Load the pending downloads of a complete feed in ascending ``batch_no`` order.

    Raises ``ValueError`` before loading anything if a download's record count has changed since its load started,
    as that means the feed was incomplete.
    """
    with Scratch(warehouse.spark, "sizes") as scratch:
        record_counts = scratch.keep(
            feed.groupBy(BATCH_COLUMN).agg(F.count("*").alias("records"))
        )
        changed = (
            record_counts.join(_get_load_status(warehouse), BATCH_COLUMN)
            .where(col("records") != col("logged_records"))
            .first()
        )
        if changed:
            raise ValueError(
                f"Download {changed[BATCH_COLUMN]} has changed. Deliver further records as a new download."
            )
        while pending := _get_pending_downloads(record_counts, warehouse):
            records = feed.where(
                col(BATCH_COLUMN).isin([download[BATCH_COLUMN] for download in pending])
            )
            _load_download_group(records, pending, warehouse, rules, on_written)


def get_download_states(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Return each download's current ``records`` count and its ``state``: landing, finished, loading or loaded."""
    finished = inbox.manifests().select(BATCH_COLUMN, "records")
    landing = inbox.landed(inbox.unfinished()).groupBy(BATCH_COLUMN)
    state = (
        when(col("is_loaded"), "loaded")
        .when(~col("is_loaded"), "loading")
        .otherwise("finished")
    )
    finished_states = finished.join(
        _get_load_status(warehouse), BATCH_COLUMN, "left"
    ).select(BATCH_COLUMN, "records", state.alias("state"))
    return finished_states.union(
        landing.agg(count_distinct("record_no"), lit("landing"))
    )


def get_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the rows added across all attempts and the resulting row count, per loaded download and table."""
    row_counts = (
        _read_load_log(warehouse)
        .drop("records")
        .unpivot([BATCH_COLUMN, "event"], None, "table_name", "size")
    )
    rows_after = F.max(when(col("event") == FINISHED, col("size")))
    loads = row_counts.groupBy(BATCH_COLUMN, "table_name")
    return loads.agg(
        (rows_after - F.min("size")).alias("rows_added"), rows_after.alias("rows_after")
    ).dropna()


def _load_download_group(
    feed: DataFrame,
    downloads: list[Row],
    warehouse: Warehouse,
    rules: Rules,
    on_written: ProgressCallback,
) -> list[int]:
    """Compute the new rows for all ``downloads`` in one pass, then append them one download at a time."""
    records = {download[BATCH_COLUMN]: download.records for download in downloads}
    batch_numbers = sorted(records)
    with Scratch(warehouse.spark, "downloads") as scratch:

        def write_to_scratch(table: Table, df: DataFrame) -> DataFrame:
            return scratch.keep(df.select(*table.columns, BATCH_COLUMN), BATCH_COLUMN)

        batch, snapshot = prepare_download_load(feed, warehouse, scratch, rules)
        new_rows = insert_batch(batch, snapshot, write_to_scratch)
        new_row_counts = _count_rows_per_download(new_rows)

        row_counts = {table: snapshot.size(table) for table in STAR_TABLES}
        _log_events(warehouse, {STARTED: batch_numbers[0]}, records, row_counts)
        for download, next_download in zip(
            batch_numbers, [*batch_numbers[1:], None], strict=True
        ):
            for step in _WRITE_STEPS:
                tables_to_write = [
                    table for table in step if (download, table.name) in new_row_counts
                ]
                warehouse.append_all(
                    {
                        table: new_rows[table].where(col(BATCH_COLUMN) == download)
                        for table in tables_to_write
                    }
                )
                for table in step:
                    row_counts[table] += new_row_counts.get((download, table.name), 0)
                    on_written(download, table)
            _log_events(
                warehouse,
                {FINISHED: download, STARTED: next_download},
                records,
                row_counts,
            )
    return batch_numbers


def _read_load_log(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(LOAD_LOG)
        if warehouse.has(LOAD_LOG)
        else empty_dataframe(warehouse.spark, LOAD_LOG.schema)
    )


def _get_load_status(warehouse: Warehouse) -> DataFrame:
    """Return ``is_loaded`` and ``logged_records`` for each download whose load has started."""
    is_loaded = bool_or(col("event") == FINISHED).alias("is_loaded")
    return (
        _read_load_log(warehouse)
        .groupBy(BATCH_COLUMN)
        .agg(is_loaded, F.max("records").alias("logged_records"))
    )


def _get_pending_downloads(downloads: DataFrame, warehouse: Warehouse) -> list[Row]:
    """Return the lowest-numbered ``downloads`` that are not loaded yet.

    An interrupted download is resumed first; otherwise another download could supply its inspections' citations.
    """
    pending = downloads.join(_get_load_status(warehouse), BATCH_COLUMN, "left").where(
        ~col("is_loaded").eqNullSafe(True)
    )
    selected = pending.orderBy(asc_nulls_last("is_loaded"), BATCH_COLUMN).take(
        PASS_DOWNLOADS
    )
    is_ascending = selected == sorted(
        selected, key=lambda download: download[BATCH_COLUMN]
    )
    return selected if is_ascending else selected[:1]


def _count_rows_per_download(
    new_rows: Mapping[Table, DataFrame],
) -> dict[tuple[int, str], int]:
    tagged = union_all(
        df.select(BATCH_COLUMN, lit(table.name).alias("table"))
        for table, df in new_rows.items()
    )
    return {
        (download, table): count
        for download, table, count in tagged.groupBy(BATCH_COLUMN, "table")
        .count()
        .collect()
    }


def _log_events(
    warehouse: Warehouse,
    events: Mapping[str, int | None],
    records: Mapping[int, int],
    row_counts: Mapping[Table, int],
) -> None:
    """Append ``events`` to the load log in a single write, skipping any whose download is None."""
    event_rows = [
        (download, event, records[download])
        for event, download in events.items()
        if download is not None
    ]
    event_array = array(*(struct(*map(lit, row)) for row in event_rows))
    entries = (
        warehouse.spark.range(1, numPartitions=1)
        .select(inline(event_array))
        .toDF(*(field.name for field in _EVENT))
    )
    warehouse.append(
        LOAD_LOG,
        entries.withColumns(
            {table.name: lit(count) for table, count in row_counts.items()}
        ),
    )
