"""Incrementally loads the star schema as downloads arrive in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platewatch.files import Scratch
from platewatch.jobs.downloads import load_finished
from platewatch.jobs.loading import insert_batch, prepare_download_load
from platewatch.operators.relational import (
    key_range_predicate,
    filter_new_rows,
    union_all,
)
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import (
    BIGINT,
    DOWNLOAD_MANIFESTS,
    FACT_INSPECTIONS,
    INSPECTION_FEED,
    INT,
    STAR_TABLES,
    Field,
    Table,
)
from platewatch.sources.inbox import Inbox
from platewatch.sources.layout import PARTITIONED
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.job import StreamJob

# Lineage table that maps each fact to its source download.
FACT_SOURCES = Table(
    "fact_sources", (Field("inspection_id", BIGINT), Field("batch_no", INT))
)


class StarLoadJob(StreamJob):
    """Loads each micro-batch with the same result as loading its downloads sequentially.

    Downloads must arrive atomically and in ascending ``batch_no`` order: stage each, then move it into the directory.
    Every write skips existing rows, so a replay only completes what the first attempt left unfinished.
    """

    name = "star_load"
    follows = INSPECTION_FEED

    def __init__(self, output: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
        super().__init__(output)
        self._rules = rules
        output.create([*STAR_TABLES, FACT_SOURCES], PARTITIONED)

    def follow(
        self,
        source: Warehouse,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        if max_files:
            raise ValueError(
                "The star cannot be paced by files: part of a download would decide its facts for good."
            )
        return super().follow(source, interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self._output.spark, "batch") as scratch:
            batch, target = prepare_download_load(
                batch_df, self._output, scratch, self._rules
            )
            # Write lineage first: once a fact is stored, there is no way to tell that it came from this batch.
            in_key_range = key_range_predicate(batch.inspections, "inspection_id")
            existing = union_all([target.rows(FACT_INSPECTIONS), self.sources()]).where(
                in_key_range
            )
            self._output.append(
                FACT_SOURCES,
                filter_new_rows(existing, batch.inspections, "inspection_id", scratch),
            )
            insert_batch(batch, target)

    def sources(self) -> DataFrame:
        """Return the source download of each fact loaded by this job."""
        return self._output.read(FACT_SOURCES)


class InboxLoadJob(StreamJob):
    """Loads an inbox's downloads as their manifests arrive, regardless of how their records were split on ingestion.

    Progress is tracked in the warehouse's load log, so this stream and the batch job can take over from each other.
    """

    name = "finished_downloads"
    follows = DOWNLOAD_MANIFESTS

    def __init__(
        self, inbox: Inbox, output: Warehouse, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(output)
        self._inbox = inbox
        self._rules = rules
        inbox.folder.create([DOWNLOAD_MANIFESTS])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_finished(self._inbox, self._output, self._rules)
