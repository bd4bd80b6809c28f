"""Deduplicates a stream of feed responses and parses them into raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from platewatch.files import Scratch
from platewatch.operators import pages
from platewatch.schemas import FEED_FIELDS, FEED_PAGES
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.job import StreamJob
from platewatch.streaming.tables import BatchLog

_RECORD_SCHEMA = "page_id bigint, run_id bigint, item_no int, " + ", ".join(
    f"{field} string" for field in FEED_FIELDS
)


class PageIngestJob(StreamJob):
    """Appends records from valid responses to ``landed_records`` and quarantines all other responses.

    The state store holds only the ``page_id`` of each response seen.
    """

    name = "page_ingest"
    follows = FEED_PAGES

    def __init__(self, output: Warehouse) -> None:
        super().__init__(output)
        self._records = BatchLog(output, "landed_records", _RECORD_SCHEMA)
        self._failures = BatchLog(
            output, "quarantined_responses", FEED_PAGES.schema.toDDL()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["page_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = pages.parse_responses(batch_df)
        is_failed = pages.page_records().isNull()
        with Scratch(self._output.spark, "responses") as scratch:
            responses = scratch.keep(
                parsed.withColumns(
                    {"failed": is_failed, "body": when(is_failed, col("body"))}
                )
            )
            self._records.write(
                pages.explode_records(responses, "page_id", "run_id"), batch_id
            )
            self._failures.write(responses.where("failed"), batch_id)

    def records(self) -> DataFrame:
        """Return the records from all valid responses ingested so far."""
        return self._records.read().drop("batch_id")

    def quarantined(self) -> DataFrame:
        """Return the failed or unparseable responses, including their bodies."""
        return self._failures.read().drop("batch_id")
