"""Incrementally updates zip code hotspot scores from the inspection fact stream."""

from pyspark.sql import DataFrame

from platewatch.files import Scratch
from platewatch.operators.measures import roll_up_measures
from platewatch.operators.star import Star
from platewatch.operators.zips import score_hotspots, zip_totals
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import FACT_INSPECTIONS
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.job import StreamJob
from platewatch.streaming.tables import RangePartitionedTable, upsert_once

_TOTALS_SCHEMA = (
    "zip_code string, inspections bigint, failures bigint, priority_violations bigint"
)
_SCORES_SCHEMA = """
    zip_code string, total_inspections bigint, total_failed_inspections bigint, failure_rate_pct double,
    total_priority_violations bigint, priority_violations_per_inspection double, composite_hotspot_score double,
    hotspot_tier string
"""


class ZipHotspotsJob(StreamJob):
    """Maintains running totals per zip code, including zip codes with too few inspections to score yet.

    The dimensions of ``star`` are joined after each micro-batch is aggregated. Joining them directly to the stream
    would cause skew by sending all facts for a high-volume address to a single task.
    """

    name = "zip_hotspots"
    follows = FACT_INSPECTIONS

    def __init__(
        self, star: Star, output: Warehouse, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(output)
        self._star = star
        self._rules = rules
        self._totals = RangePartitionedTable(
            output, "zip_totals", _TOTALS_SCHEMA, ["zip_code"]
        )
        self._scores = RangePartitionedTable(
            output, "zip_hotspots", _SCORES_SCHEMA, ["zip_code"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "geography_key",
            "establishment_key",
            "is_failure",
            "priority_violations_count",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def stage_updates() -> None:
            partial_totals = zip_totals(batch_df, self._star).unionByName(
                self._totals.read()
            )
            with Scratch(self._output.spark, "totals") as scratch:
                totals = scratch.keep(roll_up_measures(partial_totals, ["zip_code"]))
                self._totals.prepare(totals)
                self._scores.prepare(score_hotspots(totals, self._rules))

        upsert_once(
            self._output,
            self.name,
            batch_id,
            [self._totals, self._scores],
            stage_updates,
        )

    def scores(self) -> DataFrame:
        """Return the current scores for zip codes that meet the minimum inspection count."""
        return self._scores.read()
