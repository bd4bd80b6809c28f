"""Streaming jobs that update risk profiles and alert on chronic offenders. Inspection facts may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by

from platewatch.files import Scratch
from platewatch.operators.history import (
    CHRONIC_FAILURES,
    failed,
    filter_known_establishments,
    join_dates,
)
from platewatch.operators.profiles import build_risk_profiles
from platewatch.operators.relational import filter_new_rows
from platewatch.operators.star import Star
from platewatch.schemas import BIGINT, FACT_INSPECTIONS, STRING, Field, Table
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.job import StreamJob
from platewatch.streaming.tables import ChangeLog

_PROFILE_SCHEMA = """
    establishment_key bigint, total_inspections bigint, total_failures bigint, most_recent_inspection_date date,
    most_recent_result string, recent_failure_rate double, is_chronic_offender int,
    recent_visits array<struct<inspection_date date, inspection_id bigint, failed boolean, results string>>
"""

CHRONIC_ALERTS = Table(
    "chronic_alerts",
    (
        Field("establishment_key", BIGINT),
        Field("license_number", BIGINT),
        Field("dba_name", STRING),
        Field("risk_level", STRING),
        Field("inspection_id", BIGINT),
    ),
)


class EstablishmentRiskJob(StreamJob):
    """Merges each micro-batch into the establishment risk profiles, writing only the affected profiles.

    ``star`` supplies the dimension tables, which are static while the stream runs.
    """

    name = "establishment_profiles"
    follows = FACT_INSPECTIONS

    def __init__(self, star: Star, output: Warehouse) -> None:
        super().__init__(output)
        self._star = star
        self._profiles = ChangeLog(
            output, self.name, _PROFILE_SCHEMA, "establishment_key"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "inspection_id", "date_key", "establishment_key", "results", "is_failure"
        )

    def write_batch(self, facts_df: DataFrame, batch_id: int) -> None:
        self._profiles.fold(before=batch_id)
        profiles_df = build_risk_profiles(
            join_dates(facts_df, self._star),
            self._profiles.read(matching=facts_df, before=batch_id),
        )
        self._profiles.changes.write(
            filter_known_establishments(profiles_df, self._star), batch_id
        )

    def profiles(self) -> DataFrame:
        """Return the current profile of every establishment with at least one visit."""
        return self._profiles.read().drop("recent_visits")


class ChronicAlertsJob(StreamJob):
    """Appends one alert per establishment, in the micro-batch that contains its second failure.

    The streaming state is one count per establishment, which each task pre-aggregates before the shuffle.
    """

    name = "chronic_alerts"
    follows = FACT_INSPECTIONS
    output_mode = "update"

    def __init__(self, star: Star, output: Warehouse) -> None:
        super().__init__(output)
        self._star = star
        output.create([CHRONIC_ALERTS])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            join_dates(
                stream_df.where(failed() & col("establishment_key").isNotNull()),
                self._star,
            )
            .groupBy("establishment_key")
            .agg(
                count("*").alias("failures"),
                max_by("inspection_id", "inspection_date").alias("inspection_id"),
            )
            .where(col("failures") >= CHRONIC_FAILURES)
        )

    def write_batch(self, offenders_df: DataFrame, batch_id: int) -> None:
        with Scratch(self._output.spark, "alerts") as scratch:
            new_offenders_df = filter_new_rows(
                self.alerts(), scratch.keep(offenders_df), "establishment_key", scratch
            )
            self._output.append(
                CHRONIC_ALERTS,
                new_offenders_df.join(self._star.establishments, "establishment_key"),
            )

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._output.read(CHRONIC_ALERTS)
