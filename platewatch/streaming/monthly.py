"""Incrementally updates monthly failure rates from the raw feed, handling duplicates, corrections and late data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, month, struct, year

from platewatch.files import Scratch
from platewatch.functions.labels import failure_flag, inspection_result
from platewatch.functions.ratios import percentage
from platewatch.operators.relational import union_all
from platewatch.operators.screening import filter_valid_records
from platewatch.rules import DEFAULT_RULES, Rules
from platewatch.schemas import INSPECTION_FEED
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.job import StreamJob
from platewatch.streaming.tables import RangePartitionedTable, id_range, upsert_once

# Versions are compared field by field, so the greatest struct is the latest version of an inspection.
_VERSION_SCHEMA = "inspection_id bigint, version struct<inspection_date date, record_no bigint, is_failure int>"
_MONTHLY_SCHEMA = "year int, month int, total_inspections bigint, failed_inspections bigint, monthly_fail_rate double"


class MonthlyFailuresJob(StreamJob):
    """Counts each inspection once, using its latest version.

    An update retracts the previous version from its month and adds the new one, so months are never recomputed.
    """

    name = "monthly_failures"
    follows = INSPECTION_FEED

    def __init__(self, output: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
        super().__init__(output)
        self._rules = rules
        self._versions = RangePartitionedTable(
            output,
            "counted_versions",
            _VERSION_SCHEMA,
            ["inspection_id"],
            id_range("inspection_id"),
        )
        self._months = RangePartitionedTable(
            output, "monthly_failures", _MONTHLY_SCHEMA, ["year", "month"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "record_no", "inspection_id", "inspection_date", "results"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(
            self._output,
            self.name,
            batch_id,
            [self._versions, self._months],
            lambda: self._merge(batch_df),
        )

    def _merge(self, batch_df: DataFrame) -> None:
        is_failure = failure_flag(inspection_result("results", self._rules)).alias(
            "is_failure"
        )
        version = struct("inspection_date", "record_no", is_failure).alias("version")
        incoming = filter_valid_records(batch_df).select("inspection_id", version)
        latest = incoming.groupBy("inspection_id").agg(
            F.max("version").alias("version")
        )
        existing = self._versions.read(matching=incoming).withColumnRenamed(
            "version", "replaced"
        )
        is_newer = col("replaced").isNull() | (col("version") > col("replaced"))
        with Scratch(self._output.spark, "changes") as scratch:
            changes = scratch.keep(
                latest.join(existing, "inspection_id", "left").where(is_newer)
            )
            self._versions.prepare(changes)
            deltas = changes.select(
                inline(
                    array(_monthly_delta("version", 1), _monthly_delta("replaced", -1))
                )
            ).dropna()
            monthly_totals = (
                union_all([deltas, self._months.read()])
                .groupBy("year", "month")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("total_inspections", "failed_inspections")
                    )
                )
                .withColumn(
                    "monthly_fail_rate",
                    percentage("failed_inspections", "total_inspections"),
                )
            )
            self._months.prepare(monthly_totals)

    def months(self) -> DataFrame:
        """Return the current metrics for months with at least one inspection."""
        return self._months.read().where(col("total_inspections") > 0)


def _monthly_delta(version_col: str, sign: int) -> Column:
    inspection_date = col(version_col)["inspection_date"]
    return struct(
        year(inspection_date).alias("year"),
        month(inspection_date).alias("month"),
        lit(sign).alias("total_inspections"),
        (col(version_col)["is_failure"] * sign).alias("failed_inspections"),
    )
