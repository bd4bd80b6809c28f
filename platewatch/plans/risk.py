"""Queries over establishment inspection history: the risk mart, overdue inspections and follow-ups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.marts import refresh_marts
from platewatch.operators import history, overdue
from platewatch.plans.inputs import WAREHOUSE_AS_OF, read_star
from platewatch.sources.warehouse import Warehouse


def inspection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections with a known establishment and date, joined to establishment, facility type and location."""
    return history.build_inspection_history(read_star(spark, data_dir))


def risk_mart_refresh(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Rebuild and return the risk mart table: each inspection with its prior failures and days since the last one."""
    return refresh_marts(
        Warehouse(spark, data_dir), as_of, output=Warehouse.sandbox(spark)
    ).mart


def risk_mart_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main risk features of each dated inspection, using only the fact table and date dimension."""
    return history.build_compact_risk_mart(read_star(spark, data_dir))


def risk_mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of inspections in the risk mart and the number flagged as chronic."""
    return history.summarize_mart(
        history.build_establishment_histories(read_star(spark, data_dir))
    )


def top_chronic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inspections flagged as chronic, ranked by prior failures."""
    return history.top_chronic_incidents(
        history.build_establishment_histories(read_star(spark, data_dir))
    )


def failure_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days from failure to follow-up and the repeat failure rate, by year and facility category."""
    return history.failure_follow_up(read_star(spark, data_dir))


def latest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each establishment's latest inspection date and result, with its location."""
    return overdue.get_latest_visits(read_star(spark, data_dir))


def overdue_inspections(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Return each open establishment's overdue status, based on the inspection interval for its risk level."""
    return overdue.overdue_inspections(read_star(spark, data_dir), as_of)


def overdue_breakdown(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Count open establishments by overdue status."""
    return overdue.overdue_breakdown(read_star(spark, data_dir), as_of)


def longest_uninspected(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Return the top ten open establishments by days since their last inspection."""
    return overdue.longest_uninspected(read_star(spark, data_dir), as_of)


def inspection_worklist(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Rank overdue establishments by inspection priority within each ZIP code."""
    return overdue.inspection_worklist(read_star(spark, data_dir), as_of)
