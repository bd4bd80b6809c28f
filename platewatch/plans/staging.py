"""Queries over the two staging tables."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import previews, staging
from platewatch.operators.cleaning import CLEAN_COLUMNS
from platewatch.plans.inputs import read_table, read_texts
from platewatch.schemas import RAW_INSPECTIONS, RAW_VIOLATIONS


def conform_staged_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and conform staged inspections to the columns used to build the star schema."""
    return staging.conform_fields(read_texts(spark, data_dir, RAW_INSPECTIONS)).select(
        *CLEAN_COLUMNS
    )


def conform_staged_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged violations that match an inspection, with nulls filled and a severity weight added."""
    inspections, violations = _read_staging_tables(spark, data_dir)
    return staging.conform_violations(violations, inspections)


def staged_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged inspection's violations by severity tier."""
    inspections, violations = _read_staging_tables(spark, data_dir)
    return staging.with_staged_counts(inspections.select("inspection_id"), violations)


def most_cited_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten business names with the most staged violations."""
    return previews.most_cited_facilities(*_read_staging_tables(spark, data_dir))


def latest_staged_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest staged inspections, to verify that a download was ingested."""
    return previews.latest_staged_inspections(
        read_table(spark, data_dir, RAW_INSPECTIONS)
    )


def staged_violation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten staged violations, to verify how the violations text was parsed."""
    return previews.first_staged_violations(read_table(spark, data_dir, RAW_VIOLATIONS))


def _read_staging_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, RAW_INSPECTIONS), read_table(
        spark, data_dir, RAW_VIOLATIONS
    )
