"""Queries that validate, clean and parse the raw feed, and derive dimensions from it."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.grammars import DELIMITED, TAGGED
from platewatch.jobs.loading import quarantine_invalid_records
from platewatch.operators import cleaning, dimensions, screening, staging
from platewatch.operators.citations import parse_citations
from platewatch.operators.relational import with_surrogate_keys
from platewatch.operators.star import resolve_keys
from platewatch.plans.inputs import read_feed, read_star
from platewatch.schemas import (
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
    FACT_INSPECTIONS,
    RAW_INSPECTIONS,
    Table,
)
from platewatch.sources.download import PAGE_SIZE
from platewatch.sources.warehouse import Warehouse


def screen_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed ID, date and validation verdict, and quarantine those with an invalid ID or date."""
    feed = read_feed(spark, data_dir)
    quarantine_invalid_records(feed, Warehouse.sandbox(spark))
    return screening.classify_records(feed)


def newest_feed_records(
    spark: SparkSession, data_dir: str, count: int = 10_000
) -> DataFrame:
    """Return the inspections a download limited to ``count`` records would fetch, latest first, with page numbers."""
    latest_records = screening.get_latest_records(
        read_feed(spark, data_dir), count, PAGE_SIZE
    )
    return latest_records.select(
        "rank_no",
        "page_no",
        "record_no",
        "inspection_id",
        "inspection_date",
        "dba_name",
        "results",
    )


def clean_business_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's license number, risk level, and normalized DBA, AKA and facility names."""
    cleaned = cleaning.clean_business(read_feed(spark, data_dir))
    return cleaned.select(
        "record_no",
        "license_number",
        "dba_name",
        "aka_name",
        "facility_name",
        "risk_level",
    )


def clean_location_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized address, five-digit zip code and coordinates (null outside the city bounds)."""
    cleaned = cleaning.clean_location(read_feed(spark, data_dir))
    return cleaned.select(
        "record_no", "street_address", "zip_code", "latitude", "longitude"
    )


def clean_outcome_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's standardized inspection type and result, with a failure flag."""
    cleaned = cleaning.clean_outcome(read_feed(spark, data_dir))
    return cleaned.select("record_no", "inspection_type", "results", "is_failure")


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each inspection, cleaned and with violation counts by severity."""
    return cleaning.clean_inspections(read_feed(spark, data_dir)).drop("entries")


def parse_violations_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's violations text into citations using the direct route's tagged grammar."""
    return parse_citations(read_feed(spark, data_dir), ["record_no"], TAGGED)


def parse_violations_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's violations text into citations using the staged route's delimited grammar."""
    return parse_citations(read_feed(spark, data_dir), ["record_no"], DELIMITED).drop(
        "severity_weight"
    )


def stage_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inspection in the staging schema, with the staged route's defaults and length limits."""
    return staging.stage_fields(_read_accepted_records(spark, data_dir)).select(
        RAW_INSPECTIONS.columns
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for each distinct inspection date in the feed."""
    return dimensions.dates(_read_accepted_records(spark, data_dir))


def facility_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct facility names, each mapped to one of ten categories."""
    return _assign_surrogate_keys(
        DIM_FACILITY_TYPE,
        dimensions.facility_types(
            cleaning.clean_business(_read_accepted_records(spark, data_dir))
        ),
    )


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per address and zip code in the feed, with the coordinates from its latest inspection."""
    locations = cleaning.clean_location(_read_accepted_records(spark, data_dir))
    return _assign_surrogate_keys(
        DIM_GEOGRAPHY,
        dimensions.geographies(locations, dimensions.latest_first_order()),
    )


def establishment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license and name in the feed, with its latest risk level and inspection date range."""
    return _assign_surrogate_keys(
        DIM_ESTABLISHMENT,
        dimensions.establishments(
            cleaning.clean_business(_read_accepted_records(spark, data_dir))
        ),
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's inspections as fact rows, with surrogate keys looked up in the existing dimensions."""
    feed = read_feed(spark, data_dir)
    all_versions = cleaning.clean_location(cleaning.clean_business(feed))
    facts = resolve_keys(
        cleaning.clean_inspections(feed), read_star(spark, data_dir), like=all_versions
    )
    return facts.select(FACT_INSPECTIONS.columns)


def _read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.accepted(read_feed(spark, data_dir))


def _assign_surrogate_keys(table: Table, df: DataFrame) -> DataFrame:
    return with_surrogate_keys(df, table.key, order=table.natural_key).select(
        table.columns
    )
