"""Queries that run a load or maintenance job in a sandbox and return its output."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platewatch.jobs import (
    direct_route,
    downloads,
    loading,
    maintenance,
    marts,
    staged_route,
)
from platewatch.jobs.staging_progress import StagingProgress
from platewatch.operators import corrections, reports
from platewatch.operators.history import HISTORY_COLUMNS
from platewatch.operators.previews import count_citations_per_inspection
from platewatch.operators.relational import union_all
from platewatch.operators.star import flatten, with_citation_totals
from platewatch.plans.inputs import (
    FEED_AS_OF,
    WAREHOUSE_AS_OF,
    read_feed,
    read_responses,
    read_table,
    create_sandbox_copy,
)
from platewatch.schemas import (
    DIM_DATE,
    DIM_ESTABLISHMENT,
    DIM_FACILITY_TYPE,
    DIM_GEOGRAPHY,
    DIMENSIONS,
    FACT_INSPECTIONS,
    FACT_TABLES,
    KEYED_DIMENSIONS,
    RAW_INSPECTIONS,
    RAW_VIOLATIONS,
    STAGING_TABLES,
    STAR_TABLES,
    VOIDED_INSPECTIONS,
    Table,
)
from platewatch.sources.jdbc import Database
from platewatch.sources.layout import PARTITIONED
from platewatch.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately and test its recovery."""


def direct_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the full feed and return it denormalized to one row per inspection."""
    warehouse = Warehouse.sandbox(spark)
    loading.load_feed(read_feed(spark, data_dir), warehouse)
    return flatten(warehouse.star())


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the warehouse and return one row per inspection, with an ``is_new`` flag."""
    warehouse = create_sandbox_copy(spark, data_dir, STAR_TABLES)
    existing_facts = warehouse.read(FACT_INSPECTIONS)
    load_result = loading.load_feed(read_feed(spark, data_dir), warehouse)
    return flatten(
        warehouse.star(),
        _union_with_new_flag(existing_facts, load_result.new_rows[FACT_INSPECTIONS]),
    )


def star_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: load the download batches in order, fail the last between its two fact writes, then resume.

    Returns the load history, showing the rows each batch added to each table.
    """
    feed = read_feed(spark, data_dir)
    warehouse = create_sandbox_copy(spark, data_dir, STAR_TABLES)
    last_batch_no = feed.agg(F.max("batch_no")).first()[0]

    def fail_before_last_violations_write(batch_no: int, table: Table) -> None:
        if (batch_no, table) == (last_batch_no, FACT_INSPECTIONS):
            raise SimulatedFailure

    with suppress(SimulatedFailure):
        downloads.load_downloads(
            feed, warehouse, on_written=fail_before_last_violations_write
        )
    downloads.load_downloads(feed, warehouse)
    return downloads.get_load_history(warehouse)


def direct_route_end_to_end(
    spark: SparkSession, data_dir: str, as_of: date | None = FEED_AS_OF
) -> DataFrame:
    """Run the direct route from feed pages to reports and return one summary row that reconciles record counts."""
    warehouse = Warehouse.sandbox(spark)
    run_result = direct_route.run_direct_route(
        read_responses(spark, data_dir), warehouse, as_of
    )
    if run_result.extracted:
        summary, (mart_rows, chronic_rows) = (
            run_result.reports["summary"],
            run_result.reports["mart_totals"].first(),
        )
    else:
        summary = reports.overall_summary(warehouse.star())
        mart_rows = 0
        chronic_rows = 0
    record_counts = {
        "extracted_records": run_result.extracted,
        "rejected_records": run_result.rejected,
        "superseded_records": run_result.superseded,
    }
    mart_counts = {"mart_rows": mart_rows, "chronic_rows": chronic_rows}
    count_columns = {
        name: lit(count).cast("bigint")
        for name, count in (record_counts | mart_counts).items()
    }
    return summary.withColumns(count_columns).select(
        *record_counts, *summary.columns, *mart_counts
    )


def load_then_refresh_mart(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Load the feed into a copy of the warehouse, rebuild the mart and return its history columns and change type."""
    mart = direct_route.load_and_refresh(
        read_feed(spark, data_dir),
        create_sandbox_copy(spark, data_dir, STAR_TABLES),
        as_of,
    )
    inspection_columns = (
        "inspection_id",
        "license_number",
        "dba_name",
        "inspection_date",
        "is_failure",
    )
    return mart.select(*inspection_columns, *HISTORY_COLUMNS, "change_kind")


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a copy of staging and return each inspection with an ``is_new`` flag and citation count."""
    staging = create_sandbox_copy(spark, data_dir, STAGING_TABLES)
    existing_inspections = staging.read(RAW_INSPECTIONS)
    staged_route.stage_feed(read_feed(spark, data_dir), staging)
    citation_counts = count_citations_per_inspection(
        staging.read(RAW_VIOLATIONS), "staged_violations"
    )
    inspections = _union_with_new_flag(
        existing_inspections, staging.added_since(RAW_INSPECTIONS, existing_inspections)
    )
    return inspections.join(citation_counts, "inspection_id", "left").fillna(
        0, ["staged_violations"]
    )


def staged_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the staging tables and return it denormalized to one row per inspection."""
    warehouse = Warehouse.sandbox(spark)
    staged_route.build_star(Warehouse(spark, data_dir), warehouse)
    return flatten(warehouse.star())


def waiting_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into a copy of the warehouse and return the pending citations that have no inspection yet."""
    staging = Warehouse(spark, data_dir)
    warehouse = create_sandbox_copy(spark, data_dir, STAR_TABLES, PARTITIONED)
    staged_route.build_star(staging, warehouse)
    return StagingProgress(staging, warehouse).waiting()


def staged_route_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed through new staging tables into a new star schema and return one row per inspection."""
    warehouse = Warehouse.sandbox(spark)
    staged_route.run_staged_route(
        read_feed(spark, data_dir), staging=warehouse, warehouse=warehouse
    )
    return flatten(warehouse.star())


def append_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new members to copies of the keyed dimensions and return existing and new surrogate keys."""
    warehouse = create_sandbox_copy(spark, data_dir, KEYED_DIMENSIONS)
    existing_rows = warehouse.read_all(KEYED_DIMENSIONS)
    new_rows = loading.append_dimensions(read_feed(spark, data_dir), warehouse)

    natural_key_columns = {
        DIM_FACILITY_TYPE: (col("raw_name"), lit(None)),
        DIM_GEOGRAPHY: (col("street_address"), col("zip_code")),
        DIM_ESTABLISHMENT: (col("dba_name"), col("license_number")),
    }
    key_mappings = []
    for table, (name, qualifier) in natural_key_columns.items():
        all_rows = union_all(
            [
                existing_rows[table.name].withColumn("stored_key", col(table.key)),
                new_rows[table],
            ]
        )
        key_mappings.append(
            all_rows.select(
                lit(table.name).alias("table_name"),
                name.alias("name"),
                qualifier.cast("string").alias("qualifier"),
                "stored_key",
                col(table.key).alias("surrogate_key"),
            )
        )
    return union_all(key_mappings)


def append_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill citations for existing inspections that have none, in a copy of the warehouse; return the new rows."""
    return loading.append_missing_citations(
        read_feed(spark, data_dir), create_sandbox_copy(spark, data_dir, FACT_TABLES)
    )


def upsert_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the establishment dimension and return each row with the action applied."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.sandbox(spark)
    maintenance.upsert_establishments(read_feed(spark, data_dir), source, target)
    return corrections.establishment_actions(
        source.read(DIM_ESTABLISHMENT), target.read(DIM_ESTABLISHMENT)
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete voided inspections and their citations from copies of the fact tables and return the remaining rows."""
    warehouse = create_sandbox_copy(spark, data_dir, FACT_TABLES, PARTITIONED)
    maintenance.delete_inspections(
        read_table(spark, data_dir, VOIDED_INSPECTIONS), warehouse
    )
    return union_all(
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "inspection_id",
        )
        for table in FACT_TABLES
    )


def apply_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections to a copy of the facts; return each with its date, correction flag and citation totals."""
    warehouse = create_sandbox_copy(
        spark, data_dir, (DIM_DATE, *FACT_TABLES), PARTITIONED
    )
    corrected_ids = maintenance.apply_corrections(read_feed(spark, data_dir), warehouse)
    star = warehouse.star()
    facts_with_dates = star.facts.join(
        star.dates.select("date_key", "full_date"), "date_key", "left"
    )
    flagged_facts = facts_with_dates.join(
        corrected_ids.withColumn("is_corrected", lit(1)), "inspection_id", "left"
    )
    facts = flagged_facts.select(
        *FACT_INSPECTIONS.columns, "full_date", "is_corrected"
    ).fillna(0, ["is_corrected"])
    return with_citation_totals(facts, star)


def relational_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the risk mart to the session's database, overwrite it without voided inspections, and read it back."""
    source = Warehouse(spark, data_dir)
    database = Database.from_session(spark)
    marts.export_mart(source, database)
    filtered_warehouse = create_sandbox_copy(spark, data_dir, DIMENSIONS)
    voided_ids = source.read(VOIDED_INSPECTIONS).select("inspection_id").distinct()
    filtered_warehouse.append(
        FACT_INSPECTIONS,
        corrections.without_inspections(
            FACT_INSPECTIONS, voided_ids, source.star().facts
        ),
    )
    return database.read(marts.export_mart(filtered_warehouse, database))


def backfill_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection facts with days since the last inspection and cumulative prior failures backfilled."""
    target = Warehouse.sandbox(spark)
    maintenance.backfill_history(Warehouse(spark, data_dir), target)
    return target.read(FACT_INSPECTIONS)


def _union_with_new_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return existing_df.withColumn("is_new", lit(0)).unionByName(
        new_df.withColumn("is_new", lit(1))
    )
