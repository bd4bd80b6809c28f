"""Queries that publish a copy of the warehouse to the catalog and report what SQL clients read from it."""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import marts
from platewatch.jobs.loading import load_feed
from platewatch.jobs.maintenance import delete_inspections
from platewatch.operators.history import build_risk_mart
from platewatch.operators.relational import union_all
from platewatch.plans.inputs import (
    FEED_AS_OF,
    read_feed,
    read_table,
    create_sandbox_copy,
)
from platewatch.schemas import (
    DIMENSIONS,
    FACT_INSPECTIONS,
    FACT_VIOLATIONS,
    STAR_TABLES,
    VOIDED_INSPECTIONS,
)
from platewatch.sources.layout import PARTITIONED
from platewatch.sources.warehouse import Warehouse

# Column summed as a control total for each published object, used to detect content changes.
_CONTROL_COLUMNS = {
    marts.RISK_MART: "cumulative_prior_failures",
    "vw_establishment_risk_mart": "cumulative_prior_failures",
    "vw_zip_code_risk_summary": "total_inspections",
    "vw_top_violations_pareto": "citation_frequency",
    "vw_monthly_seasonality": "total_inspections",
    "vw_inspection_type_comparison": "total_inspections",
    "vw_overdue_inspections": "days_since_last_inspection",
    "vw_geospatial_hotspot_scores": "total_inspections",
}
# Control total columns for the objects that a dashboard polls.
_WATCHED_COLUMNS = {
    **{table.name: "0" for table in DIMENSIONS},
    FACT_INSPECTIONS.name: "is_failure",
    FACT_VIOLATIONS.name: "severity_weight",
    marts.RISK_MART: "cumulative_prior_failures",
    "vw_overdue_inspections": "days_since_last_inspection",
    "vw_geospatial_hotspot_scores": "total_inspections",
}


def lasting_report_catalog(
    spark: SparkSession, data_dir: str, as_of: date | None = FEED_AS_OF
) -> DataFrame:
    """Publish a warehouse copy once and return view and mart totals from new sessions before and after a load."""
    warehouse = create_sandbox_copy(spark, data_dir, STAR_TABLES)
    database = _publish_warehouse(warehouse, as_of)
    before_df = _query_control_totals(
        spark.newSession(), database, _CONTROL_COLUMNS, "before", warehouse
    )
    load_feed(read_feed(spark, data_dir), warehouse)
    return before_df.unionByName(
        _query_control_totals(
            spark.newSession(), database, _CONTROL_COLUMNS, "after", warehouse
        )
    )


def serve_connected_client(
    spark: SparkSession, data_dir: str, as_of: date | None = FEED_AS_OF
) -> DataFrame:
    """Return the control totals one open session reads as another loads, voids inspections and rebuilds the mart."""
    warehouse = create_sandbox_copy(spark, data_dir, STAR_TABLES, PARTITIONED)
    database = _publish_warehouse(warehouse, as_of)
    client_session = spark.newSession()
    actions_by_stage = {
        "start": lambda: None,
        "loaded": lambda: load_feed(read_feed(spark, data_dir), warehouse),
        "voided": lambda: delete_inspections(
            read_table(spark, data_dir, VOIDED_INSPECTIONS), warehouse
        ),
        "rebuilt": lambda: marts.stored_mart(warehouse).publish(
            build_risk_mart(warehouse.star())
        ),
    }
    snapshots = []
    for stage, action in actions_by_stage.items():
        action()
        snapshots.append(
            _query_control_totals(
                client_session, database, _WATCHED_COLUMNS, stage, warehouse
            )
        )
    return union_all(snapshots)


def _publish_warehouse(warehouse: Warehouse, as_of: date | None) -> str:
    """Materialize the mart, publish the warehouse to a new catalog database and return the database name."""
    database = f"sandbox_{uuid.uuid4().hex}"
    marts.stored_mart(warehouse).publish(build_risk_mart(warehouse.star()))
    marts.publish_catalog(warehouse, database, as_of)
    return database


def _query_control_totals(
    client_session: SparkSession,
    database: str,
    control_columns: Mapping[str, str],
    stage: str,
    output: Warehouse,
) -> DataFrame:
    """Snapshot each object's current row count and control total, queried in SQL through ``client_session``."""
    totals_sql = " UNION ALL ".join(
        f"SELECT '{stage}' AS moment, '{name}' AS object_name, count(*) AS row_count, "
        f"coalesce(sum({column}), 0) AS control_total FROM {database}.{name}"
        for name, column in control_columns.items()
    )
    return output.replace(f"catalog_{stage}", client_session.sql(totals_sql))
