"""Business reports over the warehouse star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from platewatch.jobs import marts
from platewatch.operators import management, reports, zips
from platewatch.operators.relational import union_all
from platewatch.plans.inputs import WAREHOUSE_AS_OF, read_star
from platewatch.sources.warehouse import Warehouse


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs: inspection, establishment and violation counts, and pass and fail rates."""
    return reports.overall_summary(read_star(spark, data_dir))


def zip_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishment count, failure rate and priority violations per ZIP code."""
    return zips.zip_risk_summary(read_star(spark, data_dir))


def zip_resource_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 ZIP codes to prioritize for additional inspectors."""
    return zips.zip_resource_allocation(read_star(spark, data_dir))


def riskiest_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ZIP codes by failure rate for the management report."""
    return zips.riskiest_zips(read_star(spark, data_dir))


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ZIP code from 0 to 100 based on failures and priority violations."""
    return zips.hotspot_scores(read_star(spark, data_dir))


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ZIP codes by hotspot score."""
    return zips.top_hotspots(hotspot_scores(spark, data_dir))


def zip_violation_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequently cited priority violations per ZIP code."""
    return zips.top_violations_by_zip(read_star(spark, data_dir))


def chronic_offenders(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Return the top 25 establishments by failure count, with their latest inspection dates."""
    return reports.chronic_offenders(read_star(spark, data_dir), as_of)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten establishments by failure count for the management report."""
    return reports.repeat_offenders(read_star(spark, data_dir))


def month_of_year_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and priority violations per calendar month, aggregated across all years."""
    return reports.month_of_year_seasonality(read_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly failure rate and its three-month moving average."""
    return reports.monthly_trend(read_star(spark, data_dir))


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twelve months of the monthly trend, newest first."""
    return reports.recent_months(read_star(spark, data_dir))


def facility_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass, conditional and fail rates and average violations per inspection by facility category."""
    return reports.facility_baseline(read_star(spark, data_dir))


def inspection_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate and average priority violations per inspection type."""
    return reports.inspection_type_comparison(read_star(spark, data_dir))


def violation_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation's frequency, share and cumulative share of all citations."""
    return reports.violation_pareto(read_star(spark, data_dir))


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequently cited violations with their Pareto shares."""
    return reports.top_violations(read_star(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the dashboard cube table: metrics by year, ZIP code and facility category, with subtotals."""
    return Warehouse.sandbox(spark).replace(
        marts.DASHBOARD_CUBE, reports.dashboard_cube(read_star(spark, data_dir))
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sections of the management report flattened into a single DataFrame."""
    return management.flatten_report(
        management.build_management_report(read_star(spark, data_dir))
    )


def publish_report_views(
    spark: SparkSession, data_dir: str, as_of: date | None = WAREHOUSE_AS_OF
) -> DataFrame:
    """Create the seven views in the current database, then query each by name and return its row and column counts."""
    database = spark.catalog.currentDatabase()
    ddl_by_view = marts.view_declarations(Warehouse(spark, data_dir), database, as_of)
    for ddl in ddl_by_view.values():
        spark.sql(ddl)

    def get_view_stats(view_name: str) -> DataFrame:
        view_df = spark.table(f"{database}.{view_name}")
        column_count = lit(len(view_df.columns)).alias("column_count")
        return view_df.agg(
            lit(view_name).alias("view_name"),
            count("*").alias("row_count"),
            column_count,
        )

    return union_all(map(get_view_stats, ddl_by_view))
