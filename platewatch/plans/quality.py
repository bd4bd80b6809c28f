"""Data quality and reconciliation queries for the feed, the warehouse and the two load routes."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators import audits, previews, reconciliation
from platewatch.plans.inputs import read_feed, read_star
from platewatch.schemas import WAREHOUSE_TABLES
from platewatch.sources.warehouse import Warehouse


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per batch that cleaning would reject, fill with a default or drop a value from."""
    return audits.feed_quality_profile(read_feed(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that violate each declared key, not-null, length and foreign-key constraint."""
    return audits.constraint_audit(read_star(spark, data_dir))


def stored_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored violation counts that do not match the citation rows, e.g. after an interrupted load."""
    return audits.stored_count_audit(read_star(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each staging and star schema table."""
    return audits.row_counts(Warehouse(spark, data_dir).read_all(WAREHOUSE_TABLES))


def star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest inspections joined to all four dimensions, to sanity-check the star schema joins."""
    return previews.star_preview(read_star(spark, data_dir))


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the direct and staged routes would store differently for the same inspection."""
    return reconciliation.diff_routes(read_feed(spark, data_dir))


def parser_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct route's missing and extra citations per violation code, relative to the staged route."""
    return reconciliation.compare_parsers(read_feed(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that have since changed in the feed and that an insert-only load would not update."""
    return reconciliation.find_ignored_corrections(
        read_feed(spark, data_dir), read_star(spark, data_dir).facts
    )
