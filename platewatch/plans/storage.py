"""Queries that write partitioned or bucketed copies of the large tables and show the effect of each layout."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import maintenance
from platewatch.operators import audits
from platewatch.plans.inputs import create_sandbox_copy
from platewatch.schemas import FACT_TABLES, INSPECTION_TABLES
from platewatch.sources.layout import PARTITIONED, Layout


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition copies of the staging and fact tables and return each partition's row count and inspection id range."""
    warehouse = create_sandbox_copy(spark, data_dir, INSPECTION_TABLES, PARTITIONED)
    return maintenance.profile_partitions(warehouse, INSPECTION_TABLES)


def bucketed_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored violation counts that don't match the violation rows, using bucketed tables to avoid a shuffle."""
    layout = Layout(buckets=spark.sparkContext.defaultParallelism)
    return audits.stored_count_audit(
        create_sandbox_copy(spark, data_dir, FACT_TABLES, layout).star()
    )
