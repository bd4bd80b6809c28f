"""Queries that run a streaming job over a table's files and return its output once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.star import flatten
from platewatch.schemas import FACT_INSPECTIONS, FEED_PAGES, INSPECTION_FEED
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming.establishments import ChronicAlertsJob, EstablishmentRiskJob
from platewatch.streaming.hotspots import ZipHotspotsJob
from platewatch.streaming.monthly import MonthlyFailuresJob
from platewatch.streaming.pages import PageIngestJob
from platewatch.streaming.star import StarLoadJob


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloads incrementally and return the flattened star schema with each fact's source download."""
    warehouse = Warehouse.sandbox(spark)
    job = StarLoadJob(warehouse)
    job.start(Warehouse(spark, data_dir).stream(INSPECTION_FEED)).awaitTermination()
    star = warehouse.star()
    return flatten(star, star.facts.join(job.sources(), "inspection_id", "left"))


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all valid feed responses, ingesting each response exactly once."""
    job = PageIngestJob(Warehouse.sandbox(spark))
    job.start(Warehouse(spark, data_dir).stream(FEED_PAGES)).awaitTermination()
    return job.records()


def stream_monthly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly failure rates from the raw feed, deduplicating each inspection to its preferred version."""
    job = MonthlyFailuresJob(Warehouse.sandbox(spark))
    job.start(Warehouse(spark, data_dir).stream(INSPECTION_FEED)).awaitTermination()
    return job.months()


def stream_establishment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each establishment's current risk profile from facts that may arrive out of order."""
    source = Warehouse(spark, data_dir)
    job = EstablishmentRiskJob(source.star(), Warehouse.sandbox(spark))
    job.start(source.stream(FACT_INSPECTIONS)).awaitTermination()
    return job.profiles()


def stream_chronic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each establishment with at least two failed inspections."""
    source = Warehouse(spark, data_dir)
    job = ChronicAlertsJob(source.star(), Warehouse.sandbox(spark))
    job.start(source.stream(FACT_INSPECTIONS)).awaitTermination()
    return job.alerts()


def stream_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zip code hotspot scores from facts that may arrive out of order."""
    source = Warehouse(spark, data_dir)
    job = ZipHotspotsJob(source.star(), Warehouse.sandbox(spark))
    job.start(source.stream(FACT_INSPECTIONS)).awaitTermination()
    return job.scores()
