"""Helpers that read the named queries' input tables from the data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.relational import repartition_if_small
from platewatch.operators.star import Star
from platewatch.schemas import FEED_PAGES, INSPECTION_FEED, INSPECTION_TABLES, Table
from platewatch.sources.layout import FLAT_LAYOUT, Layout
from platewatch.sources.warehouse import Warehouse

# Default as-of dates for recency reports, fixed so that results are reproducible: one for the stored warehouse and
# one for a warehouse built from the feed.
WAREHOUSE_AS_OF = date(2023, 1, 1)
FEED_AS_OF = date(2026, 1, 1)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``."""
    return Warehouse(spark, data_dir).read(table)


def read_texts(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table for text parsing, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, table), table.key)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inspection feed from ``data_dir``."""
    return read_texts(spark, data_dir, INSPECTION_FEED)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's HTTP response log from ``data_dir``."""
    return read_texts(spark, data_dir, FEED_PAGES)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from ``data_dir``."""
    return Warehouse(spark, data_dir).star()


def create_sandbox_copy(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    layout: Layout = FLAT_LAYOUT,
) -> Warehouse:
    """Copy ``tables`` into a new sandbox warehouse, using ``layout`` for the inspection and citation tables."""
    sandbox = Warehouse.sandbox(spark)
    if layout != FLAT_LAYOUT:
        sandbox.create(set(tables) & set(INSPECTION_TABLES), layout)
    sandbox.copy_from(Warehouse(spark, data_dir), tables)
    return sandbox
