"""Helpers for building small tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from importlib import import_module
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from platewatch import files
from platewatch.operators.star import Star
from platewatch.plans.catalog import Query
from platewatch.schemas import (
    FEED_PAGES,
    INSPECTION_FEED,
    VOIDED_INSPECTIONS,
    WAREHOUSE_TABLES,
    Table,
)
from platewatch.sources.warehouse import Warehouse

ALL_TABLES = (INSPECTION_FEED, FEED_PAGES, VOIDED_INSPECTIONS, *WAREHOUSE_TABLES)
FIXED_TIMESTAMP = datetime(2025, 1, 1, 12, tzinfo=UTC)


class Outage(Exception):
    """A simulated storage failure injected by a test."""


def with_failing_append(warehouse: Warehouse, failing_table: Table) -> Warehouse:
    """Return a warehouse at the same location that raises ``Outage`` on appends to ``failing_table``."""

    class FailingWarehouse(Warehouse):
        def append(self, table: Table, df: DataFrame) -> None:
            if table == failing_table:
                raise Outage(table.name)
            super().append(table, df)

    return FailingWarehouse(warehouse.spark, warehouse.location)


def inject_rename_failure(
    patch: pytest.MonkeyPatch, fail_at: int, within: str = ""
) -> None:
    """Fail rename number ``fail_at`` (1-based), counting only renames whose target path contains ``within``."""
    move_counter, original_move = count(1), files.move

    def failing_move(spark: SparkSession, source: str, target: str) -> None:
        if within in target and next(move_counter) == fail_at:
            raise Outage
        original_move(spark, source, target)

    patch.setattr(files, "move", failing_move)


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(directory: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Write every table to ``directory`` as Parquet and return its path. Tables not in ``tables`` are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            directory / f"{table.name}.parquet",
        )
    return str(directory)


def make_feed(spark: SparkSession, *records: dict) -> DataFrame:
    """Build an inspection feed DataFrame, numbering the records in the order given."""
    rows = (
        {"record_no": n, "batch_no": 1, "fetched_at": FIXED_TIMESTAMP, **record}
        for n, record in enumerate(records, 1)
    )
    return make_df(spark, INSPECTION_FEED, rows)


def make_star(spark: SparkSession, tables: Mapping[Table, Iterable[dict]]) -> Star:
    return Star(lambda table: make_df(spark, table, tables.get(table, [])))


def date_row(day: date) -> dict:
    return {
        "date_key": int(day.strftime("%Y%m%d")),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": day.strftime("%B"),
        "day_of_week": day.isoweekday(),
        "day_name": day.strftime("%A"),
        "is_weekend": int(day.isoweekday() > 5),
    }


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_data_files(warehouse: Warehouse, *tables: Table) -> dict[Path, bytes]:
    """Return the contents of the tables' data files, keyed by path."""
    table_dirs = (Path(warehouse.path(table.name)) for table in tables)
    return {
        file: file.read_bytes()
        for table_dir in table_dirs
        for file in table_dir.rglob("[!._]*.parquet")
    }


@contextmanager
def unreadable(data_files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that any job that reads one fails. File size and mtime are preserved."""
    originals = {file: (file.read_bytes(), file.stat()) for file in data_files}
    assert originals

    def overwrite(zero_fill: bool) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite(zero_fill=True)
    try:
        yield
    finally:
        overwrite(zero_fill=False)


def get_cross_check_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that reproduces a named query's full result, or None if there is none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts, expected_counts = (
        _row_counter(table.select(actual.column_names)) for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{actual.column_names}\nsurplus: {extra[:3]}\nmissing: {missing[:3]}"


def _row_counter(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        # Unrounded ratios may differ between engines due to floating-point error.
        return round(value, 10) if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())
