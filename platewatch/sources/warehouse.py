"""A directory of Parquet tables, each stored as ``<name>.parquet``."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from platewatch import files
from platewatch.functions.text import quote_sql_string
from platewatch.operators.relational import empty_dataframe
from platewatch.operators.star import Star
from platewatch.schemas import (
    FACT_VIOLATIONS,
    INSPECTION_TABLES,
    RAW_VIOLATIONS,
    Field,
    Table,
)
from platewatch.session import run_concurrently
from platewatch.sources.appends import AppendManager
from platewatch.sources.layout import FLAT_LAYOUT, Layout

log = logging.getLogger(__name__)

# Write-ahead log of a change's file swaps, written before the first swap and archived after the last.
_JOURNAL_FILE = "_pending_change.json"
# Related rows in these tables span files, so a rerun could not tell which rows a partial append had missed.
_ATOMIC_APPEND_TABLES = (FACT_VIOLATIONS, RAW_VIOLATIONS)


class FileSwap(NamedTuple):
    """Replaces the data file at ``place`` (if any) with the staged ``draft`` (if any). Paths are warehouse-relative."""

    place: str
    draft: str | None


class Warehouse:
    """Reads and writes declared tables under one location.

    Parquet has no transactions, so only one job may write to a warehouse at a time. A DataFrame's file listing is
    fixed when the table is read, so later appends don't affect it.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._is_sandbox = False
        self._appends = AppendManager(spark, self.location)

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new directory of the cluster's shared scratch storage."""
        sandbox = cls(spark, files.new_checkpoint_path(spark, "sandbox"))
        sandbox._is_sandbox = True
        return sandbox

    def path(self, name: str) -> str:
        """Return the table's path. This is a directory, though a read-only table may be a single file."""
        return f"{self.location}/{name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.layout(table).read(self.spark, table, self.path(table.name))

    def layout(self, table: Table) -> Layout:
        """Return the table's partitioning and bucketing layout."""
        return (
            Layout.of(self.spark, self.path(table.name))
            if table in INSPECTION_TABLES
            else FLAT_LAYOUT
        )

    def read_near(self, table: Table, ids_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose ``inspection_id`` is in ``ids_df``, pruning most other files."""
        layout = self.layout(table)
        return layout.near(
            layout.scan(self.spark, table, self.path(table.name)), ids_df
        )

    def data_files(self, table: Table) -> DataFrame:
        """List the table's data files as ``file`` (see ``relative``), size in ``bytes`` and ``modified`` time."""
        files_df = self.spark.read.load(
            self.path(table.name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            self.relative(col("_metadata.file_path")).alias("file"),
            col("_metadata.file_size").alias("bytes"),
            col("_metadata.file_modification_time").alias("modified"),
        ).coalesce(self.spark.sparkContext.defaultParallelism)

    def relative(self, file_path: Column) -> Column:
        """Convert a data file's URL to a warehouse-relative path, which stays valid if the warehouse is moved."""
        return regexp_replace(
            file_path,
            f"^[^/]*(//[^/]*)?(/[^/]+){{{files.depth(self.spark, self.location)}}}/",
            "",
        )

    def read_files(self, table: Table, relative_paths: Iterable[str]) -> DataFrame:
        """Read the given ``data_files``, failing on missing or corrupt files regardless of session settings."""
        paths = [
            f"{self.location}/{unquote(relative_path)}"
            for relative_path in sorted(relative_paths)
        ]
        reader = self.spark.read.schema(table.schema).options(
            ignoreMissingFiles=False, ignoreCorruptFiles=False
        )
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, table.schema)
        )

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by table name."""
        return {table.name: self.read(table) for table in tables}

    def added_since(self, table: Table, previous_df: DataFrame) -> DataFrame:
        """Return the rows appended since the table was read as ``previous_df``, scanning only the new files."""
        current_df = self.read(table)
        old_files = set(previous_df.inputFiles())
        if not old_files:
            return current_df
        new_files = set(current_df.inputFiles()) - old_files
        return self.spark.read.schema(table.schema).parquet(
            *map(unquote, sorted(new_files))
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Stream a table's existing and new files, oldest first, with up to ``max_files`` per micro-batch."""
        if not self.has(table):
            raise FileNotFoundError(self.path(table.name))
        # The file source requires a plain path to be a directory, but a glob can also match a single file.
        glob_pattern = f"{self.location}/{{{table.name}.parquet}}"
        rate_limits = {"maxFilesPerTrigger": max_files} if max_files else {}
        return (
            self.spark.readStream.schema(table.schema)
            .options(recursiveFileLookup=True, **rate_limits)
            .parquet(glob_pattern)
        )

    def star(self) -> Star:
        """Return the six star schema tables used by reports."""
        return Star(self.read)

    def create(self, tables: Iterable[Table], layout: Layout = FLAT_LAYOUT) -> None:
        """Create missing tables, empty and with their schemas. Only inspection and citation tables use ``layout``."""

        def create_table(table: Table) -> None:
            (layout if table in INSPECTION_TABLES else FLAT_LAYOUT).create(
                self.spark, table, self.path(table.name)
            )

        self.recover()
        run_concurrently(
            self.spark,
            {
                table: partial(create_table, table)
                for table in tables
                if not self.has(table)
            },
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows using the table's layout. Missing columns get their declared default, or null.

        Appends to citation tables are atomic: an interrupted one leaves no rows or, after ``recover``, all of them.
        """
        missing_columns = table.defaults.keys() - set(df.columns)
        df = df.withColumns(
            {column: lit(table.defaults[column]) for column in missing_columns}
        ).to(table.schema)
        path = self.path(table.name)
        with (
            self._appends.to(path.rpartition("/")[2])
            if table in _ATOMIC_APPEND_TABLES
            else nullcontext(path)
        ) as write_path:
            self.layout(table).append(table, df, write_path)

    def append_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            {
                table: partial(self.append, table, df)
                for table, df in dfs_by_table.items()
            },
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. ``df`` may read from the same table; a failure keeps the old version."""
        with self.replacing(name) as staging_path:
            df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replacing(self, name: str) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging directory and swaps it in for the table on success."""
        return files.replacing(
            self.spark, self.path(name), made_in_this_run=self._is_sandbox
        )

    def swap_files(self, change: str, swaps: Sequence[FileSwap]) -> None:
        """Apply ``swaps`` in order, journaling them first so that ``recover`` can resume after an interruption."""
        files.write_text(
            self.spark,
            f"{self.location}/{_JOURNAL_FILE}",
            json.dumps({"change": change, "swaps": swaps}),
        )
        self._swap(change, swaps)

    def recover(self) -> None:
        """Roll forward any append or change interrupted while moving files. Every job that writes calls this first."""
        self._appends.recover()
        if files.exists(self.spark, journal_path := f"{self.location}/{_JOURNAL_FILE}"):
            log.warning("Finishing the interrupted change in %s.", journal_path)
            self._swap(**json.loads(files.read_text(self.spark, journal_path)))

    def copy_from(self, source: "Warehouse", tables: Iterable[Table]) -> None:
        """Append all rows of the given tables from the ``source`` warehouse."""
        self.append_all({table: source.read(table) for table in tables})

    def register(self, database: str, tables: Iterable[Table]) -> None:
        """Register flat tables in the catalog, with their column defaults, so that SQL can insert into them."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        for table in tables:
            if self.layout(table) != FLAT_LAYOUT:
                raise ValueError(
                    f"An SQL insert would not put the rows of {table.name} where its layout expects them."
                )
            identifier = f"IDENTIFIER({quote_sql_string(f'{database}.{table.name}')})"
            columns = ", ".join(map(_column_definition, table.fields))
            location = quote_sql_string(
                files.qualify_path(self.spark, self.path(table.name))
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {identifier} ({columns}) USING parquet LOCATION {location}"
            )
            self.spark.sql(f"REFRESH TABLE {identifier}")

    def _swap(self, change: str, swaps: Sequence[FileSwap]) -> None:
        spark = self.spark
        root = self.location
        archive_dir = f"{self.location}/_retired/{change}"
        for target_file, staged_file in swaps:
            target_path = f"{root}/{target_file}"
            archive_path = f"{archive_dir}/{target_file}"
            if (
                staged_file
                and files.exists(spark, target_path)
                and not files.exists(spark, f"{root}/{staged_file}")
            ):
                continue
            if files.exists(spark, target_path) and not files.exists(
                spark, archive_path
            ):
                files.move(spark, target_path, archive_path)
            if staged_file:
                files.move(spark, f"{root}/{staged_file}", target_path)
        files.move(spark, f"{root}/{_JOURNAL_FILE}", f"{archive_dir}/{_JOURNAL_FILE}")


def _column_definition(field: Field) -> str:
    definition = f"`{field.name}` {field.type.simpleString()}"
    if field.default is None:
        return definition
    return f"{definition} DEFAULT {quote_sql_string(field.default) if isinstance(field.default, str) else field.default}"
