"""Partitioned reads and idempotent appends over JDBC."""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import DataType

from platewatch import files
from platewatch.operators.relational import (
    key_range_predicate,
    empty_dataframe,
    anti_join,
)
from platewatch.schemas import STRING, Table
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

URL_SETTING = "spark.platewatch.jdbc.url"
BATCH_ROWS = 5_000
APPEND_ATTEMPTS = 3
# Histogram refinement: bins to split an oversized bin into, and the target minimum number of bins per connection.
_BARS_PER_STEP, _BARS_PER_CONNECTION = 256, 8


class Bar(NamedTuple):
    """A histogram bin: the number of ``rows`` with a key between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    rows: int


class Database:
    """Client for the database at a JDBC ``url``, limited to ``connections`` concurrent tasks."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self._spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._connections = connections

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Use ``spark.platewatch.jdbc.url`` if set, or fall back to a new embedded Derby database in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not files.is_single_process(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {URL_SETTING}."
            )
        db_path = urlparse(files.new_checkpoint_path(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_path}.log"
        )
        # Derby serializes writes through one transaction log, so more connections only add contention.
        return cls(spark, f"jdbc:derby:{db_path};create=true", connections=2)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def read(self, table: Table) -> DataFrame:
        """Read a table and cast it to its declared schema. The database may use narrower types, or bits for flags."""
        df = self.read_table(table.name, table.key)
        return df.select(
            *(
                df[field.name].cast(field.type).alias(field.name)
                for field in table.fields
            )
        )

    def read_table(self, table_name: str, partition_column: str) -> DataFrame:
        """Read a table, range-partitioned on an integer column. Each row is read once, even if that column is null."""
        return self._read(table_name, self.ranges(table_name, partition_column))

    def read_query(self, sql: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Push a query down to the database and read its result, in parallel if given partition ``predicates``."""
        return self._read(f"({sql}) result_rows", predicates)

    def ranges(self, table_name: str, partition_column: str) -> list[str]:
        """Return SQL range predicates that split a table evenly across connections, even if its keys have gaps."""
        bins = (
            self.histogram(table_name, partition_column)
            if self._connections > 1
            else []
        )
        if not bins:
            return []
        cumulative_counts = list(accumulate(b.rows for b in bins))
        ranks = (
            cumulative_counts[-1] * i / self._connections
            for i in range(1, self._connections)
        )
        return _range_predicates(
            self.quote(partition_column),
            (bins[bisect_left(cumulative_counts, rank)].high for rank in ranks),
        )

    def histogram(self, table_name: str, partition_column: str) -> list[Bar]:
        """Return an integer column's histogram bins in ascending order. Only aggregates leave the database.

        A bin holding a large fraction of one connection's rows is subdivided, unless it covers a single value.
        """
        column = self.quote(partition_column)
        aggregates = "MIN(k) AS low_key, MAX(k) AS high_key, COUNT(k) AS n_rows"

        def fetch_bins(query: str) -> list[Bar]:
            return [
                Bar(*map(int, row))
                for row in self.read_query(query).collect()
                if row[2]
            ]

        def build_split_query(key_bin: Bar) -> str:
            width = (key_bin.high - key_bin.low) // _BARS_PER_STEP + 1
            bin_index = f"FLOOR({column} / {width} - ({key_bin.low // width}))"
            subquery = f"SELECT {column} AS k, {bin_index} AS cell FROM {table_name} WHERE {column} BETWEEN {key_bin.low} AND {key_bin.high}"
            return f"SELECT {aggregates} FROM ({subquery}) cells GROUP BY cell"

        bins = fetch_bins(
            f"SELECT {aggregates} FROM (SELECT {column} AS k FROM {table_name}) all_keys"
        )
        max_rows_per_bin = sum(b.rows for b in bins) / (
            self._connections * _BARS_PER_CONNECTION
        )
        while oversized_bins := {
            b for b in bins if b.rows > max_rows_per_bin and b.low < b.high
        }:
            bins = [
                *set(bins) - oversized_bins,
                *fetch_bins(" UNION ALL ".join(map(build_split_query, oversized_bins))),
            ]
        return sorted(bins)

    def export(self, warehouse: Warehouse, tables: Iterable[Table]) -> None:
        """Append warehouse tables to the database in order. List parent tables first to satisfy any foreign keys."""
        warehouse.recover()
        for table in tables:
            self.append(table, warehouse.read(table))

    def copy_into(
        self, warehouse: Warehouse, tables: Iterable[Table]
    ) -> dict[str, int]:
        """Import rows whose keys are missing from the warehouse, table by table, and return the inserted counts.

        Keys are fetched first, so full rows are read only from the key ranges that contain missing keys.
        """
        inserted_counts = {}
        for table in tables:
            warehouse.create([table])
            existing_df = warehouse.read(table)
            source_df = self.read(table)
            with files.Scratch(self._spark, "import") as scratch:
                if not existing_df.isEmpty():
                    new_keys_df = scratch.keep(
                        anti_join(source_df.select(table.key), existing_df, [table.key])
                    )
                    source_df = source_df.where(
                        key_range_predicate(new_keys_df, table.key)
                    ).join(new_keys_df, table.key, "left_semi")
                warehouse.append(table, source_df)
            inserted_counts[table.name] = warehouse.added_since(
                table, existing_df
            ).count()
        log.info("Imported %s.", inserted_counts)
        return inserted_counts

    def replace(
        self, table: Table, df: DataFrame, index_columns: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``, with its key as primary key and an index on each of ``index_columns``.

        Tasks load a staging table, then a single transaction rebuilds the target from it. A failure leaves the old
        table intact, provided the database supports transactional DDL.
        """
        sql_types = {field.name: self._type_of(field.type) for field in table.fields}
        # Unbounded text columns cannot be indexed, so use a VARCHAR sized to the longest value.
        if text_columns := [
            field.name
            for field in table.fields
            if field.name in index_columns and field.type == STRING
        ]:
            max_lengths = df.agg(
                *(F.max(octet_length(column)) for column in text_columns)
            ).first()
            sql_types |= {
                column: f"VARCHAR({length or 1})"
                for column, length in zip(text_columns, max_lengths, strict=True)
            }
        column_definitions = ", ".join(
            f"{self.quote(column)} {sql_type}{' NOT NULL PRIMARY KEY' * (column == table.key)}"
            for column, sql_type in sql_types.items()
        )
        select_list = ", ".join(
            f"CAST({self.quote(column)} AS {sql_type})"
            for column, sql_type in sql_types.items()
        )

        with self._draft(table) as staging_table:
            self.append(staging_table, df)
            self._create(table, empty_dataframe(self._spark, table.schema))
            self._execute(
                f"DROP TABLE {table.name}",
                f"CREATE TABLE {table.name} ({column_definitions})",
                f"INSERT INTO {table.name} SELECT {select_list} FROM {staging_table.name}",
                *(
                    f"CREATE INDEX {table.name}_{column} ON {table.name} ({self.quote(column)})"
                    for column in index_columns
                ),
            )

    def append(self, table: Table, df: DataFrame, batch_rows: int = BATCH_ROWS) -> None:
        """Batch-insert the rows whose keys are not yet in the database, creating the table if needed.

        Each task commits independently. If an executor is lost right after a commit, the unique key rejects the
        retried task's duplicates, and the next attempt inserts only the rows that are still missing.
        """
        df = df.select(table.columns)
        write_fn = self._send if self._create(table, df) else self._merge
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            try:
                return write_fn(table, df, batch_rows)
            except (Py4JJavaError, PySparkException):
                if attempt == APPEND_ATTEMPTS:
                    raise
                log.warning(
                    "Appending to %s failed; sending the missing rows again.",
                    table.name,
                )
                write_fn = self._merge

    def _merge(self, table: Table, df: DataFrame, batch_rows: int) -> None:
        """Stage the keys, anti-join them in the database, and insert the new rows. Spark never reads the target."""
        key = self.quote(table.key)
        columns = ", ".join(map(self.quote, table.columns))
        not_exists = f"NOT EXISTS (SELECT 1 FROM {table.name} held WHERE held.{key} = offered.{key})"

        def load_staging(staging_table: Table, source_df: DataFrame) -> list[str]:
            self._create(staging_table, source_df)
            self._send(staging_table, source_df, batch_rows)
            return self.ranges(staging_table.name, table.key)

        with files.Scratch(self._spark, "export") as scratch:
            with self._draft(table) as keys_table:
                new_keys_sql = (
                    f"SELECT {key} FROM {keys_table.name} offered WHERE {not_exists}"
                )
                new_keys_df = scratch.keep(
                    self.read_query(
                        new_keys_sql, load_staging(keys_table, df.select(table.key))
                    )
                )
            if new_keys_df.isEmpty():
                return
            with self._draft(table) as staging_table:
                insert_sql = f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table.name} offered"
                new_rows_df = df.where(
                    key_range_predicate(new_keys_df, table.key)
                ).join(new_keys_df, table.key, "left_semi")
                for predicate in load_staging(staging_table, new_rows_df) or ["1 = 1"]:
                    self._execute(f"{insert_sql} WHERE ({predicate}) AND {not_exists}")

    def _send(self, table: Table, df: DataFrame, batch_rows: int) -> None:
        self._writer(table, df).option("batchsize", batch_rows).save(mode="append")

    @contextmanager
    def _draft(self, table: Table) -> Iterator[Table]:
        """Yield a uniquely named staging definition of ``table``, and drop the staging table on exit."""
        staging_table = replace(table, name=f"draft_{uuid.uuid4().hex}")
        try:
            yield staging_table
        finally:
            try:
                self._execute(f"DROP TABLE {staging_table.name}")
            except Py4JJavaError:
                log.warning("Could not drop the draft table %s.", staging_table.name)

    def _create(self, table: Table, df: DataFrame) -> bool:
        try:
            self._writer(table, df.limit(0)).save(mode="errorifexists")
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return False
        self._execute(
            f"CREATE UNIQUE INDEX {table.name}_key ON {table.name} ({self.quote(table.key)})"
        )
        return True

    def _type_of(self, data_type: DataType) -> str:
        jvm_sql = self._spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.url)
        jvm_type = jvm_sql.types.DataType.fromJson(data_type.json())
        return jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, dialect
        ).databaseTypeDefinition()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        options = {
            "url": self.url,
            "dbtable": table.name,
            "numPartitions": self._connections,
            **self._properties,
        }
        return df.write.format("jdbc").options(**options)

    def _read(self, source: str, predicates: Sequence[str] = ()) -> DataFrame:
        properties = {**self._properties, "fetchsize": str(BATCH_ROWS)}
        return self._spark.read.jdbc(
            self.url, source, predicates=list(predicates) or None, properties=properties
        )


def _range_predicates(column: str, boundaries: Iterable[int]) -> list[str]:
    """Build non-overlapping range predicates that cover every value, including null."""
    boundaries = sorted(set(boundaries))
    inner_ranges = (
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{column} <= {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} > {boundaries[-1]}",
    ]
