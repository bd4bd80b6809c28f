"""Partitioning and bucketing of the inspection and citation tables by ``inspection_id``.

Loads, corrections and deletes all look up rows by this ID, and it is the join key between the two kinds of table.
Partition pruning speeds up the lookups, and bucketing avoids a shuffle in the join. Both are native Spark features.
"""

import json
import secrets
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from platewatch import files
from platewatch.functions.text import quote_sql_string
from platewatch.operators.relational import key_range_predicate, empty_dataframe
from platewatch.schemas import Table
from platewatch.session import fits_broadcast

ID, ID_BLOCK = "inspection_id", "id_block"
# Stored in the table directory; the leading underscore makes Parquet readers ignore it.
_LAYOUT_FILE = "_layout.json"
_MAX_FOLDERS_PER_TASK = 8
# Lets a task write to several partitions concurrently instead of sorting and spilling its rows.
UNSORTED_APPEND_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": 2 * _MAX_FOLDERS_PER_TASK
}


@dataclass(frozen=True)
class Layout:
    """Partitions by blocks of ``2 ** block_bits`` consecutive IDs and hashes IDs into ``buckets``; both are optional.

    Blocks map to partitions modulo ``folders``, which caps the partition count even when IDs are sparse.
    """

    block_bits: int | None = None
    buckets: int | None = None
    folders: int = 4_096

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout of the table at ``path``, defaulting to flat if it has no layout file."""
        layout_path = f"{path}/{_LAYOUT_FILE}"
        has_layout_file = files.is_directory(spark, path) and files.exists(
            spark, layout_path
        )
        return (
            cls(**json.loads(files.read_text(spark, layout_path)))
            if has_layout_file
            else cls()
        )

    def create(self, spark: SparkSession, table: Table, path: str) -> None:
        """Create an empty table with this layout."""
        if self != FLAT_LAYOUT:
            files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(asdict(self)))
        self.write_header(spark, table, path)

    def write_header(self, spark: SparkSession, table: Table, path: str) -> None:
        """Write a zero-row Parquet file so that readers can infer the schema of an empty table."""
        target_dir = f"{path}/{ID_BLOCK}=0" if self._partitions() else path
        empty_df = empty_dataframe(spark, table.schema)
        if not self.buckets:
            FLAT_LAYOUT.write(table, empty_df, target_dir)
            return
        # Spark doesn't write empty buckets, and only reads files whose names end in a bucket ID.
        staging_dir = files.OwnedDirectory(spark, path, "_header")
        FLAT_LAYOUT.write(table, empty_df, staging_dir.path)
        (file_name,) = files.list_visible_names(spark, staging_dir.path)
        files.move(
            spark,
            f"{staging_dir.path}/{file_name}",
            f"{target_dir}/{file_name.replace('.', '_00000.', 1)}",
        )
        staging_dir.remove()

    def scan(self, spark: SparkSession, table: Table, path: str) -> DataFrame:
        """Read the table, including the ``ID_BLOCK`` partition column if it is partitioned."""
        schema = StructType(list(table.schema))
        return spark.read.schema(
            schema.add(ID_BLOCK, "integer") if self._partitions() else schema
        ).parquet(path)

    def read(self, spark: SparkSession, table: Table, path: str) -> DataFrame:
        """Read the table with its declared schema, exposing any bucketing to Spark's planner."""
        if not self.buckets:
            return self.scan(spark, table, path).drop(ID_BLOCK)
        with self._declared(spark, table, path, {}) as table_name:
            return spark.table(table_name).drop(ID_BLOCK)

    def near(self, scan_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Narrow a ``scan`` to a superset of the rows matching ``ids_df``, using pushdown and partition pruning."""
        df = (
            scan_df
            if fits_broadcast(scan_df.select(ID))
            else scan_df.where(key_range_predicate(ids_df, ID))
        )
        for column, partition_expr in self._partitions().items():
            df = df.where(
                col(column).isin(
                    [
                        value
                        for (value,) in ids_df.select(partition_expr)
                        .distinct()
                        .collect()
                    ]
                )
            )
        return df.drop(ID_BLOCK)

    def append(self, table: Table, df: DataFrame, path: str) -> None:
        """Append rows. To avoid small files, rebalance first if the table is bucketed or tasks span many partitions.

        New IDs are close together, as are the IDs a task reads from a partitioned table, so a load usually only has
        to scan the IDs and can avoid shuffling its text columns.
        """
        layout_columns = self._places()
        df = df.withColumns(layout_columns)
        if self.buckets or (
            layout_columns and _avg_folders_per_task(df) > _MAX_FOLDERS_PER_TASK
        ):
            df = df.hint("rebalance", *layout_columns)
        self.write(table, df, path)

    def write_sorted(self, table: Table, df: DataFrame, path: str, parts: int) -> None:
        """Write a new table as ``parts`` evenly sized ranges, sorted by key within each partition and bucket."""
        layout_columns = self._places()
        if layout_columns:
            self.create(df.sparkSession, table, path)
        partitioned_df = df.withColumns(layout_columns).repartitionByRange(
            parts, *layout_columns, table.key
        )
        self.write(
            table, partitioned_df.sortWithinPartitions(*layout_columns, table.key), path
        )

    def write(self, table: Table, df: DataFrame, path: str) -> None:
        """Append rows without repartitioning. For a partitioned table, ``df`` must include ``ID_BLOCK``."""
        writer = df.select(*table.columns, *self._partitions()).write
        options = append_options(table)
        if not self.buckets:
            writer.options(**options).partitionBy(*self._partitions()).mode(
                "append"
            ).parquet(path)
            return
        with self._declared(df.sparkSession, table, path, options) as table_name:
            writer.insertInto(table_name)

    def _partitions(self) -> dict[str, Column]:
        if self.block_bits is None:
            return {}
        block = shiftright(coalesce(ID, lit(0)), self.block_bits)
        return {ID_BLOCK: pmod(block, lit(self.folders)).cast("int")}

    def _places(self) -> dict[str, Column]:
        return self._partitions() | (
            {"bucket": pmod(F.hash(ID), lit(self.buckets))} if self.buckets else {}
        )

    @contextmanager
    def _declared(
        self, spark: SparkSession, table: Table, path: str, options: Mapping[str, int]
    ) -> Iterator[str]:
        """Temporarily register ``path`` as an external table, since Spark only reads bucket specs from the catalog."""
        table_name = f"default.platewatch_{uuid.uuid4().hex}"
        schema_ddl = table.schema.toDDL()
        table_options = {"path": files.qualify_path(spark, path), **options}
        options_sql = ", ".join(
            f"{quote_sql_string(key)} = {quote_sql_string(str(value))}"
            for key, value in table_options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({ID_BLOCK} int)" if self._partitions() else ""
        )
        # Disable catalog partition management so that partitions are discovered from the directory.
        ddl_session = spark.newSession()
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        ddl_session.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS ({options_sql}) {partition_clause} "
            f"CLUSTERED BY ({ID}) SORTED BY ({ID}) INTO {self.buckets} BUCKETS"
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


FLAT_LAYOUT = Layout()
PARTITIONED = Layout(block_bits=24)


def append_options(table: Table) -> dict[str, int]:
    """Return the writer options for a single append to the table."""
    # With a shared attempt ID, the commit would also publish task files left behind by a killed job.
    options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    if table.rows_per_group:
        options["parquet.block.row.count.limit"] = table.rows_per_group
    return options


def _avg_folders_per_task(df: DataFrame) -> float:
    task_partitions_df = df.select(
        spark_partition_id().alias("task"), ID_BLOCK
    ).distinct()
    partition_counts = [
        count for _, count in task_partitions_df.groupBy("task").count().collect()
    ]
    return sum(partition_counts) / max(len(partition_counts), 1)
