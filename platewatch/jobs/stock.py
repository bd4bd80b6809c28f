"""A snapshot of the warehouse at the start of a load, used to determine which rows of a batch are new."""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from platewatch.files import Scratch
from platewatch.operators.relational import (
    lookup,
    filter_new_rows,
    empty_dataframe,
    find_existing_keys,
    with_surrogate_keys,
)
from platewatch.schemas import SURROGATE_KEYS, Table
from platewatch.session import fits_broadcast, run_concurrently
from platewatch.sources.layout import FLAT_LAYOUT, ID_BLOCK, PARTITIONED, Layout
from platewatch.sources.warehouse import Warehouse

# Enable aggregate pushdown so that Spark computes counts and maxima from Parquet footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class _TableState:
    layout: Layout
    scanned: DataFrame
    size: int
    highest_keys: Mapping[str, int | None]


class WarehouseSnapshot:
    """A point-in-time view of the given tables, unaffected by later appends.

    Missing tables are created, partitioned if they hold inspections or citations. A batch is often much smaller than
    the tables, so each table is pruned to the partitions and key ranges of the batch before it is compared.
    """

    def __init__(
        self, warehouse: Warehouse, tables: Iterable[Table], scratch: Scratch
    ) -> None:
        warehouse.recover()
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._scratch = scratch
        self._found = run_concurrently(
            self.spark, {table: partial(self._inspect, table) for table in tables}
        )

    def rows(self, table: Table) -> DataFrame:
        """Return the table's rows as of the snapshot."""
        return self._found[table].scanned.drop(ID_BLOCK)

    def size(self, table: Table) -> int:
        """Return the table's row count as of the snapshot."""
        return self._found[table].size

    def highest(self, key: str) -> int:
        """Return a surrogate key's maximum across all tables, so new rows never reuse a dangling foreign key."""
        return max(
            [0, *(state.highest_keys.get(key) or 0 for state in self._found.values())]
        )

    def numbered(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign surrogate keys to rows about to be written, if the table uses a surrogate key."""
        if table.key not in SURROGATE_KEYS:
            return df
        return with_surrogate_keys(
            df, table.key, self.highest(table.key), scratch=self._scratch
        )

    def covering(self, dimension: Table, candidates: DataFrame) -> DataFrame:
        """Return existing dimension rows, including at least all that match ``candidates`` on the natural key."""
        existing = self.rows(dimension)
        natural_key = dimension.identity
        if fits_broadcast(existing):
            return existing
        return self._scratch.keep(
            lookup(existing, candidates.select(*natural_key), natural_key, "left_semi")
        )

    def not_in(self, table: Table, inspections: DataFrame) -> DataFrame:
        """Return the ``inspections`` whose id is not in the table."""
        return filter_new_rows(
            self._ids_near(table, inspections),
            inspections,
            "inspection_id",
            self._scratch,
        )

    def among(self, table: Table, ids: DataFrame) -> DataFrame:
        """Return the ``ids`` that exist in the table. The input must be distinct."""
        return find_existing_keys(self._ids_near(table, ids), ids, "inspection_id")

    def settled(self, ids: DataFrame) -> DataFrame | None:
        """Return the ``ids`` present in every inspection and citation table, or None if those tables are all small."""
        tables = [table for table in self._found if "inspection_id" in table.columns]
        if all(
            fits_broadcast(self.rows(table).select("inspection_id")) for table in tables
        ):
            return None
        ids = self._scratch.keep(ids.distinct())
        for table in tables:
            ids = self._scratch.keep(self.among(table, ids))
        return ids

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the warehouse table, and read back all rows added since the snapshot."""
        self._warehouse.append(table, df)
        return self._warehouse.added_since(table, self.rows(table))

    def _inspect(self, table: Table) -> _TableState:
        if self._warehouse.has(table):
            layout = self._warehouse.layout(table)
            df = layout.scan(self.spark, table, self._warehouse.path(table.name))
            keys = [key for key in SURROGATE_KEYS if key in table.columns]
            row_count, *max_keys = self._size_and_maxima(table, df, keys)
            if row_count:
                return _TableState(
                    layout, df, row_count, dict(zip(keys, max_keys, strict=True))
                )
        self._warehouse.create([table], PARTITIONED)
        return _TableState(
            FLAT_LAYOUT, empty_dataframe(self.spark, table.schema), 0, {}
        )

    def _size_and_maxima(self, table: Table, df: DataFrame, keys: list[str]) -> Row:
        """Return the row count and each key's maximum. Large tables are scanned only if footer statistics are missing."""
        aggregates = (count("*"), *map(F.max, keys))
        if not fits_broadcast(df):
            pushdown_session = self.spark.newSession()
            for setting, value in _AGGREGATE_PUSHDOWN_CONF.items():
                pushdown_session.conf.set(setting, value)
            with suppress(Py4JJavaError, PySparkException):
                return (
                    FLAT_LAYOUT.scan(
                        pushdown_session, table, self._warehouse.path(table.name)
                    )
                    .agg(*aggregates)
                    .first()
                )
        return df.agg(*aggregates).first()

    def _ids_near(self, table: Table, inspections: DataFrame) -> DataFrame:
        state = self._found[table]
        pruned = (
            state.layout.near(state.scanned, inspections)
            if state.size
            else state.scanned
        )
        return pruned.select("inspection_id")
