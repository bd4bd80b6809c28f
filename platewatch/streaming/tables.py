"""Idempotent sink tables for streaming jobs. Replaying a micro-batch has the same effect as running it once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, shiftright
from pyspark.sql.types import StructType

from platewatch import files
from platewatch.operators.relational import top_n_per_key, empty_dataframe, anti_join
from platewatch.session import estimate_input_bytes
from platewatch.sources.snapshots import SnapshotStore
from platewatch.sources.warehouse import Warehouse

# Each partition of a table partitioned by id range holds up to 2**20 consecutive ids.
_ID_RANGE_BITS = 20
_FOLDER_PREFIX = "batch_id="
# Compaction thresholds: always compact at this many micro-batches. With fewer, it is not worthwhile below this size.
_FOLDED_BATCHES, _FOLDED_BYTES = 256, 2**20


class BatchLog:
    """An append-only table partitioned by the ``batch_id`` of the micro-batch that wrote each row."""

    def __init__(self, output: Warehouse, name: str, schema: str) -> None:
        self._spark = output.spark
        self._path = output.path(name)
        self._retired = f"{output.location}/_retired/{name}"
        self._columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's partition, overwriting any output from an earlier attempt."""
        df.select(self._columns).write.mode("overwrite").parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not (paths := list(map(self._folder, self.batches()))):
            return empty_dataframe(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def batches(self) -> list[int]:
        """Return the ids of the committed batches."""
        return [
            int(name.removeprefix(_FOLDER_PREFIX))
            for name in files.list_committed_dirs(self._spark, self._path)
        ]

    def retire(self, batch_id: int) -> None:
        """Archive a batch's partition by moving it to ``_retired``."""
        files.move(
            self._spark,
            self._folder(batch_id),
            f"{self._retired}/{_FOLDER_PREFIX}{batch_id}",
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_FOLDER_PREFIX}{batch_id}"


class ChangeLog:
    """A merge-on-read table with one row per ``key``, for keys so scattered that every batch touches every key range.

    Each batch writes only its changes. These are compacted into a snapshot once they are as large as the previous
    snapshot, which limits write amplification.
    """

    def __init__(self, output: Warehouse, name: str, schema: str, key: str) -> None:
        self.changes = BatchLog(output, f"{name}_changes", schema)
        self._folded = SnapshotStore(output, name)
        self._key = key

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to keys in ``matching`` and batch ids below ``before``."""
        return self._latest(matching, before).drop("batch_id")

    def fold(self, before: int) -> None:
        """Compact the changes if due. Only batches ``before`` the running one are guaranteed not to be replayed."""
        eligible_ids = [
            batch_id for batch_id in self.changes.batches() if batch_id < before
        ]
        min_bytes = (
            max(estimate_input_bytes(self._folded.read()), _FOLDED_BYTES)
            if self._folded.versions()
            else 0
        )
        if eligible_ids and (
            len(eligible_ids) >= _FOLDED_BATCHES
            or estimate_input_bytes(self.changes.read()) >= min_bytes
        ):
            self._folded.publish(self._latest(None, before))
            self._folded.retire()
            for batch_id in eligible_ids:
                self.changes.retire(batch_id)

    def _latest(self, matching: DataFrame | None, before: int | None) -> DataFrame:
        versions = self.changes.read()
        if self._folded.versions():
            versions = versions.unionByName(self._folded.read(schema=versions.schema))
        if before is not None:
            versions = versions.where(col("batch_id") < before)
        if matching is not None:
            versions = versions.join(
                matching.select(self._key).distinct(), self._key, "left_semi"
            )
        return top_n_per_key(versions, [self._key], [desc("batch_id")])


def id_range(key: str) -> Column:
    """Return the ``key_range`` partition of a bigint key. New ids are clustered, so they touch few partitions."""
    return shiftright(key, _ID_RANGE_BITS)


class RangePartitionedTable:
    """A plain Parquet table with one row per key, partitioned by ``key_range``. Small tables can omit ``key_range``."""

    def __init__(
        self,
        output: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        key_range: Column | None = None,
    ) -> None:
        self._spark = output.spark
        self._path = output.path(name)
        self._pending = f"{output.location}/checkpoints/pending/{name}"
        self._schema = StructType.fromDDL(f"{schema}, key_range bigint")
        self._keys = list(keys)
        self._key_range = (lit(0) if key_range is None else key_range).cast("bigint")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose keys are in ``matching``, using partition pruning."""
        if matching is None:
            return self._stored().drop("key_range")
        lookup_keys = matching.select(self._keys).distinct()
        return (
            self._ranges_of(matching)
            .join(lookup_keys, self._keys, "left_semi")
            .drop("key_range")
        )

    def prepare(self, updates: DataFrame) -> None:
        """Stage the affected partitions with ``updates`` upserted into them. Expects one row per key."""
        unchanged = anti_join(self._ranges_of(updates), updates, self._keys)
        merged = (
            updates.withColumn("key_range", self._key_range)
            .to(self._schema)
            .unionByName(unchanged)
        )
        merged.hint("rebalance", "key_range").write.mode("overwrite").parquet(
            self._pending
        )

    def publish(self) -> None:
        """Publish the staged partitions using dynamic partition overwrite."""
        writer = (
            self._spark.read.schema(self._schema)
            .parquet(self._pending)
            .write.partitionBy("key_range")
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._path
        )

    def _stored(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)

    def _ranges_of(self, df: DataFrame) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return self._stored()
        range_ids = [
            range_id for (range_id,) in df.select(self._key_range).distinct().collect()
        ]
        return self._stored().where(col("key_range").isin(range_ids))


def upsert_once(
    output: Warehouse,
    job_name: str,
    batch_id: int,
    tables: Sequence[RangePartitionedTable],
    stage: Callable[[], None],
) -> None:
    """Call ``stage`` to stage a batch for all ``tables``, then publish them. Once staged, a replay only publishes."""
    marker_path = f"{output.location}/checkpoints/prepared/{job_name}"
    if not files.exists(output.spark, f"{marker_path}/{_FOLDER_PREFIX}{batch_id}"):
        stage()
        marker_df = output.spark.range(1, numPartitions=1).withColumn(
            "batch_id", lit(batch_id)
        )
        marker_df.write.partitionBy("batch_id").option(
            "partitionOverwriteMode", "static"
        ).mode("overwrite").parquet(marker_path)
    for table in tables:
        table.publish()
