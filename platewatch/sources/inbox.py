"""Landing directory where downloads are written incrementally and marked complete by a manifest."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    current_timestamp,
    explode,
    lit,
    map_from_arrays,
    raise_error,
)

from platewatch import files
from platewatch.operators.batches import BATCH_COLUMN
from platewatch.operators.relational import empty_dataframe
from platewatch.schemas import DOWNLOAD_MANIFESTS, LANDED_RECORDS
from platewatch.sources.layout import append_options
from platewatch.sources.warehouse import Warehouse

_PARTITION_COLUMN = "download"


class Inbox:
    """Stores feed records under ``location``, partitioned by download, with a manifest for each completed download.

    The manifest is written last and atomically. It lists the download's data files, so a load never opens files
    from other downloads or picks up files that a straggling writer adds later.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.folder = Warehouse(spark, location)

    def land(self, records_df: DataFrame) -> None:
        """Append records to one or more unfinished downloads. Landing the same record twice is safe."""
        finished = (
            self.manifests()
            .join(records_df.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_semi")
            .first()
        )
        if finished:
            raise ValueError(
                f"Download {finished[BATCH_COLUMN]} is finished. Land further records as a new download."
            )
        self._store(records_df)

    def finish(self, expected_counts: Mapping[int, int]) -> None:
        """Validate record counts and mark the downloads complete. If any count differs, no manifest is written."""
        if not expected_counts:
            return
        landed_df = self.landed(expected_counts)
        actual_df = landed_df.groupBy(BATCH_COLUMN).agg(
            count_distinct("record_no").alias("stored")
        )
        file_list = collect_list(self.folder.relative(col("path"))).alias("files")
        files_df = (
            landed_df.select(BATCH_COLUMN, "path")
            .distinct()
            .groupBy(BATCH_COLUMN)
            .agg(file_list)
        )
        count_map = map_from_arrays(
            lit(list(expected_counts)), lit(list(expected_counts.values()))
        )
        expected_df = self.folder.spark.range(1, numPartitions=1).select(
            explode(count_map).alias(BATCH_COLUMN, "records")
        )

        counts_df = expected_df.join(actual_df, BATCH_COLUMN, "left").fillna(0)
        if mismatch := counts_df.where(col("stored") != col("records")).first():
            raise ValueError(
                f"Download {mismatch[BATCH_COLUMN]} has {mismatch.stored} records instead of {mismatch.records}."
            )
        manifests_df = expected_df.join(
            self.manifests(), BATCH_COLUMN, "left_anti"
        ).join(files_df, BATCH_COLUMN, "left")
        manifest_columns = {
            "files": coalesce("files", array()),
            "finished_at": current_timestamp(),
        }
        self.folder.append(
            DOWNLOAD_MANIFESTS,
            manifests_df.withColumns(manifest_columns).repartition(1),
        )

    def deliver(self, feed_df: DataFrame) -> None:
        """Land and finish every download in a complete feed, skipping those that already have a manifest."""
        counts_df = feed_df.groupBy(BATCH_COLUMN).agg(count_distinct("record_no"))
        if pending_counts := dict(
            counts_df.join(self.manifests(), BATCH_COLUMN, "left_anti").collect()
        ):
            self._store(feed_df.where(col(BATCH_COLUMN).isin(list(pending_counts))))
            self.finish(pending_counts)

    def manifests(self) -> DataFrame:
        """Return one manifest row per finished download."""
        if not self.folder.has(DOWNLOAD_MANIFESTS):
            return empty_dataframe(self.folder.spark, DOWNLOAD_MANIFESTS.schema)
        return self.folder.read(DOWNLOAD_MANIFESTS)

    def unfinished(self) -> list[int]:
        """Return the IDs of downloads that have records but no manifest."""
        partition_names = files.list_visible_names(
            self.folder.spark, self.folder.path(LANDED_RECORDS.name)
        )
        finished_ids = {
            download_id
            for (download_id,) in self.manifests().select(BATCH_COLUMN).collect()
        }
        return sorted(
            {int(name.partition("=")[2]) for name in partition_names} - finished_ids
        )

    def landed(self, download_ids: Iterable[int]) -> DataFrame:
        """Return the records landed so far for the given downloads, with their source file in a ``path`` column."""
        spark = self.folder.spark
        table_path = self.folder.path(LANDED_RECORDS.name)
        paths = [
            path
            for batch_no in download_ids
            if files.exists(
                spark, path := f"{table_path}/{_PARTITION_COLUMN}={batch_no}"
            )
        ]
        records_df = spark.read.schema(LANDED_RECORDS.schema).parquet(*paths)
        return records_df.withColumn("path", col("_metadata.file_path"))

    def records(self, manifests: Iterable[Row]) -> DataFrame:
        """Read the files listed in the given manifests as a feed."""
        return self.folder.read_files(
            LANDED_RECORDS, (name for manifest in manifests for name in manifest.files)
        )

    def _store(self, records_df: DataFrame) -> None:
        download_id = coalesce(
            BATCH_COLUMN,
            raise_error("A record without a batch_no belongs to no download."),
        )
        writer = (
            records_df.to(LANDED_RECORDS.schema)
            .withColumn(_PARTITION_COLUMN, download_id)
            .write.partitionBy(_PARTITION_COLUMN)
        )
        writer.options(**append_options(LANDED_RECORDS)).mode("append").parquet(
            self.folder.path(LANDED_RECORDS.name)
        )
