"""Versioned full-refresh tables with snapshot isolation for readers."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewatch import files
from platewatch.functions.text import quote_sql_identifier
from platewatch.sources.warehouse import Warehouse

_PARTITION_COLUMN = "snapshot"


class SnapshotStore:
    """Stores numbered versions of a table under ``<name>.snapshots``. The latest published version is current.

    Each version is a separate partition, published by a commit marker once fully written. Publishing never modifies
    existing files, so a running query finishes on the version it started with.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._spark = warehouse.spark
        self._rows = f"{warehouse.location}/{name}.snapshots/rows"
        self._markers = f"{warehouse.location}/{name}.snapshots/published"
        self._retired = f"{warehouse.location}/_retired/{name}"

    def versions(self) -> list[int]:
        """Return the published versions that are still readable, oldest first."""
        return sorted(map(int, files.list_visible_names(self._spark, self._markers)))

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new version and read it back. On failure, the previous version stays current."""
        self.release(version := self.write(df))
        return self.read(version, df.schema)

    def write(self, df: DataFrame) -> int:
        """Write a version that is not yet visible to readers and return its number (first phase of ``publish``)."""
        version = max(self._written(), default=0) + 1
        with files.replacing(self._spark, self._folder(version)) as staging_path:
            df.write.parquet(staging_path)
        return version

    def release(self, version: int) -> None:
        """Write the commit marker that makes a version visible (second phase of ``publish``)."""
        files.write_text(self._spark, f"{self._markers}/{version}", str(version))

    def read(
        self, version: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read a published version, by default the latest. Pass ``schema`` to skip schema inference."""
        published_versions = self.versions()
        if not published_versions or version not in (None, *published_versions):
            raise FileNotFoundError(f"{self._markers} lists no such version.")
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(self._folder(version or published_versions[-1]))

    def query(self) -> str:
        """Return SQL that resolves the current version at query time, so views built on it never need updating."""
        data_path, markers_path = (
            quote_sql_identifier(files.qualify_path(self._spark, path))
            for path in (self._rows, self._markers)
        )
        # Reference the markers first so Spark lists them first: any version they show is then in the data listing.
        return (
            f"WITH published AS (SELECT max(int(value)) AS version FROM text.{markers_path}) "
            f"SELECT * EXCEPT ({_PARTITION_COLUMN}) FROM parquet.{data_path} WHERE {_PARTITION_COLUMN} = (SELECT version FROM published)"
        )

    def retire(self, keep: int = 2) -> None:
        """Archive all but the latest ``keep`` published versions to ``_retired``, so queries list fewer files."""
        if keep < 1:
            raise ValueError("The current version has to be kept.")
        published_versions = self.versions()
        archive_path = f"{self._retired}-{uuid.uuid4().hex}"
        for version in published_versions[:-keep]:
            files.move(
                self._spark,
                f"{self._markers}/{version}",
                f"{archive_path}/_published/{version}",
            )
        for version in set(self._written()) - set(published_versions[-keep:]):
            files.move(
                self._spark,
                self._folder(version),
                f"{archive_path}/{_PARTITION_COLUMN}={version}",
            )

    def _written(self) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in files.list_visible_names(self._spark, self._rows)
        ]

    def _folder(self, version: int) -> str:
        return f"{self._rows}/{_PARTITION_COLUMN}={version}"
