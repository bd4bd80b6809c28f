"""Copy-on-write updates and deletes: only data files that contain an affected row are rewritten."""

import uuid
from collections.abc import Callable
from types import TracebackType
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from platewatch import files
from platewatch.schemas import Table
from platewatch.sources.layout import ID
from platewatch.sources.warehouse import FileSwap, Warehouse


class Change:
    """A transaction on tables with an ``inspection_id``. Changes are committed in order when the ``with`` block exits.

    Before the commit, changes are only staged and a failure leaves the warehouse unchanged. If interrupted after that,
    they are rolled forward by the next job that writes. A rewritten file keeps its name, and therefore its partition
    and bucket, so streaming readers and the table layout are unaffected. Replaced files are moved to ``_retired``.

    ``replaced`` holds the number of replaced files per table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        warehouse.recover()
        self._warehouse = warehouse
        self._folder = files.OwnedDirectory(
            warehouse.spark, f"{warehouse.location}/_drafts", "change"
        )
        self._drafts = f"_drafts/{self._folder.name}"
        self._swaps: list[FileSwap] = []
        self.replaced: dict[str, int] = {}

    def rewrite(
        self, table: Table, ids: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows of the files containing any of the distinct ``ids``, at most once per table.

        ``transform`` may drop rows and update values other than ids, and must preserve any extra columns.
        """
        if table.name in self.replaced:
            raise ValueError(f"This change has rewritten {table.name} already.")
        warehouse = self._warehouse
        spark = self._warehouse.spark
        path_col = col("_metadata.file_path").alias("path")
        matches_df = (
            warehouse.read_near(table, ids)
            .select(path_col, ID)
            .distinct()
            .join(ids, ID, "left_semi")
        )
        # Compute the relative path once per file. Rows carry only the path hash through the shuffle and sort.
        files_df = (
            matches_df.select("path")
            .distinct()
            .select(xxhash64("path"), warehouse.relative(col("path")))
        )
        file_by_partition = {
            f"origin={path_hash}": name for path_hash, name in files_df.collect()
        }
        affected_files = sorted(file_by_partition.values())
        self.replaced[table.name] = len(affected_files)
        if not affected_files:
            return

        position_cols = (xxhash64(path_col).alias("origin"), "_metadata.row_index")
        source_df = warehouse.read_files(table, affected_files).select(
            "*", *position_cols
        )
        rewritten_df = (
            transform(source_df)
            .repartition(len(affected_files), "origin")
            .sortWithinPartitions("origin", "row_index")
        )
        staging_dir = f"{self._drafts}/{table.name}"
        writer = rewritten_df.select(*table.columns, "origin").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("origin").parquet(f"{warehouse.location}/{staging_dir}")

        replacements = {}
        for partition in files.list_visible_names(
            spark, f"{warehouse.location}/{staging_dir}"
        ):
            (new_file,) = files.list_visible_names(
                spark, f"{warehouse.location}/{staging_dir}/{partition}"
            )
            replacements[file_by_partition[partition]] = (
                f"{staging_dir}/{partition}/{new_file}"
            )
        self._swaps += [
            FileSwap(unquote(name), replacements.get(name)) for name in affected_files
        ]
        if (
            not replacements
            and len(affected_files) == warehouse.data_files(table).count()
        ):
            self._add(
                table,
                lambda path: warehouse.layout(table).write_header(spark, table, path),
            )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table as new files."""
        if not files.is_directory(
            self._warehouse.spark, self._warehouse.path(table.name)
        ):
            raise NotADirectoryError(
                f"{table.name} is a single file. Compact it into a folder first."
            )
        self._add(
            table,
            lambda path: self._warehouse.layout(table).append(
                table, df.to(table.schema), path
            ),
        )

    def _add(self, table: Table, write: Callable[[str], None]) -> None:
        staging_dir = f"{self._drafts}/{uuid.uuid4().hex}"
        staging_warehouse = Warehouse(
            self._warehouse.spark, f"{self._warehouse.location}/{staging_dir}"
        )
        write(staging_warehouse.path(table.name))
        file_names = (
            unquote(row.file) for row in staging_warehouse.data_files(table).collect()
        )
        self._swaps += [FileSwap(name, f"{staging_dir}/{name}") for name in file_names]

    def __enter__(self) -> "Change":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None and self._swaps:
            self._warehouse.swap_files(self._folder.name, self._swaps)
        self._folder.remove()
