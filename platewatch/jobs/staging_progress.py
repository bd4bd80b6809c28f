"""Checkpoint state for incremental loads from staging: consumed files and citations pending a parent inspection."""

from collections.abc import Callable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from platewatch import files
from platewatch.operators.relational import union_all
from platewatch.schemas import (
    BIGINT,
    RAW_INSPECTIONS,
    RAW_VIOLATIONS,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)
from platewatch.session import run_concurrently
from platewatch.sources.snapshots import SnapshotStore
from platewatch.sources.warehouse import Warehouse

# A file rewritten under the same name has a different size or modification time, so it is treated as new.
CONSUMED_FILES = Table(
    "consumed_files",
    (Field("file", STRING), Field("bytes", BIGINT), Field("modified", TIMESTAMP)),
)


class StagingProgress:
    """Tracks the ``staging`` data not yet loaded into ``warehouse``. With ``from_start``, all files are reprocessed.

    ``inspections`` and ``citations`` hold the rows of unconsumed files; ``citations`` also includes pending citations
    from earlier runs. Rereading a file after an interruption or a staging compaction does not create duplicates.
    """

    def __init__(
        self, staging: Warehouse, warehouse: Warehouse, from_start: bool = False
    ) -> None:
        source_id = sha256(
            files.qualify_path(staging.spark, staging.location).encode()
        ).hexdigest()[:16]
        self._state = Warehouse(
            warehouse.spark, f"{warehouse.location}/staging_progress/{source_id}"
        )
        self._waiting = SnapshotStore(self._state, "waiting_citations")

        # Staging writes citations first, so listing inspections first ensures none is seen without its citations.
        self._files = union_all(
            staging.data_files(table) for table in (RAW_INSPECTIONS, RAW_VIOLATIONS)
        )
        if self._state.has(CONSUMED_FILES) and not from_start:
            self._files = self._files.join(
                self._state.read(CONSUMED_FILES), CONSUMED_FILES.columns, "left_anti"
            )
        file_names = [row.file for row in self._files.collect()]
        self.inspections, self.citations = (
            staging.read_files(
                table,
                [name for name in file_names if name.startswith(f"{table.name}.")],
            )
            for table in (RAW_INSPECTIONS, RAW_VIOLATIONS)
        )
        if self._waiting.versions():
            pending_citations = self.waiting().join(
                self.citations, RAW_VIOLATIONS.key, "left_anti"
            )
            self.citations = self.citations.unionByName(pending_citations)

    def waiting(self) -> DataFrame:
        """Return the citations that had no matching inspection in the warehouse at the end of the last run."""
        return self._waiting.read(schema=RAW_VIOLATIONS.schema)

    def carry(self, insert: Callable[[], object], pending_citations: DataFrame) -> None:
        """Run ``insert``, which must store everything except ``pending_citations``, then commit the checkpoint.

        The pending citations are written concurrently, but published only after the insert succeeds. Only then are
        the files marked as consumed.
        """
        rebalanced = pending_citations.select(RAW_VIOLATIONS.columns).hint("rebalance")
        results = run_concurrently(
            self._state.spark,
            {"insert": insert, "version": partial(self._waiting.write, rebalanced)},
        )
        self._waiting.release(results["version"])
        self._state.append(CONSUMED_FILES, self._files)
        self._waiting.retire(keep=1)
