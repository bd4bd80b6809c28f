"""Atomic (all-or-nothing) appends.

Spark commits an append by renaming its files one by one. A crash during those renames would leave an inspection with
only some of its violations, permanently, since a load only adds violations to inspections that have none. To avoid
this, files are first written to a staging directory, and a single rename of that directory commits the whole append.
"""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from platewatch import files

log = logging.getLogger(__name__)

# Steps of a job run concurrently, so recovery must not mistake another step's in-flight append for an interrupted one.
_MOVE_LOCK = threading.Lock()


class AppendManager:
    """Manages appends to the tables under ``location``. Committed appends stay in ``_appends`` until fully applied."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._decided = f"{location}/_appends"

    @contextmanager
    def to(self, table_dir: str) -> Iterator[str]:
        """Yield a new staging path. Files written there are appended to ``table_dir`` if the block succeeds."""
        spark = self._spark
        table_path = f"{self._location}/{table_dir}"
        if files.exists(spark, table_path) and not files.is_directory(
            spark, table_path
        ):
            raise NotADirectoryError(
                f"{table_path} is a single file. Compact it into a folder first."
            )
        staging_dir = files.OwnedDirectory(spark, f"{self._location}/_drafts", "append")
        committed_dir = files.OwnedDirectory(spark, self._decided, "append")
        try:
            yield f"{staging_dir.path}/{table_dir}"
            if files.exists(spark, staging_dir.path):
                with _MOVE_LOCK:
                    files.move(spark, staging_dir.path, committed_dir.path)
                    files.merge(spark, committed_dir.path, self._location)
                    committed_dir.remove()
        finally:
            staging_dir.remove()

    def recover(self) -> None:
        """Roll forward any appends that were interrupted after being committed."""
        with _MOVE_LOCK:
            for name in files.list_visible_names(self._spark, self._decided):
                log.warning("Finishing the interrupted %s in %s.", name, self._decided)
                files.merge(self._spark, f"{self._decided}/{name}", self._location)
                files.move(
                    self._spark,
                    f"{self._decided}/{name}",
                    f"{self._location}/_retired/{name}",
                )
