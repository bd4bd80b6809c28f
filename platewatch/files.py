"""Hadoop FileSystem helpers and scratch space on shared storage."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from types import TracebackType

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark's readers ignore files and directories with these prefixes.
_HIDDEN = ("_", ".")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden names in a directory. Returns an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        name
        for status in statuses
        if not (name := status.getPath().getName()).startswith(_HIDDEN)
    ]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}.")


def merge(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the data files under ``source`` to the same relative paths under ``target``."""
    fs, hadoop_path = _resolve(spark, source)
    for status in fs.listStatus(hadoop_path):
        if not (name := status.getPath().getName()).startswith(_HIDDEN):
            (merge if status.isDirectory() else move)(
                spark, f"{source}/{name}", f"{target}/{name}"
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically in any process."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """List the names of the subdirectories of ``path`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


@contextmanager
def replacing(
    spark: SparkSession, path: str, made_in_this_run: bool = False
) -> Iterator[str]:
    """Yield a temporary directory path that replaces ``path`` if the block succeeds and is deleted if it fails.

    The previous contents are moved to a sibling ``_retired`` directory, and deleted only if ``made_in_this_run``.
    """
    parent, _, name = path.rpartition("/")
    temp_dir, backup_dir = (
        OwnedDirectory(spark, f"{parent}/{subdir}", name)
        for subdir in ("_drafts", "_retired")
    )
    try:
        yield temp_dir.path
        if exists(spark, path):
            move(spark, path, backup_dir.path)
        move(spark, temp_dir.path, path)
    except BaseException:
        if exists(spark, backup_dir.path) and not exists(spark, path):
            move(spark, backup_dir.path, path)
        temp_dir.remove()
        raise
    if made_in_this_run:
        backup_dir.remove()


class OwnedDirectory:
    """A unique directory ``name`` and ``path`` under ``parent``, owned by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach and none takes with it."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="platewatch-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/platewatch-{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory on shared storage for materializing intermediate DataFrames.

    A materialized DataFrame is computed once, survives executor loss, and allows column pruning on each read.
    The directory is deleted when the ``with`` block exits. If results still need to read from it, omit the block;
    it is then deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_checkpoint_path(spark, purpose)
        self._system, self._location = _resolve(spark, self._folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
