"""Write-once files and folders on the cluster's shared file system.

Data is written to a hidden staging path and then renamed into place. Readers never see partial
writes, and a retry is a no-op if the target already exists. Like streaming checkpoints, this
requires a file system with atomic renames.
"""

from __future__ import annotations

import copy
import gc
import json
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Size(NamedTuple):
    """File count and total size in bytes."""

    n_files: int
    n_bytes: int


class Location:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> Size:
        """Return the file count and total bytes at this location, including subfolders."""
        summary = self._files.getContentSummary(self._handle)
        return Size(summary.getFileCount(), summary.getLength())

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, epoch_ms: int) -> None:
        self._files.setTimes(self._handle, epoch_ms, -1)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def create_folder(self) -> OwnedLocation | None:
        """Create an empty folder if it does not already exist."""
        if self.exists():
            return None
        self._files.mkdirs(self._handle)
        return OwnedLocation(self)

    def create_once(self, write_fn: Callable[[Location], None]) -> OwnedLocation | None:
        """Atomically create this location with ``write_fn``, unless it already exists."""
        if self.exists():
            return None
        staging = self.parent / f"_attempt-{uuid4().hex}"
        write_fn(staging)
        staging.move_to(self)
        return OwnedLocation(self)

    def store_once(self, rows: DataFrame) -> OwnedLocation | None:
        """Write ``rows`` to this location as Parquet, unless it already exists."""
        return self.create_once(lambda staging: rows.write.parquet(staging.path))

    def remember(self, compute_value: Callable[[], Any]) -> Any:
        """Return the stored JSON value, computing and persisting it on first use."""
        self.create_once(
            lambda staging: staging.write_text(json.dumps(compute_value()))
        )
        return json.loads(self.read_text())

    @contextmanager
    def scratch(self) -> Iterator[Location]:
        """Yield a temporary subfolder that is deleted on exit."""
        temp_dir = (self / uuid4().hex).create_folder()
        try:
            yield temp_dir.location
        finally:
            temp_dir.remove()

    @property
    def _handle(self):
        return self._hadoop_path(self.path)

    def _at(self, path: str) -> Location:
        clone = copy.copy(self)
        clone.path = path
        return clone


class OwnedLocation:
    """A handle to a location created by this run, and the library's only way to delete one."""

    def __init__(self, location: Location):
        self.location = location

    def remove(self) -> None:
        self.location._files.delete(self.location._handle, True)


def work_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the shared ``spark.checkpoint.dir`` folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / f"{purpose}-{uuid4().hex}"


def saved(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the checkpoint folder and reading them back."""
    return _stored_at(work_folder(rows.sparkSession, "saved"), rows)


@contextmanager
def saved_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``saved``, but delete the files on exit. Use for large tables read only in the block."""
    temp_dir = work_folder(rows.sparkSession, "brief").create_folder()
    try:
        yield _stored_at(temp_dir.location / "rows", rows)
    finally:
        temp_dir.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can clean up shuffle files from completed stages.

    Spark deletes them once their plans are collected, and otherwise forces a GC only twice an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def _stored_at(location: Location, rows: DataFrame) -> DataFrame:
    rows.write.parquet(location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)
