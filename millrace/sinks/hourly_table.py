"""A catalog table partitioned by UTC day and hour. Partitions become visible once complete.

    <location>/edition=0/dt=2024-02-28/tim=07/generation=0/*.parquet
    <location>/edition=0/dt=2024-02-28/tim=07/generation=0/_SUCCESS

Data files are immutable. Compaction writes a partition's next *generation* and then points the
catalog at it, so readers see either all old files or all new ones, and an interruption loses
no data. Replacing the table starts its next *edition* in the same way. A run deletes the
superseded directories that it created; ``superseded`` lists those left by earlier runs.
The success marker is written to the directory registered in the catalog, which contains each
row exactly once. A table supports only one writer at a time.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import create_local_df, to_struct_type
from millrace.functions.times import (
    HOUR,
    hourly_partition_values,
    to_micros,
    partition_time,
)
from millrace.session import fallback_settings, get_parallelism
from millrace.storage import OwnedLocation, Location, Size

DEFAULT_TARGET_FILE_BYTES = 128 * 1024
SUCCESS_MARKER = "_SUCCESS"

_PARTITIONS_PER_STATEMENT = 500
_CONCURRENT_REQUESTS = 8
# Opening a small file costs more than writing it, so write small partitions in parallel too.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class HourPartition(NamedTuple):
    """The partition column values that identify one hour."""

    dt: str
    tim: str

    @property
    def end(self) -> int:
        """The exclusive end of the hour, in epoch microseconds."""
        return int(
            np.datetime64(f"{self.dt}T{self.tim}", "us").astype("int64")
        ) + to_micros(HOUR)

    @property
    def folder(self) -> str:
        return f"dt={self.dt}/tim={self.tim}"

    @property
    def spec(self) -> str:
        return f"PARTITION (dt = '{self.dt}', tim = '{self.tim}')"


class HourlyTable:
    """An hourly partitioned table ``name`` with data ``columns``, stored under ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: str,
        target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    ):
        self.name = name
        self._spark = spark
        self._schema = f"{columns}, dt string, tim string"
        self._columns = to_struct_type(self._schema).names
        self._target_file_bytes = target_file_bytes
        self._home = Location(spark, location)
        self._root = _latest_numbered_folder(self._home, "edition")
        self._created: dict[str, OwnedLocation] = {}
        self._last_receipt: OwnedLocation | None = None

    def create_if_absent(self) -> None:
        """Create the catalog table if missing and recover any previously published partitions."""
        self._own(self._root.create_folder())
        if self._spark.catalog.tableExists(self.name):
            return
        self._spark.sql(
            f"CREATE TABLE {self.name} ({self._schema}) USING parquet "
            f"PARTITIONED BY (dt, tim) LOCATION {_quote_path(self._root)}"
        )
        is_published = _map_hours_concurrently(self.hours(), self._was_published)
        self.publish([hour for hour in is_published if is_published[hour]])

    def recreate(self) -> None:
        """Drop the table with its rows and partitions, if it exists, and recreate it empty."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        old_root, self._root = self._root, _next_numbered_folder(self._home, "edition")
        self.create_if_absent()
        if old_root.path != self._root.path:
            self._remove_if_own(old_root)

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name) or bool(self.hours())

    def append(self, df: DataFrame, time_col: str, tag: str) -> list[HourPartition]:
        """Append rows to hourly partitions by ``time_col`` and return the affected partitions.

        The batch is fully staged and then moved into place file by file. The empty staging
        directory serves as a commit marker until the next batch, so a retry only moves the
        remaining files.
        """

        def stage_batch(target_dir: Location) -> None:
            output_df = df.withColumns(hourly_partition_values(time_col)).select(
                *self._columns
            )
            with fallback_settings(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
                _write_hours(output_df.hint("rebalance", "dt", "tim"), target_dir)

        def move_staged_files(hour: HourPartition) -> None:
            source_dir = staging_dir / hour.folder
            target_dir = self._files(hour)
            self._own(target_dir.create_folder())
            for file_name in source_dir.names():
                (source_dir / file_name).move_to(target_dir / file_name)

        staging_dir = self._root / "_incoming" / tag
        if commit_marker := staging_dir.create_once(stage_batch):
            if self._last_receipt:
                self._last_receipt.remove()
            self._last_receipt = commit_marker
        return list(
            _map_hours_concurrently(_list_hours(staging_dir), move_staged_files)
        )

    def commit(self, hours: Sequence[HourPartition]) -> None:
        """Compact and register partitions and write their success markers. Safe to repeat."""
        if hours:
            self.compact(hours)
            self.publish(hours)

    def compact(self, hours: Sequence[HourPartition]) -> None:
        """Compact the partitions that have more files than the target file size requires.

        A published partition may have twice as many, to avoid rewriting it for every late row.
        """
        days = {hour.dt for hour in hours}
        registered = {
            hour for day in days for hour in self.registered(day)
        }.intersection(hours)
        old_dirs = self._folders(hours)
        sizes = _map_hours_concurrently(hours, lambda hour: _data_size(old_dirs[hour]))
        files_per_hour = {}
        for hour, (n_files, n_bytes) in sizes.items():
            size_ratio = n_bytes / self._target_file_bytes
            if n_files > (
                1 + 2 * size_ratio if hour in registered else math.ceil(size_ratio)
            ):
                files_per_hour[hour] = math.ceil(size_ratio)
        if files_per_hour:
            self._write_next_generation(files_per_hour)
        # This also completes a compaction that was interrupted just before this step.
        for hour, directory in self._folders(registered).items():
            if _value(directory.path) != "0":
                self._alter(f"{hour.spec} SET LOCATION {_quote_path(directory)}")
                (directory / SUCCESS_MARKER).write_text("")
        _map_hours_concurrently(
            files_per_hour, lambda hour: self._remove_if_own(old_dirs[hour])
        )

    def publish(self, hours: Sequence[HourPartition]) -> None:
        """Register partitions in the catalog, and only then write their success markers."""
        self._register(hours)
        _map_hours_concurrently(hours, lambda hour: self._marker(hour).write_text(""))

    def hours(self) -> list[HourPartition]:
        """List all partitions that contain data, whether published or pending."""
        return _list_hours(self._root)

    def registered(self, day: str | None = None) -> set[HourPartition]:
        """Return the partitions registered in the catalog, optionally filtered to one day."""
        partition_clause = f"PARTITION (dt = '{day}')" if day else ""
        rows = self._spark.sql(
            f"SHOW PARTITIONS {self.name} {partition_clause}"
        ).collect()
        return {
            HourPartition(*(_value(part) for part in row[0].split("/"))) for row in rows
        }

    def publication(self) -> DataFrame:
        """Return the ``registered`` and ``has_marker`` status of each stored partition."""
        registered = self.registered()
        has_marker = _map_hours_concurrently(
            self.hours(), lambda hour: self._marker(hour).exists()
        )
        rows = [(*hour, hour in registered, has_marker[hour]) for hour in has_marker]
        schema = "dt string, tim string, registered boolean, has_marker boolean"
        return create_local_df(self._spark, rows, schema)

    def file_sizes(self) -> DataFrame:
        """Return data file statistics (``n_files``, ``n_bytes``) for each stored partition."""
        file_stats = _map_hours_concurrently(
            self.hours(), lambda hour: (*hour, *_data_size(self._files(hour)))
        )
        schema = "dt string, tim string, n_files bigint, n_bytes bigint"
        return create_local_df(self._spark, file_stats.values(), schema)

    def stored(self, hours: Iterable[HourPartition] | None = None) -> DataFrame:
        """Read the files of the given partitions (all by default), including pending ones."""
        directories = self._folders(self.hours() if hours is None else hours).values()
        if not directories:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*(directory.path for directory in directories)).select(
            *self._columns
        )

    def visible(self) -> DataFrame:
        """Return the rows visible through the catalog table."""
        return self._spark.table(self.name)

    def between(self, start: Column, end: Column) -> DataFrame:
        """Return the visible rows whose ``partition_time`` is in ``[start, end)``.

        Only matching partitions are read. The ``dt`` filter enables metastore partition pruning.
        """
        date_filter = F.col("dt").between(
            hourly_partition_values(start)["dt"], hourly_partition_values(end)["dt"]
        )
        df = (
            self.visible()
            .filter(date_filter)
            .withColumn("partition_time", partition_time())
        )
        return df.filter(
            (F.col("partition_time") >= start) & (F.col("partition_time") < end)
        )

    def superseded(self) -> list[str]:
        """List the directories that readers no longer need, for a retention job to delete."""
        directories = _list_numbered_folders(self._home, "edition")[:-1]
        for hour in self.hours():
            directories += _list_numbered_folders(
                self._root / hour.folder, "generation"
            )[:-1]
        return [directory.path for directory in directories]

    def _write_next_generation(
        self, files_per_hour: Mapping[HourPartition, int]
    ) -> None:
        # Output files are numbered across all hours and assigned to tasks round-robin, so no
        # task gets two files of the same hour.
        offsets = accumulate(files_per_hour.values(), initial=0)
        layout = [
            (*hour, n, offset)
            for (hour, n), offset in zip(files_per_hour.items(), offsets)
        ]
        layout_schema = "dt string, tim string, _n_files int, _first bigint"
        n_tasks = max(get_parallelism(self._spark), *files_per_hour.values())
        task_id_expr = f"int((_first + pmod(_draw, _n_files)) % {n_tasks})"
        repartitioned_df = (
            self.stored(files_per_hour)
            .withColumn(
                "_draw", F.xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(create_local_df(self._spark, layout, layout_schema), ["dt", "tim"])
            .repartitionById(n_tasks, F.expr(task_id_expr))
            .select(*self._columns)
        )

        def commit_generation(hour: HourPartition) -> None:
            generation_dir = _next_numbered_folder(
                self._root / hour.folder, "generation"
            )
            self._own(
                generation_dir.create_once((staging_dir / "rows" / hour.folder).move_to)
            )

        with (self._root / "_compacting").scratch() as staging_dir:
            _write_hours(repartitioned_df, staging_dir / "rows")
            _map_hours_concurrently(
                _list_hours(staging_dir / "rows"), commit_generation
            )

    def _register(self, hours: Sequence[HourPartition]) -> None:
        directories = self._folders(hours)
        specs = [
            f"{hour.spec} LOCATION {_quote_path(directories[hour])}" for hour in hours
        ]
        for chunk in batched(specs, _PARTITIONS_PER_STATEMENT):
            self._alter(f"ADD IF NOT EXISTS {' '.join(chunk)}")
        self._spark.catalog.refreshTable(self.name)

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _folders(self, hours: Iterable[HourPartition]) -> dict[HourPartition, Location]:
        return _map_hours_concurrently(hours, self._files)

    def _was_published(self, hour: HourPartition) -> bool:
        generation_dirs = _list_numbered_folders(self._root / hour.folder, "generation")
        return any(
            (directory / SUCCESS_MARKER).exists() for directory in generation_dirs
        )

    def _files(self, hour: HourPartition) -> Location:
        return _latest_numbered_folder(self._root / hour.folder, "generation")

    def _marker(self, hour: HourPartition) -> Location:
        return self._files(hour) / SUCCESS_MARKER

    def _own(self, owned_dir: OwnedLocation | None) -> None:
        if owned_dir:
            self._created[owned_dir.location.path] = owned_dir

    def _remove_if_own(self, directory: Location) -> None:
        if owned_dir := self._created.pop(directory.path, None):
            owned_dir.remove()


def _map_hours_concurrently[T](
    hours: Iterable[HourPartition], func: Callable[[HourPartition], T]
) -> dict[HourPartition, T]:
    """Apply ``func`` to each partition in a thread pool, since file system calls are I/O-bound."""
    hour_list = list(hours)
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return dict(zip(hour_list, pool.map(func, hour_list), strict=True))


def _data_size(directory: Location) -> Size:
    n_files, n_bytes = directory.size()
    return Size(n_files - (directory / SUCCESS_MARKER).exists(), n_bytes)


def _write_hours(df: DataFrame, target_dir: Location) -> None:
    df.write.partitionBy("dt", "tim").parquet(target_dir.path)


def _list_hours(root: Location) -> list[HourPartition]:
    return [
        HourPartition(_value(dt), _value(tim))
        for dt in root.names()
        for tim in (root / dt).names()
    ]


def _list_numbered_folders(parent: Location, key: str) -> list[Location]:
    versions = sorted(
        int(_value(name)) for name in parent.names() if name.startswith(f"{key}=")
    )
    return [parent / f"{key}={version}" for version in versions]


def _latest_numbered_folder(parent: Location, key: str) -> Location:
    return (_list_numbered_folders(parent, key) or [parent / f"{key}=0"])[-1]


def _next_numbered_folder(parent: Location, key: str) -> Location:
    existing_dirs = _list_numbered_folders(parent, key)
    return (
        parent
        / f"{key}={int(_value(existing_dirs[-1].path)) + 1 if existing_dirs else 0}"
    )


def _value(name: str) -> str:
    return name.rpartition("=")[2]


def _quote_path(location: Location) -> str:
    escaped = location.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
