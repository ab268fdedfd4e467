"""Replay archived feeds through a streaming job."""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.session import estimate_task_count
from millrace.sinks.folders import append_rows, read_rows
from millrace.sources.archive import SCHEMAS, get_archive_feed
from millrace.sources.feeds import ParquetFeed
from millrace.storage import Location, work_folder
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run, append_stream


class Replay:
    """Expose archived tables as sources for one streaming run, with a new output directory.

    By default, the tables are streamed in place as a single micro-batch, which is the fastest
    way to catch up. When ``batches`` > 1, each table is first copied in ``delivered_by`` order
    and then split into micro-batches by its own row count, independently of the other tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        *table_names: str,
        batches: int = 1,
        delivered_by: str = "arrived_at",
    ):
        self._spark = spark
        self._delivered_by = delivered_by
        self._folder = work_folder(spark, "replay")
        self._feeds = {name: get_archive_feed(archive, name) for name in table_names}
        if batches > 1:
            batches = max([self._copy_in_order(name, batches) for name in table_names])
        self.run = Run(self.path("checkpoint"), input_ends=True, batches=batches)

    @property
    def open_run(self) -> Run:
        """A run that expects more input and therefore does not flush at the end."""
        return replace(self.run, input_ends=False)

    def __getitem__(self, name: str) -> ParquetFeed:
        return self._feeds[name]

    @property
    def sources(self) -> list[ParquetFeed]:
        """All feeds, in the order their names were passed to the constructor."""
        return list(self._feeds.values())

    def stream(self, name: str) -> DataFrame:
        return self[name].stream(self._spark, SCHEMAS[name])

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return (self._folder / name).path

    def read(self, name: str) -> DataFrame:
        """Read the rows that the run appended to the named output."""
        return read_rows(self._spark, self.path(name))

    def appended(self, stream_df: DataFrame) -> DataFrame:
        """Append an insert-only stream to an output and return the written rows."""
        append_stream(stream_df, self.path("output"), self.run)
        return self._spark.read.schema(stream_df.schema).parquet(self.path("output"))

    def emitted(
        self,
        inputs: DataFrame | Mapping[str, DataFrame],
        transform: Callable[[Batch], DataFrame],
        aligned: bool = False,
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the results and return the output."""

        def write_batch(batch: Batch) -> None:
            append_rows(transform(batch), self.path("output"), batch.tag)

        run_batches(inputs, write_batch, self.run, aligned=aligned)
        return self.read("output")

    def _copy_in_order(self, name: str, batches: int) -> int:
        """Replace a feed with a range-partitioned copy and return its micro-batch count."""
        df = self[name].read(self._spark, SCHEMAS[name])
        copy_dir = self._folder / name
        n_bytes = Location(self._spark, self[name].path).size().n_bytes
        n_partitions = batches * estimate_task_count(self._spark, n_bytes // batches)
        range_cols = self._delivered_by, df.columns[0]
        df.repartitionByRange(n_partitions, *range_cols).write.parquet(copy_dir.path)
        # The file source reads in modification time order, and part-<n> holds the n-th range.
        file_names = copy_dir.names()
        for file_name in file_names:
            (copy_dir / file_name).set_modified(
                1000 * (1 + int(file_name.split("-")[1]))
            )
        files_per_batch = math.ceil(len(file_names) / batches)
        self._feeds[name] = ParquetFeed(copy_dir.path, files_per_batch)
        return math.ceil(len(file_names) / files_per_batch)
