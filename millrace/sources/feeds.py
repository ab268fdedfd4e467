"""Schemas and readers for the three raw input types.

Every feed has an ID in its first column and ``arrived_at``, the time at which a row reached
the reader. Together they define the feed's *arrival order*.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.functions.headers import HEADERS_TYPE
from millrace.session import estimate_task_count
from millrace.storage import Location

TOPIC_RECORD_SCHEMA = (
    "record_id bigint, topic_partition int, topic_offset bigint, rowtime timestamp, "
    f"arrived_at timestamp, record_key string, headers {HEADERS_TYPE}, payload string"
)
LINE_SCHEMA = "line_id bigint, arrived_at timestamp, line string"
USER_CHANGE_SCHEMA = (
    "change_id bigint, arrived_at timestamp, op string, "
    "old_row struct<id: bigint, name: string>, new_row struct<id: bigint, name: string>, "
    "changed_local string"
)

RECORD_ORDER = ("arrived_at", "record_id")
LINE_ORDER = ("arrived_at", "line_id")

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class Feed(Protocol):
    """A source of raw rows with a declared schema."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read existing and future rows as a streaming DataFrame."""


Source = Feed | str


@dataclass(frozen=True)
class ParquetFeed:
    """A feed backed by a Parquet file or a folder that may receive new files.

    Files are streamed oldest first. Jobs that depend on arrival order need later files to
    contain later rows, unless all files are read in one batch. Set either ``files_per_batch`` or
    ``bytes_per_batch`` to split a backlog into batches; each batch has at least one whole file.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._load(spark, spark.read.schema(schema))

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return self._load(spark, reader)

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        location = Location(spark, self.path)
        if not location.is_file():
            return reader.parquet(self.path, recursiveFileLookup=True)
        # Spark can stream a single file only through a glob pattern.
        folder, _, name = location.path.rpartition("/")
        df = reader.parquet(f"{folder}/{{{name}}}")
        return _repartition_if_small(df, location.size().n_bytes)


def _repartition_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition a file too small for Spark to split, since decoding costs more than reading."""
    n_tasks = estimate_task_count(df.sparkSession, n_bytes)
    n_splits = math.ceil(n_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(n_tasks, df.columns[0]) if n_tasks >= 2 * n_splits else df


def as_feed(source: Source) -> Feed:
    """Convert a source to a feed, treating a string as a Parquet path."""
    return ParquetFeed(source) if isinstance(source, str) else source


def topic_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream topic records from a source."""
    return as_feed(source).stream(spark, TOPIC_RECORD_SCHEMA)


def line_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream lines from a source."""
    return as_feed(source).stream(spark, LINE_SCHEMA)


def change_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the user table's changelog from a source."""
    return as_feed(source).stream(spark, USER_CHANGE_SCHEMA)
