"""Helpers for building small inputs and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.frames import conform_to_schema, to_struct_type
from millrace.sinks.folders import append_rows, read_rows
from millrace.sources.archive import SCHEMAS
from millrace.sources.feeds import ParquetFeed
from millrace.streaming.batches import run_batches
from millrace.streaming.runs import Run

START = datetime(2024, 2, 28, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def collect_rows(df):
    """Collect rows as tuples, converting timestamps to UTC and arrays and structs to tuples."""
    table = conform_to_schema(df, df.schema).toArrow()
    return [_plain(row) for row in table.to_pylist()]


def row_multiset(df):
    return Counter(collect_rows(df))


def run_duckdb_query(archive, query):
    """Run a DuckDB query against an archive and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
        result = connection.execute(query)
        return [column[0] for column in result.description], list(
            map(_plain, result.fetchall())
        )


def assert_matches_sql(df, archive, query):
    columns, expected = run_duckdb_query(archive, query)
    assert df.columns == columns
    assert row_multiset(df) == Counter(expected)


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


class MicroBatchFeed:
    """An append-only Parquet source that reads each written batch as one micro-batch."""

    def __init__(self, path, schema):
        self._folder = Path(path)
        self._folder.mkdir()
        self._schema = schema
        self.feed = ParquetFeed(str(path), files_per_batch=1)

    def deliver(self, *batches):
        struct_type = to_struct_type(self._schema)
        for rows in batches:
            batch_number = len(os.listdir(self._folder)) + 1
            records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
            file = self._folder / f"{batch_number}.parquet"
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(struct_type)), file
            )
            os.utime(file, (batch_number, batch_number))
        return self

    def stream(self, spark):
        return self.feed.stream(spark, self._schema)


def run_streaming_operator(spark, base_dir, schema, batches, operator):
    """Return the output of ``operator(rows, state)`` for all batches and the end-of-input flush."""
    output_dir = str(base_dir / "output")

    def process_batch(batch):
        append_rows(operator(batch.rows, batch), output_dir, batch.tag)

    stream = MicroBatchFeed(base_dir / "input", schema).deliver(*batches).stream(spark)
    run_batches(
        stream, process_batch, Run(str(base_dir / "checkpoint"), input_ends=True)
    )
    return read_rows(spark, output_dir)


def carried(spark, base_dir, batch_id, name):
    """Read the named state that a micro-batch saved to the checkpoint under ``base_dir``."""
    return spark.read.parquet(
        str(base_dir / "checkpoint" / "carried" / str(batch_id) / name)
    )


def topic_record(record_id, payload, rowtime=START, arrived_at=None, partition=0):
    arrived_at = arrived_at or at(record_id)
    return record_id, partition, record_id, rowtime, arrived_at, None, None, payload


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return float(f"{value:.12g}") if isinstance(value, float) else value
