"""Ingest the behavior topic into a catalog table partitioned by event-time hour."""

import math
from collections.abc import Iterable
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import (
    HOUR,
    MICROSECOND,
    hourly_partition_values,
    floor_timestamp,
    shift_timestamp,
)
from millrace.operators.expiring import drop_recent_copies
from millrace.operators.running import AMOUNT, after_earlier_totals, running_count
from millrace.operators.timers import watermark_timers
from millrace.operators.watermarks import Watermark, with_watermarks
from millrace.operators.windows import with_window
from millrace.sinks.folders import append_rows
from millrace.sinks.hourly_table import (
    DEFAULT_TARGET_FILE_BYTES,
    HourPartition,
    HourlyTable,
)
from millrace.sinks.keyed_tables import RollupTable
from millrace.sources.feeds import (
    RECORD_ORDER,
    TOPIC_RECORD_SCHEMA,
    Source,
    as_feed,
    topic_stream,
)
from millrace.sources.formats import BEHAVIOR
from millrace.storage import work_folder
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run
from millrace.streaming.topics import run_in_arrival_order

COLUMNS = "name string, id bigint"
MAX_OUT_OF_ORDERNESS = timedelta(seconds=2)

# Records that match on these columns are duplicates caused by producer retries.
_DEDUP_KEYS = ("topic_partition", "rowtime", "payload")


def behavior_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: str = COLUMNS,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> HourlyTable:
    """Return the hourly table. Supported columns are ``record_id``, ``name`` and ``id``."""
    return HourlyTable(spark, name, location, columns, target_file_bytes)


def temporary_table(spark: SparkSession, columns: str = COLUMNS) -> HourlyTable:
    """Return an hourly table with a unique name and a unique location on shared storage."""
    name = f"behavior_hourly_{uuid4().hex}"
    return behavior_table(spark, name, work_folder(spark, "table").path, columns)


def ingest_behavior(
    spark: SparkSession,
    source: Source,
    table: HourlyTable,
    run: Run,
    *,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    retry_window: timedelta | None = None,
    late_output: str | None = None,
) -> None:
    """Append decodable records to hourly partitions and commit each partition once complete.

    The latest partitions stay pending unless the run declares end of input. Late records are
    written normally and their partitions are recommitted; ``late_output`` lists these records for
    consumers that have already read the partition. If ``retry_window`` is set, a record is
    dropped when its previous duplicate arrived less than that long before it.
    """
    table.create_if_absent()
    watermark = Watermark("rowtime", disorder)
    required_cols = {
        *RECORD_ORDER,
        "rowtime",
        "name",
        "id",
        *(_DEDUP_KEYS if retry_window else ()),
    }
    records_df = BEHAVIOR.decode(topic_stream(spark, source)).select(
        *sorted(required_cols)
    )

    def process_batch(batch: Batch) -> None:
        df = batch.rows
        if retry_window:
            df = drop_recent_copies(df, _DEDUP_KEYS, RECORD_ORDER, retry_window, batch)
        written_hours = table.append(df, "rowtime", batch.tag)
        pending_hours = {
            *written_hours,
            *(HourPartition(*hour) for hour in batch.recall_value("pending_hours", [])),
        }
        current_watermark = (
            math.inf if batch.final else watermark.advance(batch.rows, batch)
        )
        completed_hours = get_completed_hours(pending_hours, current_watermark)
        table.commit(completed_hours)
        batch.settle_value(
            "pending_hours", lambda: sorted(pending_hours.difference(completed_hours))
        )
        if late_output:
            if retry_window:
                # Finding late records takes several passes; cache to avoid deduplicating on each.
                df = batch.cache(df.drop("topic_partition", "payload"))
            append_rows(_get_late_records(df, watermark, batch), late_output, batch.tag)

    run_batches(records_df, process_batch, run)


def rebuild_behavior_table(
    spark: SparkSession, source: Source, table: HourlyTable, *, replace: bool = False
) -> None:
    """Backfill the table from the entire topic and commit all partitions, including the latest.

    An existing table is dropped only if ``replace`` is set.
    """
    if table.exists() and not replace:
        raise FileExistsError(f"table {table.name} exists; ask to replace it")
    table.recreate()
    records_df = BEHAVIOR.decode(as_feed(source).read(spark, TOPIC_RECORD_SCHEMA))
    table.commit(table.append(records_df, "rowtime", "rebuild"))


def compact_table(table: HourlyTable) -> DataFrame:
    """Compact each partition and report its file counts before and after, and final row count."""
    table.create_if_absent()
    before_df = table.file_sizes().toDF("dt", "tim", "files_before", "bytes_before")
    table.compact(table.hours())
    after_df = table.file_sizes().selectExpr("dt", "tim", "n_files AS files_after")
    by_hour = table.stored().groupBy("dt", "tim")
    counts_df = by_hour.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct("name", "id")).alias("n_pairs"),
    )
    return counts_df.join(before_df, ["dt", "tim"]).join(after_df, ["dt", "tim"])


def get_completed_hours(
    hours: Iterable[HourPartition], watermark: float | None
) -> list[HourPartition]:
    """Return the hourly partitions that end strictly before the watermark."""
    return sorted(
        hour for hour in hours if watermark is not None and watermark > hour.end
    )


def log_commits(
    spark: SparkSession,
    source: Source,
    output: str,
    run: Run,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> None:
    """Log the exact record that triggered each hourly partition's commit."""
    commit_log = _commit_log_table(spark, output)
    watermark = Watermark("rowtime", disorder)
    # Each record sets a timer for the end of its hour. Rounding the watermark down to the last
    # hour boundary strictly before it makes that timer fire when the partition commits.
    floored_watermarks = {
        name: floor_timestamp(shift_timestamp(name, -MICROSECOND), HOUR)
        for name in ("watermark", "watermark_met")
    }
    hour_end = shift_timestamp(floor_timestamp("rowtime", HOUR), HOUR)

    def decode(records_df: DataFrame) -> DataFrame:
        return BEHAVIOR.decode(records_df).select(*RECORD_ORDER, "rowtime")

    def process_batch(records_df: DataFrame, batch: Batch) -> None:
        watermarked_df = with_watermarks(
            records_df, RECORD_ORDER, watermark, state=batch
        )
        commits_df = watermark_timers(
            watermarked_df.withColumns(floored_watermarks),
            [],
            RECORD_ORDER,
            hour_end,
            batch,
        )
        commit_log.add(commits_df, batch.tag)

    run_in_arrival_order(spark, source, decode, process_batch, run)


def read_commit_log(spark: SparkSession, location: str) -> DataFrame:
    """Return each partition's row count, and the trigger record and row count at first commit."""
    hour_start = shift_timestamp("due_at", -HOUR)
    # If a partition's first record is already late, it commits with just that record.
    rows_at_commit = F.when(
        F.col("fired_by").isNotNull(), F.greatest("n_early", F.lit(1))
    )
    commits_df = _commit_log_table(spark, location).read()
    return commits_df.select(
        *(
            value.alias(name)
            for name, value in hourly_partition_values(hour_start).items()
        ),
        hour_start.alias("partition_time"),
        "n_rows",
        F.col("fired_by.record_id").alias("commit_record_id"),
        F.col("fired_by.arrived_at").alias("committed_at"),
        rows_at_commit.alias("n_at_commit"),
    )


def _commit_log_table(spark: SparkSession, location: str) -> RollupTable:
    schema = (
        "due_at timestamp, n_rows bigint, n_early bigint, "
        "fired_by struct<arrived_at: timestamp, record_id: bigint>"
    )
    aggregations = {"n_rows": F.sum, "n_early": F.sum, "fired_by": F.min}
    return RollupTable(spark, location, schema, aggregations)


def _get_late_records(df: DataFrame, watermark: Watermark, batch: Batch) -> DataFrame:
    """Return late records, each with its hour's running row count including that record.

    The watermark is monotonic, so late records always come last within their hour. Only they need
    sorting; the records before them are just counted.
    """
    window_keys = ["window_end"]
    watermarked_df = with_watermarks(df, RECORD_ORDER, watermark, state=batch)
    late_df = batch.cache(
        with_window(watermarked_df, "rowtime", HOUR).filter(
            "watermark_met > window_end"
        )
    )
    batch_counts_df = batch.cache(
        with_window(df, "rowtime", HOUR).groupBy(window_keys).count()
    )
    # Cumulative row count per hour across all batches, minus this batch's late records.
    prior_counts_df = (
        after_earlier_totals(
            batch_counts_df, window_keys, F.col("count"), "n_rows_after", batch
        )
        .select(*window_keys, AMOUNT)
        .union(late_df.select(*window_keys, F.lit(-1)))
        .groupBy(window_keys)
        .agg(F.sum(AMOUNT).alias("n_ahead"))
    )
    return (
        running_count(late_df, window_keys, RECORD_ORDER, "n_late")
        .join(F.broadcast(prior_counts_df), window_keys)
        .withColumn("n_rows_after", F.col("n_ahead") + F.col("n_late"))
        .withColumns(
            {**hourly_partition_values("rowtime"), "watermark": F.col("watermark_met")}
        )
        .select("record_id", "dt", "tim", "name", "id", "watermark", "n_rows_after")
    )
