"""Queries on the hourly behavior table."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY, MINUTE, partition_time, shift_timestamp
from millrace.jobs import behavior_ingest as job
from millrace.operators.watermarks import Watermark
from millrace.plans.drills import FailOnce
from millrace.plans.replay import Replay
from millrace.sinks.hourly_table import HourlyTable
from millrace.sources.archive import get_archive_feed, read_table
from millrace.sources.formats import BEHAVIOR

_HOUR_COLUMNS = ["dt", "tim"]


def ingest_behavior_hourly(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return each ingested row, its hourly partition and whether that partition is committed."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    table = job.temporary_table(spark)
    job.ingest_behavior(spark, replay["user_behavior"], table, replay.open_run)
    return (
        table.stored()
        .join(table.publication(), _HOUR_COLUMNS)
        .selectExpr(
            "name", "id", *_HOUR_COLUMNS, "registered AND has_marker AS committed"
        )
    )


def ingest_resume_after_stop(
    spark: SparkSession, archive: str, batches: int = 3
) -> DataFrame:
    """Return row counts per hour after ingestion is interrupted, resumed and then rerun."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    source = replay["user_behavior"]
    run = replay.open_run
    table = job.temporary_table(spark)
    failure_hook = FailOnce(run.batches)
    try:
        job.ingest_behavior(
            spark, source, table, replace(run, after_batch=failure_hook)
        )
    except StreamingQueryException:
        if not failure_hook.happened:
            raise
    job.ingest_behavior(spark, source, table, run)
    job.ingest_behavior(spark, source, table, run)
    stored_df = table.stored()
    return stored_df.groupBy(_HOUR_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count("name").alias("n_named"),
        F.count_distinct("id").alias("n_ids"),
    )


def ingest_without_sender_retries(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the ingested rows, deduplicating producer retries within a minute of each other."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    table = job.temporary_table(spark, f"record_id bigint, {job.COLUMNS}")
    job.ingest_behavior(
        spark, replay["user_behavior"], table, replay.run, retry_window=MINUTE
    )
    return table.stored()


def partition_late_recommit(
    spark: SparkSession, archive: str, batches: int = 2
) -> DataFrame:
    """Return the late records appended to an hourly partition after it was complete."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    late_path = replay.path("late")
    table = job.temporary_table(spark)
    job.ingest_behavior(
        spark, replay["user_behavior"], table, replay.run, late_output=late_path
    )
    return replay.read("late")


def partition_commit_log(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the record that triggered each partition's first commit and the rows it covered."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    job.log_commits(spark, replay["user_behavior"], replay.path("log"), replay.run)
    return job.read_commit_log(spark, replay.path("log"))


def partition_publish(spark: SparkSession, archive: str) -> DataFrame:
    """Write all partitions, publish the complete ones, then compare files, catalog and markers."""
    records_df = BEHAVIOR.decode(read_table(spark, archive, "user_behavior"))
    table = job.temporary_table(spark)
    table.create_if_absent()
    partitions = table.append(records_df, "rowtime", "backfill")
    table.publish(
        job.get_completed_hours(
            partitions,
            Watermark("rowtime", job.MAX_OUT_OF_ORDERNESS).advance(records_df),
        )
    )
    stored_df = (
        table.stored().groupBy(_HOUR_COLUMNS).agg(F.count("*").alias("n_stored"))
    )
    visible_df = (
        table.visible().groupBy(_HOUR_COLUMNS).agg(F.count("*").alias("n_visible"))
    )
    return (
        table.publication()
        .join(stored_df, _HOUR_COLUMNS)
        .join(visible_df, _HOUR_COLUMNS, "left")
        .fillna(0)
    )


def hourly_table_rebuild(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each partition after the table is dropped, recreated and backfilled."""
    visible_df = _rebuild_table(spark, archive).visible()
    return visible_df.groupBy(_HOUR_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("name").alias("n_names"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def hourly_table_range_read(spark: SparkSession, archive: str) -> DataFrame:
    """Count rows per user and hour for the day before the table's latest partition date."""
    table = _rebuild_table(spark, archive)
    latest_date = max((partition.dt for partition in table.registered()), default=None)
    end = partition_time(F.lit(latest_date), F.lit("00"))
    previous_day_df = table.between(shift_timestamp(end, -DAY), end)
    return previous_day_df.groupBy("partition_time", "id", "tim").agg(
        F.count("*").alias("n_rows")
    )


def _rebuild_table(spark: SparkSession, archive: str) -> HourlyTable:
    table = job.temporary_table(spark)
    job.rebuild_behavior_table(
        spark, get_archive_feed(archive, "user_behavior"), table, replace=True
    )
    return table
