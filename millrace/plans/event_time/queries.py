"""Queries that demonstrate watermarks and timers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import device_sums
from millrace.operators.watermarks import Watermark, periodic_watermark, with_watermarks
from millrace.plans.replay import Replay
from millrace.sources.feeds import RECORD_ORDER
from millrace.sources.formats import ORDER_RECORD, READING, words
from millrace.streaming.batches import Batch, run_batches

WATERMARK_DELAY = timedelta(seconds=2)
WATERMARK_INTERVAL = timedelta(milliseconds=200)

_TIME_FEEDS = ("left_times", "right_times")


def watermark_per_record(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return each order record with the watermark at its arrival and whether it was late."""

    def flag_late_records(batch: Batch) -> DataFrame:
        watermark = Watermark("rowtime", WATERMARK_DELAY)
        return with_watermarks(
            batch.rows, RECORD_ORDER, watermark, state=batch
        ).selectExpr(
            "record_id",
            "rowtime",
            "watermark_met AS watermark",
            "(rowtime < watermark_met) IS TRUE AS is_behind",
        )

    replay = Replay(spark, archive, "order_info", batches=batches)
    records_df = ORDER_RECORD.decode(replay.stream("order_info")).select(
        *RECORD_ORDER, "rowtime"
    )
    return replay.emitted(records_df, flag_late_records)


def watermark_periodic(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the ticks at which the right stream's watermark advanced, and by how much."""

    def compute_watermark_advances(batch: Batch) -> DataFrame:
        watermark = Watermark(
            F.timestamp_millis("ms"), WATERMARK_DELAY, from_epoch=True
        )
        return periodic_watermark(
            batch.rows, watermark, WATERMARK_INTERVAL, batch
        ).selectExpr(
            "tick",
            "unix_millis(watermark) AS watermark_ms",
            "unix_millis(watermark) - unix_millis(watermark_met) AS advance_ms",
        )

    replay = Replay(spark, archive, "right_times", batches=batches)
    return replay.emitted(
        READING.valid(replay.stream("right_times")), compute_watermark_advances
    )


def watermark_two_inputs(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return both streams' watermarks and the joint watermark after each reading."""

    def compute_progress(batch: Batch) -> DataFrame:
        return device_sums.compute_watermark_progress(
            device_sums.get_valid_readings(batch), batch
        )

    replay = Replay(spark, archive, *_TIME_FEEDS, batches=batches)
    inputs = device_sums.load_reading_streams(spark, *replay.sources)
    return replay.emitted(inputs, compute_progress, aligned=True)


def event_time_timers(spark: SparkSession, archive: str, batches: int = 1) -> DataFrame:
    """Return the timers registered by left readings and when the joint watermark fired them."""
    replay = Replay(spark, archive, *_TIME_FEEDS, batches=batches)
    table = device_sums.timer_table(spark, replay.path("timers"))

    def process_batch(batch: Batch) -> None:
        table.add(
            device_sums.compute_left_timer_changes(
                device_sums.get_valid_readings(batch), batch
            ),
            batch.tag,
        )

    run_batches(
        device_sums.load_reading_streams(spark, *replay.sources),
        process_batch,
        replay.run,
        aligned=True,
    )
    return table.read()
