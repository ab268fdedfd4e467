"""Queries over tumbling windows."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import MINUTE
from millrace.jobs import order_windows as job
from millrace.operators.windows import process_windows, with_window
from millrace.plans.drills import FailOnce
from millrace.plans.replay import Replay
from millrace.plans.windows.logic import OrderStatistics, goods_of_window, keep_newest
from millrace.sinks.folders import read_routed
from millrace.sources.archive import read_table
from millrace.sources.feeds import RECORD_ORDER
from millrace.sources.formats import BEHAVIOR, order_lines
from millrace.streaming.batches import Batch
from millrace.streaming.folds import aggregate_stream, reduce_stream
from millrace.streaming.runs import Run

CANDIDATE_DELAYS = tuple(
    timedelta(seconds=seconds) for seconds in (0, 1, 2, 5, 60, 3600)
)


def order_window_stream(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the windows that the streaming order job wrote to its main and side outputs."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    return _run_order_windows(spark, replay, replay.run)


def order_window_resume_after_failure(
    spark: SparkSession, archive: str, batches: int = 3
) -> DataFrame:
    """Return the order windows written by a job that restarts after a mid-stream failure."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    run = replace(replay.run, after_batch=FailOnce(replay.run.batches))
    output_df = _run_order_windows(spark, replay, run)
    return output_df.select("order_id", "window_start", "n_rows", "route")


def topic_partitions_merged_stream(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Merge topic partitions read by offset and return each order record's position and outcome."""
    replay = Replay(
        spark, archive, "order_feed", batches=batches, delivered_by="topic_offset"
    )
    job.merge_order_lines(
        spark, replay["order_feed"], replay.path("merged"), replay.run
    )
    return replay.read("merged")


def late_orders_dropped(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the order lines that arrived after their window closed."""

    def select_late_lines(batch: Batch) -> DataFrame:
        return job.get_late_lines(
            job.order_windows().assign(batch.rows, RECORD_ORDER, batch)
        )

    replay = Replay(spark, archive, "order_feed", batches=batches)
    return replay.emitted(order_lines(replay.stream("order_feed")), select_late_lines)


def order_window_backfill(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill order windows over the full history and compare them with the streaming results."""
    return job.backfill_windows(
        read_table(spark, archive, "order_feed"), job.order_windows()
    )


def watermark_delay_tradeoff(spark: SparkSession, archive: str) -> DataFrame:
    """Count the order lines and windows that each candidate watermark delay would drop."""
    return job.count_losses_by_delay(
        read_table(spark, archive, "order_feed"), CANDIDATE_DELAYS
    )


def window_contents_to_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return the goods in each order window, with their quantities and ranks."""
    lines_df = order_lines(read_table(spark, archive, "order_feed"))
    return process_windows(
        lines_df, ["order_id"], job.order_time(), job.WINDOW_SIZE, goods_of_window
    )


def window_custom_aggregate(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Compute statistics for each order window, updating them as late lines arrive."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    lines_df = with_window(
        order_lines(replay.stream("order_feed")), job.order_time(), job.WINDOW_SIZE
    )
    group_cols = ["order_id", "window_start"]
    input_df = lines_df.select(*group_cols, "record_id", "order_time", "good_id")
    return aggregate_stream(
        input_df, group_cols, OrderStatistics(), replay.path("windows"), replay.run
    )


def window_reduce_latest(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the latest behaviour record and the record count per user and two-minute window."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    records_df = BEHAVIOR.decode(replay.stream("user_behavior")).filter(
        "id IS NOT NULL"
    )
    group_cols = ["id", "window_start"]
    input_df = with_window(records_df, "rowtime", 2 * MINUTE).selectExpr(
        *group_cols, "record_id", "name", "rowtime", "1L AS n_rows"
    )
    return reduce_stream(
        input_df, group_cols, keep_newest, replay.path("windows"), replay.run
    )


def _run_order_windows(spark: SparkSession, replay: Replay, run: Run) -> DataFrame:
    main_path, side_path, quarantine_path = map(
        replay.path, ("main", "side", "quarantine")
    )
    job.window_orders(
        spark, replay["order_feed"], main_path, side_path, quarantine_path, run
    )
    return read_routed(spark, main_path, side_path)
