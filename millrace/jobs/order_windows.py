"""Aggregates order lines per order in short event-time windows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MILLISECOND, SECOND, elapsed_units
from millrace.operators.joins import as_of_join
from millrace.operators.partitions import MERGED_ORDER
from millrace.operators.running import running_count
from millrace.operators.transforms import with_route
from millrace.operators.watermarks import Watermark
from millrace.operators.windows import WINDOW_BOUNDS, EventTimeWindows, with_window
from millrace.sinks.folders import append_routed, append_rows
from millrace.sinks.topics import Topic, to_json_records
from millrace.sources.feeds import RECORD_ORDER, Source
from millrace.sources.formats import (
    ORDER_LINE,
    order_lines,
    order_records,
    parsed_order_lines,
)
from millrace.storage import saved
from millrace.streaming.batches import Batch
from millrace.streaming.runs import Run
from millrace.streaming.topics import run_in_arrival_order, run_merged

WINDOW_SIZE = timedelta(seconds=5)
MAX_OUT_OF_ORDERNESS = SECOND
SIDE_OUTPUT_ORDER_ID = 123
MAX_RESTARTS = 2

NAMED_WINDOW_PAYLOAD = (
    "orderId bigint, windowStart bigint, orderName string, rows bigint"
)


def order_time() -> Column:
    """Return an order line's event time as a timestamp."""
    return F.timestamp_millis("order_time")


def order_windows(
    size: timedelta = WINDOW_SIZE, disorder: timedelta = MAX_OUT_OF_ORDERNESS
) -> EventTimeWindows:
    """Return the event-time window definition used by the streaming job."""
    return EventTimeWindows(Watermark(order_time(), disorder), size)


def window_orders(
    spark: SparkSession,
    source: Source,
    main: str,
    side: str,
    quarantine: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    side_order: int = SIDE_OUTPUT_ORDER_ID,
    late_output: str | None = None,
) -> None:
    """Write each order's window once, when the watermark closes it.

    Windows for ``side_order`` go to the side output. Lines that arrive after their window has
    closed are dropped, or written to ``late_output`` if it is set. Unless ``run.restarts`` is
    set, the job restarts up to twice on failure.
    """
    windows = order_windows(size, disorder)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        append_rows(ORDER_LINE.refused(lines), quarantine, batch.tag)
        windowed_df = windows.assign(ORDER_LINE.accepted(lines), RECORD_ORDER, batch)
        if late_output:
            append_rows(
                get_late_lines(batch.cache(windowed_df)), late_output, batch.tag
            )
        closed_df = (
            windows.close(windowed_df, batch)
            .groupBy("order_id", *WINDOW_BOUNDS)
            .agg(F.count("*").alias("n_rows"), _collect_good_ids())
            .withColumn("result", F.col("order_id").cast("string"))
        )
        append_routed(
            with_route(closed_df, F.col("order_id") == side_order),
            main,
            side,
            batch.tag,
        )

    if run.restarts is None:
        run = replace(run, restarts=MAX_RESTARTS)
    run_in_arrival_order(spark, source, parsed_order_lines, process_batch, run)


def merge_order_lines(
    spark: SparkSession,
    source: Source,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> None:
    """Write the topic's records as one time-ordered sequence, waiting for the slowest partition.

    Each record gets a sequence number ``seq``, the watermark in effect when it was processed,
    and a ``status``: ``invalid``, ``late`` for its window, or ``kept``. Consumer lag on a
    partition never causes a line to be marked late.
    """
    windows = order_windows(size, disorder)
    status_sql = "CASE WHEN error IS NOT NULL THEN 'invalid' WHEN is_late THEN 'late' ELSE 'kept' END"

    def process_batch(records: DataFrame, batch: Batch) -> None:
        lines = batch.cache(
            ORDER_LINE.parse(records).select(*MERGED_ORDER, "order_time", "error")
        )
        numbered_df = batch.cache(running_count(lines, [], MERGED_ORDER, "seq", batch))
        merged_df = windows.assign(numbered_df, ["seq"], batch).selectExpr(
            "record_id",
            "merged_at",
            "seq",
            "unix_millis(watermark_met) AS watermark_ms",
            f"{status_sql} AS status",
        )
        append_rows(merged_df, output, batch.tag)

    run_merged(spark, source, process_batch, run)


def get_late_lines(windowed_df: DataFrame) -> DataFrame:
    """Return the late lines the streaming job drops, each with the watermark at its arrival."""
    return windowed_df.filter("is_late").selectExpr(
        "record_id",
        "order_id",
        "order_time",
        "good_id",
        "unix_millis(window_end) AS window_end_ms",
        "unix_millis(watermark_met) AS watermark_ms",
    )


def backfill_windows(records: DataFrame, windows: EventTimeWindows) -> DataFrame:
    """Recompute all windows, including late lines.

    ``live_state`` shows whether the streaming job emitted each window in full, in part or not at all.
    """
    live_state_sql = (
        "CASE n_late WHEN 0 THEN 'complete' WHEN n_rows THEN 'missing' ELSE 'short' END"
    )
    return (
        windows.assign(saved(order_lines(records)), RECORD_ORDER)
        .groupBy("order_id", "window_start")
        .agg(
            _collect_good_ids(),
            F.count("*").alias("n_rows"),
            F.count_if("is_late").alias("n_late"),
        )
        .withColumn("live_state", F.expr(live_state_sql))
    )


def count_losses_by_delay(
    records: DataFrame, delays: Sequence[timedelta], size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Count the lines and windows that each watermark delay would drop, in a single pass."""
    # A line is dropped if the zero-delay watermark is at least the given delay past its window end.
    lateness_ms = elapsed_units("window_end", "watermark_met", MILLISECOND)
    lines = order_windows(size, timedelta(0)).assign(
        saved(order_lines(records)), RECORD_ORDER
    )
    delay_ms_by_col = {
        f"_dropped{i}": delay // MILLISECOND for i, delay in enumerate(delays)
    }
    window_counts_df = (
        lines.withColumn("overdue_ms", lateness_ms)
        .groupBy("order_id", "window_start")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(f"count_if(overdue_ms >= {ms}) AS {name}")
                for name, ms in delay_ms_by_col.items()
            ),
        )
    )
    loss_structs = [
        F.expr(f"""struct({ms}L AS delay_ms,
                       nvl(sum(n), 0) AS n_rows,
                       nvl(sum({name}), 0) AS n_dropped,
                       count_if({name} > 0) AS n_groups_hit,
                       count_if({name} = n) AS n_groups_lost)""")
        for name, ms in delay_ms_by_col.items()
    ]
    return window_counts_df.agg(F.array(*loss_structs).alias("losses")).select(
        F.inline("losses")
    )


def build_named_windows(
    lines: DataFrame, orders: DataFrame, size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Count raw order lines per window and add the latest order name from before the window end."""
    windowed_df = with_window(order_lines(lines), order_time(), size)
    counts_df = saved(windowed_df.groupBy("order_id", *WINDOW_BOUNDS).count())
    names_df = saved(order_records(orders).withColumnRenamed("rowtime", "window_end"))
    joined_df = as_of_join(
        counts_df,
        names_df,
        ["order_id"],
        ["window_end"],
        ["record_id"],
        inclusive=False,
    )
    return joined_df.selectExpr(
        "order_id", "window_start", "match.order_name", "count AS n_rows"
    )


def publish_named_windows(
    windows: DataFrame,
    main: Topic,
    side: Topic,
    tag: str,
    side_order: int = SIDE_OUTPUT_ORDER_ID,
) -> None:
    """Publish named windows as JSON keyed by order id, routing ``side_order`` to ``side``."""
    routed_df = saved(with_route(windows, F.col("order_id") == side_order))
    fields = {
        "orderId": "order_id",
        "windowStart": F.unix_millis("window_start"),
        "orderName": "order_name",
        "rows": "n_rows",
    }
    for route, topic in {"main": main, "side": side}.items():
        topic.publish(
            to_json_records(
                routed_df.filter(F.col("route") == route), "order_id", fields
            ),
            tag,
        )


def _collect_good_ids() -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct("order_time", "good_id")))
    return sorted_lines["good_id"].alias("good_ids")
