"""Compute running sums and event-time timers from the clock readings of two device streams."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import shift_timestamp
from millrace.operators.expiring import DEFAULT_TTL, match_sums
from millrace.operators.timers import watermark_timers
from millrace.operators.transforms import connect, with_route
from millrace.operators.watermarks import Watermark, with_joint_watermark
from millrace.session import run_concurrently
from millrace.sinks.folders import append_routed, append_rows
from millrace.sinks.keyed_tables import RollupTable
from millrace.sources.feeds import Source, line_stream
from millrace.sources.formats import READING
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run
from millrace.streaming.state import State

MAX_OUT_OF_ORDERNESS = timedelta(seconds=2)
TIMER_DELAY = timedelta(seconds=2)

_ORDER_COLUMNS = ("arrived_at", "side_rank", "line_id")


def match_device_sums(
    spark: SparkSession,
    left: Source,
    right: Source,
    main: str,
    side: str,
    timers: str,
    quarantine: str,
    run: Run,
    *,
    ttl: timedelta = DEFAULT_TTL,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    timer_delay: timedelta = TIMER_DELAY,
) -> None:
    """Add each reading to its device's running sum and look up its sum in the other stream.

    Readings with an unexpired match go to the main output with both sums; the rest go to the side
    output. Each left reading also registers a timer, stored in the table at ``timers``.
    """
    table = timer_table(spark, timers)

    def write_sums(readings_df: DataFrame, batch: Batch) -> None:
        sums_df = match_sums(readings_df, ["device"], _ORDER_COLUMNS, "ms", ttl, batch)
        result_df = sums_df.select(
            "side", "line_id", "device", "ms", "own_sum", "other_sum"
        )
        append_routed(
            with_route(result_df, F.col("other_sum").isNull()), main, side, batch.tag
        )

    def process_batch(batch: Batch) -> None:
        parsed_df = batch.connected("left", "right")
        append_rows(READING.refused(parsed_df).drop("side_rank"), quarantine, batch.tag)
        readings_df = READING.accepted(parsed_df)
        run_concurrently(
            spark,
            lambda: write_sums(readings_df, batch),
            lambda: table.add(
                compute_left_timer_changes(readings_df, batch, disorder, timer_delay),
                batch.tag,
            ),
        )

    run_batches(
        load_reading_streams(spark, left, right), process_batch, run, aligned=True
    )


def load_reading_streams(
    spark: SparkSession, left: Source, right: Source
) -> Mapping[str, DataFrame]:
    """Load and parse both input streams, keyed by side."""
    sources = {"left": left, "right": right}
    return {
        side: READING.parse(line_stream(spark, source))
        for side, source in sources.items()
    }


def get_valid_readings(batch: Batch) -> DataFrame:
    """Union both sides of a ``load_reading_streams`` batch and return the valid readings."""
    return READING.accepted(connect(left=batch["left"], right=batch["right"]))


def timer_table(spark: SparkSession, location: str) -> RollupTable:
    """Return the table of timers, with how many lines set each and when it fired, if it has."""
    schema = "device string, timer_ms bigint, n_lines bigint, fired_at timestamp"
    return RollupTable(spark, location, schema, {"n_lines": F.sum, "fired_at": F.min})


def compute_left_timer_changes(
    readings_df: DataFrame,
    state: State,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
    delay: timedelta = TIMER_DELAY,
) -> DataFrame:
    """Compute updates to the timer table. A timer fires once both input watermarks reach it."""
    watermarked_df = with_joint_watermark(
        readings_df, _ORDER_COLUMNS, *_build_watermarks(disorder), state
    )
    timers_df = watermark_timers(
        watermarked_df,
        ["device"],
        _ORDER_COLUMNS,
        shift_timestamp(_time("left"), delay),
        state,
    )
    return timers_df.selectExpr(
        "device",
        "unix_millis(due_at) AS timer_ms",
        "n_rows AS n_lines",
        "fired_by.arrived_at AS fired_at",
    )


def compute_watermark_progress(
    readings_df: DataFrame, state: State, disorder: timedelta = MAX_OUT_OF_ORDERNESS
) -> DataFrame:
    """Return the left, right and combined watermarks after each line.

    The right watermark starts from the epoch.
    """
    left, right = _build_watermarks(disorder)
    watermarked_df = with_joint_watermark(
        readings_df, _ORDER_COLUMNS, left, replace(right, from_epoch=True), state
    )
    return watermarked_df.selectExpr(
        "side",
        "line_id",
        "unix_millis(left_watermark) AS left_ms",
        "unix_millis(right_watermark) AS right_ms",
        "unix_millis(watermark) AS watermark_ms",
    )


def _time(side: str) -> Column:
    return F.when(F.col("side") == side, F.timestamp_millis("ms"))


def _build_watermarks(disorder: timedelta) -> list[Watermark]:
    return [
        Watermark(_time(side), disorder, f"{side}_watermark")
        for side in ("left", "right")
    ]
