"""Joins facts with user changes using tumbling window and interval joins."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_timestamp,
    shift_timestamp,
)
from millrace.operators.joins import interval_join, incremental_inner_join, window_join
from millrace.operators.watermarks import Watermark
from millrace.session import run_concurrently
from millrace.sinks.folders import append_rows
from millrace.sources.changelog import deduplicate_changes, to_messages
from millrace.sources.feeds import Source, change_stream, line_stream
from millrace.sources.formats import FACT
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run

_TIME_COLUMNS = ("changed_at", "fact_at")
_PAIR_COLUMNS = (
    "change_id",
    "diff",
    "line_id",
    "id",
    "name",
    "payload",
    *_TIME_COLUMNS,
)


def join_in_time(
    spark: SparkSession,
    facts: Source,
    users: Source,
    quarantine: str,
    run: Run,
    *,
    window_output: str | None = None,
    interval_output: str | None = None,
    size: timedelta = DAY,
    lower: timedelta = -HOUR,
    upper: timedelta = HOUR,
) -> None:
    """Join user messages with facts on user id, emitting each pair once, as soon as both arrive.

    ``window_output`` receives pairs in the same tumbling window of ``size``, and
    ``interval_output`` pairs whose fact is between ``lower`` and ``upper`` after the message.
    Changes are deduplicated to their first delivery, however late a redelivery arrives. Rows
    stay in the join state only while they can still match.
    """
    if not (window_output or interval_output):
        raise ValueError("name a window output, an interval output, or both")
    if lower > upper:
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")

    def join_by_window(messages_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        timestamped_dfs = (
            df.withColumn("_time", F.col(time_col))
            for df, time_col in zip((messages_df, facts_df), _TIME_COLUMNS)
        )
        output_cols = [*_PAIR_COLUMNS, F.col("window.start").alias("window_start")]
        return window_join(
            *timestamped_dfs,
            ["id"],
            ("_time", "_time"),
            size,
            output_cols,
            split_hot=True,
        )

    def join_by_interval(messages_df: DataFrame, facts_df: DataFrame) -> DataFrame:
        return interval_join(
            messages_df,
            facts_df,
            ["id"],
            _TIME_COLUMNS,
            lower,
            upper,
            _PAIR_COLUMNS,
            split_hot=True,
        )

    def update_join_state(
        batch: Batch,
        df: DataFrame,
        time_col: str,
        retention: timedelta,
        watermark: int | None,
    ) -> DataFrame | None:
        window_end = shift_timestamp(
            floor_timestamp(time_col, size), size - MICROSECOND
        )
        expiry_by_output = {
            window_output: window_end,
            interval_output: shift_timestamp(time_col, retention),
        }
        expires_at = F.array_max(
            F.array(*(expiry for output, expiry in expiry_by_output.items() if output))
        )
        return batch.keep(f"rows_by_{time_col}", df, expires_at, watermark)

    def process_batch(batch: Batch) -> None:
        changes = batch.cache(deduplicate_changes(batch["users"], batch))
        messages_df = (
            to_messages(changes)
            .drop("op")
            .withColumnRenamed("arrived_at", "changed_at")
        )
        facts_df = FACT.accepted(batch["facts"]).withColumnRenamed(
            "arrived_at", "fact_at"
        )
        watermark = (
            None
            if batch.final
            else _min_input_watermark(batch, users=changes, facts=batch["facts"])
        )
        previous_messages_df = update_join_state(
            batch, messages_df, "changed_at", upper, watermark
        )
        previous_facts_df = update_join_state(
            batch, facts_df, "fact_at", -lower, watermark
        )

        # The quarantine write and the pair counts populate the caches, so they run sequentially.
        # If run concurrently, each would recompute whatever is not cached yet.
        append_rows(FACT.refused(batch["facts"]), quarantine, batch.tag)
        writes = []
        for join_fn, output in (
            (join_by_window, window_output),
            (join_by_interval, interval_output),
        ):
            if output:
                joined_df = incremental_inner_join(
                    join_fn,
                    ["id"],
                    (messages_df, facts_df),
                    (previous_messages_df, previous_facts_df),
                    batch,
                )
                writes.append(partial(append_rows, joined_df, output, batch.tag))
        run_concurrently(spark, *writes)

    inputs = {
        "facts": FACT.parse(line_stream(spark, facts)),
        "users": change_stream(spark, users).drop("changed_local"),
    }
    run_batches(inputs, process_batch, run)


def _min_input_watermark(batch: Batch, **inputs: DataFrame) -> int | None:
    """Advance each input's watermark and return the minimum. Redeliveries do not advance it."""
    watermarks = [
        Watermark("arrived_at", timedelta(0), f"newest_of_{name}").advance(df, batch)
        for name, df in inputs.items()
    ]
    return None if None in watermarks else min(watermarks)
