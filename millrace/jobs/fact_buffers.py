"""Buffer facts per user and flush each buffer on a timer."""

from datetime import timedelta

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, to_micros
from millrace.operators.batch_logic import BatchLogic, KeyedRows, Rows, process_batched
from millrace.operators.process import KeyContext, KeyedLogic, process_keyed
from millrace.sinks.folders import append_rows
from millrace.sources.feeds import Source, line_stream
from millrace.sources.formats import FACT
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.live_logic import process_live
from millrace.streaming.runs import Run, append_stream


class TimedBuffer(BatchLogic, KeyedLogic):
    """Buffer facts per key and flush them a fixed delay after the first one arrives.

    Each row summarizes ``n`` facts with the same timestamp and holds their ``first`` and ``last``
    payloads. Open buffers use the same row format. Only wall-clock runs process row by row.
    """

    output_schema = (
        "opened_at timestamp, flushed_at timestamp, n_facts bigint, "
        "first_payload string, last_payload string"
    )

    def __init__(self, wait: timedelta):
        self.lifespan = wait
        self._wait = to_micros(wait)

    def on_rows(self, rows: KeyedRows) -> None:
        start_indices = _follow_pointers(rows.first_from(rows.times + self._wait))
        end_indices = np.append(start_indices[1:], len(rows)) - 1
        rows.hold(
            start_indices,
            rows.times[start_indices] + self._wait,
            n=np.add.reduceat(rows["n"].to_numpy(), start_indices),
            last=rows["last"].take(end_indices),
        )

    def on_timers(self, due_rows: Rows) -> None:
        due_rows.emit(
            np.arange(len(due_rows)),
            opened_at=due_rows["arrived_at"],
            flushed_at=due_rows.times,
            n_facts=due_rows["n"],
            first_payload=due_rows["first"],
            last_payload=due_rows["last"],
        )

    def on_row(self, row: tuple, context: KeyContext) -> None:
        if context.state is None:
            context.state = {"opened_at": context.now, "n": 0, "first": row.first}
            context.set_timer(context.now + self._wait)
        context.state["n"] += row.n
        context.state["last"] = row.last

    def on_timer(self, context: KeyContext) -> None:
        buffer, context.state = context.state, None
        context.emit(
            buffer["opened_at"],
            context.now,
            buffer["n"],
            buffer["first"],
            buffer["last"],
        )


def buffer_facts(
    spark: SparkSession, source: Source, output: str, run: Run, wait: timedelta = MINUTE
) -> None:
    """Write a summary of each user's facts ``wait`` after the first, then reset the buffer."""
    process_facts(spark, source, output, run, TimedBuffer(wait))


def process_facts(
    spark: SparkSession,
    source: Source,
    output: str,
    run: Run,
    processor: BatchLogic | KeyedLogic,
) -> None:
    """Apply a stateful processor to each user's facts, as rows of ``n``, ``first`` and ``last``.

    The processor receives Arrow batches if supported. Wall-clock runs require a ``KeyedLogic``.
    """
    if run.wall_clock and not isinstance(processor, KeyedLogic):
        raise TypeError("logic that runs on the real clock must be a KeyedLogic")
    facts_df = FACT.valid(line_stream(spark, source))
    apply_processor = (
        process_batched if isinstance(processor, BatchLogic) else process_keyed
    )

    def process_batch(batch: Batch) -> None:
        aggregated_df = batch.rows.groupBy("id", "arrived_at").agg(
            F.count("*").alias("n"),
            F.min_by("payload", "line_id").alias("first"),
            F.max_by("payload", "line_id").alias("last"),
        )
        output_df = apply_processor(
            batch.cache(aggregated_df), ["id"], ["arrived_at"], processor, batch
        )
        append_rows(output_df, output, batch.tag)

    if run.wall_clock:
        per_fact_df = facts_df.selectExpr(
            "id", "1L AS n", "payload AS first", "payload AS last"
        )
        append_stream(process_live(per_fact_df, ["id"], processor), output, run)
    else:
        run_batches(facts_df, process_batch, run)


def _follow_pointers(next_indices: np.ndarray) -> np.ndarray:
    """Return the indices visited by following ``next_indices`` from 0, using pointer doubling."""
    end = len(next_indices)
    visited = np.zeros(1, np.int64)
    jumps = np.append(next_indices, end)
    while visited[-1] < end:
        visited = np.append(visited, jumps[visited])
        jumps = jumps[jumps]
    return visited[visited < end]
