"""Tests for keyed state operators in batch and streaming, against row-by-row reference models."""

import time
from collections import Counter

import pytest
from millrace.functions.times import MINUTE, SECOND
from millrace.jobs.fact_buffers import TimedBuffer
from millrace.operators.batch_logic import process_batched
from millrace.operators.process import KeyedLogic, process_keyed
from millrace.streaming.live_logic import process_live
from millrace.streaming.runs import Run, run_writers
from tests import models
from tests.models import ARRIVAL_ORDER
from tests.support import (
    MicroBatchFeed,
    at,
    row_multiset,
    carried,
    collect_rows,
    run_streaming_operator,
)


def buffers(df, *state, process=process_keyed):
    facts_df = df.selectExpr(
        "*", "1L AS n", "string(id) AS first", "string(id) AS last"
    )
    return process(facts_df, ["key"], ARRIVAL_ORDER, TimedBuffer(MINUTE), *state)


def batched_buffers(df, *state):
    return buffers(df, *state, process=process_batched)


def test_keyed_logic_processes_rows_and_timers_in_time_order_across_batches(
    spark, tmp_path
):
    class IdBuffer(KeyedLogic):
        output_schema = "flushed_at timestamp, ids array<bigint>"

        def on_row(self, row, context):
            context.state = {"ids": [*(context.state or {"ids": []})["ids"], row.id]}
            context.set_timer(context.now + 10_000_000)

        def on_timer(self, context):
            context.emit(context.now, context.state and context.state["ids"])
            context.state = None

    def buffer_ids(df, state):
        return process_keyed(df, ["key"], ["arrived_at", "id"], IdBuffer(), state)

    schema = "key string, arrived_at timestamp, id bigint"
    batches = [
        [("a", at(0), 2), ("a", at(0), 1), (None, at(0), 3)],
        [("a", at(5), 4), ("a", at(10), 5), ("b", at(12), 6)],
    ]

    result = run_streaming_operator(spark, tmp_path, schema, batches, buffer_ids)

    assert row_multiset(result) == Counter(
        [
            ("a", at(10), (1, 2, 4)),
            ("a", at(15), (5,)),
            ("a", at(20), None),
            ("b", at(22), (6,)),
            (None, at(10), (3,)),
        ]
    )
    state_keys_df = carried(spark, tmp_path, 1, "keyed_logic").select("key")
    assert sorted(collect_rows(state_keys_df)) == [("a",), ("b",)]


def test_processing_time_timers_fire_while_stream_is_idle(spark, tmp_path):
    facts = [
        (7, at(0), 2, "a", "a"),
        (7, at(999), 3, "a", "a"),
        (2**63 - 1, at(0), 1, None, "b"),
    ]
    schema = "id bigint, arrived_at timestamp, n bigint, first string, last string"
    stream = MicroBatchFeed(tmp_path / "facts", schema).deliver(facts).stream(spark)
    flushed_rows = []
    deadline = time.monotonic() + 120

    def should_stop():
        return len(flushed_rows) >= 2 or time.monotonic() > deadline

    buffers_df = process_live(stream, ["id"], TimedBuffer(SECOND))
    writer = buffers_df.writeStream.foreachBatch(
        lambda batch_df, _: flushed_rows.extend(collect_rows(batch_df))
    )
    run_writers(
        spark, {"buffers": writer}, Run(str(tmp_path), every=SECOND, until=should_stop)
    )

    result = [
        (key, closed_at - opened_at, *rest)
        for key, opened_at, closed_at, *rest in sorted(flushed_rows)
    ]
    assert result == [(7, SECOND, 5, "a", "a"), (2**63 - 1, SECOND, 1, None, "b")]
