"""Tests for wall-clock state expiry. Rows share one arrival time, so only real time ages state."""

import time
from threading import Event

from millrace.functions.times import SECOND
from millrace.jobs.device_sums import match_device_sums
from millrace.jobs.fact_buffers import buffer_facts
from millrace.jobs.fact_enrichment import enrich_facts
from millrace.sinks.folders import read_routed, read_rows
from millrace.sources.feeds import LINE_SCHEMA, USER_CHANGE_SCHEMA
from millrace.streaming.runs import Run
from tests.support import START, MicroBatchFeed, collect_rows


def run_with_delayed_rows(checkpoint_dir, source, rows):
    """Build a wall-clock run that delivers rows a second after batch 0 and stops after batch 1."""
    done = Event()

    def after_batch(batch_id):
        if batch_id:
            done.set()
        else:
            time.sleep(1)
            source.deliver(rows)

    return Run(
        str(checkpoint_dir),
        SECOND,
        done.is_set,
        wall_clock=True,
        after_batch=after_batch,
    )


def test_user_state_expires_after_ttl(spark, tmp_path):
    insert = (1, START, "c", None, (7, "Ann"), None)
    users = MicroBatchFeed(tmp_path / "users", USER_CHANGE_SCHEMA).deliver([insert])
    facts = MicroBatchFeed(tmp_path / "facts", LINE_SCHEMA).deliver(
        [(1, START, "7,in time")]
    )
    run = run_with_delayed_rows(
        tmp_path / "checkpoint", facts, [(2, START, "7,too late")]
    )
    output_path = str(tmp_path / "output")
    quarantine_path = str(tmp_path / "quarantine")

    enrich_facts(
        spark, facts.feed, users.feed, output_path, quarantine_path, run, ttl=SECOND
    )

    assert collect_rows(read_rows(spark, output_path).select("cause_id", "name")) == [
        (1, "Ann")
    ]


def test_flushes_buffered_facts_when_stream_is_idle(spark, tmp_path):
    facts = MicroBatchFeed(tmp_path / "facts", LINE_SCHEMA).deliver(
        [(1, START, "7,a"), (2, START, "7,b")]
    )
    output_path = tmp_path / "output"
    deadline = time.monotonic() + 120

    def read_flushed_rows():
        reader = spark.read.schema("id bigint, n_facts bigint")
        return (output_path / "_spark_metadata/0").exists() and collect_rows(
            reader.parquet(str(output_path))
        )

    def should_stop():
        return bool(read_flushed_rows()) or time.monotonic() > deadline

    run = Run(str(tmp_path / "checkpoint"), SECOND, should_stop, wall_clock=True)
    buffer_facts(spark, facts.feed, str(output_path), run, wait=SECOND)

    assert read_flushed_rows() == [(7, 2)]


def test_device_sum_expires_after_ttl(spark, tmp_path):
    left = MicroBatchFeed(tmp_path / "left", LINE_SCHEMA).deliver([(1, START, "a,1")])
    right = MicroBatchFeed(tmp_path / "right", LINE_SCHEMA).deliver(
        [(2, START, "a,20")]
    )
    run = run_with_delayed_rows(tmp_path / "checkpoint", right, [(3, START, "a,300")])
    output_paths = [
        str(tmp_path / name) for name in ("main", "side", "timers", "quarantine")
    ]

    match_device_sums(spark, left.feed, right.feed, *output_paths, run, ttl=SECOND)

    sums_df = read_routed(spark, *output_paths[:2]).select(
        "line_id", "own_sum", "other_sum"
    )
    assert sorted(collect_rows(sums_df)) == [(1, 1, None), (2, 20, 1), (3, 300, None)]
