"""Tests watermarks, timers and partition merging on minimal batches against row-by-row models."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.functions.times import SECOND
from millrace.jobs.behavior_ingest import log_commits, read_commit_log
from millrace.jobs.device_sums import match_device_sums, timer_table
from millrace.operators.partitions import merge_partitions
from millrace.sources.feeds import LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from millrace.streaming.runs import Run
from tests.support import (
    MicroBatchFeed,
    at,
    row_multiset,
    collect_rows,
    run_streaming_operator,
    topic_record,
)


def fired_by(event_times, timer_delay, watermark_delay):
    """Map each timer's due time to the index of the row that fires it, or None if it never fires.

    A timer fires on the first row at which the watermark reaches its due time, starting
    from the row that registered it.
    """
    firing_rows = {}
    for index, event_time in enumerate(event_times):
        firing_rows.setdefault(event_time + timer_delay, None)
        watermark = max(event_times[: index + 1]) - watermark_delay
        firing_rows |= {
            due: index
            for due, row in firing_rows.items()
            if row is None and due <= watermark
        }
    return firing_rows


def test_device_timer_behind_previous_batch_watermark_fires_immediately(
    spark, tmp_path
):
    def make_lines(*seconds):
        return [(n, at(n), "b,1000" if n == 10 else "a,100000") for n in seconds]

    left = MicroBatchFeed(tmp_path / "left", LINE_SCHEMA).deliver(
        make_lines(0, 2), make_lines(10, 12)
    )
    right = MicroBatchFeed(tmp_path / "right", LINE_SCHEMA).deliver(
        make_lines(1, 3), make_lines(11, 13)
    )
    output_paths = [
        str(tmp_path / name) for name in ("main", "side", "timers", "quarantine")
    ]
    run = Run(str(tmp_path / "checkpoint"), input_ends=True, batches=2)

    match_device_sums(spark, left.feed, right.feed, *output_paths, run)

    timers = sorted(collect_rows(timer_table(spark, output_paths[2]).read()))
    assert timers == [("a", 102000, 3, None), ("b", 3000, 1, at(10))]


def test_hourly_partition_behind_watermark_commits_on_first_record(spark, tmp_path):
    records = [
        topic_record(n, "{}", at(60 * m)) for n, m in enumerate([310, 311, 70, 312], 1)
    ]
    topic = MicroBatchFeed(tmp_path / "topic", TOPIC_RECORD_SCHEMA).deliver(
        records[:2], records[2:]
    )

    log_commits(
        spark, topic.feed, str(tmp_path / "log"), Run(str(tmp_path / "checkpoint"))
    )

    commit_log_df = read_commit_log(spark, str(tmp_path / "log"))
    assert dict(collect_rows(commit_log_df.select("tim", "commit_record_id"))) == {
        "01": 3,
        "05": None,
    }


@pytest.mark.parametrize(
    "max_lag, released",
    [
        (None, {"1": [1, 2, 3], "2": [4, 5], "closing": [6, 7]}),
        (60 * SECOND, {"0": [1, 2, 3], "1": [5], "2": [4], "closing": [6, 7]}),
    ],
)
def test_merge_buffers_record_only_while_earlier_records_can_arrive(
    spark, tmp_path, max_lag, released
):
    def make_records(partition, times_by_id):
        return [
            topic_record(n, None, at(time), partition=partition)
            for n, time in times_by_id.items()
        ]

    def merge_batch(df, state):
        batch_col = F.lit(state.tag.partition("-")[2]).alias("released_in")
        return merge_partitions(df, [0, 1, 2], state, max_lag).select(
            batch_col, "record_id"
        )

    batches = [
        make_records(0, {1: 10, 2: 5, 3: 20, 4: 100}),
        make_records(2, {5: 20}) + make_records(1, {0: 20}),
        make_records(1, {6: 100}) + make_records(2, {7: 100}),
    ]

    result = run_streaming_operator(
        spark, tmp_path, TOPIC_RECORD_SCHEMA, batches, merge_batch
    ).filter("record_id > 0")

    assert row_multiset(result) == Counter(
        (batch, n) for batch, ids in released.items() for n in ids
    )
