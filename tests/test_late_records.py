"""Tests for the hourly ingest's late-record output, against a row-by-row reference model."""

import json
import random
from collections import Counter
from itertools import chain

import pytest

from millrace.functions.times import HOUR, MINUTE
from millrace.jobs.behavior_ingest import (
    MAX_OUT_OF_ORDERNESS,
    ingest_behavior,
    temporary_table,
)
from millrace.operators.timeline import Timeline
from millrace.sinks.folders import read_rows
from millrace.sources.feeds import TOPIC_RECORD_SCHEMA
from millrace.streaming.runs import Run
from tests.support import MicroBatchFeed, at, row_multiset, collect_rows, topic_record


def ingest_late_records(spark, base_dir, batches, **options):
    """Ingest batches of ``(record_id, rowtime_seconds, name)`` and return the late records."""
    topic = MicroBatchFeed(base_dir / "topic", TOPIC_RECORD_SCHEMA)
    late_path = str(base_dir / "late")
    for batch in batches:
        topic.deliver(
            [
                topic_record(n, json.dumps({"name": name}), at(seconds))
                for n, seconds, name in batch
            ]
        )
    run = Run(str(base_dir / "checkpoint"), input_ends=True, batches=len(batches))
    ingest_behavior(
        spark, topic.feed, temporary_table(spark), run, late_output=late_path, **options
    )
    return row_multiset(
        read_rows(spark, late_path).select(
            "record_id", "name", "watermark", "n_rows_after"
        )
    )


def expected_late_records(batches):
    late_records = Counter()
    rows_per_hour = Counter()
    watermark = None
    for record_id, seconds, name in chain(*batches):
        hour = at(seconds - seconds % 3600)
        rows_per_hour[hour] += 1
        if watermark and watermark > hour + HOUR:
            late_records[record_id, name, watermark, rows_per_hour[hour]] += 1
        watermark = max(filter(None, [watermark, at(seconds) - MAX_OUT_OF_ORDERNESS]))
    return late_records


def test_only_late_records_are_sorted_within_their_hour(spark, tmp_path, monkeypatch):
    sorted_record_ids = []
    original_timeline_of = Timeline.of

    def timeline_spy(df, keys, order):
        if keys:
            sorted_record_ids.extend(collect_rows(df.select("record_id")))
        return original_timeline_of(df, keys, order)

    monkeypatch.setattr(Timeline, "of", timeline_spy)
    # Record 3 arrives when the watermark equals the end of its hour, so it is not late.
    batch = [(1, 10, "a"), (2, 3602, "b"), (3, 20, "c"), (4, 3603, "d"), (5, 30, "e")]

    assert ingest_late_records(spark, tmp_path, [batch]) == {(5, "e", at(3601), 3): 1}
    assert sorted_record_ids == [(5,)]


def test_duplicate_and_null_name_records_are_counted_across_batches(
    spark, tmp_path, split_hot_keys
):
    rng = random.Random(1)
    records = [
        (n, 200 * n - rng.choice([0, 0, 1500, 200 * n]), rng.choice(["a", "", None]))
        for n in range(1, 61)
    ]
    with_duplicates = [
        record for record in records for _ in range(1 + (record[0] % 3 == 0))
    ]
    # The last record creates an hourly partition that is already behind the watermark.
    batches = [
        with_duplicates[:12],
        [],
        with_duplicates[12:48],
        [*with_duplicates[48:], (61, -7200, None)],
    ]

    result = ingest_late_records(spark, tmp_path, batches)

    assert result == expected_late_records(batches)
    assert result.total() > 10


@pytest.mark.parametrize(
    "retry_window, counts", [(None, {4: 3, 5: 4}), (MINUTE, {4: 2})]
)
def test_retried_records_are_counted_unless_deduplicated(
    spark, tmp_path, retry_window, counts
):
    batch = [(1, 10, "a"), (2, 10, "a"), (3, 7200, "b"), (4, 20, "c"), (5, 20, "c")]

    result = ingest_late_records(spark, tmp_path, [batch], retry_window=retry_window)

    assert result == {
        (record_id, "c", at(7198), n_rows): 1 for record_id, n_rows in counts.items()
    }
