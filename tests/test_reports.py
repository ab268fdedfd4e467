"""Tests for report edge cases that the archive datasets do not cover."""

from millrace.frames import create_local_df
from millrace.jobs.audience import read_user_counts, sketch_users
from millrace.jobs.feed_health import JsonTopic, reconcile_topics, validate_feeds
from millrace.sources.feeds import LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from millrace.sources.formats import BEHAVIOR, LINK
from millrace.streaming.runs import Run
from tests.support import MicroBatchFeed, at, collect_rows, topic_record


def test_offset_gaps_are_counted_across_block_boundaries(spark):
    offset_ranges = [
        range(-2, 1),
        range(62, 130),
        range(191, 192),
        range(256, 320),
        range(2**63 - 2, 2**63),
    ]
    offsets = [offset for offset_range in offset_ranges for offset in offset_range]
    records = [topic_record(offset, "{}", arrived_at=at(0)) for offset in offsets]
    topic = JsonTopic(
        create_local_df(spark, records, TOPIC_RECORD_SCHEMA), BEHAVIOR, "name"
    )

    result = collect_rows(reconcile_topics({"t": topic}))

    n = len(offsets)
    assert result == [("t", 0, -2, 2**63 - 1, n, len(offset_ranges) - 1, 0, n, n, n)]


def test_strict_reader_returns_all_rows_of_valid_feed(spark):
    valid_df = create_local_df(
        spark, [(2, at(0), "1,2"), (1, at(1), "3,4,extra")], LINE_SCHEMA
    )
    same_timestamp_df = create_local_df(
        spark, [(3, at(0), "1,2"), (2, at(0), "x"), (1, at(0), "1,2")], LINE_SCHEMA
    )

    result = collect_rows(
        validate_feeds({"sound": (valid_df, LINK), "tied": (same_timestamp_df, LINK)})
    )

    assert sorted(result) == [("sound", 2, 0, None, 2), ("tied", 3, 1, 2, 1)]


def test_daily_user_count_deduplicates_users_and_ignores_null_ids(spark, tmp_path):
    topic = MicroBatchFeed(tmp_path / "topic", TOPIC_RECORD_SCHEMA).deliver(
        [topic_record(1, "{}", at(0)), topic_record(2, '{"id":7}', at(3600))],
        [topic_record(3, "{}", at(1)), topic_record(4, '{"id":7}', at(7200))],
    )

    sketch_users(
        spark, topic.feed, str(tmp_path / "sketches"), Run(str(tmp_path / "checkpoint"))
    )

    counts = collect_rows(
        read_user_counts(spark, str(tmp_path / "sketches")).drop("dt")
    )
    assert sorted(counts) == [("00", 2, 0), ("01", 1, 1), ("02", 1, 1), ("all", 4, 1)]
