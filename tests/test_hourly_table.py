"""Tests for the hourly table and its ingest job: commits, late data, recovery and rebuilds."""

import math
from pathlib import Path
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from millrace.functions.times import partition_time
from millrace.jobs.behavior_ingest import (
    behavior_table,
    ingest_behavior,
    rebuild_behavior_table,
)
from millrace.sinks.hourly_table import HourPartition, HourlyTable
from millrace.sources.feeds import TOPIC_RECORD_SCHEMA
from millrace.storage import Location
from millrace.streaming.runs import Run
from tests.support import MicroBatchFeed, at, row_multiset, collect_rows, topic_record

TEN = HourPartition("2024-02-28", "10")
ELEVEN = HourPartition("2024-02-28", "11")


class Crash(Exception):
    pass


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table to simulate successive job runs."""
    name = f"table_{uuid4().hex}"
    return lambda **options: behavior_table(
        spark, name, str(tmp_path / "a table"), **options
    )


@pytest.fixture
def table(open_table):
    table = open_table()
    table.create_if_absent()
    return table


def rows_in_both_hours(spark, start_id, n=10):
    event_time = F.when(F.col("id") % 2 == 0, F.lit(at(36_000))).otherwise(
        F.lit(at(39_600))
    )
    columns = {"name": F.expr("md5(string(id))"), "time": event_time}
    return spark.range(start_id, start_id + n).withColumns(columns)


def crash_at_call(monkeypatch, target, method_name, call_number):
    original = getattr(target, method_name)
    call_counter = iter(range(1, 10_000))

    def inject_failure(*args):
        if next(call_counter) == call_number:
            raise Crash
        return original(*args)

    monkeypatch.setattr(target, method_name, inject_failure)


def ids(df):
    return sorted(row_id for (row_id,) in collect_rows(df.select("id")))


def registered_folder(table):
    """Return the single partition directory visible to readers of the table."""
    (partition_dir,) = {
        Path(unquote(urlsplit(file).path)).parent
        for file in table.visible().inputFiles()
    }
    return partition_dir


def test_partition_commits_when_watermark_is_strictly_past_hour_end(
    spark, tmp_path, open_table
):
    source = MicroBatchFeed(tmp_path / "topic", TOPIC_RECORD_SCHEMA)

    def ingest(record_id, seconds, payload=None):
        source.deliver(
            [topic_record(record_id, payload or f'{{"id":{record_id}}}', at(seconds))]
        )
        table = open_table()
        ingest_behavior(spark, source.feed, table, Run(str(tmp_path / "checkpoint")))
        return ids(table.visible())

    assert ingest(1, 36_900) == []
    assert ingest(2, 39_602) == []
    assert ingest(3, 99_999, payload="not JSON, so it moves nothing") == []
    assert ingest(4, 39_602.001) == [1]
    (marker,) = tmp_path.glob("a table/*/dt=*/tim=*/*/_SUCCESS")
    first_commit_mtime = marker.stat().st_mtime_ns

    assert ingest(5, 39_540) == [1, 5]

    assert (
        registered_folder(open_table()) / "_SUCCESS"
    ).stat().st_mtime_ns > first_commit_mtime
    assert collect_rows(open_table().publication()) == [
        (*TEN, True, True),
        (*ELEVEN, False, False),
    ]
    assert collect_rows(open_table().file_sizes().select("n_files")) == [(1,), (2,)]


def test_success_marker_is_not_written_if_partition_registration_fails(
    spark, table, monkeypatch
):
    table.append(rows_in_both_hours(spark, 0), "time", "first")
    crash_at_call(monkeypatch, HourlyTable, "_alter", 1)

    with pytest.raises(Crash):
        table.publish([TEN])

    assert table.publication().filter("registered OR has_marker").isEmpty()


@pytest.mark.parametrize("failing_move", [1, 2])
def test_interrupted_append_completes_on_retry(
    spark, table, open_table, monkeypatch, failing_move
):
    crash_at_call(monkeypatch, Location, "move_to", failing_move)
    with pytest.raises(Crash):
        table.append(rows_in_both_hours(spark, 0), "time", "batch")

    for _ in range(2):
        assert open_table().append(rows_in_both_hours(spark, 0), "time", "batch") == [
            TEN,
            ELEVEN,
        ]

    assert ids(table.stored()) == list(range(10))


@pytest.mark.parametrize("step", [(Location, "move_to", 2), (HourlyTable, "_alter", 2)])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, open_table, monkeypatch, step
):
    for batch_id in range(3):
        table.publish(
            table.append(
                rows_in_both_hours(spark, 10 * batch_id), "time", str(batch_id)
            )
        )
    crash_at_call(monkeypatch, *step)

    with pytest.raises(Crash):
        table.compact([TEN, ELEVEN])
    assert ids(table.visible()) == list(range(30))
    open_table().compact([TEN, ELEVEN])

    assert ids(table.visible()) == list(range(30))
    assert table.visible().select(F.input_file_name()).distinct().count() == 2


def test_compaction_uses_target_file_size(spark, open_table):
    table = open_table(target_file_bytes=40_000)
    table.create_if_absent()
    for batch_id in range(8):
        table.append(
            rows_in_both_hours(spark, 1000 * batch_id, n=1000), "time", str(batch_id)
        )
    rows_before = row_multiset(table.stored())
    sizes_before = collect_rows(table.file_sizes())

    table.compact(table.hours())

    expected = [(math.ceil(n_bytes / 40_000),) for *_, n_bytes in sizes_before]
    assert collect_rows(table.file_sizes().select("n_files")) == expected
    assert all(1 < n_files < 8 for (n_files,) in expected)
    assert row_multiset(table.stored()) == rows_before
    assert table.superseded() == []


def test_files_from_previous_run_are_superseded_but_not_deleted(
    spark, table, open_table
):
    for batch_id in range(2):
        table.append(rows_in_both_hours(spark, 10 * batch_id), "time", str(batch_id))

    reopened_table = open_table()
    reopened_table.commit([TEN])

    (superseded_dir,) = reopened_table.superseded()
    assert len(list(Path(superseded_dir.removeprefix("file:")).glob("*.parquet"))) == 2
    assert ids(reopened_table.stored()) == list(range(20))


@pytest.mark.parametrize("was_published", [False, True])
def test_committed_directories_contain_each_row_once_after_later_compaction(
    spark, table, open_table, tmp_path, was_published
):
    for batch_id in range(2):
        table.append(
            rows_in_both_hours(spark, 2 * batch_id, n=2), "time", str(batch_id)
        )
    if was_published:
        table.publish([TEN])
        open_table().compact([TEN])
    else:
        open_table().commit([TEN])

    committed_dirs = [
        marker.parent for marker in tmp_path.glob("a table/*/dt=*/**/_SUCCESS")
    ]
    assert registered_folder(table).name == "generation=1"
    assert registered_folder(table) in committed_dirs
    assert all(ids(spark.read.parquet(str(path))) == [0, 2] for path in committed_dirs)


def test_range_read_prunes_partitions_outside_range(spark, table, tmp_path):
    table.commit(table.append(rows_in_both_hours(spark, 0), "time", "all"))
    (out_of_range_file,) = tmp_path.glob("a table/*/dt=*/tim=11/*/*.parquet")
    out_of_range_file.write_text("deliberately corrupted for the test")

    result = table.between(
        *(partition_time(*map(F.lit, bound)) for bound in (TEN, ELEVEN))
    )

    assert row_multiset(result.select("tim", "partition_time")) == {
        ("10", at(36_000)): 5
    }


def test_recreating_dropped_table_recovers_published_partitions(
    spark, table, open_table
):
    table.append(rows_in_both_hours(spark, 0), "time", "all")
    table.commit([TEN])
    spark.sql(f"DROP TABLE {table.name}")

    open_table().create_if_absent()

    assert ids(table.visible()) == [0, 2, 4, 6, 8]


def test_rebuild_overwrites_table_only_when_replace_is_set(
    spark, table, open_table, tmp_path
):
    table.commit(table.append(rows_in_both_hours(spark, 0), "time", "old"))
    topic = MicroBatchFeed(tmp_path / "topic", TOPIC_RECORD_SCHEMA).deliver(
        [topic_record(1, '{"id":77}')]
    )

    with pytest.raises(FileExistsError):
        rebuild_behavior_table(spark, topic.feed, open_table())
    assert len(ids(table.visible())) == 10

    for _ in range(2):
        rebuild_behavior_table(spark, topic.feed, open_table(), replace=True)
        assert collect_rows(table.visible()) == [(None, 77, "2024-02-28", "00")]
    assert open_table().hours() == [HourPartition("2024-02-28", "00")]
