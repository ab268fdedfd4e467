"""Tests for job startup, shutdown, restarts and alignment of multiple inputs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, SECOND
from millrace.plans.replay import Replay
from millrace.sinks.folders import append_rows, read_rows
from millrace.sources.archive import read_table
from millrace.sources.feeds import RECORD_ORDER
from millrace.storage import CHECKPOINT_DIR_KEY, Location, work_folder
from millrace.streaming.batches import run_batches
from millrace.streaming.runs import Run
from tests.support import MicroBatchFeed, at, collect_rows

ROW_SCHEMA = "id bigint, arrived_at timestamp"


def make_arrivals(*seconds):
    return [(second, at(second)) for second in seconds]


def ids(df):
    return sorted(row[0] for row in collect_rows(df))


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), restart_delay=timedelta(0))


@pytest.fixture
def inbox(tmp_path):
    return MicroBatchFeed(tmp_path / "input", ROW_SCHEMA)


@pytest.mark.parametrize(
    ("n_files", "expected"), [(2.5, [[1, 2], [3]]), (0.5, [[1], [2], [3]])]
)
def test_backlog_is_split_into_batches_by_byte_limit(
    spark, inbox, run, tmp_path, n_files, expected
):
    inbox.deliver(make_arrivals(1), make_arrivals(2), make_arrivals(3))
    n_bytes = int(n_files * (tmp_path / "input" / "1.parquet").stat().st_size)
    feed = replace(inbox.feed, files_per_batch=None, bytes_per_batch=n_bytes)
    batches = []

    run_batches(
        feed.stream(spark, ROW_SCHEMA),
        lambda batch: batches.append(ids(batch.rows)),
        run,
    )

    assert batches == expected


@pytest.fixture
def copy_job(spark, inbox, tmp_path):
    """Return a function that runs a copy job and returns all IDs written so far.

    Even IDs are written immediately; odd IDs are buffered until the end of input.
    """
    output_path = str(tmp_path / "output")

    def process_batch(batch):
        append_rows(
            batch.hold("odd", batch.rows, until=F.col("id") % 2 == 0),
            output_path,
            batch.tag,
        )

    def run_job(run):
        run_batches(inbox.stream(spark), process_batch, run)
        return ids(read_rows(spark, output_path))

    return run_job


def make_failing_hook(times):
    attempts = []

    def hook(batch_id):
        attempts.append(batch_id)
        if batch_id == 1 and attempts.count(1) <= times:
            raise OSError("failure made up for the test")

    return hook, attempts


def test_failed_batch_is_retried_without_duplicating_rows(inbox, copy_job, run):
    inbox.deliver(make_arrivals(1, 2), make_arrivals(3, 4), make_arrivals(6))
    hook, attempts = make_failing_hook(times=2)

    assert copy_job(replace(run, restarts=2, after_batch=hook, input_ends=True)) == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert attempts == [0, 1, 1, 1, 2]


@pytest.mark.parametrize("read_once", [False, True])
def test_read_once_disables_batch_caching(spark, inbox, run, capsys, read_once):
    seen_ids = []

    def process_batch(batch):
        batch.rows.explain()
        seen_ids.extend(ids(batch.rows))

    run_batches(
        inbox.deliver(make_arrivals(1, 2)).stream(spark),
        process_batch,
        run,
        read_once=read_once,
    )

    assert seen_ids == [1, 2]
    assert ("InMemoryRelation" in capsys.readouterr().out) != read_once


def test_job_fails_after_exhausting_restarts(inbox, copy_job, run):
    inbox.deliver(make_arrivals(2), make_arrivals(4))
    hook, attempts = make_failing_hook(times=9)

    with pytest.raises(StreamingQueryException):
        copy_job(replace(run, restarts=1, after_batch=hook))

    assert attempts == [0, 1, 1]


@pytest.mark.parametrize("batches", [None, 2])
def test_end_of_input_flushes_once_and_rejects_new_data(inbox, copy_job, run, batches):
    final_run = replace(run, input_ends=True, batches=batches)
    inbox.deliver(make_arrivals(1, 2))
    assert copy_job(run) == [2]
    inbox.deliver(make_arrivals(3))
    assert copy_job(final_run) == [1, 2, 3]
    assert copy_job(final_run) == [1, 2, 3]

    inbox.deliver(make_arrivals(4))
    with pytest.raises(StreamingQueryException, match="after the end of input"):
        copy_job(run)


def test_new_checkpoint_is_not_treated_as_retry(inbox, copy_job, run, tmp_path):
    inbox.deliver(make_arrivals(2))
    copy_job(run)

    assert copy_job(Run(str(tmp_path / "another checkpoint"))) == [2, 2]


def test_legacy_state_layout_is_rejected(copy_job, run, tmp_path):
    (tmp_path / "checkpoint/carried/0").mkdir(parents=True)

    with pytest.raises(RuntimeError, match="another version"):
        copy_job(run)


def test_run_removes_only_its_own_stale_state(inbox, copy_job, run, tmp_path):
    inbox.deliver(make_arrivals(1))
    copy_job(run)
    inbox.deliver(make_arrivals(2), make_arrivals(3), make_arrivals(4))
    copy_job(run)

    assert sorted(
        path.name for path in (tmp_path / "checkpoint/carried").iterdir()
    ) == ["0", "2", "3"]


@pytest.mark.parametrize(
    ("max_lag", "expected"),
    [
        (None, [[], [1, 5], [20, 20, 30], [100, 200]]),
        (MINUTE, [[1, 20, 30], [5, 20], [100], [200]]),
    ],
)
def test_alignment_buffers_rows_from_faster_input(
    spark, tmp_path, run, max_lag, expected
):
    fast = MicroBatchFeed(tmp_path / "fast", ROW_SCHEMA).deliver(
        make_arrivals(1, 20, 30, 100)
    )
    slow = MicroBatchFeed(tmp_path / "slow", ROW_SCHEMA).deliver(
        [], make_arrivals(5, 20), make_arrivals(200)
    )
    emitted_batches = []

    run_batches(
        {"fast": fast.stream(spark), "slow": slow.stream(spark)},
        lambda batch: emitted_batches.append(ids(batch["fast"].union(batch["slow"]))),
        replace(run, input_ends=True, max_lag=max_lag),
        aligned=True,
    )

    assert emitted_batches == expected


def test_rows_blocked_by_idle_input_are_checkpointed_once(spark, tmp_path, run):
    fast = MicroBatchFeed(tmp_path / "fast", ROW_SCHEMA).deliver(
        make_arrivals(1), make_arrivals(2), make_arrivals(3)
    )
    inputs = {
        "fast": fast.stream(spark),
        "silent": MicroBatchFeed(tmp_path / "silent", ROW_SCHEMA).stream(spark),
    }
    emitted_ids = []

    run_batches(
        inputs, lambda batch: emitted_ids.extend(ids(batch["fast"])), run, aligned=True
    )

    state_df = spark.read.parquet(
        *map(str, (tmp_path / "checkpoint").rglob("*.parquet"))
    )
    assert (emitted_ids, ids(state_df)) == ([], [1, 2, 3])


def test_job_clears_cache_and_restores_spark_conf(spark, inbox, copy_job, run):
    original_conf = spark.conf.getAll
    inbox.deliver(make_arrivals(1, 2))

    copy_job(run)

    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "options", [{"every": SECOND, "input_ends": True}, {"wall_clock": True}]
)
def test_conflicting_run_options_are_rejected(options):
    with pytest.raises(ValueError, match="keeps running"):
        Run("checkpoint", **options)


def test_replay_emits_entire_table_in_arrival_order(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    replay = Replay(spark, archive, "order_feed", batches=3)
    emitted_batches = []

    def process_batch(batch):
        emitted_batches.append(sorted(collect_rows(batch.rows.select(*RECORD_ORDER))))

    run_batches(replay.stream("order_feed"), process_batch, replay.run)

    assert len(emitted_batches) == 3
    source_df = read_table(spark, archive, "order_feed").select(*RECORD_ORDER)
    assert [row for batch in emitted_batches for row in batch] == sorted(
        collect_rows(source_df)
    )


def test_work_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    first = work_folder(spark, "test")
    second = work_folder(spark, "test")

    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.parent.path == Location(spark, checkpoint_dir).path
    assert first.path != second.path
