"""Tests for time-based joins and changelog joins."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace.frames import create_local_df, prefilter_by_keys
from millrace.functions.times import DAY, HOUR
from millrace.jobs import user_orders
from millrace.jobs.time_joins import join_in_time
from millrace.operators.joins import as_of_join, interval_join, window_join
from millrace.operators.skew import Salt
from millrace.plans import expected_sql
from millrace.plans.joins.queries import orders_per_name_upsert
from millrace.sinks import keyed_tables
from millrace.sinks.folders import read_rows
from millrace.sources.changelog import messages
from millrace.sources.feeds import LINE_SCHEMA, TOPIC_RECORD_SCHEMA, USER_CHANGE_SCHEMA
from millrace.streaming.batches import Batch
from millrace.streaming.runs import Run, append_stream
from tests.support import (
    MicroBatchFeed,
    assert_matches_sql,
    at,
    row_multiset,
    collect_rows,
    run_streaming_operator,
    topic_record,
)

LEFT, RIGHT = (
    f"key bigint, {side}_at timestamp, {side}_id bigint" for side in ("left", "right")
)
TIMES = ("left_at", "right_at")
IDS = ["left_id", "right_id"]


def random_timed_rows(seed):
    rng = random.Random(seed)
    return [
        (rng.choice([1, 1, 2, None]), at(rng.randrange(-20, 20)), n) for n in range(80)
    ]


@pytest.mark.parametrize("bounds", [(-5, 5), (0, 0), (3, 10), (-7.5, -2)])
def test_interval_join_matches_nested_loop_join(spark, bounds):
    left = random_timed_rows(1)
    right = random_timed_rows(2)
    lower, upper = (timedelta(seconds=bound) for bound in bounds)
    dfs = create_local_df(spark, left, LEFT), create_local_df(spark, right, RIGHT)

    result = interval_join(*dfs, ["key"], TIMES, lower, upper, IDS)

    assert row_multiset(result) == Counter(
        (left_id, right_id)
        for left_key, left_at, left_id in left
        for right_key, right_at, right_id in right
        if left_key is not None
        and left_key == right_key
        and lower <= right_at - left_at <= upper
    )


def test_interval_join_rejects_inverted_bounds(spark):
    dfs = create_local_df(spark, [], LEFT), create_local_df(spark, [], RIGHT)
    with pytest.raises(ValueError, match="lower bound"):
        interval_join(*dfs, ["key"], TIMES, DAY, -DAY)


@pytest.mark.parametrize(
    ("join", "reach"), [(window_join, [HOUR]), (interval_join, [-HOUR, HOUR])]
)
def test_salted_stream_joins_match_across_batches_and_evict_expired_state(
    spark, tmp_path, split_hot_keys, join, reach
):
    hot_key_rows = [(1, at(0), n) for n in range(40)]
    left = MicroBatchFeed(tmp_path / "left", LEFT).deliver(
        hot_key_rows, [(2, at(9000), 40)]
    )
    right = MicroBatchFeed(tmp_path / "right", RIGHT).deliver(
        [], [(1, at(10), 0), (3, at(9000), 1)]
    )
    streams = [
        feed.stream(spark).withWatermark(time_col, "1 second")
        for feed, time_col in zip((left, right), TIMES)
    ]
    salt = Salt.fit(["key"], create_local_df(spark, hot_key_rows, LEFT))
    assert salt.left

    joined_df = join(*streams, ["key"], TIMES, *reach, IDS, salt)
    append_stream(joined_df, str(tmp_path / "pairs"), Run(str(tmp_path / "checkpoint")))

    assert row_multiset(spark.read.parquet(str(tmp_path / "pairs"))) == Counter(
        (n, 0) for n in range(40)
    )
    for side, latest_id in (("left", 40), ("right", 1)):
        state_df = spark.read.load(
            str(tmp_path / "checkpoint/append"), "statestore", joinSide=side
        )
        assert set(collect_rows(state_df.select(f"value.{side}_id"))) == {(latest_id,)}


def run_time_joins(spark, base_dir, facts, changes):
    """Run the window and interval joins on the batches and return each join's matched ID pairs."""
    sources = (
        MicroBatchFeed(base_dir / "facts", LINE_SCHEMA).deliver(*facts).feed,
        MicroBatchFeed(base_dir / "users", USER_CHANGE_SCHEMA).deliver(*changes).feed,
    )
    output_paths = {
        name: str(base_dir / name) for name in ("window_output", "interval_output")
    }
    run = Run(str(base_dir / "checkpoint"), input_ends=True, batches=len(facts))
    join_in_time(spark, *sources, str(base_dir / "quarantine"), run, **output_paths)
    return [
        row_multiset(read_rows(spark, path).select("change_id", "line_id"))
        for path in output_paths.values()
    ]


def insert(change_id, seconds, user_id):
    return change_id, at(seconds), "c", None, (user_id, None), None


def test_window_and_interval_joins_share_one_scan_of_retained_rows(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_keep = Batch.keep

    @F.udf("boolean")
    def count_row(_id):
        rows_read.add(1)
        return True

    def keep_spy(*args):
        retained_df = original_keep(*args)
        return None if retained_df is None else retained_df.filter(count_row("id"))

    monkeypatch.setattr(Batch, "keep", keep_spy)
    facts = [[(1, at(0), "7,a")], [(2, at(60), "7,b")]]
    changes = [[insert(1, 0, 7)], [insert(2, 60, 7)]]
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    window_pairs, interval_pairs = run_time_joins(spark, tmp_path, facts, changes)

    assert window_pairs == interval_pairs == Counter([(1, 1), (1, 2), (2, 1), (2, 2)])
    assert rows_read.value == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_retained_rows_match_duplicate_facts_but_not_null_keys(spark, tmp_path):
    earlier_fact = (1, at(0), "7,a")
    later_fact = (4, at(7200), "7,c")
    # The lines without a valid ID are synthetic test data.
    facts = [
        [earlier_fact, earlier_fact, (2, at(0), ",b"), (3, at(0), None)],
        [],
        [later_fact, later_fact],
    ]
    changes = [
        [insert(1, 0, 7), insert(1, 0, 7), insert(2, 0, None)],
        [],
        [insert(1, 3600, 7), insert(3, 3600, 7), insert(4, 3600, None)],
    ]

    window_pairs, interval_pairs = run_time_joins(spark, tmp_path, facts, changes)

    assert window_pairs == {(1, 1): 2, (1, 4): 2, (3, 1): 2, (3, 4): 2}
    assert interval_pairs == {(1, 1): 2, (3, 1): 2, (3, 4): 2}
    quarantined_df = read_rows(spark, str(tmp_path / "quarantine")).select(
        "line_id", "error"
    )
    assert sorted(collect_rows(quarantined_df)) == [
        (2, "not_integer"),
        (3, "null_payload"),
    ]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_finds_nearest_version(spark, split_hot_keys, forward, inclusive):
    rows = random_timed_rows(3)
    versions = random_timed_rows(4)
    schema = "key bigint, time timestamp, id bigint"
    dfs = (create_local_df(spark, data, schema) for data in (rows, versions))

    def find_nearest_version(key, time):
        candidates = [
            (version_time, version_id)
            for version_key, version_time, version_id in versions
            if key is not None
            and key == version_key
            and (
                inclusive if version_time == time else (version_time > time) == forward
            )
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        *dfs, ["key"], ["time"], ["id"], forward=forward, inclusive=inclusive
    )

    assert row_multiset(joined_df.selectExpr("id", "match.id AS found")) == Counter(
        (row_id, find_nearest_version(key, time)) for key, time, row_id in rows
    )


def test_streaming_join_emits_retractions_on_update_and_delete(spark, tmp_path):
    ann, bo = (1, "Ann"), (1, "Bo")
    links = MicroBatchFeed(tmp_path / "links", LINE_SCHEMA).deliver(
        [(1, at(0), "1,10"), (2, at(0), "1;10")], [], [], [(3, at(3), "1,10")]
    )
    users = MicroBatchFeed(tmp_path / "users", USER_CHANGE_SCHEMA).deliver(
        [
            (1, at(0), "c", None, ann, None),
            (2, at(0), "d", (1, "never added"), None, None),
        ],
        [],
        [(3, at(2), "u", ann, bo, None)],
        [],
        [(4, at(4), "d", bo, None, None)],
    )
    orders = MicroBatchFeed(tmp_path / "orders", TOPIC_RECORD_SCHEMA).deliver(
        [], [topic_record(1, '{"orderName":"book","id":10}')]
    )
    output_path = str(tmp_path / "output")
    quarantine_path = str(tmp_path / "quarantine")
    run = Run(str(tmp_path / "checkpoint"))

    user_orders.maintain_join(
        spark, links.feed, users.feed, orders.feed, output_path, quarantine_path, run
    )

    changelog_df = spark.read.parquet(output_path).selectExpr(
        "int(right(batch, 1)) AS batch", "name", "diff"
    )
    assert sorted(collect_rows(changelog_df)) == [
        (1, "Ann", 1),
        (2, "Ann", -1),
        (2, "Bo", 1),
        (3, "Bo", 1),
        (4, "Bo", -2),
    ]
    assert collect_rows(read_rows(spark, quarantine_path)) == [
        (2, at(0), "1;10", "missing_field")
    ]


def test_prefiltering_large_tables_preserves_results(
    spark, tricky_archive, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "LARGE_TABLE_BYTES", 0)

    result = orders_per_name_upsert(spark, tricky_archive, batches=2)

    assert_matches_sql(result, tricky_archive, expected_sql("orders_per_name_upsert"))


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 1000")

    filtered_keys = set(collect_rows(prefilter_by_keys(df, keys_df, ["key"])))

    assert filtered_keys >= set(collect_rows(keys_df))
    assert len(filtered_keys) < 1020


def test_changes_are_deduplicated_regardless_of_arrival_order(spark, tmp_path):
    def make_inserts(*change_ids):
        return [
            (change_id, at(0), "c", None, (change_id, None), None)
            for change_id in change_ids
        ]

    batches = [
        make_inserts(64, 64, 2**63 - 1, -1),
        make_inserts(63, 0, -1),
        make_inserts(-64, 63, 64, 2**63 - 1),
    ]

    result = run_streaming_operator(
        spark, tmp_path, USER_CHANGE_SCHEMA, batches, messages
    )

    assert sorted(row[0] for row in collect_rows(result)) == [
        -64,
        -1,
        0,
        63,
        64,
        2**63 - 1,
    ]
