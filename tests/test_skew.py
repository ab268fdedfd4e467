"""Tests that skew handling distributes hot keys across partitions without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, SECOND
from millrace.operators.joins import as_of_join, window_join
from millrace.operators.lifespans import SPLIT_ID, with_split_ids
from millrace.operators.skew import (
    MIN_SPLIT_ROWS_KEY,
    Salt,
    sample_hot_key_boundaries,
    salted_join,
)
from millrace.operators.timeline import Timeline, latest, running_max, total, next_value
from millrace.operators.windows import reduce_groups
from tests.support import row_multiset, collect_rows, setting

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return rows where half share one key, a sixth have a null key and most share a timestamp."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 3 = 0 THEN NULL ELSE id % 500 END AS key",
        "timestamp_seconds(if(id % 5 = 0, hash(id) % 100, 0)) AS time",
        "if(id % 400 < 300, NULL, hash(id, 1) % 1000) AS value",
    )


@pytest.fixture
def uncoalesced(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df):
    return max(
        Counter(collect_rows(df.select(F.spark_partition_id().alias("task")))).values()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_native_window_functions(skewed, split_hot_keys, keys):
    start = Window.unboundedPreceding
    asc_window = Window.partitionBy(*keys).orderBy("time", "id")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("time"), F.desc("id"))
    expected = skewed.select(
        "*",
        F.sum("value").over(asc_window.rowsBetween(start, 0)).alias("sum"),
        F.max("value").over(asc_window.rowsBetween(start, -1)).alias("most"),
        F.last("value", True).over(asc_window.rowsBetween(start, -1)).alias("previous"),
        F.last("value", True).over(desc_window.rowsBetween(start, -1)).alias("next"),
    ).withColumn("record", F.max("sum").over(asc_window.rowsBetween(start, 0)))

    timeline = Timeline.of(skewed, keys, ["time", "id"]).scan(
        sum=total("value"),
        most=running_max("value").before_row(),
        previous=latest("value").before_row(),
        next=next_value("value"),
    )

    assert row_multiset(timeline.scan(record=running_max("sum")).rows) == row_multiset(
        expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_splits_hot_key_with_single_shuffle(
    skewed, split_hot_keys, uncoalesced, keys
):
    timeline = Timeline.of(skewed, keys, ["time", "id"]).scan(n=total(F.lit(1)))
    scanned_df = timeline.scan(most=running_max("n")).rows.filter("most > 0")

    assert max_partition_rows(scanned_df) < N_ROWS / 3
    assert executed_plan(scanned_df).count("Exchange hash") == 1


def test_timeline_requires_numeric_order_column(skewed):
    with pytest.raises(TypeError, match="cannot order"):
        Timeline.of(skewed.withColumn("text", F.lit("a")), ["key"], ["text"])


def test_keys_below_row_threshold_are_not_split(skewed):
    assert sample_hot_key_boundaries(skewed, ["key"]) == []


def test_split_boundary_count_does_not_grow_with_row_count(spark, split_hot_keys):
    small_input_bounds, large_input_bounds = (
        sample_hot_key_boundaries(spark.range(n), [], [F.col("id")])
        for n in (20_000, 400_000)
    )
    assert len(large_input_bounds) == pytest.approx(len(small_input_bounds), rel=0.2)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, split_hot_keys, uncoalesced, how
):
    right = spark.range(-1, 250).selectExpr("id AS key", "-id AS label")

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = salted_join(skewed, right, ["key"], Salt.fit(["key"], skewed), how)

        assert row_multiset(joined_df) == row_multiset(skewed.join(right, "key", how))
        assert max_partition_rows(joined_df.filter("label IS NOT NULL")) < N_ROWS / 3


def test_window_join_splits_small_window_with_high_fanout(spark, uncoalesced):
    left, right = (
        spark.range(n).selectExpr(
            "1 AS key", "timestamp_seconds(0) AS time", f"id AS {side}_id"
        )
        for side, n in (("left", 100), ("right", 900))
    )

    with (
        setting(spark, MIN_SPLIT_ROWS_KEY, "250"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = window_join(
            left, right, ["key"], ("time", "time"), MINUTE, split_hot=True
        )

        assert joined_df.distinct().count() == joined_df.count() == 90_000
        assert max_partition_rows(joined_df) < 45_000


def test_continuously_active_hot_key_is_split_at_state_expiry(spark, split_hot_keys):
    df = spark.range(N_ROWS).selectExpr("1 AS key", "timestamp_seconds(id + 1) AS time")

    split_counts_df = (
        with_split_ids(df, ["key"], F.col("time"), 4 * SECOND).groupBy(SPLIT_ID).count()
    )

    assert {n_rows for _, n_rows in collect_rows(split_counts_df)} == {120}


def test_salt_splits_each_hot_key_on_its_skewed_side(spark, skewed, split_hot_keys):
    right = spark.range(-1, 900).selectExpr("if(id < 500, id, 7) AS key", "id AS label")
    salt = Salt.fit(["key"], skewed, right)

    assert salt.left and salt.right
    assert row_multiset(salted_join(skewed, right, ["key"], salt)) == row_multiset(
        skewed.join(right, "key")
    )
    with pytest.raises(ValueError, match="unmatched rows"):
        salted_join(skewed, right, ["key"], salt, "left")
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, right.selectExpr("int(key) AS key"), ["key"], salt)


def test_as_of_join_splits_hot_key_with_identical_timestamps(
    skewed, split_hot_keys, uncoalesced
):
    joined_df = as_of_join(skewed, skewed.filter("id < 50"), ["key"], ["time"], ["id"])

    assert max_partition_rows(joined_df.filter("match IS NOT NULL")) < N_ROWS / 3


def test_partial_aggregation_of_skewed_group_matches_group_by(spark, skewed):
    def sum_ids(acc, x):
        return F.struct((acc["id"] + x["id"]).alias("id"))

    with setting(spark, MIN_SPLIT_ROWS_KEY, "20"):
        reduced_df = reduce_groups(skewed.select("key", "id"), ["key"], sum_ids)

    expected = skewed.groupBy("key").agg(F.sum("id").alias("id"))
    assert row_multiset(reduced_df.select("key", "accumulator.id")) == row_multiset(
        expected
    )
    assert "_n_leaves" in executed_plan(reduced_df)
    small_df = skewed.filter("id < 9").select("key", "id")
    assert (
        executed_plan(reduce_groups(small_df, ["key"], sum_ids)).count("Exchange hash")
        == 1
    )
