"""Tests for the device sums job: input scans and routing of edge cases to its four outputs."""

from collections import Counter

from pyspark.sql import functions as F

from millrace.frames import create_local_df
from millrace.jobs.device_sums import match_device_sums, timer_table
from millrace.operators.timeline import Timeline
from millrace.operators.transforms import connect
from millrace.sinks.folders import read_rows
from millrace.sources.feeds import LINE_SCHEMA
from millrace.streaming.runs import Run
from tests.support import MicroBatchFeed, at, row_multiset


def run_device_sums(spark, base_dir, left_batches, right_batches):
    """Run the job on the given batches and return the main, side, timer and quarantine paths."""
    sources = (
        MicroBatchFeed(base_dir / "left", LINE_SCHEMA).deliver(*left_batches).feed,
        MicroBatchFeed(base_dir / "right", LINE_SCHEMA).deliver(*right_batches).feed,
    )
    output_paths = [
        str(base_dir / name) for name in ("main", "side", "timers", "quarantine")
    ]
    run = Run(str(base_dir / "checkpoint"), input_ends=True, batches=len(left_batches))
    match_device_sums(spark, *sources, *output_paths, run)
    return output_paths


def test_sums_and_watermarks_read_both_inputs_in_single_scan(
    spark, tmp_path, monkeypatch
):
    scan_counts = []
    original_timeline_of = Timeline.of

    def record_scan_count(df, keys, order):
        if "side" in df.columns:
            scan_counts.append(
                df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
            )
        return original_timeline_of(df, keys, order)

    monkeypatch.setattr(Timeline, "of", record_scan_count)

    run_device_sums(spark, tmp_path, [[(1, at(0), "a,1")]], [[(1, at(1), "a,2")]])

    assert scan_counts == [1, 1]


def test_routes_duplicate_tied_and_invalid_lines_to_expected_outputs(spark, tmp_path):
    # The invalid lines are synthetic test data.
    left = [
        [(5, at(0), "a,1"), (5, at(0), "a,1"), (6, at(2), ",7")],
        [(7, at(4), "b,9000")],
    ]
    right = [
        [(1, at(0), "a,10"), (2, at(1), None)],
        [(3, at(2), ",4005"), (4, at(3), "")],
    ]

    main, side, timers, quarantine = run_device_sums(spark, tmp_path, left, right)

    assert row_multiset(read_rows(spark, main)) == Counter(
        [("right", 1, "a", 10, 10, 2, "main"), ("right", 3, "", 4005, 4005, 7, "main")]
    )
    assert row_multiset(
        read_rows(spark, side).select("side", "line_id", "own_sum")
    ) == Counter([("left", 5, 1), ("left", 5, 2), ("left", 6, 7), ("left", 7, 9000)])
    assert row_multiset(timer_table(spark, timers).read()) == Counter(
        [("a", 2001, 2, at(4)), ("", 2007, 1, None), ("b", 11000, 1, None)]
    )
    assert row_multiset(read_rows(spark, quarantine)) == Counter(
        [
            (2, at(1), None, "null_payload", "right"),
            (4, at(3), "", "missing_field", "right"),
        ]
    )


def test_connect_on_shared_dataframe_matches_separate_inputs(spark):
    rows = [(1, "x"), (2, None), (2, None), (3, "y"), (None, "z")]
    df = create_local_df(spark, rows, "n int, text string")
    side_filters = {"second": F.col("n") == 2, "first": F.col("n") == 1}

    actual = connect(df, **side_filters)

    expected = connect(
        **{name: df.filter(predicate) for name, predicate in side_filters.items()}
    )
    assert actual.dtypes == expected.dtypes
    assert row_multiset(actual) == row_multiset(expected)
