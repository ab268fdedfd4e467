"""Tumbling windows: ``[window_start, window_end)``, aligned to the epoch."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.frames import null_safe_join, union_all
from millrace.functions import ColumnOrName
from millrace.functions.times import floor_timestamp, timestamp_literal, shift_timestamp
from millrace.operators.skew import get_min_split_rows
from millrace.operators.watermarks import Watermark, with_watermarks
from millrace.storage import saved
from millrace.streaming.state import BOUNDED, State

WINDOW_BOUNDS = ("window_start", "window_end")

# An accumulator may grow with its input and is copied at every step, so limit the fold size.
_ROWS_PER_LEAF = 256
_MERGE_FAN_IN = 16


def with_window(df: DataFrame, time_col: ColumnOrName, size: timedelta) -> DataFrame:
    """Add the bounds of the tumbling window that contains each row's timestamp."""
    start = floor_timestamp(time_col, size)
    return df.withColumns(
        {"window_start": start, "window_end": shift_timestamp(start, size)}
    )


@dataclass(frozen=True)
class EventTimeWindows:
    """Tumbling event-time windows that close when the watermark reaches the window end."""

    watermark: Watermark
    size: timedelta

    def assign(
        self, df: DataFrame, order_by: Sequence[str], state: State = BOUNDED
    ) -> DataFrame:
        """Add each row's window, watermark and ``is_late`` (its window had already closed)."""
        watermarked_df = with_watermarks(df, order_by, self.watermark, state=state)
        is_late = F.col("window_end") <= F.col(f"{self.watermark.name}_met")
        windowed_df = with_window(watermarked_df, self.watermark.event_time, self.size)
        return windowed_df.withColumn("is_late", is_late.eqNullSafe(True))

    def close(self, assigned_df: DataFrame, state: State = BOUNDED) -> DataFrame:
        """Return the on-time rows of windows that close now, and buffer open windows in state."""
        on_time_df = assigned_df.filter("NOT is_late")
        watermark_micros = (
            None if state.final else self.watermark.advance(assigned_df, state)
        )
        return state.hold(
            "open_windows",
            on_time_df,
            until=F.col("window_end") <= timestamp_literal(watermark_micros),
        )


@dataclass(frozen=True)
class WindowContents:
    """The rows of all keyed windows, for functions that map a window to zero or more rows.

    These functions use DataFrame operations, so even a very large window is never collected.
    """

    rows: DataFrame
    keys: Sequence[str]

    def group_by(self, *extra_cols: str) -> GroupedData:
        """Group the rows by key, window and any additional columns."""
        return self.rows.groupBy(*self.keys, *WINDOW_BOUNDS, *extra_cols)

    @property
    def frame(self) -> WindowSpec:
        """A window spec partitioned by key and window bounds, for analytic functions."""
        return Window.partitionBy(*self.keys, *WINDOW_BOUNDS)


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    size: timedelta,
    process_fn: Callable[[WindowContents], DataFrame],
) -> DataFrame:
    """Apply ``process_fn`` to the keyed windows of a table and return its result."""
    return process_fn(WindowContents(with_window(df, time_col, size), keys))


class Aggregate(ABC):
    """An incremental aggregate defined by column expressions.

    Partial results are merged in arbitrary order, so ``merge`` must be commutative and associative.
    """

    @abstractmethod
    def start(self) -> Column:
        """Return the empty accumulator, with its data type fully specified."""

    @abstractmethod
    def add(self, accumulator: Column, row: Column) -> Column:
        """Return the accumulator updated with one row."""

    @abstractmethod
    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial accumulators."""

    @abstractmethod
    def result(self, accumulator: Column) -> Sequence[Column]:
        """Return the output columns for an accumulator."""

    def accumulate(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute one ``accumulator`` per group."""

        def fold(values: Column) -> Column:
            return F.aggregate(values, self.start(), self.add)

        return _tree_aggregate(df, group_cols, F.struct(*df.columns), fold, self.merge)


Reducer = Callable[[Column, Column], Column]


def reduce_groups(
    df: DataFrame, group_cols: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Reduce each group pairwise to one ``accumulator``, a struct of the non-grouping columns."""
    value = F.struct(*(name for name in df.columns if name not in group_cols))
    return _tree_aggregate(
        df, group_cols, value, lambda values: _reduce_array(values, reducer), reducer
    )


def make_merge_aggregate(reducer: Reducer) -> Callable[[ColumnOrName], Column]:
    """Return an aggregate function that merges a small number of partial results with ``reducer``."""
    return lambda partial: _reduce_array(F.collect_list(partial), reducer)


def cogroup_windows(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    state: State = BOUNDED,
) -> DataFrame:
    """Cogroup two inputs by key and ``arrived_at`` window, emitting each window once it closes.

    Returns the keys, the bounds, and the arrays ``left`` and ``right`` of each input's non-key
    columns, sorted by those columns in schema order. A side with no rows gets an empty array.
    """
    sides = {"left": left_df, "right": right_df}
    combined_df = union_all(
        df.select(*keys, "arrived_at", F.struct(*df.drop(*keys).columns).alias(name))
        for name, df in sides.items()
    )
    windowed_df = with_window(combined_df, "arrived_at", size)
    closed_df = state.hold(
        "open_windows", windowed_df, until=state.has_reached("window_end")
    )
    array_cols = [F.sort_array(F.collect_list(name)).alias(name) for name in sides]
    return closed_df.groupBy(*keys, *WINDOW_BOUNDS).agg(*array_cols)


def _tree_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    fold: Callable[[Column], Column],
    merge: Reducer,
) -> DataFrame:
    """Fold small groups directly and tree-aggregate large ones to keep collected arrays small.

    Rows are hash-partitioned into leaves by content, so add a unique ID to spread duplicates.
    """
    rows_per_leaf = min(_ROWS_PER_LEAF, get_min_split_rows(df.sparkSession))
    accumulator = fold(F.collect_list(value)).alias("accumulator")
    leaf_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / rows_per_leaf).alias("_n_leaves")
    )
    large_groups_df = leaf_counts_df.filter("_n_leaves > 1")
    if (n_partials := large_groups_df.agg(F.max("_n_leaves")).first()[0]) is None:
        return df.groupBy(*group_cols).agg(accumulator)

    # Materialize the leaf counts so that AQE can either broadcast them or split a skewed key.
    large_groups_df = saved(large_groups_df)
    leaf_id = F.pmod(F.xxhash64(*df.columns), F.col("_n_leaves")).alias("_part")
    partials_df = (
        null_safe_join(df, large_groups_df, group_cols)
        .groupBy(*group_cols, leaf_id)
        .agg(accumulator)
    )
    while n_partials > 1:
        n_partials = math.ceil(n_partials / _MERGE_FAN_IN)
        partials_df = partials_df.groupBy(
            *group_cols, F.expr(f"_part DIV {_MERGE_FAN_IN} AS _part")
        ).agg(make_merge_aggregate(merge)("accumulator").alias("accumulator"))
    small_agg_df = (
        null_safe_join(df, large_groups_df, group_cols, "left_anti")
        .groupBy(*group_cols)
        .agg(accumulator)
    )
    return small_agg_df.unionByName(partials_df.drop("_part"))


def _reduce_array(values: Column, reducer: Reducer) -> Column:
    return F.aggregate(F.slice(values, 2, F.size(values)), F.get(values, 0), reducer)
