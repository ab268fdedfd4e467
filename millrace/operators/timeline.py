"""Running aggregates per key that split hot keys across tasks to handle skew.

A window over ``partitionBy(key)`` sorts all rows of a key in one task, and an unpartitioned
window sorts the whole table in one task. A timeline range-partitions hot keys into splits and
evaluates the window within each split. The prefix aggregate over the preceding splits is one
row per split, which is broadcast and combined with the local result. The rows are shuffled
once, regardless of how many scans are chained.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from millrace.frames import null_safe_join, materialize_small_df
from millrace.functions import ColumnOrName, to_column
from millrace.operators.skew import sample_hot_key_boundaries, key_hash

_SPLIT_ID = "_piece"
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows up to the current row, ignoring nulls.

    ``fold`` aggregates the values, and ``combine`` merges a split's local result with the
    prefix aggregate of the preceding splits.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    order_matters: bool = False
    with_current: bool = True
    backwards: bool = False

    def before_row(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, with_current=False)

    def along(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return a window expression for the running value at each row of a partition."""
        sort_cols = [F.desc(name) for name in order_by] if self.backwards else order_by
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.with_current else -1
        )
        return self.fold(self.value).over(frame)

    def overall(self, order_by: Sequence[str]) -> Column:
        """Return an aggregate expression for a group's final value. Input need not be sorted."""
        if not self.order_matters:
            return self.fold(self.value)
        agg_fn = F.min_by if self.backwards else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum aggregate."""
    return RunningAggregate(
        to_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum aggregate."""
    return RunningAggregate(to_column(value), F.max, F.greatest)


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the most recent non-null value (forward fill)."""
    return RunningAggregate(
        to_column(value), lambda v: F.last(v, True), F.coalesce, order_matters=True
    )


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the first non-null value after the current row."""
    return replace(latest(value), with_current=False, backwards=True)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, for computing running aggregates."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Order rows by integer or timestamp columns, nulls first. Null keys compare equal.

        The input is read more than once, so cache or save it if it is expensive to compute.
        """
        sort_cols = [_to_long(df, name) for name in order_by]
        boundaries = sample_hot_key_boundaries(df, keys, sort_cols)
        split_df = _with_split_id(df, F.array(key_hash(keys), *sort_cols), boundaries)
        return cls(
            split_df, keys, order_by, sorted({boundary[0] for boundary in boundaries})
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SPLIT_ID)

    def scan(self, **aggregates: RunningAggregate) -> Timeline:
        """Add a new column per aggregate. A later scan may use the columns of an earlier one."""
        split_keys = [*self._keys, _SPLIT_ID]
        local_df = self._rows.withColumns(
            {
                name: agg.along(split_keys, self._order)
                for name, agg in aggregates.items()
            }
        )
        if not self._hot:
            return replace(self, _rows=local_df)
        prefix_aggs = {f"_inherited_{name}": agg for name, agg in aggregates.items()}
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_inherited_{name}"))
            for name, agg in aggregates.items()
        }
        joined_df = null_safe_join(
            local_df, F.broadcast(self._inheritance(prefix_aggs)), split_keys, "left"
        )
        return replace(
            self, _rows=joined_df.withColumns(combined_cols).drop(*prefix_aggs)
        )

    def _inheritance(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each split of a hot key, compute the prefix aggregates over preceding splits."""
        partials_df = (
            self._rows.filter(key_hash(self._keys).isin(self._hot))
            .groupBy(*self._keys, _SPLIT_ID)
            .agg(
                F.min(key_hash(self._keys)).alias("_hash"),
                *(
                    agg.overall(self._order).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
        )
        partition_by = ["_hash", *self._keys]
        prefix_cols = {
            name: replace(agg, value=F.col(name))
            .before_row()
            .along(partition_by, [_SPLIT_ID])
            for name, agg in aggregates.items()
        }
        # There are at most two rows per split boundary. Materialize them so that each scan's
        # query plan does not contain all earlier scans twice.
        return materialize_small_df(partials_df.withColumns(prefix_cols).drop("_hash"))


def _to_long(df: DataFrame, col_name: str) -> Column:
    data_type = df.schema[col_name].dataType
    if not isinstance(data_type, TimestampType | IntegralType):
        raise TypeError(
            f"cannot order a timeline by {col_name}, which is {data_type.simpleString()}"
        )
    cast_fn = "unix_micros" if isinstance(data_type, TimestampType) else "bigint"
    return F.expr(f"coalesce({cast_fn}(`{col_name}`), {_MIN_LONG}L)")


def _with_split_id(
    df: DataFrame, sort_key: Column, boundaries: Sequence[Sequence[int]]
) -> DataFrame:
    """Add a split ID counting boundaries <= the sort key (binary search, one projection per step)."""
    if not boundaries:
        return df.withColumn(_SPLIT_ID, F.lit(0))
    sorted_boundaries = F.from_json(
        F.lit(json.dumps(boundaries)), "array<array<bigint>>"
    )
    df = df.withColumns(
        {_SPLIT_ID: F.lit(0), "_position": sort_key, "_cuts": sorted_boundaries}
    )
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        boundary_reached = f"get(_cuts, {_SPLIT_ID} + {step - 1}) <= _position"
        df = df.withColumn(
            _SPLIT_ID, F.expr(f"{_SPLIT_ID} + if({boundary_reached}, {step}, 0)")
        )
    return df.drop("_position", "_cuts")
