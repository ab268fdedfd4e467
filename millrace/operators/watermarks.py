"""Watermarks that advance per row, so results do not depend on micro-batch boundaries.

``DataFrame.withWatermark`` advances between batches and cannot be read as a column. Use it when
the watermark only evicts state; use this module when it determines how a row is handled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.times import (
    floor_timestamp,
    timestamp_literal,
    to_micros,
    shift_timestamp,
)
from millrace.operators.timeline import Timeline, running_max
from millrace.streaming.state import BOUNDED, State


@dataclass(frozen=True)
class Watermark:
    """The maximum event time seen so far, minus a delay that allows for out-of-order rows.

    Rows with a null event time do not advance it. There is no watermark before the first row,
    unless ``from_epoch`` initializes the maximum event time to the Unix epoch.
    """

    event_time: ColumnOrName
    delay: timedelta
    name: str = "watermark"
    from_epoch: bool = False

    def at_start(self, state: State) -> int | None:
        """Return the watermark at the start of the batch, in epoch microseconds."""
        return state.recall_value(
            self.name, -to_micros(self.delay) if self.from_epoch else None
        )

    def advance(self, df: DataFrame, state: State = BOUNDED) -> int | None:
        """Return the watermark after ``df`` in epoch microseconds and save it for the next batch."""

        def compute_watermark() -> int | None:
            batch_watermark = shift_timestamp(F.max(self.event_time), -self.delay)
            new_watermark = F.greatest(
                batch_watermark, timestamp_literal(self.at_start(state))
            )
            return df.agg(F.unix_micros(new_watermark)).first()[0]

        return state.settle_value(self.name, compute_watermark)


def with_watermarks(
    df: DataFrame,
    order_by: Sequence[str],
    *watermarks: Watermark,
    state: State = BOUNDED,
) -> DataFrame:
    """Add each watermark's value before the row as ``<name>_met`` and after it as ``<name>``."""
    prior_max_aggs = {}
    before_cols = {}
    after_cols = {}
    for watermark in watermarks:
        row_watermark = shift_timestamp(watermark.event_time, -watermark.delay)
        before_name = f"{watermark.name}_met"
        prior_max_aggs[before_name] = running_max(row_watermark).before_row()
        before_cols[before_name] = F.greatest(
            before_name, timestamp_literal(watermark.at_start(state))
        )
        after_cols[watermark.name] = F.greatest(before_cols[before_name], row_watermark)
        if not state.final:
            watermark.advance(df, state)
    return (
        Timeline.of(df, [], order_by)
        .scan(**prior_max_aggs)
        .rows.withColumns(before_cols | after_cols)
    )


def with_joint_watermark(
    df: DataFrame,
    order_by: Sequence[str],
    left: Watermark,
    right: Watermark,
    state: State = BOUNDED,
) -> DataFrame:
    """Add both watermarks, and their minimum as ``watermark`` and ``watermark_met``.

    The joint watermark is null until both inputs have one, and an idle input stalls it.
    """
    joint_cols = {}
    for suffix in ("", "_met"):
        left_wm = F.col(left.name + suffix)
        right_wm = F.col(right.name + suffix)
        joint_cols[f"watermark{suffix}"] = F.when(left_wm <= right_wm, left_wm).when(
            right_wm < left_wm, right_wm
        )
    return with_watermarks(df, order_by, left, right, state=state).withColumns(
        joint_cols
    )


def periodic_watermark(
    df: DataFrame, watermark: Watermark, period: timedelta, state: State = BOUNDED
) -> DataFrame:
    """Emit the watermark once per ``period`` of ``arrived_at`` time, if it has advanced.

    Each tick covers the rows that arrived strictly before it. Returns ``tick``, ``watermark``
    and ``watermark_met``, the value at the previous tick.
    """
    by_tick = df.groupBy(
        shift_timestamp(floor_timestamp("arrived_at", period), period).alias("tick")
    )
    max_event_time = F.max("newest").alias("newest")
    tick_max_df = by_tick.agg(F.max(watermark.event_time).alias("newest"))
    released_df = state.hold("open_ticks", tick_max_df, until=state.has_reached("tick"))
    closed_ticks_df = state.cache(released_df.groupBy("tick").agg(max_event_time))
    tick_watermark = Watermark(
        "newest", watermark.delay, from_epoch=watermark.from_epoch
    )
    return (
        with_watermarks(closed_ticks_df, ["tick"], tick_watermark, state=state)
        .filter("watermark IS DISTINCT FROM watermark_met")
        .select("tick", "watermark", "watermark_met")
    )
