"""Time-ordered merging of a topic's partitions, independent of how fast each is consumed."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import create_local_df, union_all
from millrace.functions.times import to_micros
from millrace.operators.timeline import Timeline, running_max
from millrace.streaming.state import BOUNDED, EXPIRES_AT, State

MERGED_ORDER = ("merged_at", "topic_partition", "topic_offset", "record_id")

# A position in the merged order: [epoch microseconds, partition ID].
_Position = list[int]
_MIN_POSITION: _Position = [-(2**63), 0]
_MAX_POSITION: _Position = [2**63 - 1, 0]


def merge_partitions(
    records: DataFrame,
    partitions: Sequence[int],
    state: State = BOUNDED,
    max_lag: timedelta | None = None,
) -> DataFrame:
    """Return the records that no future record can precede, with a ``merged_at`` column.

    ``merged_at`` is the running maximum of ``rowtime`` within a partition, so ``MERGED_ORDER``
    preserves per-partition order. The remaining records are buffered until the slowest partition
    catches up, even an idle one, unless it is more than ``max_lag`` behind the fastest.
    """
    max_times = dict(state.recall_value("partition_peaks", []))
    timestamped_df = state.cache(_with_merged_at(records, max_times))
    previous_frontier, frontier = (
        state.recall_value("frontier", _MIN_POSITION),
        _MAX_POSITION,
    )
    if not state.final:
        max_times_df = timestamped_df.groupBy("topic_partition").agg(F.max(EXPIRES_AT))
        max_times |= dict(max_times_df.collect())
        frontier = max(
            previous_frontier, _compute_frontier(max_times, partitions, max_lag)
        )
        state.settle_value("partition_peaks", lambda: list(max_times.items()))
        state.settle_value("frontier", lambda: frontier)

    pending_df = timestamped_df.filter(_is_after(frontier))
    buffered_df = state.keep(
        "ahead_of_other_partitions", pending_df, "merged_at", frontier[0]
    )
    if buffered_df is not None:
        timestamped_df = union_all(
            [timestamped_df, buffered_df.filter(_is_after(previous_frontier))]
        )
    return timestamped_df.filter(~_is_after(frontier)).drop(EXPIRES_AT)


def _with_merged_at(records: DataFrame, max_times: Mapping[int, int]) -> DataFrame:
    timeline = Timeline.of(records, ["topic_partition"], ["topic_offset", "record_id"])
    previous_max_df = create_local_df(
        records.sparkSession, max_times.items(), "topic_partition int, _peak long"
    )
    return (
        timeline.scan(merged_at=running_max("rowtime"))
        .rows.join(F.broadcast(previous_max_df), "topic_partition", "left")
        .withColumn("merged_at", F.greatest("merged_at", F.timestamp_micros("_peak")))
        .select(
            *records.columns, "merged_at", F.unix_micros("merged_at").alias(EXPIRES_AT)
        )
    )


def _compute_frontier(
    max_times: Mapping[int, int], partitions: Sequence[int], max_lag: timedelta | None
) -> _Position:
    """Return the earliest position any partition could still produce, bounded by ``max_lag``."""
    positions = [
        [max_times.get(partition, _MIN_POSITION[0]), partition]
        for partition in {*partitions, *max_times}
    ]
    min_position = min(positions, default=_MIN_POSITION)
    if max_lag is None or not max_times:
        return min_position
    return max(min_position, [max(max_times.values()) - to_micros(max_lag) + 1, -1])


def _is_after(position: _Position) -> Column:
    (time, partition), record_time = position, F.col(EXPIRES_AT)
    return (record_time > time) | (
        (record_time == time) & (F.col("topic_partition") > partition)
    )
