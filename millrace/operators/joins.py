"""Time-bounded joins.

The window and interval joins accept two batch DataFrames or two watermarked streams. On streams
they use Spark's native stream-stream joins, which evict rows that can no longer match. Both
include a time bucket in the join key, so a hot key is distributed across its windows and each row
is compared only with rows close in time. The two sides must not share non-key column names.

Pass ``salt`` to split known hot keys. For batch inputs, ``split_hot`` instead counts the pairs per
key and window up front, and salts those with too many for a single task.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import prefilter_by_keys, union_all
from millrace.functions import ColumnOrName
from millrace.functions.times import SECOND, to_micros, period_index, shift_timestamp
from millrace.operators.skew import Salt, salted_join
from millrace.operators.timeline import Timeline, latest, next_value
from millrace.streaming.state import BOUNDED, State


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    size: timedelta,
    output: Sequence[ColumnOrName] = ("*",),
    salt: Salt | None = None,
    split_hot: bool = False,
) -> DataFrame:
    """Join rows that have equal keys and fall in the same tumbling window.

    ``times`` names each side's event-time column. ``output`` selects from the joined rows, in
    which a ``window`` struct replaces the two event-time columns.
    """
    windowed_dfs = [
        df.withColumn(
            "window", F.window(time_col, f"{to_micros(size)} microseconds")
        ).drop(time_col)
        for df, time_col in zip((left, right), times, strict=True)
    ]
    return _joined(*windowed_dfs, [*keys, "window"], salt, split_hot).select(*output)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
    output: Sequence[ColumnOrName] = ("*",),
    salt: Salt | None = None,
    split_hot: bool = False,
) -> DataFrame:
    """Join on ``keys`` where the right time is ``lower`` to ``upper`` after the left time.

    Both bounds are inclusive. ``times`` names each side's event-time column, and ``output``
    selects the result columns.
    """
    if lower > upper:
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")
    left_time, right_time = times
    # Periods are at least as long as the interval, so a left row's range overlaps at most two.
    period = max(upper - lower, SECOND)
    first_period, last_period = (
        period_index(shift_timestamp(left_time, bound), period)
        for bound in (lower, upper)
    )
    joined_df = _joined(
        left.withColumn("_period", F.explode(F.sequence(first_period, last_period))),
        right.withColumn("_period", period_index(right_time, period)),
        [*keys, "_period"],
        salt,
        split_hot,
    )
    min_time, max_time = (
        F.col(left_time) + _interval(bound) for bound in (lower, upper)
    )
    return (
        joined_df.filter(F.col(right_time).between(min_time, max_time))
        .drop("_period")
        .select(*output)
    )


def incremental_inner_join(
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    keys: Sequence[str],
    new_dfs: tuple[DataFrame, DataFrame],
    previous_dfs: tuple[DataFrame | None, DataFrame | None],
    state: State = BOUNDED,
) -> DataFrame:
    """Return the inner join results that involve a new row on at least one side.

    Previous rows are never joined with each other, and are shuffled only if their key appears in
    the new rows. That lookup runs once per batch of ``state``, regardless of how many joins and
    pair counts read it.
    """

    def get_join_candidates(previous_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        candidates_df = prefilter_by_keys(previous_df, probe_df, keys)
        # Spark keys its cache by query plan, so another join on the same rows reuses the entry.
        return (
            state.cache(candidates_df)
            if candidates_df.storageLevel == StorageLevel.NONE
            else candidates_df
        )

    (left, right), (previous_left, previous_right) = new_dfs, previous_dfs
    all_right = right
    if previous_right is not None:
        all_right = right.union(
            get_join_candidates(previous_right.select(right.columns), left)
        )
    joined_df = join_fn(left, all_right)
    if previous_left is None:
        return joined_df
    return joined_df.union(
        join_fn(get_join_candidates(previous_left.select(left.columns), right), right)
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    tiebreakers: Sequence[str] = (),
    *,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add a ``match`` struct with the key's latest version at or before each row, or null.

    Both inputs must have the ``keys`` and ``on`` columns; ``tiebreakers`` orders versions that
    are equal on those. With ``forward=True`` the match is the first version at or after the row,
    and ``inclusive=False`` excludes exact matches. Null keys never match. The inputs are unioned
    into a single timeline, which avoids generating candidate pairs.
    """
    versions_first = inclusive != forward
    tiebreaker_columns = {f"_tie{i}": name for i, name in enumerate(tiebreakers)}
    candidates_df = (versions.dropna(subset=list(keys)) if keys else versions).select(
        *keys,
        *on,
        *(F.col(name).alias(alias) for alias, name in tiebreaker_columns.items()),
        F.lit(0 if versions_first else 2).alias("_rank"),
        F.struct("*").alias("_version"),
    )
    # Order tied rows arbitrarily by hash, so that a burst at one position can still be split.
    probe_df = df.withColumns({"_rank": F.lit(1), "_spread": F.hash(*df.columns)})
    order = [*on, "_rank", *tiebreaker_columns, "_spread"]
    nearest_version = next_value("_version") if forward else latest("_version")
    timeline = Timeline.of(union_all([probe_df, candidates_df]), keys, order).scan(
        match=nearest_version
    )
    return timeline.rows.filter("_rank = 1").select(*df.columns, "match")


def _joined(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt: Salt | None,
    split_hot: bool,
) -> DataFrame:
    return salted_join(
        left, right, keys, Salt.for_pairs(keys, left, right) if split_hot else salt
    )


def _interval(duration: timedelta) -> Column:
    """Build an interval in exact seconds, from which Spark can derive a join's state watermark."""
    return F.make_interval(secs=F.lit(Decimal(to_micros(duration)).scaleb(-6)))
