"""Hot key splitting at state boundaries, for logic whose state has a fixed lifespan (TTL).

A row with no active state creates one, and the first row at or after its expiry creates the next.
Expiry times therefore depend on all earlier rows. To parallelize this, each period of a hot key
computes when its last state would expire for every possible entry point. A single pass over these
few transitions then selects the one that applies to each period.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import to_micros, period_index
from millrace.operators.skew import sample_hot_key_boundaries, key_hash

SPLIT_ID = "_part"

_SPANS_PER_PERIOD = 30
_TRANSITIONS_SCHEMA = f"_key bigint, {SPLIT_ID} bigint, entry bigint, closes_at bigint"
_INHERITED_SCHEMA = f"_key bigint, {SPLIT_ID} bigint, _open_until bigint"
_MIN_TIMESTAMP = -(2**63)


def with_split_ids(
    df: DataFrame, keys: Sequence[str], time_col: Column, lifespan: timedelta
) -> DataFrame:
    """Add ``SPLIT_ID``, keeping rows that share a state together. Only hot keys are split."""
    hot_keys = sorted({key for (key,) in sample_hot_key_boundaries(df, keys)})
    if not hot_keys:
        return df.withColumn(SPLIT_ID, F.lit(0))
    period = period_index(time_col, _SPANS_PER_PERIOD * lifespan)
    bucketed_df = df.withColumns(
        {"_key": key_hash(keys), "_time": F.unix_micros(time_col), SPLIT_ID: period}
    )
    inherited_expiry_df = (
        bucketed_df.filter(F.col("_key").isin(hot_keys))
        .select("_key", SPLIT_ID, "_time")
        .distinct()
        .groupBy("_key", SPLIT_ID)
        .applyInArrow(
            lambda period_table: _compute_period_transitions(
                period_table, to_micros(lifespan)
            ),
            _TRANSITIONS_SCHEMA,
        )
        .repartition("_key")
        .sortWithinPartitions("_key", "entry")
        .mapInArrow(_open_until, _INHERITED_SCHEMA)
    )
    split_id = F.expr(f"nvl({SPLIT_ID} - int(_time < _open_until), 0)")
    return bucketed_df.join(inherited_expiry_df, ["_key", SPLIT_ID], "left").select(
        *df.columns, split_id.alias(SPLIT_ID)
    )


def _compute_period_transitions(
    period_table: pa.Table, lifespan_micros: int
) -> pa.Table:
    """Compute when a period's last state expires if its first starts at or just before ``entry``."""
    times = np.sort(period_table["_time"].to_numpy())
    n_entries = min(len(times), np.searchsorted(times, times[0] + lifespan_micros) + 1)
    start_indices = np.arange(n_entries)
    for _ in range(_SPANS_PER_PERIOD):
        next_indices = np.searchsorted(times, times[start_indices] + lifespan_micros)
        start_indices = np.where(next_indices < len(times), next_indices, start_indices)
    entry_indices = np.flatnonzero(np.diff(start_indices, append=-1))
    return (
        period_table.select(["_key", SPLIT_ID])
        .slice(0, len(entry_indices))
        .append_column("entry", pa.array(times[entry_indices]))
        .append_column(
            "closes_at", pa.array(times[start_indices[entry_indices]] + lifespan_micros)
        )
    )


def _open_until(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each period, yield the expiry time of the state inherited from earlier periods."""
    current_period = (None, None)
    open_until = _MIN_TIMESTAMP
    for batch in batches:
        periods = []
        for key, split_id, entry, closes_at in zip(
            *(c.to_pylist() for c in batch.columns)
        ):
            if (key, split_id) != current_period:
                open_until = open_until if key == current_period[0] else _MIN_TIMESTAMP
                current_period = key, split_id
                periods.append(
                    {"_key": key, SPLIT_ID: split_id, "_open_until": open_until}
                )
            # closes_at is later than every row in its period, so at most one transition applies.
            if entry >= open_until:
                open_until = closes_at
        if periods:
            yield pa.RecordBatch.from_pylist(periods)
