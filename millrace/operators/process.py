"""User-defined row-at-a-time processing with keyed state and timers.

This is the slower, general-purpose fallback for logic that cannot be written with column
expressions or ``batch_logic``. Spark partitions the rows by key and sorts them; the logic then
processes them one at a time, so memory holds one key's state without buffering its rows. Hot keys
are split across tasks if the logic declares a ``lifespan``. Otherwise a key cannot be split:
pre-aggregate its rows, or add a time bucket to the key.
"""

from __future__ import annotations

import heapq
import json
import math
from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import to_struct_type
from millrace.functions.times import shift_timestamp
from millrace.operators.lifespans import SPLIT_ID, with_split_ids
from millrace.streaming.state import BOUNDED, CARRIED, State

_STATE_COLUMN = "_memory"
_ROWS_PER_ARROW_BATCH = 10_000


class KeyContext:
    """The state, timers and output of a single key. All times are epoch microseconds.

    ``state`` can be any JSON-serializable value. Nothing is stored for a key whose state is
    ``None`` and that has no timers.
    """

    def __init__(self, key: tuple):
        self.key = key
        self.now: int | None = None
        self.state: Any = None
        self.timers: list[int] = []
        self.emitted: list[tuple] = []

    def set_timer(self, timestamp: int) -> None:
        """Schedule ``on_timer`` for ``timestamp``. Duplicate timers fire only once."""
        heapq.heappush(self.timers, timestamp)

    def emit(self, *values: Any) -> None:
        """Emit a row matching the logic's ``output_schema``. The key columns are prepended."""
        self.emitted.append(values)

    def fire_timers(self, logic: KeyedLogic, cutoff: float) -> None:
        """Fire all timers at or before ``cutoff``, earliest first."""
        while self.timers and self.timers[0] <= cutoff:
            self.now = self.timers[0]
            while self.timers and self.timers[0] == self.now:
                heapq.heappop(self.timers)
            logic.on_timer(self)

    def memory(self) -> str | None:
        """Serialize the state and timers to JSON for the next batch, if there are any."""
        if self.state is None and not self.timers:
            return None
        return json.dumps([self.state, self.timers])

    def restore(self, snapshot: str) -> None:
        self.state, self.timers = json.loads(snapshot)


class KeyedLogic(ABC):
    """Stateful logic over a single input. Timers fire before rows with the same timestamp.

    Setting ``lifespan`` declares that a row with no active state sets the key's only timer
    ``lifespan`` ahead, and that this timer clears the state.
    """

    output_schema: str
    lifespan: timedelta | None = None

    @abstractmethod
    def on_row(self, row: tuple, context: KeyContext) -> None:
        """Process a row, passed as a named tuple."""

    @abstractmethod
    def on_timer(self, context: KeyContext) -> None:
        """Process the timer set for ``context.now``."""


class TwoInputLogic(KeyedLogic):
    """Stateful logic over two inputs combined with ``connect``."""

    def on_row(self, row: tuple, context: KeyContext) -> None:
        (self.on_second if row.side_rank else self.on_first)(row, context)

    @abstractmethod
    def on_first(self, row: tuple, context: KeyContext) -> None:
        """Process a row from the first input."""

    @abstractmethod
    def on_second(self, row: tuple, context: KeyContext) -> None:
        """Process a row from the second input."""


def process_keyed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    logic: KeyedLogic,
    state: State = BOUNDED,
) -> DataFrame:
    """Apply ``logic`` to each key's rows sorted by ``order``, using ``arrived_at`` as the clock.

    Returns the emitted rows with their key columns. All pending timers fire at the end of the
    input.
    """
    output_fields = [
        *(rows.schema[key] for key in keys),
        *to_struct_type(logic.output_schema),
    ]
    schema = StructType(output_fields).add(_STATE_COLUMN, "string").toNullable()
    arrow_schema = to_arrow_schema(schema)
    n_output_columns = len(schema) - len(keys) - 1
    timer_cutoff = (
        math.inf if state.final else -math.inf if state.clock is None else state.clock
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = _process_keys(
            _iter_records(batches, len(keys)), n_output_columns, logic, timer_cutoff
        )
        while chunk := list(islice(results, _ROWS_PER_ARROW_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    input_df = rows.select(
        *keys,
        *rows.drop(*keys).columns,
        F.lit(None).cast("string").alias(_STATE_COLUMN),
    )
    # State snapshots have null ordering columns, so they sort before their key's input rows.
    resumed_df = state.resume("keyed_logic", input_df).drop(CARRIED)
    split_df = _split_hot_keys(resumed_df, keys, logic.lifespan)
    sorted_df = split_df.repartition(*keys, SPLIT_ID).sortWithinPartitions(
        *keys, SPLIT_ID, *order
    )
    processed_df = sorted_df.mapInArrow(process_partition, schema)
    is_snapshot = F.col(_STATE_COLUMN).isNotNull()
    if not state.final:
        state.carry(
            "keyed_logic",
            state.cache(processed_df).where(is_snapshot).select(*keys, _STATE_COLUMN),
        )
    return processed_df.where(~is_snapshot).drop(_STATE_COLUMN)


def _split_hot_keys(
    rows: DataFrame, keys: Sequence[str], lifespan: timedelta | None
) -> DataFrame:
    if lifespan is None:
        return rows.withColumn(SPLIT_ID, F.lit(0))
    # Assign restored state the timestamp of the row that created it.
    timer = F.timestamp_micros(
        F.get_json_object(_STATE_COLUMN, "$[1][0]").cast("bigint")
    )
    return with_split_ids(
        rows,
        keys,
        F.coalesce("arrived_at", shift_timestamp(timer, -lifespan)),
        lifespan,
    )


def _iter_records(batches: Iterable[pa.RecordBatch], n_keys: int) -> Iterator[tuple]:
    """Yield each row as ``(key, split ID, named tuple, state snapshot)``."""
    for batch in batches:
        *columns, snapshots, split_ids = map(_to_python_values, batch.columns)
        row_type = namedtuple("Row", batch.column_names[:-2], rename=True)
        yield from zip(
            zip(*columns[:n_keys]), split_ids, map(row_type, *columns), snapshots
        )


def _to_python_values(column: pa.Array) -> list:
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    # Converting via NumPy is much faster, so use it wherever it preserves the values.
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_integer or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _process_keys(
    records: Iterator[tuple],
    n_output_columns: int,
    logic: KeyedLogic,
    timer_cutoff: float,
) -> Iterator[tuple]:
    """Yield each key's emitted rows, then a snapshot of any remaining state and timers."""
    for (key, _), group in groupby(records, key=itemgetter(0, 1)):
        context = KeyContext(key)
        emitted = context.emitted
        for _, _, row, snapshot in group:
            if snapshot is not None:
                context.restore(snapshot)
                continue
            context.fire_timers(logic, row.arrived_at)
            context.now = row.arrived_at
            logic.on_row(row, context)
            while emitted:
                yield *key, *emitted.pop(), None
        context.fire_timers(logic, timer_cutoff)
        while emitted:
            yield *key, *emitted.pop(), None
        if snapshot := context.memory():
            yield *key, *[None] * n_output_columns, snapshot
