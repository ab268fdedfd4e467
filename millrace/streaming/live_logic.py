"""User-defined keyed logic in processing time, with state and timers in Spark's state store."""

import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from millrace.frames import to_struct_type
from millrace.operators.process import KeyContext, KeyedLogic


def process_live(
    stream: DataFrame, keys: Sequence[str], logic: KeyedLogic
) -> DataFrame:
    """Apply ``logic`` per key and return a stream of the keys and emitted rows.

    This is the processing-time counterpart of ``process_keyed``. Timers fire even while the input
    is idle, and a batch only touches keys with new rows or expired timers, which suits long-lived
    state. Rows within a batch share the same processing time and are unordered.
    """
    output_fields = [
        *(stream.schema[key] for key in keys),
        *to_struct_type(logic.output_schema),
    ]
    input_ts_cols = _timestamp_columns(stream.schema)
    output_ts_cols = _timestamp_columns(output_fields)
    raw_schema = StructType()
    for field in output_fields:
        raw_schema.add(
            field.name, LongType() if field.name in output_ts_cols else field.dataType
        )
    return (
        stream.withColumns({name: F.unix_micros(name) for name in input_ts_cols})
        .groupBy(*keys)
        .transformWithState(
            _Processor(logic, raw_schema), raw_schema, "append", "processingTime"
        )
        .withColumns({name: F.timestamp_micros(name) for name in output_ts_cols})
    )


class _Processor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic, output: StructType):
        self._logic = logic
        self._columns = output.names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._memory = handle.getValueState("memory", "memory string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        return self._advance(key, rows, timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._advance(key, [], timerValues)

    def _advance(
        self, key: tuple, rows: Iterable[Row], timer_values: TimerValues
    ) -> Iterator[Row]:
        now_micros = 1000 * timer_values.getCurrentProcessingTimeInMs()
        context = KeyContext(tuple(key))
        if stored_state := self._memory.get():
            context.restore(stored_state[0])
        context.fire_timers(self._logic, now_micros)
        context.now = now_micros
        for row in rows:
            self._logic.on_row(row, context)
            yield from self._drain(context)

        if serialized_state := context.memory():
            self._memory.update((serialized_state,))
        else:
            self._memory.clear()
        if context.timers:
            self._handle.registerTimer(math.ceil(context.timers[0] / 1000))
        yield from self._drain(context)

    def _drain(self, context: KeyContext) -> Iterator[Row]:
        while context.emitted:
            yield Row(*self._columns)(*context.key, *context.emitted.pop())


def _timestamp_columns(fields: Iterable[StructField]) -> list[str]:
    """Return the names of timestamp columns, which keyed logic handles as epoch microseconds."""
    return [field.name for field in fields if isinstance(field.dataType, TimestampType)]
