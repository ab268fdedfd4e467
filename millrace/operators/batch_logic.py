"""User-defined stateful processing with timers, vectorized over multi-key Arrow batches.

Spark partitions the rows by key and sorts them. State is stored as rows: the logic *holds* some of
its input rows, optionally modified, each with a timer. A held row is replayed before its key's
next rows, or passed to ``on_timers`` when its timer fires. The logic is therefore called once per
Arrow batch, and a task keeps only one batch and one key's held rows in memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import to_struct_type
from millrace.operators.lifespans import SPLIT_ID, with_split_ids
from millrace.streaming.state import BOUNDED, CARRIED, State

Values = pa.Array | np.ndarray

_DUE_AT_COLUMN = "_due_at"
_ROW_INDEX_COLUMN = "_place"
_TIME_LIMITS = np.iinfo(np.int64)


class Rows:
    """A columnar batch of rows, with ``times`` in epoch microseconds.

    Rows are addressed by their index within the batch.
    """

    def __init__(self, table: pa.Table, clock: str):
        self._table = table
        self.times: np.ndarray = table[clock].cast(pa.int64()).to_numpy()
        self.emitted: list[tuple[np.ndarray, dict[str, Values]]] = []

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, name: str) -> pa.Array:
        return self._table[name].combine_chunks()

    def emit(self, indices: np.ndarray, **columns: Values) -> None:
        """Emit one row per index, using that row's key. Omitted output columns are null."""
        self.emitted.append((indices, columns))


class KeyedRows(Rows):
    """Rows sorted by key, then by processing order. Each row's key spans ``starts:stops``."""

    def __init__(self, table: pa.Table, keys: Sequence[str]):
        super().__init__(table, "arrived_at")
        codes = [
            self[key].dictionary_encode(null_encoding="encode").indices for key in keys
        ]
        is_group_start = np.diff(codes, prepend=-1).any(axis=0)
        bounds = np.append(np.flatnonzero(is_group_start), len(table))
        group_ids = np.cumsum(is_group_start)
        self.starts: np.ndarray = bounds[group_ids - 1]
        self.stops: np.ndarray = bounds[group_ids]
        self.held: list[pa.Table] = []

    def first_from(self, timestamps: np.ndarray) -> np.ndarray:
        """For each row, return the index of its key's first row at or after the given timestamp.

        Falls back to the key's stop index if there is no such row.
        """
        sorted_times = np.sort(self.times)
        key_offsets = self.starts * (len(self) + 1)
        row_ranks, target_ranks = (
            key_offsets + np.searchsorted(sorted_times, times)
            for times in (self.times, timestamps)
        )
        return np.searchsorted(row_ranks, target_ranks)

    def hold(self, indices: np.ndarray, until: np.ndarray, **updates: Values) -> None:
        """Store the given rows as state, each with a timer. Rows that are not held are dropped."""
        held_rows = self._table.take(indices)
        for name, values in updates.items():
            field = held_rows.schema.field(name)
            field_index = held_rows.schema.get_field_index(name)
            held_rows = held_rows.set_column(
                field_index, field, pa.array(values).cast(field.type)
            )
        for name, values in {_DUE_AT_COLUMN: until, _ROW_INDEX_COLUMN: indices}.items():
            held_rows = held_rows.append_column(name, pa.array(values, pa.int64()))
        self.held.append(held_rows)


class BatchLogic(ABC):
    """Vectorized stateful logic over a single input.

    Setting ``lifespan`` declares that a key has at most one active state, created by a row that
    arrives when there is none and cleared ``lifespan`` later. This allows hot keys to be split
    across tasks.
    """

    output_schema: str
    lifespan: timedelta | None = None

    @abstractmethod
    def on_rows(self, rows: KeyedRows) -> None:
        """Process each key's held and new rows. New rows may be later than pending timers."""

    @abstractmethod
    def on_timers(self, due_rows: Rows) -> None:
        """Process held rows whose timers fire at ``due_rows.times``. They are then evicted."""


class TwoInputBatchLogic(BatchLogic):
    """Vectorized stateful logic over two inputs combined with ``connect``."""

    def on_rows(self, rows: KeyedRows) -> None:
        first_indices, second_indices = self.sides(rows)
        self.on_first(rows, first_indices, second_indices)
        self.on_second(rows, second_indices, first_indices)

    @staticmethod
    def sides(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the first and second inputs."""
        ranks = rows["side_rank"].to_numpy()
        return np.flatnonzero(ranks == 0), np.flatnonzero(ranks)

    @abstractmethod
    def on_first(
        self, rows: KeyedRows, indices: np.ndarray, other_indices: np.ndarray
    ) -> None:
        """Process the first input's rows, given their indices and those of the other input."""

    @abstractmethod
    def on_second(
        self, rows: KeyedRows, indices: np.ndarray, other_indices: np.ndarray
    ) -> None:
        """Process the second input's rows, given their indices and those of the other input."""


def process_batched(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    logic: BatchLogic,
    state: State = BOUNDED,
) -> DataFrame:
    """Apply ``logic`` to each key's rows sorted by ``order``, using ``arrived_at`` as the clock.

    Returns the emitted rows with their key columns. Keys must have atomic types, and null keys
    compare equal. All pending timers fire at the end of the input.
    """
    emitted_schema = StructType(
        [*(rows.schema[key] for key in keys), *to_struct_type(logic.output_schema)]
    )
    schema = (
        StructType()
        .add("emitted", emitted_schema)
        .add("held", rows.schema)
        .toNullable()
    )
    timer_cutoff = (
        _TIME_LIMITS.max
        if state.final
        else _TIME_LIMITS.min if state.clock is None else state.clock
    )
    processor = _PartitionProcessor(
        logic, list(keys), to_arrow_schema(schema), timer_cutoff
    )

    resumed_df = state.resume("held_by_logic", rows)
    if logic.lifespan is None:
        split_df = resumed_df.withColumn(SPLIT_ID, F.lit(0))
    else:
        split_df = with_split_ids(resumed_df, keys, F.col("arrived_at"), logic.lifespan)
    processed_df = (
        split_df.repartition(*keys, SPLIT_ID)
        .sortWithinPartitions(*keys, SPLIT_ID, F.desc(CARRIED), *order)
        .drop(CARRIED)
        .mapInArrow(processor.run, schema)
    )
    if not state.final:
        held_df = state.cache(processed_df).where("held IS NOT NULL")
        state.carry("held_by_logic", held_df.select("held.*"))
    return processed_df.where("emitted IS NOT NULL").select("emitted.*")


@dataclass(frozen=True)
class _PartitionProcessor:
    """Processes a sorted partition, yielding emitted rows and held rows due after ``horizon``."""

    logic: BatchLogic
    keys: list[str]
    schema: pa.Schema
    horizon: int

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry over the held rows of a batch's last key, since it may continue in the next batch.
        carryover: list[pa.Table] = []
        for batch in filter(len, batches):
            state_tables = [
                held.drop_columns([_DUE_AT_COLUMN, _ROW_INDEX_COLUMN])
                for held in carryover
            ]
            table = pa.concat_tables([*state_tables, pa.table(batch)]).combine_chunks()
            rows, carryover = KeyedRows(table, [*self.keys, SPLIT_ID]), []
            self.logic.on_rows(rows)
            yield from self._emitted(rows)
            if rows.held:
                held = pa.concat_tables(rows.held).sort_by(_ROW_INDEX_COLUMN)
                stops = rows.stops[held[_ROW_INDEX_COLUMN].to_numpy()]
                is_expired = held[_DUE_AT_COLUMN].to_numpy() <= rows.times[stops - 1]
                yield from self._fired(held.filter(is_expired))
                yield from self._settled(held.filter(~is_expired & (stops < len(rows))))
                carryover = [held.filter(~is_expired & (stops == len(rows)))]
        for held in carryover:
            yield from self._settled(held)

    def _settled(self, held: pa.Table) -> Iterator[pa.RecordBatch]:
        is_due = held[_DUE_AT_COLUMN].to_numpy() <= self.horizon
        yield from self._fired(held.filter(is_due))
        for batch in filter(len, held.filter(~is_due).to_batches()):
            column_names = self.schema.field("held").type.names
            yield self._output(
                "held", len(batch), {name: batch[name] for name in column_names}
            )

    def _fired(self, held: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(held):
            due_rows = Rows(held, _DUE_AT_COLUMN)
            self.logic.on_timers(due_rows)
            yield from self._emitted(due_rows)

    def _emitted(self, rows: Rows) -> Iterator[pa.RecordBatch]:
        for indices, columns in rows.emitted:
            if len(indices):
                key_columns = {key: rows[key].take(indices) for key in self.keys}
                yield self._output("emitted", len(indices), key_columns | columns)

    def _output(
        self, struct_name: str, n_rows: int, columns: dict[str, Values]
    ) -> pa.RecordBatch:
        """Build an output batch in which only the ``struct_name`` column is populated."""
        fields = list(self.schema.field(struct_name).type)
        if unknown_columns := columns.keys() - {field.name for field in fields}:
            raise ValueError(
                f"the logic's output_schema lacks {sorted(unknown_columns)}"
            )
        arrays = [
            (
                pa.array(columns[field.name]).cast(field.type)
                if field.name in columns
                else pa.nulls(n_rows, field.type)
            )
            for field in fields
        ]
        structs = {field.name: pa.nulls(n_rows, field.type) for field in self.schema}
        structs[struct_name] = pa.StructArray.from_arrays(arrays, fields=fields)
        return pa.record_batch(structs, schema=self.schema)
