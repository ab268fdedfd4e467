"""Operator state persisted between micro-batches.

Spark's state store routes all rows for a key to one task and advances its watermark only between
batches. Operators that need to split hot keys or emit per-row results therefore store their
state in plain Parquet tables and combine it with each batch using DataFrame operations.
The same operators also work on bounded tables, treated as a single batch with no persisted state.
"""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import union_all
from millrace.functions import ColumnOrName, to_column
from millrace.functions.times import timestamp_literal
from millrace.sinks.keyed_tables import RollupTable
from millrace.storage import Location

CARRIED = "_carried"
EXPIRES_AT = "_kept_until"


class State:
    """Operator state interface. This base class is for bounded runs and persists nothing.

    ``final`` is true when no more rows will arrive. Until then, operators persist rows and
    values for the next batch with ``carry`` and ``settle_value``. Any state that a batch does
    not carry forward is dropped.
    """

    final = True
    tag = "bounded"

    @property
    def clock(self) -> int | None:
        """The watermark in epoch microseconds, if known. No earlier rows will arrive."""
        return None

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch completes."""
        return df

    def recall(self, name: str) -> DataFrame | None:
        """Return the rows persisted by the previous batch, if any."""
        return None

    def carry(self, name: str, df: DataFrame) -> None:
        """Persist rows for the next batch."""

    def recall_value(self, name: str, default: Any = None) -> Any:
        """Return the value persisted by the previous batch, or ``default``."""
        return default

    def settle_value(self, name: str, compute: Callable[[], Any]) -> Any:
        """Compute a small JSON value once per batch and persist it for the next batch."""
        return compute()

    def table(
        self, name: str, schema: StructType | str, **options: Any
    ) -> RollupTable | None:
        """Return a table for state that never expires. Each batch writes only changed keys."""
        return None

    def keep(
        self, name: str, rows: DataFrame, until: ColumnOrName, now: int | None
    ) -> DataFrame | None:
        """Retain rows until ``now`` passes their expiry. Unlike ``carry``, writes each row once.

        Returns the rows still retained after the previous batch, if any, with their expiry times
        in ``EXPIRES_AT``. That column and ``now`` are in epoch microseconds.
        """
        return None

    def has_reached(self, timestamp: ColumnOrName) -> Column:
        """Return a boolean column indicating whether the watermark has reached ``timestamp``."""
        return (
            F.lit(True)
            if self.final
            else (to_column(timestamp) <= timestamp_literal(self.clock)).eqNullSafe(
                True
            )
        )

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        """Union new rows with rows restored from state, flagging the latter in ``CARRIED``."""
        new_df = df.withColumn(CARRIED, F.lit(False))
        restored_df = self.recall(name)
        if restored_df is None:
            return new_df
        return union_all([new_df, restored_df.withColumn(CARRIED, F.lit(True))])

    def hold(self, name: str, df: DataFrame, until: Column) -> DataFrame:
        """Buffer rows across batches, emitting them once ``until`` is true or the input ends."""
        pending_df = self.resume(name, df).drop(CARRIED)
        if self.final:
            return pending_df
        is_ready = until.eqNullSafe(True)
        self.carry(name, self.cache(pending_df).filter(~is_ready))
        return pending_df.filter(is_ready)


BOUNDED = State()


class StoredState(State):
    """File-backed state. Each batch reads the previous batch's directory and writes its own, so
    a retry starts from the same state as the first attempt."""

    _INDEX = "index.json"

    def __init__(
        self,
        spark: SparkSession,
        previous: Location | None,
        current: Location,
        final: bool,
    ):
        self.final = final
        self._spark = spark
        self._previous = previous
        self._own = current
        self._recalled = {"schemas": {}, "values": {}}
        if previous:
            self._recalled = json.loads((previous / self._INDEX).read_text())
        self._carried = {"schemas": {}, "values": {}}
        self._cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        self._cached.append(df.persist())
        return df

    def recall(self, name: str) -> DataFrame | None:
        if name not in self._recalled["schemas"]:
            return None
        schema = StructType.fromJson(self._recalled["schemas"][name])
        return self._spark.read.schema(schema).parquet((self._previous / name).path)

    def carry(self, name: str, df: DataFrame) -> None:
        if name in self._carried["schemas"]:
            raise ValueError(
                f"two operators of this job keep state under the name {name!r}"
            )
        self._carried["schemas"][name] = df.schema.jsonValue()
        (self._own / name).store_once(df)

    def recall_value(self, name: str, default: Any = None) -> Any:
        return self._recalled["values"].get(name, default)

    def settle_value(self, name: str, compute: Callable[[], Any]) -> Any:
        if name not in self._carried["values"]:
            self._carried["values"][name] = compute()
        return self._carried["values"][name]

    def save(self) -> None:
        """Write the state index. Called after the batch's outputs are written."""
        (self._own / self._INDEX).remember(lambda: self._carried)

    def release_cache(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()
