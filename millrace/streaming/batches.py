"""Apply a handler to each micro-batch of one or more streams with exactly-once semantics."""

import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import create_local_df, union_all
from millrace.functions import ColumnOrName
from millrace.functions.times import to_micros
from millrace.operators.transforms import connect
from millrace.sinks.keyed_tables import RollupTable
from millrace.storage import OwnedLocation, Location
from millrace.streaming.runs import Run, run_writers
from millrace.streaming.state import EXPIRES_AT, StoredState

log = logging.getLogger(__name__)

_INPUT_COLUMN = "_input"
_DEFAULT_INPUT = "rows"
_MIN_TIMESTAMP = -(2**63)
# Increment whenever a storage layout change would cause existing state to be silently ignored.
_LAYOUT_VERSION = 3


class Batch(StoredState):
    """A micro-batch, exposing each input's rows and the state from the previous batch.

    ``tag`` is stable across retries and unique across batches and jobs, so sinks use it as an
    idempotency key.
    """

    def __init__(
        self, job: "_Job", rows: DataFrame, batch_id: int, name: str, final: bool
    ):
        previous_dir = job.states / str(batch_id - 1) if batch_id else None
        super().__init__(rows.sparkSession, previous_dir, job.states / name, final)
        self.tag = f"{job.writer_id}-{name}"
        self._job = job
        self._arrived = rows if job.read_once else self.cache(rows)

    @property
    def rows(self) -> DataFrame:
        """The batch's rows, for a job with a single input."""
        return self[_DEFAULT_INPUT]

    def __getitem__(self, name: str) -> DataFrame:
        """Return the rows of the named input."""
        return self._released.filter(F.col(_INPUT_COLUMN) == name).select(
            *self._job.columns[name]
        )

    def connected(self, *names: str) -> DataFrame:
        """Combine the named inputs with ``connect`` in a single scan of the batch."""
        columns = dict.fromkeys(
            column for name in names for column in self._job.columns[name]
        )
        df = connect(
            self._released, **{name: F.col(_INPUT_COLUMN) == name for name in names}
        )
        return df.select(*columns, "side", "side_rank")

    @cached_property
    def clock(self) -> int | None:
        latest_arrivals = self.settle_value("newest_arrivals", self._newest_arrivals)
        if self.final:
            return max(latest_arrivals.values(), default=None)
        watermarks = []
        if latest_arrivals.keys() >= self._job.columns.keys():
            watermarks.append(min(latest_arrivals.values()))
        if latest_arrivals and self._job.max_lag is not None:
            watermarks.append(
                max(latest_arrivals.values()) - to_micros(self._job.max_lag) + 1
            )
        return max(watermarks, default=None)

    def table(self, name: str, schema: StructType | str, **options: Any) -> RollupTable:
        if name not in self._job.tables:
            location = self._job.checkpoint / "tables" / name
            self._job.tables[name] = RollupTable(
                self._spark, location.path, schema, **options
            )
        return self._job.tables[name]

    def keep(
        self, name: str, rows: DataFrame, until: ColumnOrName, now: int | None
    ) -> DataFrame | None:
        state_dir = self._job.checkpoint / "kept" / name
        expiring_df = _with_expiry(rows, until)
        # Each batch writes one part, which is indexed with its maximum expiry time.
        previous_watermark, parts = self.recall_value(name, (_MIN_TIMESTAMP, {}))
        owned_parts = self._job.kept.setdefault(name, {})
        for expired_part in owned_parts.keys() - {*parts, self.tag}:
            owned_parts.pop(expired_part).remove()
        if not self.final:
            now = previous_watermark if now is None else max(previous_watermark, now)
            retained_df = expiring_df.filter(F.col(EXPIRES_AT) >= now)
            active_parts = {
                part: expiry for part, expiry in parts.items() if expiry >= now
            }
            if (expiry := retained_df.agg(F.max(EXPIRES_AT)).first()[0]) is not None:
                active_parts[self.tag] = expiry
                if created_dir := (state_dir / self.tag).store_once(retained_df):
                    owned_parts[self.tag] = created_dir
            self.settle_value(name, lambda: (now, active_parts))
        if not parts:
            return None
        stored_df = self._spark.read.schema(expiring_df.schema).parquet(
            *((state_dir / p).path for p in parts)
        )
        return stored_df.filter(F.col(EXPIRES_AT) >= previous_watermark)

    def _newest_arrivals(self) -> dict[str, int]:
        previous = self.recall_value("newest_arrivals", {})
        latest = (
            self._arrived.groupBy(_INPUT_COLUMN)
            .agg(F.unix_micros(F.max("arrived_at")))
            .collect()
        )
        return previous | {name: max(ts, previous.get(name, ts)) for name, ts in latest}

    @cached_property
    def _released(self) -> DataFrame:
        if not self._job.aligned:
            return self._arrived
        watermark = None if self.final else self.clock
        is_ready = F.lit(True) if self.final else F.col(EXPIRES_AT) < F.lit(watermark)
        new_df = _with_expiry(self._arrived, "arrived_at").filter(
            is_ready | F.isnull(EXPIRES_AT)
        )
        buffered_df = self.keep(
            "ahead_of_other_inputs", self._arrived, "arrived_at", watermark
        )
        return (
            new_df
            if buffered_df is None
            else self.cache(new_df.unionByName(buffered_df.filter(is_ready)))
        )


BatchHandler = Callable[[Batch], None]


def run_batches(
    inputs: DataFrame | Mapping[str, DataFrame],
    handler: BatchHandler,
    run: Run,
    *,
    aligned: bool = False,
    read_once: bool = False,
) -> None:
    """Call ``handler`` for every micro-batch of a stream, or of several named streams.

    Streams are split into batches independently. With ``aligned``, rows from a faster input are
    buffered until the other inputs have passed their ``arrived_at``, so batches follow a global
    arrival order. Each batch is cached unless ``read_once`` indicates that the handler scans it
    only once.
    """
    named_inputs = {_DEFAULT_INPUT: inputs} if isinstance(inputs, DataFrame) else inputs
    job = _Job(named_inputs, handler, run, aligned, read_once)
    writer = job.stream.writeStream.outputMode("update").foreachBatch(job.on_batch)
    run_writers(job.stream.sparkSession, {"batches": writer}, run)
    if run.input_ends:
        job.close()


class _Job:
    """Manages a query's micro-batches and their state directories in the checkpoint."""

    def __init__(
        self,
        inputs: Mapping[str, DataFrame],
        handler: BatchHandler,
        run: Run,
        aligned: bool,
        read_once: bool,
    ):
        self.columns = {name: df.columns for name, df in inputs.items()}
        self.stream = union_all(
            df.withColumn(_INPUT_COLUMN, F.lit(name)) for name, df in inputs.items()
        )
        self.aligned = aligned and not run.wall_clock
        self.read_once = read_once and not self.aligned
        self.max_lag = timedelta(0) if run.wall_clock else run.max_lag
        if run.wall_clock:
            self.stream = _with_processing_time_heartbeat(self.stream)
        self.checkpoint = Location(self.stream.sparkSession, run.checkpoint)
        self.states = self.checkpoint / "carried"
        _require_current_layout(self.checkpoint, is_new=not self.states.exists())
        self.writer_id = (self.checkpoint / "writer.json").remember(
            lambda: uuid4().hex[:12]
        )
        self.tables: dict[str, RollupTable] = {}
        self.kept: dict[str, dict[str, OwnedLocation]] = {}
        self._step = handler
        self._run = run
        self._end = self.checkpoint / "end.json"
        self._created: dict[int, OwnedLocation] = {}

    def on_batch(self, rows: DataFrame, batch_id: int) -> None:
        final = self._closes_job(batch_id)
        batch = Batch(self, rows, batch_id, str(batch_id), final)
        if created_dir := (self.states / str(batch_id)).create_folder():
            self._created[batch_id] = created_dir
        else:
            # Force evaluation on a retry: the sinks may skip every row, but Spark's upstream
            # stateful operators commit only if the whole batch is computed.
            rows.count()
        self._process(batch)
        if stale_dir := self._created.pop(batch_id - 2, None):
            stale_dir.remove()
        if self._run.after_batch:
            self._run.after_batch(batch_id)

    def close(self) -> None:
        """Flush buffered state, unless the final batch has already done so."""
        n_batches = 1 + max(
            (int(n) for n in self.states.names() if n.isdigit()), default=-1
        )
        end_marker = self._end.remember(
            lambda: {"batches": n_batches, "closing_step": True}
        )
        if end_marker["closing_step"]:
            empty_df = create_local_df(self.stream.sparkSession, [], self.stream.schema)
            self._process(Batch(self, empty_df, n_batches, "closing", final=True))

    def _closes_job(self, batch_id: int) -> bool:
        """Return whether this is the final batch. The result is stable across retries."""
        is_last = self._run.input_ends and batch_id + 1 == self._run.batches
        if not self._end.exists() and (
            not is_last or (self.states / str(batch_id)).exists()
        ):
            return False
        end_marker = self._end.remember(
            lambda: {"batches": batch_id + 1, "closing_step": False}
        )
        if batch_id >= end_marker["batches"]:
            raise RuntimeError(
                f"rows came after the end of input at {self.checkpoint.path}"
            )
        return True

    def _process(self, batch: Batch) -> None:
        try:
            self._step(batch)
            batch.save()
        finally:
            batch.release_cache()
        log.info("Finished batch %s at %s", batch.tag, self.checkpoint.path)


def _require_current_layout(checkpoint: Location, is_new: bool) -> None:
    if (checkpoint / "layout.json").remember(
        lambda: _LAYOUT_VERSION if is_new else 1
    ) != _LAYOUT_VERSION:
        raise RuntimeError(
            f"{checkpoint.path} holds state of another version; use a new folder"
        )


def _with_expiry(rows: DataFrame, expiry_col: ColumnOrName) -> DataFrame:
    return rows.withColumn(EXPIRES_AT, F.unix_micros(expiry_col))


def _with_processing_time_heartbeat(stream: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to processing time and add a heartbeat to trigger batches when idle."""
    rate_reader = stream.sparkSession.readStream.format("rate-micro-batch")
    heartbeat = rate_reader.load(rowsPerBatch=1, numPartitions=1).select(
        F.lit("_tick").alias(_INPUT_COLUMN)
    )
    return union_all([stream, heartbeat]).withColumn(
        "arrived_at", F.current_timestamp()
    )
