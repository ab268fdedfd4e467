"""Start, await and restart streaming queries."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import SHUFFLE_PARTITIONS_KEY, fallback_settings, get_parallelism

log = logging.getLogger(__name__)

# Default query settings, applied unless the session overrides them.
_QUERY_SETTINGS = {
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep join and aggregation state on disk, since it may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and restart configuration for a streaming job.

    By default a job processes the available input and stops. When restarted with the same
    checkpoint, it resumes where it left off.

    Attributes:
        checkpoint: Shared directory for source offsets and state. It persists across runs.
        every: Trigger interval. If set, the job keeps running.
        until: With ``every``, stop as soon as this returns true.
        input_ends: Treat the available input as complete, closing all windows and firing all
            timers at its end. The checkpoint accepts no further rows.
        batches: Number of micro-batches in the input, if known. Lets the last batch finalize
            the job, which avoids a separate flush.
        max_lag: When merging inputs or topic partitions, how far one may lag before the job
            stops waiting for it. By default the job waits indefinitely.
        wall_clock: Use processing time for expiry and timers, even while the input is idle.
        restarts: Maximum number of restarts after a query failure. The default is job-specific.
        restart_delay: Delay before each restart.
        after_batch: Callback invoked with the batch ID after the batch's outputs are written
            and before its progress is committed.
    """

    checkpoint: str
    every: timedelta | None = None
    until: Callable[[], bool] | None = None
    input_ends: bool = False
    batches: int | None = None
    max_lag: timedelta | None = None
    wall_clock: bool = False
    restarts: int | None = None
    restart_delay: timedelta = timedelta(seconds=2)
    after_batch: Callable[[int], None] | None = None

    def __post_init__(self):
        if self.input_ends and self.every is not None:
            raise ValueError("a job that keeps running has no end of input")
        if self.wall_clock and self.every is None:
            raise ValueError("only a job that keeps running can follow the wall clock")


def run_writers(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run
) -> None:
    """Run named queries concurrently until they stop, each with its own checkpoint directory."""
    for restarts_left in range(run.restarts or 0, -1, -1):
        try:
            _run_once(spark, writers, run)
            return
        except StreamingQueryException:
            if not restarts_left:
                raise
            log.warning(
                "Job at %s failed; restarting in %s", run.checkpoint, run.restart_delay
            )
            time.sleep(run.restart_delay.total_seconds())


def parquet_writer(stream: DataFrame, location: str) -> DataStreamWriter:
    """Return a Parquet writer for an append-only stream, using Spark's exactly-once file sink."""
    return (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", location)
    )


def append_stream(stream: DataFrame, location: str, run: Run) -> None:
    """Write an append-only stream to a Parquet directory as its rows arrive."""
    run_writers(stream.sparkSession, {"append": parquet_writer(stream, location)}, run)


def _run_once(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run
) -> None:
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            queries.append(
                _start_query(spark, writer, f"{run.checkpoint}/{name}", run.every)
            )
        active_queries = queries
        while active_queries and not (run.until and run.until()):
            active_queries = [
                query for query in active_queries if not query.awaitTermination(0.1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():f} seconds"
        )
    # A stateful query's partition count is fixed on its first run, so use one partition per core.
    # A cluster may still be scaling up, so never use fewer than Spark's default there.
    sc = spark.sparkContext
    n_partitions = (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else get_parallelism(spark)
    )
    with fallback_settings(
        spark, _QUERY_SETTINGS | {SHUFFLE_PARTITIONS_KEY: str(n_partitions)}
    ):
        return writer.option("checkpointLocation", checkpoint).start()
