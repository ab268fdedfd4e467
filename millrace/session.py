"""Spark session creation and configuration helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MIN_BYTES_PER_TASK = 256 * 1024
_MAX_BYTES_PER_TASK = 256 * 1024 * 1024


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one whose time zone defaults to UTC."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording a call site for every column expression slows the planning of each batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle in this session."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Estimate a task count from the input size on disk, using all cores if it is large enough."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
    )
    return max(1, useful_parallelism, n_bytes // _MAX_BYTES_PER_TASK)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that none waits on another's stragglers."""
    # Each action inherits a copy of this thread's job properties, so stopping a query cancels it.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(action) for action in wrapped_actions]
        return [future.result() for future in futures]


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
