"""Queries on the user changelog and on keyed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import user_changes
from millrace.plans.replay import Replay
from millrace.sources.archive import get_archive_feed, read_table
from millrace.storage import work_folder


def user_changes_to_retract_stream(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Convert the changelog to add and retract messages, with database timestamps in UTC."""
    replay = Replay(spark, archive, "user_info", batches=batches)
    user_changes.write_messages(
        spark, replay["user_info"], replay.path("messages"), replay.run
    )
    return replay.read("messages")


def user_snapshot_merge(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the user table replica after applying the snapshot and all subsequent changes."""
    replay = Replay(spark, archive, "user_info", batches=batches)
    user_changes.replicate_users(
        spark, replay["user_info"], replay.path("replica"), replay.run
    )
    return user_changes.read_replica(spark, replay.path("replica"))


def changelog_consistency_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find changes with a missing row image, a null ID or an inconsistent message."""
    return user_changes.audit_changes(read_table(spark, archive, "user_info"))


def user_name_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write each user's name history and read it back."""
    history_path = work_folder(spark, "history").path
    user_changes.write_name_history(
        spark, get_archive_feed(archive, "user_info"), history_path
    )
    return spark.read.parquet(history_path)


def user_id_lineage(spark: SparkSession, archive: str) -> DataFrame:
    """Return each user ID change along with the user's final ID."""
    return user_changes.build_id_lineage(read_table(spark, archive, "user_info"))
