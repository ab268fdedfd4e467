"""Reporting queries over the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import timestamp_literal
from millrace.jobs import audience, feed_health
from millrace.jobs.feed_health import DelayModel, JsonTopic
from millrace.plans.replay import Replay
from millrace.sources.archive import read_table
from millrace.sources.formats import (
    BEHAVIOR,
    FACT,
    LINK,
    ORDER_LINE,
    ORDER_RECORD,
    READING,
)

_LINE_FORMATS = {
    "order_feed": ORDER_LINE,
    "link_lines": LINK,
    "fact_lines": FACT,
    "left_times": READING,
    "right_times": READING,
}
_TOPICS = ("user_behavior", "order_info", "order_feed")


def validate_line_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Report each delimited feed's invalid lines and the line where a strict reader would fail."""
    return feed_health.validate_feeds(
        {
            name: (read_table(spark, archive, name), fmt)
            for name, fmt in _LINE_FORMATS.items()
        }
    )


def ingest_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile offsets against ingestion outcomes for each partition of the JSON topics."""
    formats = {
        "user_behavior": (BEHAVIOR, "name"),
        "order_info": (ORDER_RECORD, "orderName"),
    }
    return feed_health.reconcile_topics(
        {
            name: JsonTopic(read_table(spark, archive, name), *spec)
            for name, spec in formats.items()
        }
    )


def approx_delay_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute approximate arrival delay quantiles per topic and hour."""
    return feed_health.compute_delay_quantiles(
        {name: read_table(spark, archive, name) for name in _TOPICS}
    )


def learned_watermark_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Return the actual delay and learned allowed lateness of held-out behaviour records.

    The model is trained on the first two thirds of the time range and applied to the last third.
    """
    records_df = read_table(spark, archive, "user_behavior")
    min_us, max_us = records_df.agg(
        *(F.unix_micros(agg_fn("rowtime")) for agg_fn in (F.min, F.max))
    ).first()
    split_us = None if min_us is None else min_us + (max_us - min_us) * 2 // 3
    is_holdout = F.col("rowtime") > timestamp_literal(split_us)
    model = DelayModel(records_df.filter(~is_holdout))
    delay = F.greatest(feed_health.delay_ms(), F.lit(0)).alias("delay_ms")
    return model.with_allowance(records_df.filter(is_holdout)).select(
        "record_id", delay, "allowance_ms"
    )


def approx_distinct_users(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return record counts and approximate distinct user counts per hour and per day."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    audience.sketch_users(
        spark, replay["user_behavior"], replay.path("sketches"), replay.run
    )
    return audience.read_user_counts(spark, replay.path("sketches"))


def linked_user_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each linked user to a connected component of users who share orders."""
    return audience.group_users_by_shared_orders(
        read_table(spark, archive, "link_lines")
    )
