"""Queries that read and write topics and files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.functions.headers import headers_to_map, get_header_text
from millrace.functions.times import (
    DAY,
    MILLISECOND,
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
)
from millrace.jobs import order_exports, order_windows, topic_relay, user_changes
from millrace.plans.replay import Replay
from millrace.sinks.files import write_csv
from millrace.sinks.topics import FolderTopic, KafkaTopic
from millrace.sources.archive import read_table
from millrace.sources.feeds import topic_stream
from millrace.sources.files import read_csv
from millrace.sources.formats import BEHAVIOR, ORDER_RECORD
from millrace.sources.topics import FromLatest, KafkaFeed
from millrace.storage import work_folder

BROKERS_KEY = "spark.millrace.brokers"

_BEHAVIOR_CSV_SCHEMA = (
    "record_id bigint, name string, id bigint, aptime string, rowtime timestamp"
)


def decode_order_topic(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Decode the order topic into a typed table, dropping records that are not JSON objects."""
    replay = Replay(spark, archive, "order_info", batches=batches)
    decoded_df = ORDER_RECORD.decode(replay.stream("order_info")).select(
        "record_id",
        F.col("orderName").alias("order_name"),
        "id",
        "topic_offset",
        floor_timestamp("rowtime", MILLISECOND).alias("rowtime"),
    )
    return replay.appended(decoded_df)


def topic_text_from_latest(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Read the raw order feed as a consumer that subscribes at the feed's first midnight."""

    def get_first_midnight() -> Column:
        midnight = shift_timestamp(floor_timestamp(F.min("arrived_at"), DAY), DAY)
        records_df = read_table(spark, archive, "order_feed")
        return timestamp_literal(records_df.agg(F.unix_micros(midnight)).first()[0])

    replay = Replay(spark, archive, "order_feed", batches=batches)
    topic = FromLatest(
        replay["order_feed"], replay.run.checkpoint, attach_at=get_first_midnight
    )
    records_df = topic_stream(spark, topic)
    return replay.appended(
        records_df.select("topic_partition", "topic_offset", "payload")
    )


def record_metadata_and_headers(spark: SparkSession, archive: str) -> DataFrame:
    """Return each behavior record's partition and offset, with one row per hex-encoded header."""
    records_df = BEHAVIOR.decode(read_table(spark, archive, "user_behavior"))
    return records_df.select(
        "*", F.explode_outer(headers_to_map("headers"))
    ).selectExpr(
        "record_id",
        "key AS header_name",
        "hex(value) AS header_hex",
        "id",
        "bigint(topic_partition) AS topic_partition",
        "topic_offset",
        "rowtime",
    )


def behavior_csv_round_trip(spark: SparkSession, archive: str) -> DataFrame:
    """Export the decoded behavior records to CSV and read them back."""
    records_df = BEHAVIOR.decode(read_table(spark, archive, "user_behavior"))
    export_path = work_folder(spark, "csv").path
    write_csv(
        records_df.select("record_id", "name", "id", "aptime", "rowtime"), export_path
    )
    return read_csv(spark, export_path, _BEHAVIOR_CSV_SCHEMA)


def order_lines_to_parquet(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Write the valid order lines to daily Parquet partitions and read them back."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    order_exports.archive_orders(
        spark,
        replay["order_feed"],
        replay.path("days"),
        replay.path("quarantine"),
        replay.run,
    )
    return order_exports.read_order_archive(spark, replay.path("days"))


def publish_orders_to_topic(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Publish the valid order lines as keyed JSON records and return the published records."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    topic = FolderTopic(replay.path("topic"))
    order_exports.publish_orders(
        spark, replay["order_feed"], topic, replay.path("quarantine"), replay.run
    )
    return _with_source_id(topic.published(spark))


def live_topic_read_and_publish(
    spark: SparkSession, archive: str, batches: int = 1, start: str = "earliest"
) -> DataFrame:
    """Relay the clean records from each of the three topics to ``<topic>_clean`` and return them.

    If the session config ``spark.millrace.brokers`` is set, topics are read from and published
    to those Kafka brokers. Otherwise the archive is the source and directories are the sinks.
    If ``start`` is ``latest``, only records that arrive after startup are relayed.
    """
    replay = Replay(spark, archive, *topic_relay.TOPICS, batches=batches)
    brokers = spark.conf.get(BROKERS_KEY, None)
    sources, sinks = {}, {}
    for name in topic_relay.TOPICS:
        clean_topic = f"{name}_clean"
        archive_feeds = {
            "earliest": replay[name],
            "latest": FromLatest(replay[name], replay.path(name)),
        }
        sources[name] = (
            KafkaFeed(brokers, name, start) if brokers else archive_feeds[start]
        )
        sinks[name] = (
            KafkaTopic(brokers, clean_topic)
            if brokers
            else FolderTopic(replay.path(clean_topic))
        )
    topic_relay.relay_topics(spark, sources, sinks, replay.run)
    return union_all(
        _with_source_id(topic.published(spark)).select(F.lit(name).alias("topic"), "*")
        for name, topic in sinks.items()
    )


def named_order_windows_to_topic(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the named order windows to the main and side topics, then read and decode them."""
    topics_dir = work_folder(spark, "topics")
    topics = {
        route: FolderTopic((topics_dir / route).path) for route in ("main", "side")
    }
    windows_df = order_windows.build_named_windows(
        read_table(spark, archive, "order_feed"),
        read_table(spark, archive, "order_info"),
    )
    order_windows.publish_named_windows(windows_df, **topics, tag="backfill")
    payload = F.from_json("payload", order_windows.NAMED_WINDOW_PAYLOAD).alias("sent")
    return union_all(
        topic.published(spark).select(payload, F.lit(route).alias("route"))
        for route, topic in topics.items()
    ).selectExpr(
        "sent.orderId AS order_id",
        "timestamp_millis(sent.windowStart) AS window_start",
        "sent.orderName AS order_name",
        "sent.rows AS n_rows",
        "route",
    )


def labelled_text_output(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return each user message as printed with the label ``users``."""
    replay = Replay(spark, archive, "user_info", batches=batches)
    user_changes.print_messages(
        spark,
        replay["user_info"],
        "users",
        replay.path("text"),
        replay.path("index"),
        replay.run,
    )
    return replay.read("index")


def _with_source_id(records_df: DataFrame) -> DataFrame:
    source_id = get_header_text("headers", order_exports.SOURCE_HEADER).cast("bigint")
    return records_df.select(source_id.alias("source_id"), "record_key", "payload")
