"""Exports order lines to a topic, a date-partitioned archive, or main and side outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.headers import build_text_headers
from millrace.functions.times import hourly_partition_values
from millrace.operators.transforms import with_route
from millrace.sinks.folders import append_routed, append_rows
from millrace.sinks.topics import Topic, to_json_records
from millrace.sources.feeds import Source, topic_stream
from millrace.sources.formats import ORDER_LINE, order_lines, parsed_order_lines
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run, parquet_writer, run_writers

# Header that identifies the source record of a published record.
SOURCE_HEADER = "source_id"
ORDER_LINE_JSON = {
    "orderId": "order_id",
    "orderTime": "order_time",
    "goodId": "good_id",
}

_ARCHIVE_SCHEMA = (
    "record_id bigint, order_id bigint, order_time bigint, good_id bigint, "
    "order_second timestamp, dt string, tim string"
)
_LINE_COLUMNS = ("record_id", "order_id", "order_time", "good_id")


def publish_orders(
    spark: SparkSession, source: Source, topic: Topic, quarantine: str, run: Run
) -> None:
    """Publish each valid order line as a JSON record keyed by order id.

    A header carries the source record id so that consumers can deduplicate redeliveries.
    """
    headers = build_text_headers(**{SOURCE_HEADER: "record_id"})

    def process_batch(batch: Batch) -> None:
        append_rows(ORDER_LINE.refused(batch.rows), quarantine, batch.tag)
        valid_df = ORDER_LINE.accepted(batch.rows)
        topic.publish(
            to_json_records(valid_df, "order_id", ORDER_LINE_JSON, headers), batch.tag
        )

    run_batches(parsed_order_lines(topic_stream(spark, source)), process_batch, run)


def archive_orders(
    spark: SparkSession, source: Source, archive: str, quarantine: str, run: Run
) -> None:
    """Write valid order lines as typed Parquet, partitioned by the UTC date of the order time."""
    parsed_df = parsed_order_lines(topic_stream(spark, source))
    order_second = F.timestamp_seconds(F.expr("order_time div 1000"))
    valid_df = ORDER_LINE.accepted(parsed_df).select(*_LINE_COLUMNS)
    archive_df = valid_df.withColumns(
        {"order_second": order_second, **hourly_partition_values(order_second)}
    )
    writers = {
        "archive": parquet_writer(archive_df, archive).partitionBy("dt"),
        "quarantine": parquet_writer(ORDER_LINE.refused(parsed_df), quarantine),
    }
    run_writers(spark, writers, run)


def read_order_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived order lines. The explicit schema keeps the ``dt`` partition a string."""
    archive_df = spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive)
    return archive_df.select(*_LINE_COLUMNS, "order_second", "dt", "tim")


def route_orders(
    spark: SparkSession, source: Source, to_side: Column, main: str, side: str, run: Run
) -> None:
    """Write valid lines matching ``to_side`` to the side output and the rest to the main output."""
    routed_df = with_route(order_lines(topic_stream(spark, source)), to_side).drop(
        "arrived_at"
    )

    def process_batch(batch: Batch) -> None:
        append_routed(batch.rows, main, side, batch.tag)

    run_batches(routed_df, process_batch, run, read_once=True)
