"""Republishes the shop's topics as normalized JSON so that consumers can decode them strictly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.headers import build_text_headers
from millrace.jobs.order_exports import ORDER_LINE_JSON, SOURCE_HEADER
from millrace.sinks.topics import Topic, to_json_records
from millrace.sources.feeds import Source, topic_stream
from millrace.sources.formats import BEHAVIOR, ORDER_RECORD, order_lines
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run

# Maps each topic to its (decoder, key column, payload fields).
_CLEANING_SPECS = {
    "user_behavior": (BEHAVIOR.decode, "id", {name: name for name in BEHAVIOR.fields}),
    "order_info": (
        ORDER_RECORD.decode,
        "id",
        {name: name for name in ORDER_RECORD.fields},
    ),
    "order_feed": (order_lines, "order_id", ORDER_LINE_JSON),
}
TOPICS = tuple(_CLEANING_SPECS)


def relay_topics(
    spark: SparkSession,
    sources: Mapping[str, Source],
    targets: Mapping[str, Topic],
    run: Run,
) -> None:
    """Publish each valid record from the source topics as typed JSON, keyed by its entity id."""
    inputs = {
        name: _clean_records(name, topic_stream(spark, sources[name]))
        for name in sources
    }

    def process_batch(batch: Batch) -> None:
        for name in sources:
            targets[name].publish(batch[name], batch.tag)

    run_batches(inputs, process_batch, run)


def _clean_records(topic: str, records: DataFrame) -> DataFrame:
    decode, key_col, fields = _CLEANING_SPECS[topic]
    return to_json_records(
        decode(records),
        key_col,
        fields,
        build_text_headers(**{SOURCE_HEADER: "record_id"}),
    )
