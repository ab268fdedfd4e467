"""Read topics from Kafka brokers or from stored records."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import to_struct_type
from millrace.functions.headers import HEADERS_TYPE
from millrace.sources.changelog import decode_change_events
from millrace.sources.feeds import TOPIC_RECORD_SCHEMA, Feed, Source, as_feed
from millrace.storage import Location

# A record ID packs the offset into the low bits and the partition into the high bits.
_OFFSET_BITS = 48
# The connector's timestampType value for a timestamp set by the broker on append.
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka source of topic records, lines or a changelog. Requires Spark's Kafka connector.

    ``start`` applies only to a stream's first run; later runs resume from the checkpoint.
    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger``. If the ``partitions``
    count is not set, a job that merges partitions scans the topic once to discover them.

    ``clock`` determines ``arrived_at``. With "reader", all records in a batch share a timestamp.
    With "broker", each record uses its log append time, so partitions interleave and state
    expires within a backlog just as in live processing. This requires the topic's
    ``message.timestamp.type`` to be ``LogAppendTime`` and each batch to read all available data.
    """

    brokers: str
    topic: str
    start: Literal["earliest", "latest"] = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    partitions: int | None = None
    clock: Literal["reader", "broker"] = "reader"

    def __post_init__(self) -> None:
        if self.clock not in ("reader", "broker"):
            raise ValueError(
                f"the clock must be 'reader' or 'broker', not {self.clock!r}"
            )
        if self.clock == "broker" and "maxoffsetspertrigger" in map(
            str.lower, self.options
        ):
            raise ValueError(
                "batches cut by maxOffsetsPerTrigger do not follow the broker's clock"
            )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.read.format(self.connector)
        return _from_kafka_records(
            reader.load(**self._options("earliest")), schema, self._arrival()
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.format(self.connector)
        return _from_kafka_records(
            reader.load(**self._options(self.start)), schema, self._arrival()
        )

    def _arrival(self) -> Column:
        if self.clock == "reader":
            return F.current_timestamp()
        appended_at = F.when(
            F.col("timestampType") == _LOG_APPEND_TIME, F.col("timestamp")
        )
        return appended_at.otherwise(
            F.raise_error(f"topic {self.topic} has no LogAppendTime")
        )

    def _options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }


@dataclass(frozen=True)
class FromLatest:
    """A feed over a stored topic that skips the records present when the reader first started.

    Each partition starts after the highest offset that arrived strictly before ``attach_at()``.
    The starting offsets are computed once and persisted under ``checkpoint``.
    """

    topic: Feed
    checkpoint: str
    attach_at: Callable[[], Column] = F.current_timestamp

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._past_start(self.topic.read(spark, schema), schema)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._past_start(self.topic.stream(spark, schema), schema)

    def _past_start(self, records: DataFrame, schema: str) -> DataFrame:
        spark = records.sparkSession

        def write_start_offsets(target: Location) -> None:
            backlog_df = self.topic.read(spark, schema).filter(
                F.col("arrived_at") < self.attach_at()
            )
            max_offsets_df = backlog_df.groupBy("topic_partition").agg(
                F.max("topic_offset").alias("skip_to")
            )
            max_offsets_df.write.parquet(target.path)

        location = Location(spark, self.checkpoint) / "start_positions"
        location.create_once(write_start_offsets)
        offsets_df = spark.read.schema("topic_partition int, skip_to bigint").parquet(
            location.path
        )
        return (
            records.join(offsets_df, "topic_partition", "left")
            .filter("skip_to IS NULL OR topic_offset > skip_to")
            .select(*records.columns)
        )


def list_partitions(spark: SparkSession, topic: Source) -> list[int]:
    """Return a topic's declared partitions, falling back to those that contain records."""
    if isinstance(topic, KafkaFeed) and topic.partitions:
        return list(range(topic.partitions))
    df = (
        as_feed(topic)
        .read(spark, TOPIC_RECORD_SCHEMA)
        .select("topic_partition")
        .distinct()
    )
    return sorted(partition for (partition,) in df.collect())


def _from_kafka_records(
    kafka_df: DataFrame, schema: str, arrived_at: Column
) -> DataFrame:
    record_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    payload = F.col("value").cast("string")
    columns = {
        "record_id": record_id,
        "line_id": record_id,
        "topic_partition": F.col("partition"),
        "topic_offset": F.col("offset"),
        "rowtime": F.col("timestamp"),
        "arrived_at": arrived_at,
        "record_key": F.col("key").cast("string"),
        "headers": F.col("headers").cast(HEADERS_TYPE),
        "payload": payload,
        "line": payload,
    }
    records = kafka_df.withColumns(columns)
    target_schema = to_struct_type(schema)
    if "new_row" in target_schema.names:
        records = decode_change_events(records, target_schema["new_row"].dataType)
    return records.select(target_schema.names)
