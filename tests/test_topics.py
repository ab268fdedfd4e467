"""Tests for topic readers and writers, using a fake of Spark's Kafka connector."""

import json
import pickle
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace.frames import create_local_df
from millrace.jobs.order_exports import publish_orders
from millrace.jobs.order_windows import window_orders
from millrace.sinks.folders import read_rows
from millrace.sinks.topics import PUBLISHED_RECORD_SCHEMA, KafkaTopic
from millrace.sources.changelog import messages
from millrace.sources.feeds import (
    LINE_ORDER,
    TOPIC_RECORD_SCHEMA,
    USER_CHANGE_SCHEMA,
    line_stream,
    topic_stream,
)
from millrace.sources.topics import FromLatest, KafkaFeed
from millrace.streaming.runs import Run, append_stream
from tests.support import START, MicroBatchFeed, at, collect_rows, topic_record

N_PARTITIONS = 8


@pytest.fixture(scope="module")
def connector(spark):
    """Register a file-backed data source with the Kafka connector's options and schema.

    Records are timestamped one second apart and assigned round-robin to partitions with widely
    spaced offsets. The ``behind`` option sets how many records each micro-batch leaves unread in
    the odd-numbered partitions, and ``stamps`` sets the ``timestampType`` of all records.
    """

    def get_topic_path(options):
        topic = options.get("subscribe") or options["topic"]
        return Path(options["kafka.bootstrap.servers"], topic)

    def load_partitions(options):
        lines = get_topic_path(options).read_text().split()
        partitions = {str(partition_id): [] for partition_id in range(N_PARTITIONS)}
        timestamp_type = int(options.get("stamps", 0))
        for n, line in enumerate(lines):
            (key, value, headers), partition_id = (
                pickle.loads(bytes.fromhex(line)),
                n % N_PARTITIONS,
            )
            metadata = (
                partition_id,
                1000 * partition_id + n // N_PARTITIONS,
                START + timedelta(seconds=n),
            )
            partitions[str(partition_id)].append(
                (key, value, "t", *metadata, timestamp_type, headers)
            )
        return partitions

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return (
                record
                for records in load_partitions(self.options).values()
                for record in records
            )

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options
            self.lags = options.get("behind", "0").split(",")

        def initialOffset(self):
            from_latest = self.options["startingOffsets"] == "latest"
            return {
                n: len(records) * from_latest
                for n, records in load_partitions(self.options).items()
            }

        def read(self, start):
            lag = int(self.lags.pop(0) if self.lags else 0)
            partitions = load_partitions(self.options)
            end = {
                n: len(records) - lag * (int(n) % 2)
                for n, records in partitions.items()
            }
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            partitions = load_partitions(self.options).items()
            return iter(
                [
                    record
                    for n, records in partitions
                    for record in records[start[n] : end[n]]
                ]
            )

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            with get_topic_path(self.options).open("a") as file:
                for row in rows:
                    headers = row.headers and [
                        (header.key, header.value) for header in row.headers
                    ]
                    print(pickle.dumps((row.key, row.value, headers)).hex(), file=file)
            return WriterCommitMessage()

    class FileBroker(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, "
                "headers array<struct<key: string, value: binary>>"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(FileBroker)
    return FileBroker.name()


@pytest.fixture
def send(spark, connector, tmp_path):
    def send_payloads(topic, *payloads):
        records_df = create_local_df(
            spark,
            [(None, payload, None) for payload in payloads],
            PUBLISHED_RECORD_SCHEMA,
        )
        KafkaTopic(str(tmp_path), topic, connector=connector).publish(
            records_df.coalesce(1), "sent"
        )

    return send_payloads


def test_publishes_orders_between_kafka_topics(spark, connector, send, tmp_path):
    send("raw", "+7,01000,42", "7;1000;42")
    source = KafkaFeed(str(tmp_path), "raw", connector=connector)
    target = KafkaTopic(str(tmp_path), "clean", connector=connector)
    quarantine_path = str(tmp_path / "quarantine")

    publish_orders(
        spark, source, target, quarantine_path, Run(str(tmp_path / "checkpoint"))
    )

    payload = '{"orderId":7,"orderTime":1000,"goodId":42}'
    assert collect_rows(target.published(spark)) == [
        ("7", payload, (("source_id", b"0"),))
    ]
    assert collect_rows(read_rows(spark, quarantine_path).select("payload")) == [
        ("7;1000;42",)
    ]


@pytest.mark.parametrize("lags", [[0], [6, 0]])
def test_drops_only_late_records_regardless_of_partition_lag(
    spark, connector, send, tmp_path, lags
):
    send("raw", *(f"7,{0 if n in (30, 71) else 1000 * n},{n}" for n in range(80)))
    main_path, *other_paths, late_path = (
        str(tmp_path / name) for name in ("main", "side", "invalid", "late")
    )
    options = {"behind": ",".join(map(str, lags))}
    source = KafkaFeed(
        str(tmp_path), "raw", "earliest", options, connector, N_PARTITIONS
    )
    completed_batches = []
    run = Run(
        str(tmp_path / "checkpoint"),
        every=timedelta(0),
        after_batch=completed_batches.append,
        until=lambda: len(completed_batches) == len(lags),
    )

    window_orders(spark, source, main_path, *other_paths, run, late_output=late_path)

    assert sorted(collect_rows(read_rows(spark, late_path).select("good_id"))) == [
        (30,),
        (71,),
    ]
    emitted_ids = collect_rows(
        read_rows(spark, main_path).select(F.explode("good_ids"))
    )
    # The slowest partition ends at record 72, so the window starting at record 70 stays open.
    assert sorted(emitted_ids) == [(n,) for n in range(70) if n != 30]


def test_broker_clock_preserves_backlog_order_and_arrival_times(
    spark, connector, send, tmp_path
):
    send("raw", *map(str, range(20)))
    source = KafkaFeed(
        str(tmp_path), "raw", "earliest", {"stamps": "1"}, connector, clock="broker"
    )
    output_path = str(tmp_path / "output")

    append_stream(
        line_stream(spark, source), output_path, Run(str(tmp_path / "checkpoint"))
    )

    lines_df = (
        spark.read.parquet(output_path)
        .orderBy(*LINE_ORDER)
        .select("line", "arrived_at")
    )
    assert collect_rows(lines_df) == [(str(n), at(n)) for n in range(20)]


def test_broker_clock_rejects_producer_timestamps_and_rate_limits(
    spark, connector, send, tmp_path
):
    send("raw", "stamped by its sender")
    source = KafkaFeed(str(tmp_path), "raw", connector=connector, clock="broker")

    with pytest.raises(SparkRuntimeException, match="LogAppendTime"):
        source.read(spark, TOPIC_RECORD_SCHEMA).collect()
    with pytest.raises(ValueError, match="maxOffsetsPerTrigger"):
        KafkaFeed("a:1", "raw", options={"maxOffsetsPerTrigger": "9"}, clock="broker")


def test_reads_kafka_topic_from_latest_offsets(spark, connector, send, tmp_path):
    send("raw", "old")
    records_df = topic_stream(
        spark, KafkaFeed(str(tmp_path), "raw", "latest", connector=connector)
    )
    payloads = []
    writer = records_df.select("payload").writeStream
    query = writer.foreachBatch(
        lambda batch_df, _: payloads.extend(collect_rows(batch_df))
    ).start()
    try:
        query.processAllAvailable()
        send("raw", "new")
        query.processAllAvailable()
    finally:
        query.stop()

    assert payloads == [("new",)]


def test_converts_kafka_cdc_events_to_changelog_messages(
    spark, connector, send, tmp_path
):
    update = {
        "seq": 5,
        "op": "u",
        "before": {"id": 1, "name": "Ann"},
        "after": {"id": 1},
    }
    send("changes", json.dumps(update), "{not an event", None, json.dumps(update))

    feed = KafkaFeed(str(tmp_path), "changes", connector=connector)
    messages_df = messages(feed.read(spark, USER_CHANGE_SCHEMA))

    assert sorted(collect_rows(messages_df.drop("arrived_at"))) == [
        (5, -1, 1, "Ann"),
        (5, 1, 1, None),
    ]


def test_from_latest_pins_starting_offsets_on_first_run(spark, tmp_path):
    source = MicroBatchFeed(tmp_path / "topic", TOPIC_RECORD_SCHEMA)
    output_path = str(tmp_path / "output")
    run = Run(str(tmp_path / "checkpoint"))

    def read_payloads(start_time):
        topic = FromLatest(source.feed, run.checkpoint, lambda: F.lit(start_time))
        append_stream(topic_stream(spark, topic).select("payload"), output_path, run)
        return sorted(
            payload for (payload,) in collect_rows(spark.read.parquet(output_path))
        )

    source.deliver([topic_record(5, "before"), topic_record(10, "at the instant")])
    assert read_payloads(start_time=at(10)) == ["at the instant"]

    lower_offset_record = topic_record(4, "lower offset", arrived_at=at(20))
    new_partition_record = topic_record(1, "new partition", partition=1)
    source.deliver(
        [lower_offset_record, new_partition_record, topic_record(30, "next")]
    )
    assert read_payloads(start_time=at(99)) == [
        "at the instant",
        "new partition",
        "next",
    ]
