"""Publish rows as keyed JSON records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, to_column
from millrace.functions.headers import HEADERS_TYPE
from millrace.sinks.folders import append_rows, read_rows
from millrace.sources.topics import KafkaFeed

PUBLISHED_RECORD_SCHEMA = f"record_key string, payload string, headers {HEADERS_TYPE}"


def to_json_records(
    df: DataFrame,
    key: ColumnOrName,
    fields: Mapping[str, ColumnOrName],
    headers: Column | None = None,
) -> DataFrame:
    """Serialize each row to a record with a compact JSON payload of ``fields``, in order."""
    payload = F.struct(
        *(to_column(value).alias(name) for name, value in fields.items())
    )
    return df.select(
        to_column(key).cast("string").alias("record_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        (F.lit(None) if headers is None else headers)
        .cast(HEADERS_TYPE)
        .alias("headers"),
    )


class Topic(Protocol):
    """A sink for records."""

    def publish(self, records: DataFrame, tag: str) -> None:
        """Publish one batch of records."""

    def published(self, spark: SparkSession) -> DataFrame:
        """Return all records in the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic. Each batch is written exactly once."""

    location: str

    def publish(self, records: DataFrame, tag: str) -> None:
        append_rows(records, self.location, tag)

    def published(self, spark: SparkSession) -> DataFrame:
        return read_rows(spark, self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka sink. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    brokers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, records: DataFrame, tag: str) -> None:
        kafka_df = records.selectExpr(
            "binary(record_key) AS key",
            "binary(payload) AS value",
            "CAST(headers AS array<struct<key: string, value: binary>>) AS headers",
        )
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.options,
        }
        kafka_df.write.format(self.connector).mode("append").save(**options)

    def published(self, spark: SparkSession) -> DataFrame:
        feed = KafkaFeed(
            self.brokers, self.topic, options=self.options, connector=self.connector
        )
        return feed.read(spark, PUBLISHED_RECORD_SCHEMA)
