"""Read the shop's feed archive, a folder with one Parquet table per feed."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.feeds import (
    LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    USER_CHANGE_SCHEMA,
    ParquetFeed,
)

SCHEMAS = {
    "user_behavior": TOPIC_RECORD_SCHEMA,
    "order_info": TOPIC_RECORD_SCHEMA,
    "order_feed": TOPIC_RECORD_SCHEMA,
    "user_info": USER_CHANGE_SCHEMA,
    "link_lines": LINE_SCHEMA,
    "fact_lines": LINE_SCHEMA,
    "left_words": LINE_SCHEMA,
    "right_words": LINE_SCHEMA,
    "left_times": LINE_SCHEMA,
    "right_times": LINE_SCHEMA,
    "user_directory": "name string, id bigint",
}


def get_archive_feed(archive_dir: str, name: str) -> ParquetFeed:
    """Return an archived table as a feed."""
    return ParquetFeed(f"{archive_dir}/{name}.parquet")


def read_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return get_archive_feed(archive_dir, name).read(spark, SCHEMAS[name])


def read_tables(spark: SparkSession, archive_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple archived tables in the given order."""
    return [read_table(spark, archive_dir, name) for name in names]
