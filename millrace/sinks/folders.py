"""Append-only sinks. Each batch is committed atomically as one subdirectory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.storage import Location


def append_rows(rows: DataFrame, location: str, tag: str) -> None:
    """Append a batch to a directory of Parquet files."""
    _batch_folder(rows, location, tag).store_once(rows)


def append_text(df: DataFrame, location: str, tag: str) -> None:
    """Append a batch with a single string column to a directory of text files."""
    batch_dir = _batch_folder(df, location, tag)
    batch_dir.create_once(lambda staging_dir: df.write.text(staging_dir.path))


def append_routed(rows: DataFrame, main_path: str, side_path: str, tag: str) -> None:
    """Append each row to the main or side output based on its ``route`` column."""
    rows.persist()
    try:
        append_rows(rows.filter("route = 'main'"), main_path, tag)
        append_rows(rows.filter("route = 'side'"), side_path, tag)
    finally:
        rows.unpersist()


def read_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows appended so far."""
    return spark.read.parquet(location).drop("batch")


def read_routed(spark: SparkSession, main_path: str, side_path: str) -> DataFrame:
    """Union the main and side outputs, setting ``route`` to the output each row was read from."""
    return union_all(
        read_rows(spark, location).withColumn("route", F.lit(route))
        for route, location in {"main": main_path, "side": side_path}.items()
    )


def _batch_folder(rows: DataFrame, location: str, tag: str) -> Location:
    return Location(rows.sparkSession, location) / f"batch={tag}"
