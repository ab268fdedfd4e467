"""Jobs that read plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import character_at
from millrace.operators.running import running_count
from millrace.operators.transforms import with_processing_time
from millrace.sinks.folders import append_rows
from millrace.sources.delimited import LineFormat
from millrace.sources.files import read_text, stream_text
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run, append_stream


def parse_line_folder(
    spark: SparkSession, folder: str, line_format: LineFormat, output: str, run: Run
) -> None:
    """Stream lines from a folder and append each with its parsed fields (null if it is invalid)."""
    append_stream(
        line_format.parse(stream_text(spark, folder)).drop("error"), output, run
    )


def capture_lines(spark: SparkSession, folder: str, feed: str, run: Run) -> None:
    """Incrementally ingest a folder of text files into a line feed that other jobs can read.

    Lines get an arrival timestamp and are numbered by file modification time, then by position
    within the file.
    """
    lines = with_processing_time(stream_text(spark, folder), "arrived_at").selectExpr(
        "*",
        "_metadata.file_modification_time AS written_at",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
    )

    def process_batch(batch: Batch) -> None:
        # A single task reads each block sequentially, so this id preserves line order within it.
        indexed_df = batch.rows.withColumn("place", F.monotonically_increasing_id())
        order_cols = ["written_at", "file", "block", "place"]
        numbered_df = running_count(indexed_df, [], order_cols, "line_id", batch)
        append_rows(
            numbered_df.select("line_id", "arrived_at", "line"), feed, batch.tag
        )

    run_batches(lines, process_batch, run)


def count_lines_by_character(
    spark: SparkSession, path: str, index: int = 1
) -> DataFrame:
    """Count lines and characters in text files, grouped by each line's character at ``index``."""
    return (
        read_text(spark, path)
        .groupBy(character_at("line", index).alias("char_key"))
        .agg(F.count("*").alias("n_lines"), F.sum(F.length("line")).alias("n_chars"))
    )
