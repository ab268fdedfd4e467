"""Queries that process each row independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.functions.times import SECOND, elapsed_units, parse_local_timestamp
from millrace.jobs.order_exports import route_orders
from millrace.jobs.order_windows import SIDE_OUTPUT_ORDER_ID
from millrace.operators.transforms import flat_map_rows, map_rows, with_processing_time
from millrace.plans.replay import Replay
from millrace.sinks.folders import read_routed
from millrace.sources.archive import read_table
from millrace.sources.changelog import messages
from millrace.sources.formats import BEHAVIOR, ORDER_LINE, SHOP_ZONE, parsed_order_lines
from millrace.storage import work_folder


def parse_order_lines(
    spark: SparkSession, archive: str, quarantine_path: str | None = None
) -> DataFrame:
    """Parse each order line into fields or an error. Write rejects to ``quarantine_path``."""
    parsed_df = parsed_order_lines(read_table(spark, archive, "order_feed"))
    ORDER_LINE.refused(parsed_df).write.parquet(
        quarantine_path or work_folder(spark, "quarantine").path
    )
    return parsed_df.select("record_id", *ORDER_LINE.fields, "error")


def route_orders_to_side_output(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return each valid order line with its route; one order ID goes to the side output."""
    replay = Replay(spark, archive, "order_feed", batches=batches)
    main_path = replay.path("main")
    side_path = replay.path("side")
    is_side_output = F.col("order_id") == SIDE_OUTPUT_ORDER_ID
    route_orders(
        spark, replay["order_feed"], is_side_output, main_path, side_path, replay.run
    )
    return read_routed(spark, main_path, side_path).select(
        "record_id", "route", *ORDER_LINE.fields
    )


def behavior_append_stream(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Decode behaviour records and write their fields as an append-only stream."""
    replay = Replay(spark, archive, "user_behavior", batches=batches)
    return replay.appended(
        BEHAVIOR.decode(replay.stream("user_behavior")).select(*BEHAVIOR.fields)
    )


def stamp_processing_time(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Add the wall-clock processing time to each user message."""
    replay = Replay(spark, archive, "user_info", batches=batches)
    timestamped_df = with_processing_time(replay.stream("user_info"))
    columns = ["change_id", "diff", "id", "name", "proctime"]
    return replay.emitted(
        timestamped_df, lambda batch: messages(batch.rows, batch).select(columns)
    )


def map_with_user_function(spark: SparkSession, archive: str) -> DataFrame:
    """Key each behaviour record by user, with the app's timestamp as its event time."""
    return map_rows(
        BEHAVIOR.decode(read_table(spark, archive, "user_behavior")),
        key=lambda row: F.coalesce(row["id"].cast("string"), row["record_key"]),
        event_time=lambda row: parse_local_timestamp(row["aptime"], SHOP_ZONE),
        result=lambda row, key, event_time: [
            row["record_id"].alias("record_id"),
            key.alias("row_key"),
            event_time.alias("app_time"),
            elapsed_units(event_time, row["rowtime"], SECOND).alias("gap_seconds"),
        ],
    )


def flat_map_with_user_function(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Emit one row with a count of 1 for each token in the ``right_words`` stream."""

    def tokenize_row(row: Column) -> Column:
        return F.transform(
            tokens(row["line"]),
            lambda word, pos: F.struct(
                row["line_id"].alias("line_id"),
                pos.alias("pos"),
                word.alias("word"),
                F.lit(1).alias("n"),
            ),
        )

    replay = Replay(spark, archive, "right_words", batches=batches)
    return replay.appended(flat_map_rows(replay.stream("right_words"), tokenize_row))
