"""Queries that join feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import HOUR, MILLISECOND, MINUTE, elapsed_units
from millrace.jobs import stream_sql, time_joins, user_changes, user_orders
from millrace.operators.joins import interval_join
from millrace.operators.windows import cogroup_windows
from millrace.plans.replay import Replay
from millrace.sources.archive import read_table, read_tables
from millrace.sources.changelog import messages
from millrace.sources.formats import FACT, LINK, ORDER_RECORD, order_records
from millrace.streaming.batches import Batch

_JOIN_FEEDS = ("link_lines", "user_info", "order_info")

_LINKS_WITH_ORDERS_SQL = """
    SELECT l.line_id, o.record_id, l.userId AS user_id, l.orderId AS order_id,
           o.orderName AS order_name
    FROM link_stream l JOIN order_stream o ON l.orderId = o.id
"""
_COUNTS_PER_ORDER_SQL = """
    SELECT order_id, count(line_id) AS n_links, count(record_id) AS n_records
    FROM (SELECT orderId AS order_id, line_id, NULL AS record_id FROM link_stream
          UNION ALL
          SELECT id, NULL, record_id FROM order_stream WHERE id IS NOT NULL)
    GROUP BY order_id
"""


def user_order_join_batch(spark: SparkSession, archive: str) -> DataFrame:
    """Join links, current users and order records in a single batch run."""
    return user_orders.join_current_state(*read_tables(spark, archive, *_JOIN_FEEDS))


def unmatched_links(spark: SparkSession, archive: str) -> DataFrame:
    """Return the links dropped by the join and whether their user or order is missing."""
    return user_orders.find_unmatched_links(*read_tables(spark, archive, *_JOIN_FEEDS))


def orders_per_name_upsert(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Upsert the counts of joined rows and distinct orders per user name and return the table."""
    replay = Replay(spark, archive, *_JOIN_FEEDS, batches=batches)
    target_path = replay.path("counts")
    user_orders.count_orders_per_name(spark, *replay.sources, target_path, replay.run)
    return user_orders.orders_per_name_table(spark, target_path).read()


def stream_view_sql(
    spark: SparkSession,
    archive: str,
    batches: int = 1,
    statement: str = _LINKS_WITH_ORDERS_SQL,
) -> DataFrame:
    """Run SQL over the ``link_stream`` and ``order_stream`` views, joining them by default."""
    replay = Replay(spark, archive, "link_lines", "order_info", batches=batches)
    return replay.appended(
        stream_sql.run_streaming_sql(spark, _build_views(replay), statement)
    )


def daily_window_join(spark: SparkSession, archive: str, batches: int = 1) -> DataFrame:
    """Join each user message to that user's facts from the same UTC day."""
    joined_df = _run_time_joins(spark, archive, batches, "window_output")
    return joined_df.select(
        "change_id", "diff", "line_id", "id", "window_start", "name", "payload"
    )


def interval_join_facts_changes(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Join each user message to that user's facts up to an hour before or after it."""
    joined_df = _run_time_joins(spark, archive, batches, "interval_output")
    joined_at = "greatest(changed_at, fact_at) AS joined_at"
    return joined_df.selectExpr(
        "change_id", "diff", "line_id", "id", "name", "payload", joined_at
    )


def interval_join_links_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Join each link to its order's records with an event time within an hour of its arrival."""
    links_df = LINK.valid(read_table(spark, archive, "link_lines"))
    orders_df = order_records(read_table(spark, archive, "order_info")).drop(
        "arrived_at"
    )
    time_cols = ("arrived_at", "rowtime")
    gap_ms = elapsed_units(*time_cols, MILLISECOND).alias("gap_ms")
    output_cols = ["line_id", "record_id", "user_id", "order_id", "order_name", gap_ms]
    return interval_join(
        links_df, orders_df, ["order_id"], time_cols, -HOUR, HOUR, output_cols
    )


def cogroup_facts_and_changes(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Cogroup each user's messages and facts by two-minute window."""

    def cogroup_batch(batch: Batch) -> DataFrame:
        messages_df = messages(batch["users"], batch).filter("id IS NOT NULL")
        return cogroup_windows(
            messages_df.select("id", "arrived_at", "change_id", "diff", "name"),
            batch["facts"].select("id", "arrived_at", "line_id", "payload"),
            ["id"],
            2 * MINUTE,
            batch,
        ).selectExpr(
            "id",
            "window_start",
            "left.name names",
            "left.diff diffs",
            "right.payload payloads",
        )

    replay = Replay(spark, archive, "user_info", "fact_lines", batches=batches)
    inputs = {
        "users": replay.stream("user_info"),
        "facts": FACT.valid(replay.stream("fact_lines")),
    }
    return replay.emitted(inputs, cogroup_batch)


def behavior_with_user_as_of(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each behavior record with the user's name as of the record's arrival."""
    return user_changes.with_user_at_arrival(
        read_table(spark, archive, "user_behavior"),
        read_table(spark, archive, "user_info"),
    )


def _join_messages(
    spark: SparkSession, archive: str, batches: int, **options: bool
) -> DataFrame:
    replay = Replay(spark, archive, *_JOIN_FEEDS, batches=batches)
    output_paths = replay.path("messages"), replay.path("quarantine")
    user_orders.maintain_join(
        spark, *replay.sources, *output_paths, replay.run, **options
    )
    return replay.read("messages")


def _build_views(replay: Replay) -> list[stream_sql.View]:
    link_source, order_source = replay.sources
    return [
        stream_sql.View(
            "link_stream", link_source, LINK, ["line_id", "userId", "orderId"]
        ),
        stream_sql.View(
            "order_stream", order_source, ORDER_RECORD, ["record_id", "orderName", "id"]
        ),
    ]


def _run_time_joins(
    spark: SparkSession, archive: str, batches: int, output_name: str
) -> DataFrame:
    replay = Replay(spark, archive, "fact_lines", "user_info", batches=batches)
    output_paths = {
        "quarantine": replay.path("quarantine"),
        output_name: replay.path("pairs"),
    }
    time_joins.join_in_time(spark, *replay.sources, run=replay.run, **output_paths)
    return replay.read("pairs")
