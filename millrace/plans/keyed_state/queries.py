"""Queries over keyed state."""

from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import union_all
from millrace.functions.times import (
    MINUTE,
    SECOND,
    timestamp_literal,
    period_index,
    shift_timestamp,
)
from millrace.jobs import device_sums, fact_enrichment
from millrace.jobs.fact_buffers import TimedBuffer, process_facts
from millrace.operators.batch_logic import process_batched
from millrace.operators.transforms import connect
from millrace.plans.keyed_state.logic import AwaitOrder
from millrace.plans.replay import Replay
from millrace.sinks.folders import read_routed
from millrace.sources.archive import read_tables
from millrace.sources.feeds import LINE_ORDER, RECORD_ORDER
from millrace.sources.formats import BEHAVIOR, FACT, LINK, order_records, words
from millrace.storage import Location
from millrace.streaming.batches import Batch
from millrace.streaming.runs import Run

_WORD_FEEDS = ("left_words", "right_words")


def enrich_facts_stream(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Return the user messages emitted when a fact for the same user arrived within a minute."""
    replay = Replay(spark, archive, "fact_lines", "user_info", batches=batches)
    output_paths = replay.path("enriched"), replay.path("quarantine")
    fact_enrichment.enrich_facts(spark, *replay.sources, *output_paths, replay.run)
    return replay.read("enriched")


def enrich_facts_replay_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each fact's enrichment outcome: matched, answered, replaced or lost."""
    return fact_enrichment.compute_fact_outcomes(
        *read_tables(spark, archive, "fact_lines", "user_info")
    )


def keyed_timer_batches(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Buffer facts per user and flush each buffer one minute after its first fact."""
    replay = Replay(spark, archive, "fact_lines", batches=batches)
    logic = TimedBuffer(MINUTE)
    process_facts(spark, *replay.sources, replay.path("buffers"), replay.run, logic)
    return replay.read("buffers")


def link_order_timeout(
    spark: SparkSession, archive: str, batches: int = 1
) -> DataFrame:
    """Join each link to an order record within one minute of it, or mark it as timed out."""
    # A link depends only on records within a minute of it. Keying by order and period, with
    # records near a boundary replicated to both periods, spreads a hot key across many tasks.
    period = 10 * MINUTE
    period_bounds = [
        period_index(shift_timestamp("arrived_at", offset), period)
        for offset in (-MINUTE, MINUTE)
    ]

    def match_links(batch: Batch) -> DataFrame:
        connected_df = connect(
            order=batch["orders"].withColumn(
                "period", F.explode(F.sequence(*period_bounds))
            ),
            link=batch["links"].withColumn(
                "period", period_index("arrived_at", period)
            ),
        )
        sort_cols = ["arrived_at", "side_rank", "id"]
        result_df = process_batched(
            connected_df, ["order_id", "period"], sort_cols, AwaitOrder(MINUTE), batch
        )
        return result_df.select(
            "line_id", "order_id", "status", "record_id", "order_name", "emitted_at"
        )

    replay = Replay(spark, archive, "order_info", "link_lines", batches=batches)
    orders_df = order_records(replay.stream("order_info"))
    links_df = LINK.valid(replay.stream("link_lines"))
    inputs = {
        "orders": orders_df.selectExpr(
            "order_id", "arrived_at", "record_id AS id", "order_name"
        ),
        "links": links_df.selectExpr("order_id", "arrived_at", "line_id AS id"),
    }
    return replay.emitted(inputs, match_links, aligned=True)
