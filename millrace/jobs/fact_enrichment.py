"""Match facts to user changes that arrive shortly before or after them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.expiring import DEFAULT_TTL, match_slots
from millrace.operators.transforms import connect
from millrace.sinks.folders import append_rows
from millrace.sources.changelog import messages
from millrace.sources.feeds import Source, change_stream, line_stream
from millrace.sources.formats import FACT
from millrace.storage import saved
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run
from millrace.streaming.state import State

_ORDER_COLUMNS = ("arrived_at", "side_rank", "cause_id", "diff")


def enrich_facts(
    spark: SparkSession,
    facts: Source,
    users: Source,
    output: str,
    quarantine: str,
    run: Run,
    ttl: timedelta = DEFAULT_TTL,
) -> None:
    """Emit a changelog message when it and a fact for its user arrive less than ``ttl`` apart.

    An incoming fact emits the user's stored message, or is buffered if there is none. An incoming
    message is emitted if a fact is buffered, and stored otherwise. ``cause`` and ``cause_id``
    identify the triggering record, and ``diff`` distinguishes retractions from additions.
    """
    inputs = {
        "facts": FACT.parse(line_stream(spark, facts)),
        "users": change_stream(spark, users).drop("changed_local"),
    }

    def process_batch(batch: Batch) -> None:
        append_rows(FACT.refused(batch["facts"]), quarantine, batch.tag)
        combined_df = _connect_inputs(
            FACT.accepted(batch["facts"]), messages(batch["users"], batch)
        )
        append_rows(
            _compute_emissions(batch.cache(combined_df), ttl, batch), output, batch.tag
        )

    run_batches(inputs, process_batch, run, aligned=True)


def compute_fact_outcomes(
    facts: DataFrame, users: DataFrame, ttl: timedelta = DEFAULT_TTL
) -> DataFrame:
    """Replay the raw tables and classify the outcome of each valid fact.

    A fact is ``matched`` on arrival, ``answered`` by ``n_answers`` later messages, ``replaced`` by
    the next fact while buffered, or ``lost`` if its TTL expires without a match.
    """
    combined_df = saved(
        _connect_inputs(FACT.valid(facts), messages(users)).drop("name")
    )
    matched_df = match_slots(combined_df, ["id"], _ORDER_COLUMNS, ["cause_id"], ttl)
    # Each record yields an event for itself if it is a fact, and for any buffered fact it affects.
    events_df = matched_df.selectExpr(
        "id",
        """inline(array(
            struct(if(side = 'fact', cause_id, partner.cause_id) AS line_id,
                   if(side = 'fact', nvl2(partner, 'matched', 'stored'), 'answered') AS event),
            struct(if(side = 'fact', replaced.cause_id, NULL) AS line_id, 'replaced' AS event)
        ))""",
    )
    event_counts = {
        event: F.count_if(F.col("event") == event)
        for event in ("matched", "answered", "replaced")
    }
    outcomes = [F.when(count > 0, event) for event, count in event_counts.items()]
    return (
        events_df.filter("line_id IS NOT NULL")
        .groupBy("line_id", "id")
        .agg(
            event_counts["answered"].alias("n_answers"),
            F.coalesce(*outcomes, F.lit("lost")).alias("outcome"),
        )
    )


def _connect_inputs(facts: DataFrame, user_messages: DataFrame) -> DataFrame:
    return connect(
        user=user_messages.withColumnRenamed("change_id", "cause_id"),
        fact=facts.selectExpr("line_id AS cause_id", "arrived_at", "id"),
    )


def _compute_emissions(
    combined_df: DataFrame, ttl: timedelta, state: State
) -> DataFrame:
    value_cols = ["name", "arrived_at", "diff"]
    return (
        match_slots(combined_df, ["id"], _ORDER_COLUMNS, value_cols, ttl, state)
        .filter("partner IS NOT NULL")
        .withColumn(
            "sent",
            F.expr(f"if(side = 'fact', partner, struct({', '.join(value_cols)}))"),
        )
        .selectExpr(
            "if(side = 'fact', 'fact', if(diff > 0, 'add', 'retract')) AS cause",
            "cause_id",
            "id",
            "sent.name",
            "sent.arrived_at AS proctime",
            "sent.diff",
        )
    )
