"""Unbounded joins of user-order links with the user changelog and the order records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import (
    CHANGED_AT,
    current_rows,
    effective_changes,
    join_changes,
    net,
)
from millrace.operators.running import with_totals
from millrace.operators.skew import Salt, salted_join
from millrace.sinks.folders import append_rows
from millrace.sinks.keyed_tables import UpsertTable
from millrace.sources.changelog import messages
from millrace.sources.feeds import Source, change_stream, line_stream, topic_stream
from millrace.sources.formats import LINK, order_records
from millrace.storage import saved
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run

JOINED_COLUMNS = ("user_id", "order_id", "name", "order_name")


def maintain_join(
    spark: SparkSession,
    links: Source,
    users: Source,
    orders: Source,
    output: str,
    quarantine: str,
    run: Run,
    *,
    full_history: bool = False,
) -> None:
    """Write the join result as a changelog of add and retract messages as input arrives.

    Each message is a joined row plus ``diff``, the signed change in that row's count. By
    default, each batch writes its net changes to the join against the current users. With
    ``full_history``, changes are emitted per ``changed_at`` timestamp, and a user row with more
    retracts than adds has a negative count.
    """

    def process_batch(batch: Batch) -> None:
        append_rows(LINK.refused(batch["links"]), quarantine, batch.tag)
        append_rows(_join_changes(batch, full_history), output, batch.tag)

    run_batches(_read_input_streams(spark, links, users, orders), process_batch, run)


def orders_per_name_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the upsert table maintained by ``count_orders_per_name``."""
    return UpsertTable(
        spark, location, "name string, n_rows bigint, n_orders bigint", ["name"]
    )


def count_orders_per_name(
    spark: SparkSession,
    links: Source,
    users: Source,
    orders: Source,
    target: str,
    run: Run,
) -> None:
    """Maintain joined row and distinct order counts per user name, applying renames and deletes."""
    table = orders_per_name_table(spark, target)
    table.create_if_absent()

    def process_batch(batch: Batch) -> None:
        changes = _join_changes(batch, full_history=False).filter("name IS NOT NULL")
        order_deltas_df = net(changes.select("name", "order_id", "diff"))
        # A name's distinct order count changes only when an order's row count moves from or to zero.
        order_totals_df = with_totals(
            order_deltas_df, ["diff"], "rows_per_order", batch
        )
        name_deltas_df = order_totals_df.groupBy("name").agg(
            F.expr("sum(diff) AS rows"),
            F.expr("sum(int(diff_total > 0) - int(diff_total - diff > 0)) AS orders"),
        )
        name_totals_df = with_totals(
            name_deltas_df, ["rows", "orders"], "totals_per_name", batch
        )
        counts_df = name_totals_df.selectExpr(
            "name", "rows_total AS n_rows", "orders_total AS n_orders"
        )
        table.upsert(counts_df, batch.tag, delete_if=F.col("n_rows") == 0)

    run_batches(_read_input_streams(spark, links, users, orders), process_batch, run)


def join_current_state(
    links: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the current join result from the full raw tables, with each user row's ``copies``."""
    current_users_df = current_rows(
        messages(users).selectExpr("id AS user_id", "name", "diff")
    )
    return (
        LINK.valid(links)
        .join(current_users_df, "user_id")
        .join(order_records(orders), "order_id")
        .select(
            "line_id",
            "record_id",
            "name",
            "user_id",
            "order_id",
            "order_name",
            "copies",
        )
    )


def find_unmatched_links(
    links: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the valid links with no match in the join, with the state of their user and order."""
    user_states_df = (
        messages(users)
        .groupBy(F.col("id").alias("user_id"), "name")
        .agg(F.sum("diff").alias("copies"))
        .groupBy("user_id")
        .agg(F.expr("if(max(copies) > 0, 'present', 'removed') AS user_state"))
    )
    order_states_df = order_records(orders).selectExpr(
        "order_id", "'present' AS order_state"
    )
    joined_df = valid_df = saved(LINK.valid(links).drop("arrived_at"))
    for join_key, states_df in {
        "user_id": user_states_df,
        "order_id": order_states_df.distinct(),
    }.items():
        joined_df = salted_join(
            joined_df, states_df, [join_key], Salt.fit([join_key], valid_df), "left"
        )
    return (
        joined_df.fillna("unknown", ["user_state", "order_state"])
        .filter("user_state != 'present' OR order_state != 'present'")
        .select("line_id", "user_id", "order_id", "user_state", "order_state")
    )


def _read_input_streams(
    spark: SparkSession, links: Source, users: Source, orders: Source
) -> Mapping[str, DataFrame]:
    return {
        "links": LINK.parse(line_stream(spark, links)),
        "users": change_stream(spark, users).drop("changed_local"),
        "orders": order_records(topic_stream(spark, orders)).drop(
            "record_id", "rowtime"
        ),
    }


def _join_changes(batch: Batch, full_history: bool) -> DataFrame:
    time_exprs = [f"arrived_at AS {CHANGED_AT}"] if full_history else []
    links = LINK.accepted(batch["links"]).selectExpr("user_id", "order_id", *time_exprs)
    users = messages(batch["users"], batch).selectExpr(
        "id AS user_id", "name", "diff", *time_exprs
    )
    orders = batch["orders"].selectExpr("order_id", "order_name", *time_exprs)
    if not full_history:
        users = effective_changes(users, "user_balances", batch)
    joined_df = join_changes(links, {"user_id": users, "order_id": orders}, batch)
    return joined_df.select(
        *([CHANGED_AT] if full_history else []), *JOINED_COLUMNS, "diff"
    )
