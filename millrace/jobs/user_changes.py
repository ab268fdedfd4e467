"""CDC jobs for the user changelog: change messages, a replica, a name history and an audit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import parse_local_timestamp
from millrace.operators.changes import net
from millrace.operators.graphs import follow_chains
from millrace.operators.joins import as_of_join
from millrace.operators.running import running_sum
from millrace.operators.timeline import Timeline, total, next_value
from millrace.sinks.folders import append_rows, append_text
from millrace.sinks.keyed_tables import RollupTable, multiset_table
from millrace.sinks.printing import format_change_message
from millrace.sources.changelog import (
    ADDING_OPS,
    MESSAGE_ORDER,
    RETRACTING_OPS,
    SNAPSHOT_OP,
    deduplicate_changes,
    messages,
    to_messages,
)
from millrace.sources.feeds import USER_CHANGE_SCHEMA, Source, as_feed, change_stream
from millrace.sources.formats import BEHAVIOR, SHOP_ZONE
from millrace.storage import saved
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run


def write_messages(
    spark: SparkSession,
    source: Source,
    output: str,
    run: Run,
    server_zone: str = SHOP_ZONE,
) -> None:
    """Write add and retract messages, parsing the database's local time in ``server_zone``."""

    def process_batch(batch: Batch) -> None:
        messages_df = to_messages(deduplicate_changes(batch.rows, batch)).select(
            "change_id",
            "diff",
            "id",
            "name",
            F.col("arrived_at").alias("proctime"),
            parse_local_timestamp("changed_local", server_zone).alias("changed_at"),
        )
        append_rows(messages_df, output, batch.tag)

    run_batches(change_stream(spark, source), process_batch, run)


def print_messages(
    spark: SparkSession,
    source: Source,
    label: str,
    text_output: str,
    index: str,
    run: Run,
) -> None:
    """Format each message with ``label`` and write it to text files.

    Names may contain newlines, so each entry is also written to ``index`` with its message key.
    """

    def process_batch(batch: Batch) -> None:
        text = format_change_message(label, "id", "name").alias("printed")
        formatted_df = batch.cache(
            messages(batch.rows, batch).select("change_id", "diff", text)
        )
        append_text(formatted_df.select("printed"), text_output, batch.tag)
        append_rows(formatted_df, index, batch.tag)

    run_batches(change_stream(spark, source).drop("changed_local"), process_batch, run)


def replicate_users(
    spark: SparkSession, source: Source, replica: str, run: Run
) -> None:
    """Load the initial snapshot and merge in all changes. Snapshot rows may arrive in any batch."""
    table = _replica_table(spark, replica)
    is_snapshot = F.col("op") == SNAPSHOT_OP
    columns = ["id", "name", "diff"]

    def process_batch(batch: Batch) -> None:
        messages_df = batch.cache(to_messages(deduplicate_changes(batch.rows, batch)))
        if not (snapshot_df := messages_df.filter(is_snapshot)).isEmpty():
            table.add(net(snapshot_df.select(columns)), f"{batch.tag}-initial")
        table.add(net(messages_df.filter(~is_snapshot).select(columns)), batch.tag)

    run_batches(change_stream(spark, source).drop("changed_local"), process_batch, run)


def read_replica(spark: SparkSession, location: str) -> DataFrame:
    """Read the current users. The table has no primary key, so ``copies`` counts identical rows."""
    return (
        _replica_table(spark, location)
        .read()
        .filter("diff > 0")
        .withColumnRenamed("diff", "copies")
    )


def build_name_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history: an add opens a version and the id's next message closes it."""
    messages_df = saved(messages(changes).filter("id IS NOT NULL"))
    versions = Timeline.of(messages_df, ["id"], MESSAGE_ORDER).scan(
        version=total(F.expr("int(diff > 0)")), valid_to=next_value("arrived_at")
    )
    return versions.rows.filter("diff > 0").selectExpr(
        "change_id", "id", "name", "version", "arrived_at AS valid_from", "valid_to"
    )


def write_name_history(spark: SparkSession, source: Source, output: str) -> None:
    """Write the name history of the full changelog as a new Parquet table."""
    build_name_history(as_feed(source).read(spark, USER_CHANGE_SCHEMA)).write.parquet(
        output
    )


def with_user_at_arrival(behavior: DataFrame, changes: DataFrame) -> DataFrame:
    """Enrich each decodable behavior record with its user's state as of the record's arrival."""
    records = saved(BEHAVIOR.decode(behavior).select("record_id", "id", "arrived_at"))
    messages_df = saved(messages(changes))
    joined_df = as_of_join(
        records, messages_df, ["id"], ["arrived_at"], ["change_id", "diff"]
    )
    return joined_df.selectExpr(
        "record_id",
        "id",
        "if(match IS NULL, 'unknown', if(match.diff = 1, 'present', 'removed')) AS user_state",
        "if(match.diff = 1, match.name, NULL) AS user_name",
        "match.change_id",
    )


def audit_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that would corrupt a retract stream, with one row per ``problem``."""
    deduped_df = saved(deduplicate_changes(changes.drop("changed_local")))
    change_checks = {
        "missing_old_row": F.col("op").isin(*RETRACTING_OPS)
        & F.col("old_row").isNull(),
        "missing_new_row": F.col("op").isin(*ADDING_OPS) & F.col("new_row").isNull(),
    }
    messages_df = running_sum(
        to_messages(deduped_df), ["id", "name"], MESSAGE_ORDER, F.col("diff"), "balance"
    )
    message_checks = {
        "null_id": F.col("id").isNull(),
        "retract_of_absent_row": F.expr("diff < 0 AND balance - diff <= 0"),
        "add_of_present_row": F.expr("diff > 0 AND balance - diff > 0"),
    }
    return _find_violations(deduped_df, change_checks).unionByName(
        _find_violations(messages_df, message_checks).distinct()
    )


def build_id_lineage(changes: DataFrame) -> DataFrame:
    """Return each update that changed a user's id, with the final id after all later changes."""
    id_changes_df = deduplicate_changes(
        changes.filter("op = 'u' AND old_row.id != new_row.id")
    ).selectExpr(
        "change_id", "arrived_at", "old_row.id AS old_id", "new_row.id AS new_id"
    )
    successors_df = id_changes_df.selectExpr(
        "old_id AS new_id", "arrived_at", "change_id"
    )
    order_cols = ["arrived_at", "change_id"]
    joined_df = as_of_join(
        id_changes_df,
        successors_df,
        ["new_id"],
        order_cols,
        forward=True,
        inclusive=False,
    )
    edges_df = joined_df.selectExpr(
        "change_id AS step",
        "match.change_id AS next",
        "new_id AS value",
        "old_id",
        "new_id",
    )
    return follow_chains(edges_df).selectExpr(
        "step AS change_id",
        "old_id",
        "new_id",
        "value AS final_id",
        "length AS n_moves",
    )


def _replica_table(spark: SparkSession, location: str) -> RollupTable:
    return multiset_table(spark, location, "id bigint, name string, diff bigint")


def _find_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return df.select("change_id", F.explode(violations).alias("problem"), "op")
