"""Convert a database changelog (CDC) to add and retract messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millrace.streaming.state import BOUNDED, State

# Within a change, the retract (-1) sorts before the add (+1).
MESSAGE_ORDER = ("arrived_at", "change_id", "diff")

# Operation codes: r is a snapshot row, c an insert, u an update and d a delete.
SNAPSHOT_OP = "r"
RETRACTING_OPS = ("u", "d")
ADDING_OPS = ("r", "c", "u")


def deduplicate_changes(changes: DataFrame, state: State = BOUNDED) -> DataFrame:
    """Deduplicate by ``change_id``, keeping the first arrival however late a duplicate arrives.

    IDs are dense log positions, so those seen in earlier batches are tracked in a bitmap.
    Streaming DataFrames use Spark's built-in state store instead.
    """
    if changes.isStreaming:
        return changes.dropDuplicates(["change_id"])
    agg_exprs = [
        (F.min if name == "arrived_at" else F.first)(name).alias(name)
        for name in changes.drop("change_id").columns
    ]
    deduped_df = changes.groupBy("change_id").agg(*agg_exprs).select(*changes.columns)
    seen_ids = state.table(
        "seen_changes", "_word bigint, _bits bigint", merge={"_bits": F.bit_or}
    )
    if seen_ids is None:
        return deduped_df
    indexed_df = deduped_df.selectExpr(
        "*", "change_id >> 6 AS _word", "1L << int(change_id & 63) AS _bit"
    )
    if not state.final:
        bitmap_df = (
            state.cache(indexed_df)
            .groupBy("_word")
            .agg(F.bit_or("_bit").alias("_bits"))
        )
        seen_ids.add(bitmap_df, state.tag)
    seen_df = seen_ids.lookup(indexed_df, before=state.tag)
    if seen_df is not None:
        indexed_df = indexed_df.join(seen_df, "_word", "left").filter(
            "nvl(_bits & _bit, 0) = 0"
        )
    return indexed_df.select(*changes.columns)


def to_messages(changes: DataFrame) -> DataFrame:
    """Explode each change's before and after images into ``diff`` and the row's fields.

    An update emits a retract for the old row and an add for the new one. Null images and
    unknown operations emit no message.
    """
    images = [
        F.struct(
            F.lit(diff).alias("diff"),
            F.when(F.col("op").isin(*ops), F.col(row)).alias("row"),
        )
        for diff, ops, row in (
            (-1, RETRACTING_OPS, "old_row"),
            (1, ADDING_OPS, "new_row"),
        )
    ]
    meta_cols = changes.drop("old_row", "new_row").columns
    exploded_df = changes.select(*meta_cols, F.inline(F.array(*images))).filter(
        "row IS NOT NULL"
    )
    return exploded_df.select(*meta_cols, "diff", "row.*")


def messages(changes: DataFrame, state: State = BOUNDED) -> DataFrame:
    """Return the retract stream: ``change_id``, ``arrived_at``, ``diff`` and the row's fields."""
    return to_messages(deduplicate_changes(changes.drop("changed_local"), state)).drop(
        "op"
    )


def decode_change_events(records: DataFrame, row_type: DataType) -> DataFrame:
    """Decode topic records, each containing one JSON change event, into a changelog.

    An event has the log position ``seq``, ``op``, the ``before`` and ``after`` images, and
    optionally the database's local time in ``changed_local``. Non-event records are skipped.
    """
    row_ddl = row_type.simpleString()
    schema = f"seq bigint, op string, before {row_ddl}, after {row_ddl}, changed_local string"
    events_df = records.select(
        "arrived_at", F.inline(F.array(F.from_json("payload", schema)))
    )
    return events_df.filter("seq IS NOT NULL AND op IS NOT NULL").selectExpr(
        "seq AS change_id",
        "arrived_at",
        "op",
        "before AS old_row",
        "after AS new_row",
        "changed_local",
    )
