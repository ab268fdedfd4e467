"""Runs user-supplied SQL over feeds that are registered as views."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import net
from millrace.operators.transforms import query_views
from millrace.sinks.folders import append_rows, read_rows
from millrace.sinks.keyed_tables import UpsertTable
from millrace.sources.delimited import LineFormat
from millrace.sources.feeds import Source, line_stream, topic_stream
from millrace.sources.formats import (
    BEHAVIOR,
    FACT,
    LINK,
    ORDER_LINE,
    ORDER_RECORD,
    READING,
)
from millrace.sources.json_records import JsonFormat
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run, append_stream

FORMATS = {
    "links": LINK,
    "facts": FACT,
    "readings": READING,
    "order-lines": ORDER_LINE,
    "orders": ORDER_RECORD,
    "behavior": BEHAVIOR,
}


@dataclass(frozen=True)
class View:
    """A SQL view with one row per valid record of a feed.

    Its columns are the record's id in the feed, followed by the format's fields.
    ``fields`` renames those columns by position.
    """

    name: str
    source: Source
    format: LineFormat | JsonFormat
    fields: Sequence[str] = ()

    def parsed(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a parsed stream, keeping invalid lines but dropping undecodable JSON."""
        read_stream = line_stream if self.format.source == "line" else topic_stream
        raw_df = read_stream(spark, self.source)
        raw_df = raw_df.select(raw_df.columns[0], self.format.source)
        return (
            self.format.parse(raw_df)
            if self.has_lines
            else self.format.decode(raw_df).drop("payload")
        )

    @property
    def has_lines(self) -> bool:
        return isinstance(self.format, LineFormat)

    def usable(self, parsed_df: DataFrame) -> DataFrame:
        valid_df = self.format.accepted(parsed_df) if self.has_lines else parsed_df
        return valid_df.select(parsed_df.columns[0], *self.format.fields)


def run_streaming_sql(
    spark: SparkSession, views: Sequence[View], statement: str
) -> DataFrame:
    """Run the statement over the views and return the result as a streaming DataFrame."""
    tables = {
        view.name: (view.usable(view.parsed(spark)), view.fields) for view in views
    }
    return query_views(spark, statement, tables)


def append_sql(
    spark: SparkSession, views: Sequence[View], statement: str, output: str, run: Run
) -> None:
    """Write the result of an append-only statement, such as a filter or a join."""
    append_stream(run_streaming_sql(spark, views, statement), output, run)


def maintain_sql(
    spark: SparkSession,
    views: Sequence[View],
    statement: str,
    output: str,
    quarantine: str,
    run: Run,
    keys: Sequence[str] = (),
) -> None:
    """Write a statement's result as a changelog of add and retract messages as input arrives.

    Each message is a result row plus ``diff``, the signed change in that row's count. Unchanged
    rows emit no message. For an aggregation that Spark can stream, pass its grouping columns as
    ``keys`` so that each batch updates only the affected groups. Without ``keys``, any statement
    is supported, but each batch recomputes it over all rows received so far.
    """
    inputs = {
        view.name: view.parsed(spark) for view in views if view.has_lines or not keys
    }
    if keys:
        inputs["_updated"] = result_df = run_streaming_sql(spark, views, statement)
        schema_ddl = result_df.schema.toNullable().toDDL()
        state_table = UpsertTable(
            spark, f"{run.checkpoint}/tables/last_added", schema_ddl, keys
        )

    def process_batch(batch: Batch) -> None:
        input_dfs = {name: batch[name].select(f"{name}.*") for name in inputs}
        for view in (view for view in views if view.has_lines):
            invalid_df = view.format.refused(input_dfs[view.name])
            append_rows(invalid_df, f"{quarantine}/{view.name}", batch.tag)
        if keys:
            changes = _upserts_to_changelog(
                input_dfs["_updated"], state_table, keys, batch.tag
            )
        else:
            changes = _recompute_changelog(
                views, input_dfs, statement, f"{run.checkpoint}/views", batch
            )
        append_rows(changes, output, batch.tag)

    # Wrap each input in a struct to avoid column name collisions.
    wrapped_inputs = {
        name: df.select(F.struct("*").alias(name)) for name, df in inputs.items()
    }
    run_batches(wrapped_inputs, process_batch, run)


def _upserts_to_changelog(
    updates_df: DataFrame, table: UpsertTable, keys: Sequence[str], tag: str
) -> DataFrame:
    """Upsert the rows and return, per changed key, a retract of any old row followed by an add."""
    table.upsert(updates_df, tag)
    changes = updates_df.withColumn("diff", F.lit(1))
    if (previous_df := table.lookup(updates_df, before=tag)) is not None:
        changes = changes.union(previous_df.select(*updates_df.columns, F.lit(-1)))
    return net(changes.repartition(*keys)).sortWithinPartitions(*keys, "diff")


def _recompute_changelog(
    views: Sequence[View],
    input_dfs: Mapping[str, DataFrame],
    statement: str,
    state_dir: str,
    batch: Batch,
) -> DataFrame:
    """Rerun the statement over all rows so far and diff it against the previously emitted result."""
    spark = input_dfs[views[0].name].sparkSession
    tables = {}
    for view in views:
        append_rows(
            view.usable(input_dfs[view.name]), f"{state_dir}/{view.name}", batch.tag
        )
        tables[view.name] = read_rows(spark, f"{state_dir}/{view.name}"), view.fields
    changes = net(query_views(spark, statement, tables))
    emitted_table = batch.table(
        "sent", changes.schema, merge={"diff": F.sum}, keep_if="diff != 0"
    )
    if (previous_df := emitted_table.entries(before=batch.tag)) is not None:
        changes = net(
            changes.unionByName(previous_df.withColumn("diff", -F.col("diff")))
        )
    emitted_table.add(batch.cache(changes), batch.tag)
    return changes
