"""User-defined aggregates and reducers over a stream whose groups never expire.

Each batch writes a partial aggregate per group, and these are merged on read. A row therefore
updates its group no matter how late it arrives, and a batch only touches the groups it contains.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.windows import (
    Aggregate,
    Reducer,
    make_merge_aggregate,
    reduce_groups,
)
from millrace.sinks.keyed_tables import RollupTable
from millrace.streaming.batches import run_batches
from millrace.streaming.runs import Run


def aggregate_stream(
    stream: DataFrame,
    group_cols: Sequence[str],
    aggregate: Aggregate,
    location: str,
    run: Run,
) -> DataFrame:
    """Aggregate a stream and return each group's result when the run stops."""
    accumulators_df = _fold_stream(
        stream,
        stream.select(*group_cols, aggregate.start().alias("accumulator")),
        lambda df: aggregate.accumulate(df, group_cols),
        aggregate.merge,
        location,
        run,
    )
    return accumulators_df.select(*group_cols, *aggregate.result(F.col("accumulator")))


def reduce_stream(
    stream: DataFrame,
    group_cols: Sequence[str],
    reducer: Reducer,
    location: str,
    run: Run,
) -> DataFrame:
    """Reduce a stream to one row per group and return the result when the run stops."""
    accumulators_df = _fold_stream(
        stream,
        stream.select(
            *group_cols,
            F.struct(*stream.drop(*group_cols).columns).alias("accumulator")
        ),
        lambda df: reduce_groups(df, group_cols, reducer),
        reducer,
        location,
        run,
    )
    return accumulators_df.select(*group_cols, "accumulator.*")


def _fold_stream(
    stream: DataFrame,
    schema_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Reducer,
    location: str,
    run: Run,
) -> DataFrame:
    merge_rules = {"accumulator": make_merge_aggregate(merge)}
    table = RollupTable(stream.sparkSession, location, schema_df.schema, merge_rules)
    run_batches(
        stream, lambda batch: table.add(aggregate_batch(batch.rows), batch.tag), run
    )
    return table.read()
