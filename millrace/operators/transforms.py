"""Stateless row-level operators for both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.frames import union_all

# Takes the row as a struct and returns any column expression, including a pandas UDF call.
RowLogic = Callable[[Column], Column]

# Temp view names are session-scoped, so concurrent jobs must serialize access to them.
_TEMP_VIEW_LOCK = Lock()


def map_rows(
    df: DataFrame,
    key: RowLogic,
    event_time: RowLogic,
    result: Callable[[Column, Column, Column], Sequence[Column]],
) -> DataFrame:
    """Map each row to one row with the columns returned by ``result(row, key, event time)``."""
    row = F.col("_row")
    return (
        df.select(F.struct("*").alias("_row"))
        .withColumns({"_key": key(row), "_time": event_time(row)})
        .select(*result(row, F.col("_key"), F.col("_time")))
    )


def flat_map_rows(df: DataFrame, expand_fn: RowLogic) -> DataFrame:
    """Map each row to zero or more rows. ``expand_fn(row)`` returns an array of structs."""
    return df.select(F.struct("*").alias("_row")).select(
        F.inline(expand_fn(F.col("_row")))
    )


def with_route(df: DataFrame, side_condition: Column) -> DataFrame:
    """Add ``route``: ``side`` if the condition is true, or ``main`` if it is false or null."""
    return df.withColumn("route", F.when(side_condition, "side").otherwise("main"))


def with_processing_time(df: DataFrame, col_name: str = "proctime") -> DataFrame:
    """Add a processing-time column, which has the same value for all rows in a batch."""
    return df.withColumn(col_name, F.current_timestamp())


def connect(
    shared_df: DataFrame | None = None, /, **sides: DataFrame | Column
) -> DataFrame:
    """Combine inputs with different schemas into one DataFrame so they can share keyed state.

    ``side`` is the name of a row's input and ``side_rank`` is its argument position, which
    breaks timestamp ties. Columns from the other inputs are null.

    If the inputs are subsets of ``shared_df``, pass them as mutually exclusive predicates.
    The table is then scanned once, whereas a union would scan it once per input.
    """
    if shared_df is not None:
        side = F.coalesce(
            *(F.when(predicate, name) for name, predicate in sides.items())
        )
        rank = F.coalesce(
            *(
                F.when(predicate, index)
                for index, predicate in enumerate(sides.values())
            )
        )
        return shared_df.where(side.isNotNull()).withColumns(
            {"side": side, "side_rank": rank}
        )
    return union_all(
        df.withColumns({"side": F.lit(side), "side_rank": F.lit(rank)})
        for rank, (side, df) in enumerate(sides.items())
    )


def register_view(df: DataFrame, name: str, columns: Sequence[str] = ()) -> None:
    """Register a table or stream as a temp view, optionally renaming columns by position."""
    (df.toDF(*columns) if columns else df).createOrReplaceTempView(name)


def query_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Run a SQL statement over temp views, each given as a DataFrame and its column names."""
    with _TEMP_VIEW_LOCK:
        for name, (df, columns) in views.items():
            register_view(df, name, columns)
        return spark.sql(statement)
