"""Audience analytics: distinct user counts and groups of users linked by shared orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import hourly_partition_values
from millrace.operators.graphs import connected_components
from millrace.operators.skew import Salt, salted_join
from millrace.sinks.keyed_tables import RollupTable
from millrace.sources.feeds import Source, topic_stream
from millrace.sources.formats import BEHAVIOR, LINK
from millrace.storage import saved
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
_HLL_PRECISION = 14


def sketch_users(spark: SparkSession, source: Source, output: str, run: Run) -> None:
    """Maintain a record count and a HyperLogLog sketch of user ids per hourly partition."""
    table = _sketch_table(spark, output)
    records_df = BEHAVIOR.decode(topic_stream(spark, source)).select("rowtime", "id")

    def process_batch(batch: Batch) -> None:
        by_hour = batch.rows.withColumns(hourly_partition_values("rowtime")).groupBy(
            "dt", "tim"
        )
        user_sketch = F.hll_sketch_agg("id", _HLL_PRECISION).alias("users")
        table.add(by_hour.agg(F.count("*").alias("n_rows"), user_sketch), batch.tag)

    run_batches(records_df, process_batch, run, read_once=True)


def read_user_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return record and approximate distinct user counts per hour and per day (``tim='all'``)."""
    hourly_df = _sketch_table(spark, location).read()
    return (
        hourly_df.withColumn("tim", F.explode(F.array("tim", F.lit("all"))))
        .groupBy("dt", "tim")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def group_users_by_shared_orders(raw_links_df: DataFrame) -> DataFrame:
    """Group users into connected components by shared orders, labelled by their lowest user id."""
    links_df = saved(LINK.valid(raw_links_df).select("user_id", "order_id").distinct())
    # Linking an order's users to its lowest user id connects them without generating all pairs.
    hubs_df = links_df.groupBy("order_id").agg(
        F.min("user_id").alias("b"), F.count("*").alias("n")
    )
    edges_df = _join_summary(links_df, hubs_df.filter("n > 1"), "order_id").selectExpr(
        "user_id AS a", "b"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "user_id")
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("members"))
    return (
        links_df.select("user_id")
        .distinct()
        .join(_join_summary(components_df, sizes_df, "component"), "user_id", "left")
        .selectExpr(
            "user_id",
            "nvl(component, user_id) AS group_id",
            "nvl(members, 1) AS group_size",
        )
    )


def _join_summary(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    return salted_join(df, summary_df, [join_key], Salt.fit([join_key], df))


def _sketch_table(spark: SparkSession, location: str) -> RollupTable:
    schema = "dt string, tim string, n_rows bigint, users binary"
    return RollupTable(
        spark, location, schema, {"n_rows": F.sum, "users": F.hll_union_agg}
    )
