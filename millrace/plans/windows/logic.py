"""Example user-defined logic for the window operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.windows import Aggregate, WindowContents


class OrderStatistics(Aggregate):
    """Compute an order window's line count, distinct goods, time span and mean time offset."""

    def start(self) -> Column:
        zero_value = "struct(0, array(), NULL, NULL, 0)"
        fields = "n: bigint, goods: array<bigint>, least: bigint, greatest: bigint, sum: bigint"
        return F.expr(f"CAST({zero_value} AS struct<{fields}>)")

    def add(self, accumulator: Column, row: Column) -> Column:
        offset_ms = row["order_time"] - F.unix_millis(row["window_start"])
        good_ids = accumulator["goods"]
        good_id = row["good_id"]
        return F.struct(
            (accumulator["n"] + 1).alias("n"),
            F.when(F.array_contains(good_ids, good_id), good_ids)
            .otherwise(F.array_append(good_ids, good_id))
            .alias("goods"),
            F.least(accumulator["least"], offset_ms).alias("least"),
            F.greatest(accumulator["greatest"], offset_ms).alias("greatest"),
            (accumulator["sum"] + offset_ms).alias("sum"),
        )

    def merge(self, one: Column, other: Column) -> Column:
        return F.struct(
            (one["n"] + other["n"]).alias("n"),
            F.array_union(one["goods"], other["goods"]).alias("goods"),
            F.least(one["least"], other["least"]).alias("least"),
            F.greatest(one["greatest"], other["greatest"]).alias("greatest"),
            (one["sum"] + other["sum"]).alias("sum"),
        )

    def result(self, accumulator: Column) -> Sequence[Column]:
        return [
            accumulator["n"].alias("n_rows"),
            F.size(accumulator["goods"]).cast("bigint").alias("n_goods"),
            (accumulator["greatest"] - accumulator["least"]).alias("span_ms"),
            (accumulator["sum"] / accumulator["n"]).alias("mean_offset_ms"),
        ]


def keep_newest(one: Column, other: Column) -> Column:
    """Return the later of two behaviour records, with ``n_rows`` summed across both."""
    is_newer = F.struct(one["rowtime"], one["record_id"]) > F.struct(
        other["rowtime"], other["record_id"]
    )
    latest = F.when(is_newer, one).otherwise(other)
    return latest.withField("n_rows", one["n_rows"] + other["n_rows"])


def goods_of_window(windows: WindowContents) -> DataFrame:
    """Return one row per good and order window, with its quantity and rank by first appearance."""
    goods_df = windows.group_by("good_id").agg(
        F.count("*").alias("quantity"), F.min("order_time").alias("first_time")
    )
    return goods_df.select(
        "order_id",
        "window_start",
        "good_id",
        "window_end",
        "quantity",
        F.sum("quantity").over(windows.frame).alias("window_rows"),
        F.row_number()
        .over(windows.frame.orderBy("first_time", "good_id"))
        .alias("place"),
    )
