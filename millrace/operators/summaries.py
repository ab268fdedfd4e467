"""Fixed-size summaries (sketches) that approximate large inputs."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.frames import null_safe_join
from millrace.storage import saved
from millrace.streaming.state import BOUNDED, CARRIED, State


def frequent_items(
    df: DataFrame, item_col: str, support: float, error: float, state: State = BOUNDED
) -> DataFrame:
    """Find the items whose relative frequency over all rows so far exceeds ``support``.

    Returns the item, ``approx_count`` and ``n_rows``. Counts are underestimated by at most
    ``error * n_rows``, so items above ``support - error`` may also be reported. Each task and the
    state keep a Misra-Gries summary of ``1 / error`` counters, whose error bound holds for any
    partitioning (Agarwal et al., "Mergeable Summaries", 2012). The input is scanned once.
    """
    if not 0 < error <= support:
        raise ValueError(
            f"the error must be above 0 and at most the share, not {error}"
        )
    n_counters = math.ceil(1 / error)
    occurrences_df = df.selectExpr(item_col, "1L AS approx_count")
    schema = f"n_rows bigint, counters array<{occurrences_df.schema.simpleString()}>"
    summaries_df = state.cache(
        occurrences_df.mapInArrow(
            partial(_build_misra_gries_summary, n_counters), schema
        )
    )
    n_new_rows = summaries_df.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    n_rows = state.settle_value(
        "n_rows", lambda: state.recall_value("n_rows", 0) + n_new_rows
    )
    top_items_df = (
        state.resume("counters", summaries_df.select(F.inline("counters")))
        .drop(CARRIED)
        .groupBy(item_col)
        .agg(F.sum("approx_count").alias("approx_count"))
        .orderBy(F.desc("approx_count"), item_col)
        .limit(n_counters + 1)
    )
    if not state.final:
        n_items, min_count = (
            state.cache(top_items_df).agg(F.count("*"), F.min("approx_count")).first()
        )
        decremented_count = F.col("approx_count") - (
            min_count if n_items > n_counters else 0
        )
        counters_df = top_items_df.withColumn("approx_count", decremented_count).filter(
            "approx_count > 0"
        )
        state.carry("counters", counters_df)
    frequent_df = top_items_df.filter(
        F.col("approx_count") > (support - error) * n_rows
    )
    return frequent_df.withColumn("n_rows", F.lit(n_rows).cast("bigint"))


def _build_misra_gries_summary(
    n_counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarize a partition as one row with its row count and Misra-Gries counters."""
    summary_tables, n_rows = [], 0
    for batch in batches:
        n_rows += len(batch)
        item_col, count_col = column_names = batch.column_names
        combined = pa.concat_tables(
            [*summary_tables, pa.table(batch.columns, column_names)]
        )
        totals = combined.group_by(item_col, use_threads=False).aggregate(
            [(count_col, "sum")]
        )
        counts = totals[f"{count_col}_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.sort(counts)[-n_counters - 1]
        summary_tables = [
            pa.table([totals[item_col], counts], column_names).filter(counts > 0)
        ]
    for table in summary_tables:
        columns = [column.combine_chunks() for column in table.columns]
        counters = pa.StructArray.from_arrays(columns, table.column_names)
        counters_list = pa.ListArray.from_arrays([0, len(counters)], counters)
        yield pa.record_batch({"n_rows": [n_rows], "counters": counters_list})


class QuantileModel:
    """Predicts a quantile of a value from a hierarchy of categorical features.

    Each group's quantile is shrunk towards its parent group's estimate, with stronger shrinkage
    for smaller groups. Unseen groups fall back to the parent's estimate.
    Quantiles are computed from histograms with bin width ``resolution``, so the cost of the final
    aggregation does not depend on group size.
    """

    def __init__(
        self,
        training_df: DataFrame,
        features: Sequence[str],
        value: str,
        quantile: float,
        resolution: float = 0.01,
        prior_rows: int = 30,
    ):
        self._features = list(features)
        self._prior_rows = prior_rows
        depth = len(features) - F.bit_count(F.grouping_id())
        bin_col = (F.ceil(F.col(value) / resolution) * resolution).alias("_bin")
        histogram_df = (
            training_df.dropna(subset=value).groupBy(*features, bin_col).count()
        )
        self._groups = saved(
            histogram_df.rollup(*features).agg(
                depth.alias("_depth"),
                F.sum("count").alias("_n"),
                F.percentile("_bin", quantile, F.col("count")).alias("_quantile"),
            )
        )
        (self._overall,) = self._groups.filter("_depth = 0").select(
            "_quantile"
        ).first() or (0.0,)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted quantile for each row's features as ``output_col``."""
        df = df.withColumn(output_col, F.lit(self._overall).cast("double"))
        shrinkage_expr = f"(_n * _quantile + {self._prior_rows} * {output_col}) / (_n + {self._prior_rows})"
        for depth in range(1, len(self._features) + 1):
            keys = self._features[:depth]
            level_df = self._groups.filter(f"_depth = {depth}").select(
                *keys, "_n", "_quantile"
            )
            df = (
                null_safe_join(df, level_df, keys, "left")
                .withColumn(
                    output_col, F.expr(f"coalesce({shrinkage_expr}, {output_col})")
                )
                .drop("_n", "_quantile")
            )
        return df
