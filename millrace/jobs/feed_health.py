"""Data quality reports for the input feeds: invalid records, offset gaps and arrival delays."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.frames import materialize_small_df, union_all
from millrace.functions.headers import get_header_text
from millrace.functions.times import (
    HOUR,
    MILLISECOND,
    elapsed_units,
    floor_timestamp,
    hour_of_day,
)
from millrace.operators.summaries import QuantileModel
from millrace.sources.delimited import LineFormat
from millrace.sources.json_records import JsonFormat

# Accuracy passed to percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 1000


class JsonTopic(NamedTuple):
    """A topic's raw records, their format, and the text field to null-check along with ``id``."""

    records: DataFrame
    format: JsonFormat
    text_field: str


def validate_feeds(feeds: Mapping[str, tuple[DataFrame, LineFormat]]) -> DataFrame:
    """Count invalid lines per delimited feed and report where a fail-fast reader would stop."""
    summary_dfs, position_dfs = [], []
    for name, (lines, line_format) in feeds.items():
        position = F.struct("arrived_at", F.col(lines.columns[0]).alias("id"))
        summary_df = line_format.parse(lines).agg(
            F.count("*").alias("n_lines"),
            F.count("error").alias("n_invalid"),
            F.min(F.when(F.col("error").isNotNull(), position)).alias("failure"),
        )
        summary_dfs.append(summary_df.withColumn("feed", F.lit(name)))
        position_dfs.append(
            lines.select(F.lit(name).alias("feed"), position.alias("position"))
        )

    feed_summary_df = materialize_small_df(union_all(summary_dfs))
    pre_failure_counts_df = (
        union_all(position_dfs)
        .join(F.broadcast(feed_summary_df), "feed")
        .filter("failure IS NULL OR position < failure")
        .groupBy("feed")
        .count()
    )
    return feed_summary_df.join(pre_failure_counts_df, "feed", "left").selectExpr(
        "feed",
        "n_lines",
        "n_invalid",
        "failure.id AS first_invalid_id",
        "nvl(count, 0) AS n_before_failure",
    )


def reconcile_topics(topics: Mapping[str, JsonTopic]) -> DataFrame:
    """Report the offset range, gaps, undecodable records and null fields per topic partition."""
    records = union_all(
        topic.format.parse(topic.records)
        .withColumns({"topic": F.lit(name), "text": F.col(topic.text_field)})
        .select("topic", "topic_partition", "topic_offset", "decodable", "text", "id")
        for name, topic in topics.items()
    )
    conditions = {
        "n_skipped": "NOT decodable",
        "n_decoded": "decodable",
        "n_null_text": "decodable AND text IS NULL",
        "n_null_id": "decodable AND id IS NULL",
    }
    # A contiguous offset range starts at each set bit whose next lower bit is unset.
    n_ranges = F.expr("sum(bit_count(present & ~((present << 1) | below)))")
    return (
        _summarize_offset_blocks(records, {"n_records": "true", **conditions})
        .groupBy("topic", "topic_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("n_records").alias("n_records"),
            (n_ranges - 1).alias("n_gaps"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )


def _summarize_offset_blocks(
    records: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each topic partition into blocks of 64 offsets to detect gaps without a sort.

    ``present`` is a bitmap of the block's offsets, and ``below`` flags the offset just before
    the block. To set that flag, each block's last offset is also replicated into the next block.
    """
    block_shift = F.expr("explode(sequence(0, int(topic_offset & 63 = 63)))")
    block_id = F.expr("(topic_offset >> 6) + visit")
    return (
        records.withColumn("visit", block_shift)
        .groupBy("topic", "topic_partition", block_id)
        .agg(
            F.expr(
                "bit_or(if(visit = 0, 1L << int(topic_offset & 63), 0L)) AS present"
            ),
            F.expr("bigint(max(visit)) AS below"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            *(
                F.expr(f"count_if(visit = 0 AND {cond})").alias(name)
                for name, cond in conditions.items()
            ),
        )
    )


def delay_ms() -> Column:
    """Return the delay between a record's event time and its arrival, in milliseconds."""
    return elapsed_units("rowtime", "arrived_at", MILLISECOND)


def compute_delay_quantiles(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the maximum delay and approximate delay quantiles per topic and arrival hour."""
    hour_start = floor_timestamp("arrived_at", HOUR).alias("hour_start")
    delays_df = union_all(
        records.select(
            F.lit(name).alias("topic"), hour_start, delay_ms().alias("delay")
        )
        for name, records in topics.items()
    )
    summary_df = delays_df.groupBy("topic", "hour_start").agg(
        F.count("*").alias("n_records"),
        F.max("delay").alias("max_ms"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias("q"),
    )
    return summary_df.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50_ms", "q[1] AS p95_ms", "q[2] AS p99_ms"
    )


class DelayModel:
    """Predicts a record's allowed lateness from its sender type and hour of day.

    Delays span orders of magnitude, so their quantiles are blended on a logarithmic scale.
    Predictions use only what the sender supplies: the headers and the record's timestamp.
    """

    _FEATURES = ("sender", "hour")

    def __init__(self, records: DataFrame, quantile: float = 0.9):
        log_delay = F.log1p(F.greatest(delay_ms(), F.lit(0)))
        training_df = self._with_features(records).withColumn("log_delay", log_delay)
        self._model = QuantileModel(training_df, self._FEATURES, "log_delay", quantile)

    def with_allowance(self, records: DataFrame) -> DataFrame:
        """Add ``allowance_ms``, the record's predicted delay at the configured quantile."""
        predictions_df = self._model.predict(
            self._with_features(records), "allowance_ms"
        )
        return predictions_df.withColumn("allowance_ms", F.expm1("allowance_ms")).drop(
            *self._FEATURES
        )

    @staticmethod
    def _with_features(records: DataFrame) -> DataFrame:
        sender = get_header_text("headers", "client")
        return records.withColumns({"sender": sender, "hour": hour_of_day("rowtime")})
