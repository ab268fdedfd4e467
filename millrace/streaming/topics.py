"""Run a batch handler over a topic whose partitions are consumed at different rates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.partitions import merge_partitions
from millrace.sources.feeds import Source, topic_stream
from millrace.sources.topics import KafkaFeed, list_partitions
from millrace.storage import Location
from millrace.streaming.batches import Batch, run_batches
from millrace.streaming.runs import Run

RowsHandler = Callable[[DataFrame, Batch], None]


def run_merged(
    spark: SparkSession, source: Source, handler: RowsHandler, run: Run
) -> None:
    """Call ``handler`` with the records each batch emits from an ordered merge of partitions."""
    partitions_file = Location(spark, run.checkpoint) / "partitions.json"
    partitions = partitions_file.remember(lambda: list_partitions(spark, source))

    def process_batch(batch: Batch) -> None:
        handler(merge_partitions(batch.rows, partitions, batch, run.max_lag), batch)

    run_batches(
        topic_stream(spark, source).drop("record_key", "headers"), process_batch, run
    )


def run_in_arrival_order(
    spark: SparkSession,
    source: Source,
    decode: Callable[[DataFrame], DataFrame],
    handler: RowsHandler,
    run: Run,
) -> None:
    """Call ``handler`` with batches of decoded records that follow a global arrival order.

    Stored records already include that order. Kafka only guarantees order within a partition,
    so the merge order is used as the arrival order.
    """

    def process_merged(records_df: DataFrame, batch: Batch) -> None:
        handler(
            batch.cache(
                decode(records_df.withColumn("arrived_at", F.col("merged_at")))
            ),
            batch,
        )

    if isinstance(source, KafkaFeed):
        run_merged(spark, source, process_merged, run)
    else:
        run_batches(
            decode(topic_stream(spark, source)),
            lambda batch: handler(batch.rows, batch),
            run,
        )
