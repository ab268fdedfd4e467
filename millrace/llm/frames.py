"""DataFrame steps that the corpus operators share. None of them runs Python on an executor."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.storage import saved

# A monotonically increasing id holds the row's place in its partition in this many low bits.
_ROW_INDEX_BITS = 33


def collection_literal(value: Any, data_type: str) -> Column:
    """A list or map of any length as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def document_key() -> Column:
    """What tells documents apart even when ids repeat or are null. It is never null itself."""
    return F.expr("named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))")


def with_row_index(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows from 0 in the given order, without gathering them in one task.

    The order must leave no ties. The rows are read twice, so pass a saved table.
    """
    stored = saved(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition = F.shiftright(name, _ROW_INDEX_BITS).cast("int")
    counts = dict(stored.groupBy(partition).count().collect())
    before = accumulate(
        (counts.get(p, 0) for p in range(max(counts, default=0))), initial=0
    )
    place = F.col(name).bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return stored.withColumn(
        name, collection_literal(list(before), "array<bigint>")[partition] + place
    )


def unwrap_struct(rows: DataFrame, struct: str, **fields: Column) -> DataFrame:
    """The fields of a struct column as the whole row, with some added or replaced.

    Operators keep a caller's row in a struct while they work, so that no names can clash.
    """
    whole = F.col(struct)
    for name, value in fields.items():
        whole = whole.withField(name, value)
    return rows.select(whole.alias(struct)).select(f"{struct}.*")


def range_join(
    rows: DataFrame, number: str, ranges: Sequence[tuple], fields: str
) -> DataFrame:
    """Give each row the fields of the range that holds its number.

    ``ranges`` are tuples of integers ``(first, stop, *fields)``, few enough to be broadcast.
    They are filed under equal stretches of numbers, which makes this an equi-join.
    """
    names = ["first", "stop", *fields.split()]
    stretch = (
        max((stop for _, stop, *_ in ranges), default=0) // max(len(ranges), 1) + 1
    )
    listed = F.explode(collection_literal(list(ranges), "array<array<bigint>>")).alias(
        "range"
    )
    touched = f"sequence(first DIV {stretch}, (stop - 1) DIV {stretch})"
    table = (
        rows.sparkSession.range(1)
        .select(listed)
        .select(*(F.col("range")[i].alias(name) for i, name in enumerate(names)))
        .filter("first < stop")
        .selectExpr("*", f"explode({touched}) AS stretch")
    )
    holds = (
        f"{number} DIV {stretch} = stretch AND {number} >= first AND {number} < stop"
    )
    return rows.join(F.broadcast(table), F.expr(holds)).drop("stretch", "stop")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """The ``text`` and ``label`` of at most ``max_examples`` labelled ids, chosen by their hash.

    Null labels are ignored, and of several labels for one id the largest counts.
    """
    chosen = (
        deduplicate_labels(labels)
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return documents.select("doc_id", "text").join(F.broadcast(saved(chosen)), "doc_id")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """The largest non-null ``label`` of each ``doc_id``."""
    known = labels.select("doc_id", "label").dropna()
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))
