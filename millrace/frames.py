"""Shared DataFrame utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# About a million 64-bit words, which keeps false positives low for up to roughly 10 million keys.
_FILTER_BITS = 2**26


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, treating every field as nullable."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema.toNullable())
    )


def materialize_small_df(df: DataFrame) -> DataFrame:
    """Collect a DataFrame and embed it in the query plan. Use only on data known to be small."""
    nullable_df = conform_to_schema(df, df.schema)
    return df.sparkSession.createDataFrame(nullable_df.toArrow(), nullable_df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose key may be in ``keys_df``, without shuffling ``df``.

    The keys are hashed into a fixed-size bitset (a single-hash Bloom filter) that is broadcast,
    so the result can include false positives.
    """
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {_FILTER_BITS})"
    word_index = f"{bit_index} >> 6"
    bit_mask = f"1L << int({bit_index} & 63)"
    bitset_df = keys_df.groupBy(F.expr(f"{word_index} AS _slots")).agg(
        F.expr(f"bit_or({bit_mask}) AS _taken")
    )
    is_set = F.expr(f"({word_index}) = _slots AND (({bit_mask}) & _taken) != 0")
    return df.join(F.broadcast(bitset_df), is_set, "left_semi")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without downstream filters re-evaluating it.

    Catalyst inlines a plain projection into every pushed-down predicate, whereas the output of a
    single-row generator is evaluated only once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
