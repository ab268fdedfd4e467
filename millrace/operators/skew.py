"""Data skew handling: detect keys too large for one task and split them across several."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import get_parallelism

# Session config for the minimum number of rows per split of a hot key.
MIN_SPLIT_ROWS_KEY = "spark.millrace.minPieceRows"
DEFAULT_MIN_SPLIT_ROWS = 25_000

SALT = "salt"

# Splits are hash-partitioned, so several small splits per task balance the load.
_SPLITS_PER_TASK = 8
_MAX_SPLITS = 4096
_SAMPLES_PER_SPLIT = 10
# Joined pairs are only written, so a task can output this many for each row it could sort.
_PAIRS_PER_ROW = 40


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the number of rows a key can have before it is considered hot."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_KEY, str(DEFAULT_MIN_SPLIT_ROWS)))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to identify hot keys. A collision only splits an extra key."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def sample_hot_key_boundaries(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column] = ()
) -> list[tuple[int, ...]]:
    """Return ``(key hash, *sort_cols)`` boundaries that divide hot keys into task-sized splits.

    Boundaries come from a uniform sample whose size is bounded by the session's parallelism,
    regardless of input size. Query results do not depend on where they fall. With no keys, the
    whole DataFrame is treated as one key and gets at least one split per core.
    """
    spark = df.sparkSession
    n_rows = df.count()
    n_tasks = get_parallelism(spark)
    max_splits = max(n_tasks, min(n_tasks * _SPLITS_PER_TASK, _MAX_SPLITS))
    min_splits = 0 if keys else spark.sparkContext.defaultParallelism
    n_splits = max(min_splits, min(max_splits, n_rows // get_min_split_rows(spark)))
    if not n_rows or n_splits < 2:
        return []

    fraction = min(1.0, n_splits * _SAMPLES_PER_SPLIT / n_rows)
    sample_df = df.select(key_hash(keys), *sort_cols).sample(fraction, seed=1)
    samples = sorted(map(tuple, sample_df.collect()))
    samples_by_key = (list(group) for _, group in groupby(samples, key=itemgetter(0)))
    return [
        boundary
        for group in samples_by_key
        for boundary in group[_SAMPLES_PER_SPLIT::_SAMPLES_PER_SPLIT]
    ]


@dataclass(frozen=True)
class Salt:
    """An extra join key that splits hot keys and is 0 for all others.

    On a key's skewed side, each row is assigned one salt value; on the other side, each row is
    replicated for every salt value. ``left`` and ``right`` map key hashes to salt counts.

    Adaptive query execution handles skew in plain batch joins. It does not cover streams, joins
    where one side is aggregated on the join keys, or high fan-out from few input rows.
    """

    keys: Sequence[str]
    left: Mapping[int, int] = field(default_factory=dict)
    right: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ) -> Salt:
        """Detect hot keys in batch inputs and salt each on its more skewed side."""
        left_splits = _count_splits_per_key(left, keys)
        right_splits = (
            Counter() if right is None else _count_splits_per_key(right, keys)
        )
        return cls(
            keys,
            {key: n for key, n in left_splits.items() if n >= right_splits[key]},
            {key: n for key, n in right_splits.items() if n > left_splits[key]},
        )

    @classmethod
    def for_pairs(cls, keys: Sequence[str], left: DataFrame, right: DataFrame) -> Salt:
        """Salt the keys of two batch inputs by join output size, each on its larger side."""
        spark = left.sparkSession
        key = key_hash(keys).alias("key")
        pairs_per_task = _PAIRS_PER_ROW * get_min_split_rows(spark)
        n_tasks = get_parallelism(spark)
        hot_keys_df = (
            left.select(key, F.lit(True).alias("is_left"))
            .union(right.select(key, F.lit(False)))
            .groupBy("key")
            .agg(
                F.expr("count_if(is_left) AS n_left"),
                F.expr("count_if(NOT is_left) AS n_right"),
            )
            .selectExpr(
                "key",
                "n_left >= n_right",
                f"double(n_left) * n_right / {pairs_per_task} AS loads",
            )
            .filter("loads > 1")
            # Keys beyond the limit produce too small a share of the output to cause stragglers.
            .orderBy(F.desc("loads"))
            .limit(_MAX_SPLITS)
        )
        salt_counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for hashed_key, is_left, tasks_needed in hot_keys_df.collect():
            salt_counts[is_left][hashed_key] = min(n_tasks, math.ceil(tasks_needed))
        return cls(keys, salt_counts[True], salt_counts[False])

    def apply(self, left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add the ``SALT`` column to both sides of a join."""
        if left.select(*self.keys).dtypes != right.select(*self.keys).dtypes:
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )
        return self._salted(left, self.left, self.right), self._salted(
            right, self.right, self.left
        )

    def _salted(
        self,
        df: DataFrame,
        salt_counts: Mapping[int, int],
        other_salt_counts: Mapping[int, int],
    ) -> DataFrame:
        row_salt = F.pmod(F.hash(*df.columns), self._n_salts(salt_counts))
        return df.withColumn(
            SALT,
            F.explode(
                F.sequence(row_salt, row_salt + self._n_salts(other_salt_counts) - 1)
            ),
        )

    def _n_salts(self, salt_counts: Mapping[int, int]) -> Column:
        if not salt_counts:
            return F.lit(1)
        hashes = F.from_json(F.lit(json.dumps(list(salt_counts))), "array<bigint>")
        counts = F.from_json(
            F.lit(json.dumps(list(salt_counts.values()))), "array<int>"
        )
        key = key_hash(self.keys)
        return F.when(
            key.isin(*salt_counts), F.map_from_arrays(hashes, counts)[key]
        ).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt: Salt | None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, salting any hot keys listed in ``salt``."""
    if salt is None or not (salt.left or salt.right):
        return left.join(right, list(keys), how)
    if how != "inner" and (how != "left" or salt.right):
        raise ValueError(f"this salt would repeat the unmatched rows of a {how} join")
    salted_left, salted_right = salt.apply(left, right)
    return salted_left.join(salted_right, [*keys, SALT], how).drop(SALT)


def _count_splits_per_key(df: DataFrame, keys: Sequence[str]) -> Counter[int]:
    boundary_counts = Counter(key for (key,) in sample_hot_key_boundaries(df, keys))
    return Counter(
        {key: n_boundaries + 1 for key, n_boundaries in boundary_counts.items()}
    )
