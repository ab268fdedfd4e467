"""Helpers for shuffling many small entries as a few packed rows.

Spark's per-row overhead far exceeds the cost of a dozen-byte entry, so each task packs all its
entries for a bucket into a single row, with one binary value per column. The bucket count scales
with the number of entries, which bounds the input of the task that processes each bucket.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays

ENTRIES_PER_BUCKET = 500_000

_HALF_HASH_BITS = np.uint64(32)


def compute_bucket_count(
    df: DataFrame, n_entries: Column, entries_per_bucket: int
) -> int:
    """Return the number of buckets needed to hold the entries of all rows."""
    return int(df.agg(F.sum(n_entries)).first()[0] or 0) // entries_per_bucket + 1


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using only its upper 32 bits."""
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(n_buckets)) >> _HALF_HASH_BITS


def partition_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack entries into one row per non-empty ``bucket``. A column may have several values per entry."""
    sort_keys = np.sort((buckets.astype(np.int64) << 32) + np.arange(len(buckets)))
    starts = np.flatnonzero(np.diff(sort_keys >> 32, prepend=-1))
    order = sort_keys.astype(np.uint32)
    bounds = np.append(starts, len(sort_keys))
    packed_columns = {
        name: arrays.pack_binary(
            values[order].ravel(), bounds * math.prod(values.shape[1:])
        )
        for name, values in columns.items()
    }
    return pa.table({"bucket": sort_keys[starts] >> 32, **packed_columns})
