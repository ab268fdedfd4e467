"""Parquet tables with one row per key, updated incrementally by batch.

Each batch writes only its changes to a separate folder, and readers merge the folders by key
(merge-on-read). Folders are periodically compacted into a snapshot to bound the read cost.
Files are sorted by key hash, so point lookups skip nearly all Parquet pages.
Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.frames import (
    conform_to_schema,
    null_safe_join,
    get_latest_per_key,
    create_local_df,
    prefilter_by_keys,
    to_struct_type,
)
from millrace.storage import OwnedLocation, Location

# Minimum and maximum number of folders compacted into one snapshot.
FOLDERS_PER_SNAPSHOT = 16
_MAX_FOLDERS = 256

LARGE_TABLE_BYTES = 64 * 1024 * 1024
# Above this many keys, use a single filtered scan instead of point lookups.
_MAX_SEEKS = 256
_KEY_HASH = "_key_hash"


class KeyedTable(ABC):
    """Base class for merge-on-read tables. Subclasses define how rows with the same key merge.

    ``index`` is the subset of key columns used for lookups and defaults to the full key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        folders_per_snapshot: int = FOLDERS_PER_SNAPSHOT,
        index: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, location)
        self._schema = to_struct_type(schema)
        self._keys = list(keys)
        self._index = list(index or keys)
        self._folders_per_snapshot = folders_per_snapshot
        self._created: dict[str, OwnedLocation] = {}

    @abstractmethod
    def _merge(self, entries_df: DataFrame) -> DataFrame:
        """Merge stored entries into at most one row per key."""

    def entries(self, before: str | None = None) -> DataFrame | None:
        """Return the unmerged entries, excluding the batch tagged ``before``."""
        folders = self._current_folders(before)
        return self._scan(folders) if folders else None

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        folders = self._current_folders()
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        entries_df = self._scan(folders)
        return entries_df if len(folders) == 1 else self._merge(entries_df)

    def is_large(self) -> bool:
        """Return whether the table is large enough to prefilter by batch keys before a shuffle."""
        return sum(self._sizes(self._current_folders())) > LARGE_TABLE_BYTES

    def entries_for(self, keys_df: DataFrame, before: str) -> DataFrame | None:
        """Return a superset of the ``entries`` whose index values appear in ``keys_df``."""
        if not (folders := self._current_folders(before)):
            return None
        if not (self._index and self.is_large()):
            return self._scan(folders)
        hashes = keys_df.select(self._hash()).distinct().take(_MAX_SEEKS + 1)
        if len(hashes) > _MAX_SEEKS:
            return prefilter_by_keys(self._scan(folders), keys_df, self._index)
        # Parquet checks each equality against page statistics, but only the min/max of an IN list.
        predicate = " OR ".join(f"{_KEY_HASH} = {value}" for (value,) in hashes)
        return self._scan(folders, predicate or "false")

    def lookup(self, keys_df: DataFrame, before: str) -> DataFrame | None:
        """Return the rows matching ``keys_df`` as they were before the batch tagged ``before``."""
        entries_df = self.entries_for(keys_df, before)
        if entries_df is None:
            return None
        if self._keys:
            entries_df = null_safe_join(
                entries_df, keys_df.select(self._keys), self._keys, "left_semi"
            )
        return self._merge(entries_df)

    def _write(self, build_changes: Callable[[int], DataFrame], tag: str) -> None:
        """Write one row per changed key as the next version, unless ``tag`` was already written."""
        folders = self._root.names()
        if any(name.endswith(f"-changes-{tag}") for name in folders):
            return
        version = int(folders[-1].partition("-")[0]) if folders else 0
        self._snapshot_if_due(version)
        sorted_df = self._hashed(build_changes(version + 1)).sortWithinPartitions(
            _KEY_HASH
        )
        self._store(f"{version + 1:010d}-changes-{tag}", sorted_df)

    def _snapshot_if_due(self, version: int) -> None:
        folders = self._current_folders()
        if len(folders) < self._folders_per_snapshot:
            return
        # Defer compaction until the changes are as large as the last snapshot, so the total
        # rewrite cost stays proportional to the volume of changes.
        base_size, *delta_sizes = self._sizes(folders)
        if sum(delta_sizes) < base_size and len(folders) < _MAX_FOLDERS:
            return
        merged_df = self._hashed(self._merge(self._scan(folders)))
        self._store(f"{version:010d}-snapshot", merged_df.orderBy(_KEY_HASH))
        # Retain the folders just compacted until the next snapshot, for in-flight readers.
        for name in [name for name in self._created if name < folders[0]]:
            self._created.pop(name).remove()

    def _hash(self) -> Column:
        index_cols = (
            F.col(name).cast(self._schema[name].dataType) for name in self._index
        )
        return F.hash(F.lit(0), *index_cols)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self._schema).withColumn(_KEY_HASH, self._hash())

    def _store(self, name: str, rows: DataFrame) -> None:
        if created := (self._root / name).store_once(rows):
            self._created[name] = created

    def _current_folders(self, before: str | None = None) -> list[str]:
        names = [
            name
            for name in self._root.names()
            if not name.endswith(f"-changes-{before}")
        ]
        snapshot_indices = [
            i for i, name in enumerate(names) if name[10:] == "-snapshot"
        ]
        return names[max(snapshot_indices, default=0) :]

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        return [(self._root / name).size().n_bytes for name in folders]

    def _scan(self, folders: Sequence[str], condition: str = "true") -> DataFrame:
        paths = [(self._root / name).path for name in folders]
        schema = StructType(list(self._schema)).add(_KEY_HASH, "integer")
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .filter(condition)
            .drop(_KEY_HASH)
        )


class UpsertTable(KeyedTable):
    """A keyed table that supports upserts and deletes with last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        keys: Sequence[str],
        folders_per_snapshot: int = FOLDERS_PER_SNAPSHOT,
    ):
        schema = f"{columns}, _version bigint, _deleted boolean"
        super().__init__(spark, location, schema, keys, folders_per_snapshot)

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally seeding it with one row per key."""
        self._root.create_folder()
        if rows is not None and not self._root.names():
            self.upsert(rows, "initial")

    def upsert(
        self, rows: DataFrame, tag: str, delete_if: Column | None = None
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys for which ``delete_if`` is true."""
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        flagged_df = rows.withColumn("_deleted", is_deleted)
        self._write(
            lambda version: flagged_df.withColumn("_version", F.lit(version)), tag
        )

    def replace(self, rows: DataFrame, tag: str) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        changes_df = rows.withColumn("_gone", F.lit(False))
        if self._root.names():
            deleted_df = null_safe_join(
                self.read(), rows.select(*self._keys), self._keys, "left_anti"
            )
            changes_df = changes_df.unionByName(
                deleted_df.withColumn("_gone", F.lit(True))
            )
        self.upsert(changes_df, tag, delete_if=F.col("_gone"))

    def read(self) -> DataFrame:
        return super().read().filter("NOT _deleted").drop("_version", "_deleted")

    def _merge(self, entries_df: DataFrame) -> DataFrame:
        return get_latest_per_key(entries_df, self._keys, ["_version"]).filter(
            "NOT _deleted"
        )


class RollupTable(KeyedTable):
    """A keyed table that merges each value column with an order-independent aggregate.

    Merged rows that fail ``keep_if`` are dropped; use it to remove rows that net to zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        merge: Mapping[str, Callable[[str], Column]],
        keep_if: str = "true",
        folders_per_snapshot: int = FOLDERS_PER_SNAPSHOT,
        index: Sequence[str] = (),
    ):
        struct_type = to_struct_type(schema)
        keys = [name for name in struct_type.names if name not in merge]
        super().__init__(
            spark, location, struct_type, keys, folders_per_snapshot, index
        )
        self._aggregates = merge
        self._keep_if = keep_if

    def add(self, rows: DataFrame, tag: str) -> None:
        """Add a batch of partial aggregates, one row per key."""
        self._write(lambda _: rows.filter(self._keep_if), tag)

    def _merge(self, entries_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in self._aggregates.items()
        ]
        return entries_df.groupBy(*self._keys).agg(*agg_exprs).filter(self._keep_if)


def multiset_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> RollupTable:
    """Return a multiset table in which ``diff`` is the net count of a row's adds and retracts."""
    return RollupTable(spark, location, schema, {"diff": F.sum}, keep_if="diff != 0")
