"""Approximate nearest neighbour search using a permutation index.

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is therefore represented
by its nearest pivots, in order, and stored with that rank in each pivot's inverted file. A query
reads the files of its own nearest pivots, ranks the vectors by Spearman's footrule between the two
permutations, and reranks the top candidates by exact distance (Amato, Gennaro and Savino, "MI-File:
using inverted files for scalable approximate similarity search", 2014).

The index is partitioned by id into bounded shards, so clusters of similar vectors cannot cause
task skew. Each task searches one shard for one bounded block of queries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.vectors import valid_vector_or_null, get_max_dimension
from millrace.storage import Location, saved

_ENTRY_SCHEMA = "vec_id bigint, vector array<double>, nearest array<smallint>"
_PERMUTATION_BATCH_SIZE = 1024
_MIN_RERANKED_PER_NEIGHBOUR = 12


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index whose ``entries`` store each vector with its ``nearest`` pivots.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored. The same applies to queries.
    """

    pivots: np.ndarray
    entries: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 1024,
        depth: int = 64,
        sample_size: int = 2048,
    ) -> PermutationIndex:
        """Select pivots from ``sample_size`` rows and index each row by its ``depth`` nearest."""
        if not 0 < n_pivots < 2**15:
            raise ValueError("there must be from 1 to 32,767 pivots")
        vectors = _prepare_vectors(embeddings)
        sample = (
            vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()["vector"]
        )
        pivots = _select_pivots(
            arrays.to_matrix(sample, get_max_dimension(vectors)), n_pivots
        )
        entries = vectors.mapInArrow(
            partial(_compute_permutations, pivots, depth), _ENTRY_SCHEMA
        )
        return cls(pivots, saved(entries))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load an index saved by ``write``."""
        pivots = json.loads(Location(spark, f"{path}/pivots.json").read_text())
        return cls(
            np.array(pivots),
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries"),
        )

    def write(self, path: str) -> None:
        """Save to a new directory. Pivots are written last, so a partial index is never read."""
        self.entries.write.parquet(f"{path}/entries")
        pivots_file = Location(self.entries.sparkSession, f"{path}/pivots.json")
        pivots_file.write_text(json.dumps(self.pivots.tolist()))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        depth: int = 128,
        rerank_share: float = 0.05,
        shard_rows: int = 8192,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact Euclidean ``distance``.
        Ties are broken by the smaller id. A query reads ``depth`` inverted files and reranks
        ``rerank_share`` of each shard, doubling the number of candidates while their second half
        still contains a top-k neighbour.
        """
        vectors = _prepare_vectors(queries)
        dimension = max(self.pivots.shape[1], get_max_dimension(vectors))
        n_shards = self.entries.count() // shard_rows + 1
        n_blocks = vectors.count() // block_queries + 1
        query_df = vectors.mapInArrow(
            partial(_compute_permutations, self.pivots, depth), _ENTRY_SCHEMA
        )
        query_df = query_df.withColumns(
            {"block": _hash_bucket(n_blocks), "shard": _explode_buckets(n_shards)}
        )
        index_df = self.entries.withColumns(
            {"shard": _hash_bucket(n_shards), "block": _explode_buckets(n_blocks)}
        )
        candidates = (
            index_df.groupBy("shard", "block")
            .cogroup(query_df.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(
                    shard, block, dimension, k, rerank_share
                ),
                "query_id bigint, vec_id bigint, distance double",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.filter(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 10, **options: float) -> DataFrame:
        """Compute the recall@k of ``search`` for each ``query_id``.

        The ground truth requires a brute-force search, so use this for tuning on a sample of
        queries. Queries with no candidates are omitted.
        """
        approx = self.search(queries, k, **options).select("query_id", "vec_id", "rank")
        exact = self.search(queries, k, **options | {"rerank_share": 1.0})
        joined = exact.select("query_id", "vec_id").join(
            approx, ["query_id", "vec_id"], "left"
        )
        return joined.groupBy("query_id").agg(
            F.expr("count(rank) / count(*) AS recall")
        )


class _InvertedFiles:
    """Per-pivot posting lists for a shard: the nearby rows, and the pivot's rank in each row."""

    def __init__(self, permutations: np.ndarray):
        self._n_rows, self._depth = permutations.shape
        by_pivot = np.argsort(permutations, axis=None, kind="stable")
        self._pivots = permutations.ravel()[by_pivot]
        self._rows, self._ranks = np.divmod(by_pivot.astype(np.int32), self._depth)

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to a query. Missing pivots rank last."""
        max_rank = max(len(permutation), self._depth)
        starts, stops = (
            np.searchsorted(self._pivots, permutation, side)
            for side in ("left", "right")
        )
        postings = arrays.concat_ranges(starts, stops - starts)
        query_ranks = np.repeat(np.arange(len(permutation)), stops - starts)
        # Start from the distance between disjoint permutations, then correct for each shared pivot.
        baseline = (max_rank - np.arange(len(permutation))).sum() + (
            max_rank - np.arange(self._depth)
        ).sum()
        corrections = 2 * (max_rank - np.maximum(query_ranks, self._ranks[postings]))
        return baseline - np.bincount(self._rows[postings], corrections, self._n_rows)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.expr("bigint(vec_id) AS vec_id"), valid_vector_or_null().alias("vector")
    )
    deduped = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return saved(deduped.filter("vector IS NOT NULL"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so duplicate vectors yield only one pivot."""
    pivots = [sample[0] if len(sample) else np.zeros(sample.shape[1])]
    min_sq_distances = np.full(len(sample), np.inf)
    while len(pivots) < n_pivots:
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample - pivots[-1]).sum(axis=1)
        )
        if not min_sq_distances.any():
            break
        pivots.append(sample[min_sq_distances.argmax()])
    return np.array(pivots)


def _compute_permutations(
    pivots: np.ndarray, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    for batch in batches:
        for start in range(0, len(batch), _PERMUTATION_BATCH_SIZE):
            chunk = batch.slice(start, _PERMUTATION_BATCH_SIZE)
            dimension = max(
                pivots.shape[1], chunk["vector"].value_lengths().to_numpy().max()
            )
            vectors = arrays.to_matrix(chunk["vector"], dimension)[:, : pivots.shape[1]]
            permutations = np.argsort(half_sq_norms - vectors @ pivots.T, axis=1)[
                :, :depth
            ]
            yield chunk.append_column(
                "nearest", arrays.listed_rows(permutations.astype(np.int16))
            )


def _columns(
    entries: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    permutations = (
        entries["nearest"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(entries), -1)
    )
    return (
        entries["vec_id"].to_numpy(),
        arrays.to_matrix(entries["vector"], dimension),
        permutations,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, dimension: int, k: int, rerank_share: float
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        ids, vectors, permutations = _columns(shard.sort_by("vec_id"), dimension)
        inverted_files = _InvertedFiles(permutations)
        for query_id, query, query_permutation in zip(
            *_columns(block, dimension), strict=True
        ):
            candidates = np.argsort(
                inverted_files.footrules(query_permutation), kind="stable"
            )
            candidates = candidates[ids[candidates] != query_id]
            n_reranked = max(
                math.ceil(rerank_share * len(ids)), _MIN_RERANKED_PER_NEIGHBOUR * k
            )
            while True:
                rows = candidates[:n_reranked]
                distances = np.linalg.norm(vectors[rows] - query, axis=1)
                top_k = np.lexsort((rows, distances))[:k]
                if n_reranked >= len(candidates) or top_k.max() < n_reranked // 2:
                    break
                n_reranked *= 2
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
    columns = list(map(np.concatenate, zip(*results, strict=True)))
    return pa.table(columns, ["query_id", "vec_id", "distance"])
