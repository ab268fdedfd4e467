"""Prefix filtering: a second exact filter on Jaccard join candidates, for families with many blocks.

Edited copies of a text share segments even when they fall below the similarity threshold. With a
family's shingles sorted by ascending frequency, the overlap of two sets is bounded by the suffix of
either set from their first common shingle (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008). A copy's edits sort first, so a heavily edited copy produces no
candidate pairs. Only matches between parties (groups of already connected members) are needed, so a
shingle that occurs in a single party also counts as an edit. Copies that are already connected are
therefore pruned together, regardless of their number.

Shingle counts are pre-aggregated in each task and shuffled as packed rows (see ``parcels``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays, parcels
from millrace.llm.segments import Segmentation
from millrace.llm.words import HashIndex
from millrace.storage import saved

_REQUEST_SCHEMA = (
    "bucket bigint, shingles binary, counts binary, parties binary, chunk bigint"
)
_RESPONSE_SCHEMA = "bucket bigint, shingles binary, counts binary"
_PREFIX_SCHEMA = """
    member bigint, block bigint, party bigint,
    shingle bigint, size bigint, reach bigint, posts boolean
"""
# Each shingle has one posting list per size step, so a short set does not make longer ones candidates.
_SIZE_STEP = 1.02
# Sentinel for a shingle that occurs in several parties. Real party IDs are never negative.
_MULTIPLE_PARTIES = -1


def build_index_entries(
    members: DataFrame, segmentation: Segmentation, entries_per_task: int
) -> DataFrame:
    """Return each member's postings, and probes that find every smaller match in another ``party``.

    Matching is limited to the member's ``family``. Each entry includes its ``block`` and ``party``.
    """
    prefixes = saved(_compute_prefixes(members, segmentation, entries_per_task))
    size_bin = F.floor(F.log(_SIZE_STEP, "size"))
    postings = prefixes.filter("posts").withColumn(
        "key", F.xxhash64("shingle", size_bin)
    )
    posting_stats = postings.groupBy("shingle", "key").agg(
        F.expr("min(size) AS least_size"), F.expr("max(reach) AS most_reach")
    )
    probes = prefixes.join(saved(posting_stats), "shingle").filter(
        "least_size <= least(size, reach) AND size <= most_reach"
    )
    entry_columns = "member", "block", "party", "key"
    return probes.selectExpr(*entry_columns, "true AS probes", "false AS posts").union(
        postings.selectExpr(*entry_columns, "false AS probes", "true AS posts")
    )


def _compute_prefixes(
    members: DataFrame, segmentation: Segmentation, entries_per_task: int
) -> DataFrame:
    """Return each shingle that could be the first a set shares with a match of size up to ``reach``."""
    n_chunks = parcels.compute_bucket_count(
        members, F.col("n_shingles"), entries_per_task
    )
    chunks = (
        members.select("member", "family", "block", "party", "is_home", "shingles")
        .withColumn("chunk", F.pmod(F.xxhash64("member"), F.lit(n_chunks)))
        .groupBy("chunk")
    )
    responses = (
        chunks.applyInArrow(
            lambda chunk: _build_count_requests(chunk, n_chunks), _REQUEST_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
    )
    return chunks.cogroup(responses.groupBy("bucket")).applyInArrow(
        lambda chunk, counts: _select_rarest_shingles(segmentation, chunk, counts),
        _PREFIX_SCHEMA,
    )


def _hash_shingles_by_family(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, salted by family, and each member's bounds."""
    shingles, bounds = arrays.unpack_binary(chunk["shingles"], np.uint64)
    salts = arrays.mix64(chunk["family"].to_numpy())
    return shingles ^ np.repeat(salts, np.diff(bounds)), bounds


def _party_per_shingle(shingle_indices: np.ndarray, parties: np.ndarray) -> np.ndarray:
    """Return each distinct shingle's party, or ``_MULTIPLE_PARTIES`` if it occurs in several."""
    shingle_parties = np.empty(shingle_indices.max() + 1, np.int64)
    shingle_parties[shingle_indices] = parties
    shingle_parties[shingle_indices[shingle_parties[shingle_indices] != parties]] = (
        _MULTIPLE_PARTIES
    )
    return shingle_parties


def _build_count_requests(chunk: pa.Table, n_buckets: int) -> pa.Table:
    shingles, bounds = _hash_shingles_by_family(chunk)
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    parties = _party_per_shingle(
        inverse, np.repeat(chunk["party"].to_numpy(), np.diff(bounds))
    )
    buckets = parcels.hash_to_bucket(distinct, n_buckets)
    requests = parcels.partition_by_bucket(
        buckets, shingles=distinct, counts=counts, parties=parties
    )
    return requests.append_column("chunk", pa.repeat(chunk["chunk"][0], len(requests)))


def _build_count_responses(bucket: pa.Table) -> pa.Table:
    """Return, per chunk, the global frequency of each of its shingles that occurs in several parties."""
    shingles, bounds = arrays.unpack_binary(bucket["shingles"], np.uint64)
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, arrays.unpack_binary(bucket["counts"], np.int64)[0])[
        inverse
    ]
    parties = _party_per_shingle(
        inverse, arrays.unpack_binary(bucket["parties"], np.int64)[0]
    )[inverse]
    shared = np.flatnonzero(parties == _MULTIPLE_PARTIES)
    chunk_ids = np.repeat(bucket["chunk"].to_numpy(), np.diff(bounds))[shared]
    return parcels.partition_by_bucket(
        chunk_ids, shingles=shingles[shared], counts=totals[shared]
    )


def _select_rarest_shingles(
    segmentation: Segmentation, chunk: pa.Table, responses: pa.Table
) -> pa.Table:
    shingles, bounds = _hash_shingles_by_family(chunk)
    shared, response_indices = HashIndex(
        arrays.unpack_binary(responses["shingles"], np.uint64)[0]
    ).find(shingles)
    counts = arrays.unpack_binary(responses["counts"], np.float64)[0][response_indices]
    row_indices = arrays.row_indices(bounds)[shared]
    order = np.lexsort((shingles[shared], counts, row_indices))
    shared, row_indices = shared[order], row_indices[order]

    sizes = np.diff(bounds)[row_indices]
    suffix_lengths = np.searchsorted(row_indices, row_indices, "right") - np.arange(
        len(row_indices)
    )
    max_match_sizes = segmentation.reach(sizes, suffix_lengths)
    columns = {
        **{
            name: chunk[name].to_numpy()[row_indices]
            for name in ("member", "block", "party")
        },
        "shingle": shingles[shared].view(np.int64),
        "size": sizes,
        "reach": max_match_sizes,
        "posts": chunk["is_home"].to_numpy()[row_indices] & (max_match_sizes >= sizes),
    }
    return pa.table(columns).filter(segmentation.links(suffix_lengths, sizes))
