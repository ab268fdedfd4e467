"""Inverted index of segment subsets, used by the Jaccard join to select candidate sets and probes.

Both steps count each signature over the whole corpus. There are about as many signatures as words,
so they are shuffled as packed rows (see ``parcels``). Duplicates are pre-aggregated in each task, so
a passage shared by a third of all documents does not skew a bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays, parcels
from millrace.llm.segments import Segmentation
from millrace.llm.words import HashIndex

_SIGNATURE_OWNER_SCHEMA = "bucket bigint, signatures binary, members binary"
_SHARED_OWNER_SCHEMA = "bucket bigint, members binary"
_REQUEST_SCHEMA = "bucket bigint, signatures binary, counts binary, chunk bigint"
_RESPONSE_SCHEMA = "bucket bigint, signatures binary, lengths binary"
_INDEX_ENTRY_SCHEMA = "member bigint, key bigint, probes boolean, posts boolean"


def capped_signature_indices(signatures: np.ndarray) -> np.ndarray:
    """Return the indices of at most two occurrences per signature, enough to detect duplicates."""
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[order[2:]] = sorted_signatures[2:] != sorted_signatures[:-2]
    return np.flatnonzero(keep_mask)


def count_shared_signatures(
    signatures_df: DataFrame, entries_per_task: int
) -> DataFrame:
    """Count the non-unique signatures of each ``member`` as ``n_shared``. May slightly overcount.

    Each input row lists ``members``, their signature ``counts``, and the ``signatures`` themselves.
    """
    n_signatures = F.expr("aggregate(counts, 0L, (total, n) -> total + n)")
    n_buckets = parcels.compute_bucket_count(
        signatures_df, n_signatures, entries_per_task
    )
    return (
        signatures_df.mapInArrow(
            partial(_bucket_signature_owners, n_buckets), _SIGNATURE_OWNER_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_signature_owners(bucket, n_buckets),
            _SHARED_OWNER_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_per_member, "member bigint, n_shared bigint")
    )


def holdings(
    members: DataFrame, segmentation: Segmentation, entries_per_task: int
) -> DataFrame:
    """Return each member's postings, and the cheapest probes that find every smaller match.

    Each chunk of members requests the posting list lengths of its signatures from the buckets,
    then uses them as costs to allocate its probes.
    """
    n_chunks = parcels.compute_bucket_count(
        members, F.col("n_shingles"), entries_per_task
    )
    chunks = (
        members.select("member", "band", "is_home", "spare", "shingles")
        .withColumn("chunk", F.pmod(F.xxhash64("member"), F.lit(n_chunks)))
        .groupBy("chunk")
    )
    responses = (
        chunks.applyInArrow(
            lambda chunk: _build_count_requests(segmentation, chunk, n_chunks),
            _REQUEST_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
    )
    return chunks.cogroup(responses.groupBy("bucket")).applyInArrow(
        lambda chunk, lengths: _allocate_probes(segmentation, chunk, lengths),
        _INDEX_ENTRY_SCHEMA,
    )


class _Entries:
    """The members' full segment subsets, followed by their single-element deletion variants."""

    def __init__(self, segmentation: Segmentation, members: pa.Table):
        shingles, bounds = arrays.unpack_binary(members["shingles"], np.uint64)
        bands = members["band"].to_numpy()
        full_signatures, self.subset_bounds, subset_indices = segmentation.signatures(
            shingles, bounds, bands
        )
        self.signatures = np.concatenate(
            [full_signatures, full_signatures[subset_indices] - shingles]
        )
        self.subsets = np.concatenate([np.arange(len(full_signatures)), subset_indices])
        self.owners = arrays.row_indices(self.subset_bounds)[self.subsets]
        self.is_cut = np.arange(len(self.subsets)) >= len(full_signatures)
        self.is_posted = members["is_home"].to_numpy()[self.owners]


def _bucket_signature_owners(
    n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures, _ = arrays.unpack_binary(batch["signatures"], np.uint64)
        owners = np.repeat(
            *(batch[name].flatten().to_numpy() for name in ("members", "counts"))
        )
        # Within a bucket, the lower 32 bits identify a signature with few collisions.
        buckets = parcels.hash_to_bucket(signatures, n_buckets)
        low_bits = signatures.astype(np.uint32)
        yield from parcels.partition_by_bucket(
            buckets, signatures=low_bits, members=owners
        ).to_batches()


def _find_shared_signature_owners(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Return the owner of each occurrence of a non-unique signature, repartitioned by member."""
    signatures, _ = arrays.unpack_binary(bucket["signatures"], np.uint32)
    owners, _ = arrays.unpack_binary(bucket["members"], np.int64)
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    member_ids = owners[counts[inverse] > 1]
    return parcels.partition_by_bucket(
        parcels.hash_to_bucket(arrays.mix64(member_ids), n_buckets), members=member_ids
    )


def _count_shared_per_member(bucket: pa.Table) -> pa.Table:
    member_ids, _ = arrays.unpack_binary(bucket["members"], np.int64)
    members, n_shared = np.unique(member_ids, return_counts=True)
    return pa.table({"member": members, "n_shared": n_shared})


def _build_count_requests(
    segmentation: Segmentation, chunk: pa.Table, n_buckets: int
) -> pa.Table:
    """Bucket the chunk's distinct signatures, with entry counts by ``(is_cut, is_posted)``."""
    entries = _Entries(segmentation, chunk)
    distinct, inverse = np.unique(entries.signatures, return_inverse=True)
    bins = 4 * inverse + 2 * entries.is_cut + entries.is_posted
    counts = (
        np.bincount(bins, minlength=4 * len(distinct)).astype(np.int32).reshape(-1, 4)
    )
    requests = parcels.partition_by_bucket(
        parcels.hash_to_bucket(distinct, n_buckets), signatures=distinct, counts=counts
    )
    return requests.append_column("chunk", pa.repeat(chunk["chunk"][0], len(requests)))


def _build_count_responses(bucket: pa.Table) -> pa.Table:
    """Return, per chunk, both posting list lengths of each signature that can yield a candidate pair."""
    signatures, bounds = arrays.unpack_binary(bucket["signatures"], np.uint64)
    counts = arrays.unpack_binary(bucket["counts"], np.int32)[0].reshape(-1, 4)
    _, inverse = np.unique(signatures, return_inverse=True)
    totals = np.array([np.bincount(inverse, weights) for weights in counts.T]).reshape(
        2, 2, -1
    )
    # Deletion variants are never matched against each other.
    matched = np.flatnonzero(
        ((totals.sum(axis=(0, 1)) > 1) & totals[0].any(axis=0))[inverse]
    )
    chunk_ids = np.repeat(bucket["chunk"].to_numpy(), np.diff(bounds))[matched]
    return parcels.partition_by_bucket(
        chunk_ids,
        signatures=signatures[matched],
        lengths=totals[:, 1].T[inverse[matched]],
    )


def _allocate_probes(
    segmentation: Segmentation, chunk: pa.Table, responses: pa.Table
) -> pa.Table:
    entries = _Entries(segmentation, chunk)
    shared_signatures, _ = arrays.unpack_binary(responses["signatures"], np.uint64)
    matched, response_indices = HashIndex(shared_signatures).find(entries.signatures)
    n_full, n_variants = (
        arrays.unpack_binary(responses["lengths"], np.float64)[0]
        .reshape(-1, 2)[response_indices]
        .T
    )
    is_full = ~entries.is_cut[matched]
    is_posted = entries.is_posted[matched]

    # Full subsets are keyed by their signature, and deletion variants by its bitwise complement.
    keys = np.concatenate(
        [entries.signatures[matched], ~entries.signatures[matched]]
    ).view(np.int64)
    posts = np.concatenate([is_posted & is_full, is_posted & ~is_full])
    costs = np.concatenate([n_full - (is_posted & is_full), n_variants * is_full])
    lookups = np.concatenate(
        [2 * entries.subsets[matched] + is_full, 2 * entries.subsets[matched]]
    )
    lookup_costs = np.bincount(lookups, costs, 2 * entries.subset_bounds[-1])
    is_selected = _select_cheapest_lookups(
        lookup_costs, 2 * entries.subset_bounds, chunk["spare"].to_numpy()
    )
    probes = (costs > 0) & is_selected[lookups]

    members = np.tile(chunk["member"].to_numpy()[entries.owners[matched]], 2)
    index_entries = pa.table(
        {"member": members, "key": keys, "probes": probes, "posts": posts}
    )
    return index_entries.filter(probes | posts)


def _select_cheapest_lookups(
    costs: np.ndarray, bounds: np.ndarray, n_skippable: np.ndarray
) -> np.ndarray:
    """Return a mask of the lookups to run, skipping each member's ``n_skippable`` most expensive.

    Lookups come in pairs: a subset's neighbours, then its exact match. The neighbour lookup also
    requires the exact one, so it carries the cost of both and is skipped first.
    """
    total_costs = costs.copy()
    total_costs[::2] += costs[1::2]
    by_cost_desc = np.lexsort((-total_costs, arrays.row_indices(bounds)))
    is_selected = np.ones(len(costs), bool)
    is_selected[by_cost_desc[arrays.concat_ranges(bounds[:-1], n_skippable)]] = False
    return is_selected
