"""Packing tokenised documents into fixed-length training sequences.

Implements shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, "Efficient
sequence packing without cross-contamination", 2021). The packing plan needs only the histogram of
piece lengths, whose size is bounded by the sequence length. The plan gives the number of sequences
for each pattern of lengths. Pieces are then ranked by length and joined to the patterns by rank.
"""

import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import lengths_to_bounds, pack_binary, concat_ranges
from millrace.llm.frames import range_join, with_row_index, unwrap_struct
from millrace.llm.tokenizing import Encoder
from millrace.storage import saved

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class Pattern(NamedTuple):
    """A layout of ``(length, repeats)`` runs of pieces, shared by ``count`` sequences."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), count)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). A null or empty text yields only ``end_id``. Each row is
    a separate document, even if its id is null or duplicated. Other columns are ignored. The
    tokenizer file is read on the driver and serialised with the tasks.
    """
    tokenize_fn = partial(
        _cut, Path(tokenizer_file).read_text("utf-8"), capacity, end_id
    )
    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_fn, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both 0-based and contiguous.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Equal-length pieces are assigned in ``doc_id``, ``start`` order, and
    duplicates each get their own slot. Empty input produces no sequences. All columns are kept,
    but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    materialized = saved(
        pieces.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("tie")
        )
    )
    valid_length = F.when(
        F.col("piece.length").between(1, capacity), F.col("piece.length")
    )
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    sort_keys = [F.desc("piece.length"), "piece.doc_id", "piece.start", "tie"]
    placements = _places(shortest_pack_first(histogram, capacity))
    assigned = range_join(
        with_row_index(materialized, sort_keys, "rank"),
        "rank",
        placements,
        "first_sequence first_offset repeats",
    )
    return unwrap_struct(
        assigned,
        "piece",
        sequence_id=F.expr("first_sequence + (rank - first) DIV repeats"),
        offset=F.expr("first_offset + (rank - first) % repeats * piece.length"),
    )


def build_sequences(packed_pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build each sequence's padded ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack lengths in descending order, each into the least-filled sequences that have room.

    Each length adds at most two patterns, so the pattern count is bounded by twice the capacity.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        while remaining:
            repeats = min(remaining, capacity // length)
            count, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns, Pattern(length * repeats, ((length, repeats),), count)
            )
    return sorted(patterns, reverse=True)


def _places(patterns: Iterable[Pattern]) -> list[tuple[int, ...]]:
    """Return the rank range, first sequence id, first offset and repeats of each pattern run."""
    runs_by_length = defaultdict(list)
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs_by_length[length].append(
                (pattern.count * repeats, sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += pattern.count

    placements, rank = [], 0
    for _, runs in sorted(runs_by_length.items(), reverse=True):
        for n_pieces, *placement in runs:
            placements.append((rank, rank + n_pieces, *placement))
            rank += n_pieces
    return placements


def _cut(
    definition: str, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A task has one core, so the tokenizer's own threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition)
    for batch in batches:
        for chunk, ids, bounds in encoder.encode(batch["text"]):
            doc_tokens = np.diff(bounds) + 1
            n_pieces = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            starts = capacity * concat_ranges(0, n_pieces)
            lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pack_binary(
                        np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
                    ),
                }
            )
    # The Python worker is reused by other jobs, so release the memory the allocators still hold.
    del encoder
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
