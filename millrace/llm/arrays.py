"""NumPy helpers for ragged arrays, stored as flat values plus row offsets (``bounds``)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of this size to keep intermediate arrays small.
_CHUNK_BYTES = 512 * 1024


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about 512 KiB of text each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    splits = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    return (
        slice(a, b) for a, b in pairwise([0, *splits.tolist(), len(texts)]) if a < b
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, then the end of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Unsigned sums wrap on overflow."""
    cumulative = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[bounds])


def row_value_counts(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's distinct values in ascending order, their row offsets and their counts."""
    sorted_values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        sorted_values[start:stop].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[bounds] = True
    run_starts = np.flatnonzero(is_first)
    return (
        sorted_values[run_starts[:-1]],
        np.searchsorted(run_starts, bounds),
        np.diff(run_starts),
    )


def row_maxima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the maximum of each row, or 0 for an empty row."""
    maxima = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    maxima[is_nonempty] = np.maximum.reduceat(values, bounds[:-1][is_nonempty])
    return maxima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column without nulls into flat values and row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def listed_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column without nulls to a float64 matrix, zero-padding short rows."""
    matrix = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrix
