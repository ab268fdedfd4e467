"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    row_sums,
    mix64,
    unpack_binary,
)

# UTF-8 byte classes. Every non-ASCII character counts as a letter.
DIGITS = string.digits.encode()
CAPITALS = string.ascii_uppercase.encode()
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
ALPHANUMERIC = LETTERS + DIGITS
NON_WHITESPACE = bytes(
    byte for byte in range(256) if chr(byte) not in string.whitespace
)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class TextBytes:
    """Concatenated UTF-8 texts, each followed by one space. Nulls are treated as empty strings."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        filled = texts.cast(pa.string()).fill_null("")
        data, bounds = unpack_binary(pc.binary_join_element_wise(filled, "", " "))
        return cls(data.tobytes(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def among(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to ``byte_class``."""
        lookup = np.zeros(256, np.uint8)
        lookup[list(byte_class)] = 1
        return np.frombuffer(self.data.translate(lookup.tobytes()), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_class``."""
        return np.add.reduceat(self.among(byte_class), self.bounds[:-1], dtype=np.int32)

    def count_at(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` within each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))


class Words:
    """Words in a batch of texts: maximal runs of ``alphabet`` bytes, with ASCII lowercased."""

    def __init__(self, texts: TextBytes, alphabet: bytes):
        edges = np.flatnonzero(np.diff(texts.among(alphabet), prepend=False))
        self.starts = np.ascontiguousarray(edges[::2])
        self.lengths = edges[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        padded = texts.data.lower() + bytes(8)
        self._eight_bytes = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = self._heads + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = self._block(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += row_sums(
            mix64(blocks + mix64(offsets)), lengths_to_bounds(n_blocks)
        )
        return mix64(hashes)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` (at most eight) of each word."""
        return mix64(
            (self._heads & _LOW_BYTE_MASKS[n_bytes]) ^ mix64(np.array([n_bytes]))
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A text with fewer words produces a single shingle, and a text with no words produces none.
        """
        counts = np.where(self.counts < width, self.counts > 0, self.counts - width + 1)
        padded_bounds = lengths_to_bounds(self.counts + width - 1)
        padded = np.zeros(padded_bounds[-1] + width - 1, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes
        rolling = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(width):
            rolling *= _HASH_MULTIPLIER
            rolling += padded[offset : offset + len(rolling)]
        return mix64(
            rolling[concat_ranges(padded_bounds[:-1], counts)]
        ), lengths_to_bounds(counts)

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._block(self.starts, self.lengths)

    def _block(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class HashIndex:
    """Index for matching large arrays of hashes against a small set of known hashes."""

    def __init__(self, known_hashes: np.ndarray):
        self._order = np.argsort(known_hashes)
        self._known = known_hashes[self._order]
        self._shift = np.uint64(64 - min(24, len(known_hashes).bit_length() + 6))

    @cached_property
    def _taken(self) -> np.ndarray:
        occupied = np.zeros(2 ** (64 - int(self._shift)), bool)
        occupied[self._known >> self._shift] = True
        return occupied

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``hashes`` and its index in the known hashes."""
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self._known, hashes[candidates]).clip(
            max=len(self._known) - 1
        )
        is_match = self._known[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]


def extract_words(texts: list[str]) -> Words:
    """Split a small list of texts into alphanumeric words."""
    return Words(TextBytes.of(pa.array(texts, pa.string())), ALPHANUMERIC)
