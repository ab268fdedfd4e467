"""Pigeonhole signatures for Jaccard similarity.

Two sets of a given similarity differ in a bounded number of elements. If the universe is split into
more segments than that, they agree on some segment (Deng, Li, Wen and Feng, "An efficient partition
based method for exact set similarity joins", 2015). The bound grows with set size, so each size
band has its own segment count, and a pair is compared in the band of its smaller set.
"""

import math
from fractions import Fraction

import numpy as np

from millrace.llm.arrays import lengths_to_bounds, concat_ranges, mix64

_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 2**31
# Use more segments than the minimum, so that a set can skip some that it shares by chance.
_SURPLUS_FACTOR = 1.15


class Segmentation:
    """Size bands and their segments for a Jaccard threshold, treated as an exact fraction."""

    def __init__(self, threshold: float):
        if not 0.5 <= threshold <= 1:
            raise ValueError(
                "segments tell sets apart only for thresholds from 0.5 to 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        self._shared, self._all = exact_threshold.as_integer_ratio()
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.floor(
                    (upper_bounds[-1] + 1) * max(_BAND_RATIO, 1 / exact_threshold)
                )
            )
        self._tops = np.array(upper_bounds)
        max_differences = self._differences(
            self._tops, self._largest_partner(self._tops)
        )
        self.n_segments = (
            np.ceil(_SURPLUS_FACTOR * max_differences).astype(np.int64) + 1
        )

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of intersection and union sizes meets the threshold."""
        return intersection_sizes * self._all >= union_sizes * self._shared

    def reach(self, sizes: np.ndarray, intersection_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given each set's size and intersection size."""
        return intersection_sizes * (self._all + self._shared) // self._shared - sizes

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands in which each set is compared, as a flat array with per-set bounds.

        Each set gets its home band, then the band below if that could contain a match.
        """
        home_bands = np.searchsorted(self._tops, sizes)
        needs_lower_band = (home_bands > 0) & (
            sizes <= self._largest_partner(self._tops[home_bands - 1])
        )
        counts = (sizes > 0).astype(np.int64) + needs_lower_band
        return np.repeat(home_bands, counts) - concat_ranges(
            0, counts
        ), lengths_to_bounds(counts)

    def is_home(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        return sizes <= self._tops[bands]

    def tolerance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and any match in a band."""
        is_home = self.is_home(sizes, bands)
        max_match_sizes = np.where(
            is_home, self._largest_partner(sizes), self._tops[bands]
        )
        return self._differences(sizes, max_match_sizes)

    def spare_lookups(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many lookups (of two per segment) a set can skip without missing a smaller match."""
        n_required = self._differences(sizes, np.minimum(sizes, self._tops[bands])) + 1
        return 2 * self.n_segments[bands] - n_required

    def signatures(
        self, elements: np.ndarray, bounds: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment hashes of all sets, per-set bounds, and each element's segment index.

        The hash is a sum, so deleting an element from a segment subtracts it from the signature.
        """
        counts = self.n_segments[bands]
        sizes = np.diff(bounds)
        shift = np.uint64(32)
        segment_bounds = lengths_to_bounds(counts)
        segments = (
            (elements >> shift) * np.repeat(counts.astype(np.uint64), sizes)
        ) >> shift
        segment_indices = segments.view(np.int64) + np.repeat(
            segment_bounds[:-1], sizes
        )
        signatures = mix64(concat_ranges(bands << 40, counts))
        np.add.at(signatures, segment_indices, elements)
        return signatures, segment_bounds, segment_indices

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self._all // self._shared

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes)
            * (self._all - self._shared)
            // (self._all + self._shared)
        )
