"""Locality-sensitive hashing of unit vectors onto E8, the densest lattice in eight dimensions.

E8 cells are more spherical than cubes, so nearby points collide more often for the same volume
(Jégou, Amsaleg, Schmid and Gros, "Query adaptative locality sensitive hashing", 2008).
"""

import math
from itertools import product

import numpy as np

from millrace.llm.arrays import mix64

# The 240 offsets from a lattice point to its nearest neighbours.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projected per-coordinate distance of a pair at the similarity threshold. A cell has volume 1.
_SPREAD = 0.1


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each point along the last axis.

    E8 consists of the integer and half-integer points with an even coordinate sum (Conway and
    Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes", 1982).
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - p).sum(axis=-1, keepdims=True)
        for p in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


class LatticeHash:
    """LSH with ``n_tables`` random projections, each quantised by ``n_lattices`` copies of E8.

    With the defaults, a pair exactly at the threshold collides in at least one table with over 99%
    probability, and two unrelated vectors collide about once in 50 million.
    """

    def __init__(
        self,
        dimension: int,
        threshold: float,
        n_tables: int = 16,
        n_lattices: int = 4,
        n_probes: int = 4,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        scale = _SPREAD / math.sqrt(2 - 2 * threshold)
        self._shape = (n_tables, n_lattices, 8)
        projections = [_axes(rng, dimension, 8 * n_lattices) for _ in range(n_tables)]
        self._axes = scale * np.hstack(projections)
        self._shifts = rng.uniform(0, 2, self._shape)
        self._factors = rng.integers(-(2**63), 2**63, self._shape)
        self._salts = rng.integers(-(2**63), 2**63, n_tables)
        self._n_probes = n_probes

    def cells(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-table hash keys for each vector's cell and its closest neighbouring cells."""
        n_rows = len(unit_vectors)
        n_tables = len(self._salts)
        points = (unit_vectors @ self._axes).reshape(
            n_rows, *self._shape
        ) + self._shifts
        centres = nearest_points(points)
        keys = ((2 * centres).astype(np.int64) * self._factors).sum(
            axis=(2, 3)
        ) + self._salts

        # Keys are linear in the coordinates, so a root adds the same delta to any cell's key.
        key_deltas = (self._factors @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            n_tables, -1
        )
        scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            n_rows, n_tables, -1
        )
        probe_keys = np.empty((n_rows, self._n_probes, n_tables), np.int64)
        for probe in range(self._n_probes):
            closest = scores.argmax(axis=-1)
            probe_keys[:, probe] = keys + key_deltas[np.arange(n_tables), closest]
            np.put_along_axis(scores, closest[..., None], -np.inf, axis=-1)
        return mix64(keys).view(np.int64), mix64(probe_keys.reshape(n_rows, -1)).view(
            np.int64
        )


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate; if the sum is odd, flip the rounding with the largest error."""
    rounded = np.rint(points)
    errors = points - rounded
    is_worst = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_worst * (rounded.sum(axis=-1, keepdims=True) % 2) * np.copysign(
        1, errors
    )


def _axes(rng: np.random.Generator, dimension: int, n_axes: int) -> np.ndarray:
    """Generate random axes, orthogonal where possible, on which a unit vector has variance 1."""
    left, _, right = np.linalg.svd(
        rng.normal(size=(dimension, n_axes)), full_matrices=False
    )
    return math.sqrt(max(dimension, n_axes)) * left @ right
