"""Locality-sensitive hashing of unit vectors using the E8 lattice, the best known quantiser in eight dimensions."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from coppice.llm.text import mix64

# The 240 shortest vectors of E8: the offsets from a lattice point to its Voronoi neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

ROWS_PER_STEP = 256


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: the closer of its nearest D8 and D8 + 1/2 points (Conway and Sloane)."""
    d8 = _nearest_d8_points(points)
    shifted_d8 = _nearest_d8_points(points - 0.5) + 0.5
    is_d8_closer = np.square(points - d8).sum(axis=1) <= np.square(
        points - shifted_d8
    ).sum(axis=1)
    return np.where(is_d8_closer[:, None], d8, shifted_d8)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.where(
        points[odd_rows, max_error_dim] > rounded[odd_rows, max_error_dim], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that maps a vector to its *home* cell and the ``probes`` nearest neighbouring cells per table.

    A cell consists of one lattice point for each of ``lattices`` random projections to eight dimensions. Projections
    are scaled so that pairs at the search radius differ by ``noise`` per coordinate. The defaults give over 99% recall
    for those pairs, and about one in 10,000 unrelated pairs collides per table. For more vectors per label, increase
    ``lattices`` to reduce cell sizes and ``tables`` to maintain recall.
    """

    tables: int = 10
    probes: int = 2
    lattices: int = 2
    noise: float = 0.17
    seed: int = 42

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return cell IDs indexed by (vector, table, probe), home cell first, for finding pairs within ``radius``."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.lattices, 8)
        projection = rng.normal(
            scale=self.noise / radius, size=(unit_vectors.shape[1], np.prod(shape))
        )
        shift = rng.uniform(0, 2, np.prod(shape))
        # A cell ID is linear in the cell's doubled coordinates, so each root changes it by a fixed delta.
        coefficients = rng.integers(1 << 63, size=shape)
        table_offsets = rng.integers(1 << 63, size=self.tables)
        root_deltas = (coefficients @ (2 * ROOTS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )

        cells = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), ROWS_PER_STEP):
            points = (
                unit_vectors[start : start + ROWS_PER_STEP] @ projection + shift
            ).reshape(-1, 8)
            nearest = nearest_points(points)
            home = table_offsets + (
                (2 * nearest).astype(np.int64).reshape(-1, *shape) * coefficients
            ).sum(axis=(2, 3))
            probe_scores = ((points - nearest) @ ROOTS.T).reshape(
                len(home), self.tables, -1
            )
            probed_cells = [home[..., None]]
            for _ in range(self.probes):
                best_root = probe_scores.argmax(axis=2, keepdims=True)
                probed_cells.append(
                    probed_cells[0] + np.take_along_axis(root_deltas, best_root, axis=2)
                )
                np.put_along_axis(probe_scores, best_root, -np.inf, axis=2)
            cells[start : start + ROWS_PER_STEP] = np.concatenate(probed_cells, axis=2)
        return mix64(cells.view(np.uint64)).view(np.int64)
