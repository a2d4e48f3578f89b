"""Locality-sensitive hashing with the E8 lattice (Jégou et al., 2008; decoding after Conway and Sloane, 1982)."""

import math
from dataclasses import dataclass

import numpy as np

from salesmart.llm.arrays import splitmix64

# The standard deviation of a projected unit vector's coordinates, in lattice units.
_SCALE = 0.5
# The approximate probability that two unrelated vectors collide in one block at that scale.
_RANDOM_COLLISION_RATE = 0.008
_RANDOM_SHARED_CELL_RATE = 0.05
_NUM_PROBES = 2
_NUM_TRIALS = 20_000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the union of D8 (integer points with an even sum) and D8 + 1/2."""
    return _select_nearer(points, _nearest_d8(points), _nearest_d8(points - 0.5) + 0.5)


def nearest_facet_step(offsets: np.ndarray) -> np.ndarray:
    """For each offset from a lattice point, return the step to the neighbour across the nearest Voronoi facet.

    Of the 240 steps, 112 change two coordinates by one, and 128 change all by a half, with an even number of negative
    signs. The best step of each type follows the offset's signs, so only those two are compared.
    """
    magnitudes = np.abs(offsets)
    signs = np.copysign(1, offsets)
    max_mask = _argmax_mask(magnitudes)
    integer_step = signs * (max_mask | _argmax_mask(magnitudes - 2.0 * max_mask))
    flip_mask = _argmax_mask(-magnitudes) & (signs.prod(axis=1, keepdims=True) < 0)
    return _select_nearer(offsets, integer_step, signs * (0.5 - flip_mask))


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    has_odd_sum = (rounded.sum(axis=1, keepdims=True).astype(np.int64) & 1).astype(bool)
    return rounded + np.copysign(_argmax_mask(np.abs(errors)) & has_odd_sum, errors)


def _select_nearer(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    delta = left - right
    return right + delta * (
        ((2 * points - left - right) * delta).sum(axis=1, keepdims=True) >= 0
    )


def _argmax_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each row's maximum."""
    mask = values == values.max(axis=1, keepdims=True)
    found = np.zeros(len(values), bool)
    for column in mask.T:
        column &= ~found
        found |= column
    return mask


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each hash table projects a vector onto ``blocks * 8`` random directions and finds its cell."""

    tables: int
    blocks: int
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "LatticeHash":
        """Choose enough blocks that unrelated vectors rarely collide, and enough tables to reach ``recall``.

        With Gaussian projections, a pair's collision probability depends only on its angle, so the per-table
        probability at the threshold can be simulated without the data. More similar pairs collide more often.
        """
        num_blocks = max(
            _NUM_PROBES,
            math.ceil(
                math.log(
                    _RANDOM_SHARED_CELL_RATE / max(num_vectors, 1),
                    _RANDOM_COLLISION_RATE,
                )
            ),
        )
        rng = np.random.default_rng(seed)
        left, noise = rng.normal(0, _SCALE, (2, _NUM_TRIALS, num_blocks, 8))
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * noise
        shifts = rng.uniform(0, 2, left.shape)
        collides = _find_collisions(
            _hash_to_cells(left + shifts), _hash_to_cells(right + shifts)
        )[0]
        collision_rate = np.clip(collides.mean(), 1 / _NUM_TRIALS, 1 - 1 / _NUM_TRIALS)
        return cls(
            math.ceil(math.log(1 - recall) / math.log(1 - collision_rate)),
            num_blocks,
            seed,
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell in one table, followed by the neighbouring cells it probes."""
        dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimensions, table])
        projection = rng.normal(0, _SCALE, (dimensions, self.blocks * 8))
        points = unit_vectors @ projection + rng.uniform(0, 2, self.blocks * 8)
        return _hash_to_cells(points.reshape(-1, self.blocks, 8)) ^ rng.integers(2**63)

    def first_meetings(
        self,
        unit_vectors: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the cell where each pair of unit vectors first collides, or 0 if it never does.

        Similar pairs collide in early tables, and a vector is no longer hashed once all of its pairs have collided.
        """
        first_cells = np.zeros(len(left_indices), np.int64)
        pending = np.arange(len(left_indices))
        cells = np.zeros((len(unit_vectors), 1 + _NUM_PROBES), np.int64)
        for table in range(self.tables):
            if not len(pending):
                break
            is_active = np.zeros(len(unit_vectors), bool)
            is_active[left_indices] = is_active[right_indices] = True
            cells[is_active] = self.cells(unit_vectors[is_active], table)
            collides, collision_cells = _find_collisions(
                cells.take(left_indices, axis=0), cells.take(right_indices, axis=0)
            )
            first_cells[pending[collides]] = collision_cells[collides]
            pending = pending[~collides]
            left_indices = left_indices[~collides]
            right_indices = right_indices[~collides]
        return first_cells


def _find_collisions(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each pair collides in one table, and in which cell. Only the pair's two home cells count."""
    in_left_home = (right.T == left[:, 0]).any(axis=0)
    in_right_home = (left.T == right[:, 0]).any(axis=0)
    return in_left_home | in_right_home, np.where(in_left_home, left[:, 0], right[:, 0])


def _hash_to_cells(points: np.ndarray) -> np.ndarray:
    """Hash each row of blocks to its home cell, plus probes across the nearest facet of the blocks closest to one."""
    home_hashes = []
    step_hashes = []
    facet_scores = []
    for block in range(points.shape[1]):
        # Column-major layout lets sums and maxima over the eight coordinates run on long contiguous arrays.
        coordinates = np.asfortranarray(points[:, block])
        home = nearest_e8(coordinates)
        offsets = coordinates - home
        step = nearest_facet_step(offsets)
        home_hashes.append(_linear_hash(home, block))
        step_hashes.append(_linear_hash(step, block))
        facet_scores.append((offsets * step).sum(axis=1))
    probe_blocks = np.argsort(-np.array(facet_scores), axis=0)[:_NUM_PROBES]
    home = np.sum(home_hashes, axis=0)
    return splitmix64(
        np.vstack(
            [
                home,
                home + np.take_along_axis(np.array(step_hashes), probe_blocks, axis=0),
            ]
        ).T
    ).view(np.int64)


def _linear_hash(lattice_points: np.ndarray, block: int) -> np.ndarray:
    """Hash lattice points linearly, so that a neighbour's hash is the home hash plus the step hash."""
    weights = splitmix64(np.arange(8 * block, 8 * block + 8)).view(np.int64)
    return ((2 * lattice_points).astype(np.int64) * weights).sum(axis=1)
