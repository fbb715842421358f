"""Multiprobe cross-polytope LSH (Andoni et al., Practical and Optimal LSH, 2015).

Each hash randomly rotates a vector and returns the nearest of the 2d signed axes. The rotation
uses three rounds of random sign flips and a fast Hadamard transform, costing O(d log d) instead of
O(d^2). A table's bucket key concatenates several hashes. Besides its home bucket, a vector probes
the buckets of its next-nearest axes, which are the next most likely to contain its neighbours.
"""

from __future__ import annotations

import math

import numpy as np

ROUNDS = 3
MIN_WIDTH = 64
PROBED_AXES = 4
BUCKETS_PER_VECTOR = 16
TRIAL_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the column-wise orthonormal Walsh-Hadamard transform. Height must be a power of 2."""
    height, num_columns = columns.shape
    source = columns / math.sqrt(height)
    target = np.empty(columns.shape, columns.dtype)
    source = np.ascontiguousarray(source)
    for level in range(height.bit_length() - 1):
        shape = height >> (level + 1), 2, num_columns << level
        halves = source.reshape(shape)
        out = target.reshape(shape)
        np.add(halves[:, 0], halves[:, 1], out=out[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=out[:, 1])
        source, target = target, source
    return source


class CrossPolytopeHash:
    """Independent LSH tables of several hashes each, for vectors of up to `width` dimensions."""

    def __init__(
        self, dimensions: int, tables: int, hashes: int, probes: int, seed: int = 0
    ):
        self.width = max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        self.tables = tables
        self.probes = min(probes, PROBED_AXES**hashes)
        shape = (tables, hashes, ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        probes: int,
    ) -> CrossPolytopeHash:
        """Choose enough hashes to separate `num_vectors` unrelated vectors, then the table count.

        The table count is set to find a pair at cosine similarity `threshold` with probability
        `recall`, based on one table's collision rate for random pairs at that similarity. More
        similar pairs have higher recall.
        """
        width = cls(dimensions, 1, 1, probes).width
        hashes = max(
            2, math.ceil(math.log(BUCKETS_PER_VECTOR * max(num_vectors, 1), 2 * width))
        )
        left, noise = np.random.default_rng(0).normal(size=(2, TRIAL_PAIRS, width))
        left = normalize_rows(left)
        noise = normalize_rows(noise - left * (left * noise).sum(axis=1, keepdims=True))
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        trial_hash = cls(dimensions, 1, hashes, probes)
        left_buckets = trial_hash.buckets(left)[:, 0]
        right_buckets = trial_hash.buckets(right)[:, 0]
        collisions = np.count_nonzero(
            probes_home_bucket(left_buckets, right_buckets)
            | probes_home_bucket(right_buckets, left_buckets)
        )
        if not collisions:
            raise ValueError(
                f"a cosine of {threshold} is too low to be found by hashing"
            )
        tables = math.ceil(
            math.log(1 - recall) / math.log(1 - collisions / (TRIAL_PAIRS + 1))
        )
        return cls(dimensions, tables, hashes, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return buckets indexed by (vector, table, probe) for unit vectors of `width` dimensions.

        Probe 0 is the home bucket. Rows are hashed independently, so batching does not affect them.
        """
        columns = np.ascontiguousarray(vectors.T, np.float32)
        return np.stack([self._probe(columns, signs) for signs in self._signs], axis=1)

    def _probe(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        """Return a table's probe buckets, keeping the lowest-cost axis combinations per hash."""
        num_vectors = columns.shape[1]
        buckets, costs = np.zeros((num_vectors, 1), np.int64), np.zeros(
            (num_vectors, 1), np.float32
        )
        for hash_signs in table_signs:
            rotated = columns
            for signs in hash_signs:
                rotated = hadamard_transform(rotated * signs)
            axes, axis_costs = _nearest_axes(rotated.T)
            buckets = (buckets[:, :, None] * 2 * self.width + axes[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None]).reshape(num_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets, costs = (
                np.take_along_axis(array, best_indices, 1) for array in (buckets, costs)
            )
        return buckets


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes and each projection's gap from the largest."""
    magnitudes = np.abs(rotated, order="C")
    rows = np.arange(len(rotated))
    axes, projections = [], []
    for _ in range(PROBED_AXES):
        axis = magnitudes.argmax(axis=1)
        axes.append(2 * axis + (rotated[rows, axis] < 0))
        projections.append(magnitudes[rows, axis])
        magnitudes[rows, axis] = -1
    return np.stack(axes, axis=1), projections[0][:, None] - np.stack(
        projections, axis=1
    )


def probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return, row by row for one table, whether the query probes the candidate's home bucket."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero rows, rescaling first to avoid overflow."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
