"""Cross-polytope hashing of unit vectors (Andoni et al., "Practical and optimal LSH for angular
distance", 2015).

Each vector is rotated and hashed to its nearest signed axis. Three rounds of random sign flips and
fast Hadamard transforms approximate a random rotation. Each table concatenates as many of these
hashes as its bucket count requires; the last hash may use only a subset of the axes.
"""

from dataclasses import dataclass

import numpy as np

NUM_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    size = len(columns)
    result = columns / np.sqrt(len(columns))
    stride = 1
    while stride < size:
        pairs = result.reshape(size // (2 * stride), 2, -1)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(columns.shape)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, in descending order."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index with ``tables`` tables of ``2 ** bits`` buckets and ``probes`` probes per table."""

    dimension: int
    bits: int
    tables: int
    probes: int
    seed: int = 0

    @property
    def axes(self) -> int:
        """The dimension, padded to a power of two."""
        return 1 << (self.dimension - 1).bit_length()

    def rotate(self, vectors: np.ndarray, table: int, part: int) -> np.ndarray:
        """Apply the pseudo-random rotation for one part of a table's hash to each row."""
        columns = np.pad(vectors, [(0, 0), (0, self.axes - self.dimension)]).T
        rng = np.random.default_rng([self.seed, table, part])
        for signs in rng.choice([-1.0, 1.0], (NUM_ROTATION_ROUNDS, self.axes, 1)):
            columns = hadamard_transform(signs * columns)
        return columns.T

    def buckets(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return each row's own bucket, then the next nearest, ranked by summed axis coordinates."""
        buckets = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        bits_per_hash = self.axes.bit_length()
        for part, remaining_bits in enumerate(range(self.bits, 0, -bits_per_hash)):
            bits = min(remaining_bits, bits_per_hash)
            rotated = self.rotate(vectors, table, part)[:, : 1 << (bits - 1)]
            axes, axis_scores = _top_k(np.hstack([rotated, -rotated]), num_probes)
            candidate_scores = (scores[:, :, None] + axis_scores[:, None]).reshape(
                len(vectors), -1
            )
            candidates = (buckets[:, :, None] << bits | axes[:, None]).reshape(
                len(vectors), -1
            )
            top_indices, scores = _top_k(candidate_scores, num_probes)
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return table << self.bits | buckets
