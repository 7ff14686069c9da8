"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. The random rotation is approximated by
three rounds of random sign flips and fast Hadamard transforms. A bucket id concatenates as many hashes as the table
size requires, and the last hash uses fewer axes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    n_rows, n_cols = matrix.shape
    result = np.array(matrix, order="C")
    for level in range(n_rows.bit_length() - 1):
        halves = result.reshape(1 << level, 2, (n_rows >> level + 1) * n_cols)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result / n_rows**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """A family of hash tables with ``2 ** bits`` buckets each. ``dimensions`` must be a power of two."""

    dimensions: int
    bits: int
    seed: int

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each row of ``unit_vectors`` in the given hash table."""
        buckets = np.zeros(len(unit_vectors), np.int64)
        for projections in self._closeness(unit_vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return up to ``n_probes`` buckets most likely to contain each row's neighbours, starting with its own.

        An axis is penalized by the squared gap between its coordinate and the largest one. Penalties are additive
        across a bucket's hashes, so only the best partial buckets need to be kept at each step.
        """
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        penalties = np.zeros((len(unit_vectors), 1), np.float32)
        for projections in self._closeness(unit_vectors, table):
            axes, sq_gaps = _smallest_k(
                np.square(projections.max(axis=1, keepdims=True) - projections),
                n_probes,
            )
            best_idx, penalties = _smallest_k(
                (penalties[:, :, None] + sq_gaps[:, None, :]).reshape(
                    len(unit_vectors), -1
                ),
                n_probes,
            )
            prefix_idx, axis_idx = np.divmod(best_idx, axes.shape[1])
            buckets = np.take_along_axis(buckets, prefix_idx, 1) * projections.shape[
                1
            ] + np.take_along_axis(axes, axis_idx, 1)
        return buckets

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash function of a table, yield the projection of every rotated vector onto every signed axis."""
        bits_per_hash = self.dimensions.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            rng = np.random.default_rng([self.seed, table, bit_offset])
            rotated = unit_vectors.T.astype(np.float32)
            for _ in range(_ROTATION_ROUNDS):
                rotated = hadamard_transform(
                    rotated * rng.choice(np.float32([-1, 1]), (self.dimensions, 1))
                )
            coords = rotated[: 1 << min(bits_per_hash, self.bits - bit_offset) - 1].T
            yield np.hstack([coords, -coords])


def _smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, 1)
