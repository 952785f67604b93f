"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe (Andoni et al., 2015).

Each hash rotates a unit vector and returns the nearest signed axis. The rotation is three rounds of
random sign flips and a fast Hadamard transform. A bucket id concatenates as many hashes as the
table size requires, with the last hash using fewer axes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_MAX_DISTANCE = 1e100


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    dim, num_columns = columns.shape
    result = np.ascontiguousarray(columns * dim**-0.5)
    for level in range(dim.bit_length() - 1):
        upper, lower = result.reshape(
            dim >> level + 1, 2, num_columns << level
        ).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
    return result


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each. Bucket ids are unique across tables."""

    centre: np.ndarray
    radius: float
    signs: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, tables: int, bits: int, seed: int
    ) -> "CrossPolytopeTables":
        """Generate random rotations. The sample is only used to estimate the centre and radius."""
        centre = np.median(sample, axis=0)
        radius = float(np.median(np.hypot.reduce(sample - centre, axis=1, initial=0)))
        axis_bits = sample.shape[1].bit_length()
        shape = tables, -(-bits // (axis_bits + 1)), _ROUNDS, 1 << axis_bits, 1
        signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        return cls(centre, radius or 1.0, signs, bits)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        unit_vectors = self._on_sphere(vectors)
        table_buckets = []
        for table in range(len(self.signs)):
            bucket = np.full(len(vectors), table)
            for similarities in self._closeness(unit_vectors, table):
                bucket = bucket * similarities.shape[1] + similarities.argmax(axis=1)
            table_buckets.append(bucket)
        return np.stack(table_buckets, axis=1)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, most similar axes first."""
        unit_vectors = self._on_sphere(vectors)
        table_probes = []
        for table in range(len(self.signs)):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for similarities in self._closeness(unit_vectors, table):
                num_axes = similarities.shape[1]
                sums = (scores[:, :, None] + similarities[:, None, :]).reshape(
                    len(vectors), -1
                )
                best = np.argsort(-sums, axis=1, kind="stable")[:, :num_probes]
                scores = np.take_along_axis(sums, best, axis=1)
                buckets = (
                    np.take_along_axis(buckets, best // num_axes, axis=1) * num_axes
                    + best % num_axes
                )
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors to unit-length columns by inverse stereographic projection.

        L2 normalisation would discard the magnitudes, which Euclidean distance depends on.
        """
        scaled = np.clip(
            (vectors - self.centre) / self.radius, -_MAX_DISTANCE, _MAX_DISTANCE
        ).T
        squared_norms = (scaled * scaled).sum(axis=0)
        unit_vectors = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        unit_vectors[: len(scaled) + 1] = np.vstack([2 * scaled, squared_norms - 1]) / (
            squared_norms + 1
        )
        return unit_vectors

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the dot products of rotated vectors and signed axes for each hash in a table."""
        remaining_bits = self.bits
        for rounds in self.signs[table]:
            rotated = unit_vectors
            for signs in rounds:
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << remaining_bits - 1].T
            remaining_bits -= projections.shape[1].bit_length()
            yield np.hstack([projections, -projections])
