"""Weighted Jaccard similarity and MinHash signatures for TF-IDF shingle vectors."""

from typing import NamedTuple

import numpy as np

from courtbook.llm.batches import mix64

_FEATURES_PER_BATCH = 256


class Vector(NamedTuple):
    """A sparse vector of the shingles a text shares with other texts, sorted by fingerprint.

    Shingles unique to the text never appear in an intersection, so only their total weight matters.
    """

    fingerprints: np.ndarray
    idf: np.ndarray
    tf: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> "Vector":
        size = len(data) // 16
        idf, tf = np.frombuffer(data, np.float32, offset=8 * size).reshape(2, size)
        return cls(np.frombuffer(data, np.uint64, size), idf, tf)

    def to_bytes(self) -> bytes:
        return (
            self.fingerprints.tobytes()
            + np.array([self.idf, self.tf], np.float32).tobytes()
        )

    @property
    def weights(self) -> np.ndarray:
        """The TF-IDF and term frequency weights, with one row per shingle."""
        return np.column_stack([self.idf.astype(np.float64) * self.tf, self.tf])

    def overlap(self, other: "Vector") -> np.ndarray:
        """Return the sum of element-wise minimum weights for each weighting scheme."""
        _, self_idx, other_idx = np.intersect1d(
            self.fingerprints,
            other.fingerprints,
            assume_unique=True,
            return_indices=True,
        )
        return np.minimum(self.weights[self_idx], other.weights[other_idx]).sum(axis=0)


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` samples using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two sets match on a sample equals their weighted Jaccard similarity.
    Each feature's random values are derived from its hash, so no lookup table is needed.
    """
    sample_idx = np.arange(num_samples)
    salts = mix64(sample_idx.astype(np.uint64))[:, None]
    min_cost = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_BATCH):
        chunk = slice(start, start + _FEATURES_PER_BATCH)
        hashes = mix64(features[chunk] ^ salts)
        hash_parts = np.moveaxis(
            hashes.view(np.uint16).reshape(*hashes.shape, 4), -1, 0
        )
        exponential = -np.log((hash_parts.astype(np.float32, order="C") + 0.5) / 65536)
        # For exponentials X and Y, X + Y is Gamma(2, 1) and X / (X + Y) is an independent uniform.
        width = exponential[0] + exponential[1]
        scale = exponential[2] + exponential[3]
        shift = exponential[0] / width
        step = np.floor(np.log(weights[chunk]).astype(np.float32) / width + shift)
        cost = np.log(scale) - width * (step - shift + 1)
        min_idx = sample_idx, cost.argmin(axis=1)
        candidates = hashes[min_idx] + step[min_idx].astype(np.int64).view(np.uint64)
        samples = np.where(cost[min_idx] < min_cost, candidates, samples)
        min_cost = np.minimum(min_cost, cost[min_idx])
    return samples


def band_keys(
    features: np.ndarray, weights: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH bucket key per band. Two sets share a key if all samples in the band match."""
    samples = mix64(weighted_minhash(features, weights, num_bands * rows_per_band))
    return samples.reshape(num_bands, rows_per_band).sum(axis=1).view(np.int64)
