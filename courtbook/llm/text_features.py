"""Document-level text features: hashed words, byte frequencies, length and repetition."""

from typing import NamedTuple

import numpy as np

from courtbook.llm.batches import Texts, Words, encode_utf8, counts_to_offsets

DIMENSIONS = 1 << 20
# Start index of each feature group. The first dimensions are reserved for non-word features.
_BYTES = 0
_LENGTHS = 256
_REPETITION = 320
_WORDS = 336


class CsrMatrix(NamedTuple):
    """A compressed sparse row matrix. Row ``i`` holds entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. Every row must be non-empty."""
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, np.diff(self.offsets)) * self.values
        )


def extract_text_features(texts: Texts) -> CsrMatrix:
    """Build a sparse feature matrix with one row per text, treating nulls as empty.

    Word features are binary, so a slur has the same weight in a long text as in a short one. Byte
    features use the square root of relative frequency, which captures all-caps text, markup and
    symbol runs. Length and the fraction of repeated word trigrams are bucketed and one-hot encoded.
    """
    words = Words.normalised(texts)
    row_ids = np.arange(len(texts))
    word_columns = _WORDS + (words.hashes() % (DIMENSIONS - _WORDS)).astype(np.int64)
    word_indices = _sorted_unique(
        np.repeat(row_ids, words.counts) * DIMENSIONS + word_columns
    )

    trigrams = words.windows(3)
    unique_trigrams = _sorted_unique(
        trigrams.text << 40 | (trigrams.fingerprints >> 24).astype(np.int64)
    )
    trigram_counts = np.bincount(trigrams.text, minlength=len(texts))
    repeat_counts = trigram_counts - np.bincount(
        unique_trigrams >> 40, minlength=len(texts)
    )
    repetition_indices = (
        row_ids * DIMENSIONS
        + _REPETITION
        + 8 * repeat_counts // np.maximum(trigram_counts, 1)
    )
    length_indices = (
        row_ids * DIMENSIONS + _LENGTHS + np.log2(words.counts + 1).astype(np.int64)
    )

    histograms = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in encode_utf8(texts)
    ]
    byte_counts = np.array(histograms).reshape(-1, 256)
    text_idx, byte = np.nonzero(byte_counts)
    sqrt_freqs = np.sqrt(
        byte_counts[text_idx, byte] / byte_counts.sum(axis=1)[text_idx]
    )

    flat_indices = np.concatenate(
        [
            text_idx * DIMENSIONS + _BYTES + byte,
            length_indices,
            repetition_indices,
            word_indices,
        ]
    )
    values = np.concatenate(
        [4 * sqrt_freqs, np.ones(len(flat_indices) - len(sqrt_freqs))]
    ).astype(np.float32)
    order = np.argsort(flat_indices, kind="stable")
    row, column = np.divmod(flat_indices[order], DIMENSIONS)
    return CsrMatrix(
        counts_to_offsets(np.bincount(row, minlength=len(texts))), column, values[order]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]
