"""NumPy helpers for encoding, tokenising and 64-bit fingerprinting of Arrow text batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Texts = pa.Array | pa.ChunkedArray

_MAX_SLICE_BYTES = 1 << 20
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def iter_batch_slices(texts: Texts) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about 1 MiB to bound memory usage."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // _MAX_SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def encode_utf8(texts: Texts) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words(NamedTuple):
    """A tokenised batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def verbatim(cls, texts: Texts) -> "Words":
        """Tokenise on ASCII whitespace, without normalisation."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def normalised(cls, texts: Texts) -> "Words":
        """Lowercase and tokenise into runs of Unicode letters, marks and digits."""
        normalised_texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        return cls._split(normalised_texts, _ALPHANUMERIC)

    @classmethod
    def _split(cls, texts: Texts, is_word_byte: bytes) -> "Words":
        encoded_texts = encode_utf8(texts)
        # Pad with spaces so an 8-byte read from any position in a word stays in bounds.
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        word_mask = np.frombuffer(data.translate(is_word_byte), bool)
        starts, ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = (
            counts_to_offsets(np.array([len(encoded) + 1 for encoded in encoded_texts]))
            + 1
        )
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    def hashes(self) -> np.ndarray:
        """Fingerprint each word by summing the hashes of its 8-byte chunks."""
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).view(np.uint64)
            excess_bits = (8 - np.minimum(remaining_bytes, 8)) << 3
            return mix64(mix64(unaligned_view[starts] << excess_bits) + remaining_bytes)

        hashes = hash_chunks(self.starts, self.ends)
        word_idx, chunk_idx = enumerate_groups((self.ends - self.starts - 1) >> 3)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + 8 * chunk_idx + 8, self.ends[word_idx]),
        )
        return hashes

    def windows(self, size: int, keep_short: bool = False) -> "Windows":
        """Return all n-grams of ``size`` words. With ``keep_short``, a shorter text yields one."""
        min_windows = np.minimum(self.counts, 1) if keep_short else 0
        text_idx, position = enumerate_groups(
            np.maximum(self.counts - size + 1, min_windows)
        )
        start = self.first_words[text_idx] + position
        end = np.minimum(start + size, self.first_words[1:][text_idx])
        # Polynomial rolling hash of the word fingerprints, computed as a difference of prefix sums.
        powers, inverse_powers = (
            np.cumprod(
                np.full(len(self.starts), pow(_GOLDEN, exponent, 1 << 64), np.uint64)
            )
            for exponent in (1, -1)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes() * powers)]
        )
        return Windows(
            mix64((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]),
            text_idx,
            position,
        )


class Windows(NamedTuple):
    """Word n-grams in text order, each with its fingerprint, text index and first word position."""

    fingerprints: np.ndarray
    text: np.ndarray
    place: np.ndarray
