"""Utilities for word shingling and Jaccard similarity thresholds."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rentfold.llm.arrays import (
    SEQUENCE_FACTOR,
    hash_words,
    sizes_to_offsets,
    positions_within_runs,
    split_words,
)


class Threshold(NamedTuple):
    """A minimum Jaccard similarity, stored as the fraction `top / bottom` so comparisons use integer arithmetic."""

    top: int
    bottom: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return self.bottom * overlap >= self.top * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap a set of this size needs with any other set to meet the threshold."""
        return -(-self.top * size // self.bottom)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words, words_per_text = split_words(pc.ascii_lower(texts))
    hashes = np.append(hash_words(words), np.zeros(width, np.uint64))
    remaining_words = np.repeat(words_per_text, words_per_text) - positions_within_runs(
        words_per_text
    )
    shingles = np.zeros(len(words), np.uint64)
    for offset in range(width):
        shingles = shingles * SEQUENCE_FACTOR + hashes[offset : offset + len(words)] * (
            remaining_words > offset
        )
    counts = np.maximum(words_per_text - width + 1, np.minimum(words_per_text, 1))
    ranges = zip(sizes_to_offsets(words_per_text).tolist(), counts.tolist())
    return [
        sorted_distinct(shingles[start : start + count].view(np.int64))
        for start, count in ranges
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def set_id(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint that is identical for equal shingle sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
