"""Split texts into passages and extract a fixed-size, vocabulary-free feature vector for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentfold.llm.arrays import (
    SEQUENCE_FACTOR,
    hash_words,
    sizes_to_offsets,
    positions_within_runs,
    split_words,
)

PASSAGE_WORDS = 64
WORD_BUCKETS, LENGTH_BINS = 64, 16

# Byte classes. Two additional classes cover the remaining ASCII bytes and all non-ASCII bytes.
CLASS_MEMBERS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
)
CLASSES = len(CLASS_MEMBERS) + 2
CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(CLASS_MEMBERS) if chr(byte) in members),
            CLASSES - 2,
        )
        for byte in range(128)
    ]
    + [CLASSES - 1] * 128,
    np.uint8,
)
FEATURES = CLASSES + CLASSES**2 + LENGTH_BINS + WORD_BUCKETS + 5
HASH_BITS = 40


class Bags(NamedTuple):
    """A batch of documents, with one `features` row per passage and each document's passage count in `sizes`."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Bags":
        sizes = self.sizes[doc_idx]
        return Bags(
            self.features[
                np.repeat(sizes_to_offsets(self.sizes)[doc_idx], sizes)
                + positions_within_runs(sizes)
            ],
            sizes,
        )


def _sqrt_bin_frequencies(
    passage_idx: np.ndarray, num_passages: int, bin_idx: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency per passage, which stabilizes variance across bins."""
    counts = np.bincount(
        passage_idx * num_bins + bin_idx, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_ratio(
    group_idx: np.ndarray, num_groups: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the fraction of hashes in each group that duplicate an earlier hash in that group."""
    keys = np.sort(group_idx << HASH_BITS | (hashes >> 64 - HASH_BITS).astype(np.int64))
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> HASH_BITS, minlength=num_groups
    )
    return duplicate_counts / np.maximum(
        np.bincount(group_idx, minlength=num_groups), 1
    )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words and extract their features.

    Features cover character classes, word shapes, word lengths, hashed words and repetition, plus three document-level
    statistics. A text with no words yields one empty passage.
    """
    words, words_per_doc = split_words(texts)
    sizes = np.maximum(-(-words_per_doc // PASSAGE_WORDS), 1)
    num_docs = len(sizes)
    num_passages = int(sizes.sum())
    doc_idx = np.repeat(np.arange(num_docs), words_per_doc)
    passage_idx = (
        sizes_to_offsets(sizes)[doc_idx]
        + positions_within_runs(words_per_doc)
        * sizes[doc_idx]
        // words_per_doc[doc_idx]
    )

    decoded_words = words.dictionary_decode()
    lengths = pc.binary_length(decoded_words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    byte_classes = CLASS_OF_BYTE[
        np.frombuffer(decoded_words.buffers()[2] or b"", np.uint8, offsets[-1])
    ]
    word_shapes = byte_classes[offsets[:-1]] * CLASSES + byte_classes[offsets[1:] - 1]

    hashes = hash_words(words)
    trigrams = (
        hashes[:-2] * SEQUENCE_FACTOR + hashes[1:-1]
    ) * SEQUENCE_FACTOR + hashes[2:]
    same_passage = passage_idx[:-2] == passage_idx[2:]
    doc_features = [
        np.log1p(words_per_doc) / 8,
        _duplicate_ratio(doc_idx[2:][same_passage], num_docs, trigrams[same_passage]),
        np.sqrt(
            np.minimum(
                pc.count_substring(texts, "\n").to_numpy()
                / np.maximum(words_per_doc, 1),
                1,
            )
        ),
    ]
    columns = [
        _sqrt_bin_frequencies(
            np.repeat(passage_idx, lengths), num_passages, byte_classes, CLASSES
        ),
        _sqrt_bin_frequencies(passage_idx, num_passages, word_shapes, CLASSES**2),
        _sqrt_bin_frequencies(
            passage_idx, num_passages, np.minimum(lengths, LENGTH_BINS) - 1, LENGTH_BINS
        ),
        _sqrt_bin_frequencies(
            passage_idx,
            num_passages,
            (hashes % WORD_BUCKETS).astype(np.int64),
            WORD_BUCKETS,
        ),
        _duplicate_ratio(passage_idx, num_passages, hashes),
        _duplicate_ratio(
            passage_idx[2:][same_passage], num_passages, trigrams[same_passage]
        ),
        *(np.repeat(feature, sizes) for feature in doc_features),
    ]
    return Bags(np.column_stack(columns).astype(np.float16), sizes)
