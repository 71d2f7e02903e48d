"""Arrow and NumPy helpers for the work inside a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier that folds word hashes into the hash of a word sequence.
SEQUENCE_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into ranges of about equal total size. A range exceeds `limit` only by its last item."""
    if len(sizes):
        offsets = sizes_to_offsets(sizes)
        total = int(offsets[-1]) + 1
        range_of_item = offsets[:-1] * -(-total // limit) // total
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(range_of_item)) + 1).tolist(), len(sizes)]
        )


def release_memory() -> None:
    """Give freed memory back. A worker outlives its task, and would otherwise keep the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through the C library, and the GNU one keeps what they free until it is asked.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` bytes of `text`, which bounds working memory. No text is cut."""
    for batch in batches:
        for start, stop in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)
        del batch
        release_memory()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, in order, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten().dictionary_encode(), words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash for every word. Each distinct word is hashed once."""
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[words.indices.to_numpy()]


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of `values`, each as its raw bytes."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of `values`, each as a list."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
