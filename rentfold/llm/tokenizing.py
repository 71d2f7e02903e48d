"""Encode documents as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rentfold.llm.arrays import (
    to_binary_array,
    to_list_array,
    release_memory,
    split_words,
    slice_text_batches,
)

WORD_VOCABULARY = "word_bpe_49k.json"
# Token ids are always serialized as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Larger slices have a higher share of duplicate words, which only need to be encoded once.
SLICE_BYTES = 16 * 2**20
PART_BYTES = 2**20
PIECES_PER_CALL = 512
STEM_BATCH_SIZE = 4096
# A stem is a prefix of Latin-1 letters (which normalization only lowercases), up to word end or an ASCII non-letter.
STEM_AND_REST = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[!-@\[-`{-~].*)?)$"


@dataclass(frozen=True)
class Encoder:
    """Document encoder that wraps any tokenizer and appends an end-of-document token."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> Encoder:
        """Load the definition on the driver. It is serialized with the tasks, so executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id` values, concatenated token ids and per-document token counts for each chunk of input."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for docs in slice_text_batches(batches, SLICE_BYTES):
            chunks = list(slice_text_batches([docs], PART_BYTES))
            encoded = self._encode_slice(tokenizer, [chunk["text"] for chunk in chunks])
            for chunk, (ids, sizes) in zip(chunks, encoded, strict=True):
                yield chunk["doc_id"], np.insert(
                    ids, np.cumsum(sizes), self.end_id
                ), sizes + 1
        del tokenizer
        release_memory()

    def _encode_slice(
        self, tokenizer: Tokenizer, chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in chunks:
            ids = [
                np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN)
                for text in texts.to_pylist()
            ]
            yield np.concatenate(ids), np.array([len(doc_tokens) for doc_tokens in ids])


class WordEncoder(Encoder):
    """Encoder for lowercasing, word-based tokenizers that produces the same token ids several times faster.

    These tokenizers drop whitespace and never merge beyond a run of letters. Each distinct word in a slice is therefore
    encoded once, and its leading Latin letters are passed directly to the BPE model, regardless of case or punctuation.
    """

    def _encode_slice(
        self, tokenizer: Tokenizer, chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Split texts one chunk at a time, keeping the words only in dictionary-encoded form.
        words, word_counts = zip(*map(split_words, chunks), strict=True)
        words = pa.chunked_array(words).unify_dictionaries()
        release_memory()
        encoded_words = _encode_words(tokenizer, words.chunk(0).dictionary)
        release_memory()
        for chunk, words_per_text in zip(words.chunks, word_counts, strict=True):
            joined = pc.binary_join(
                to_list_array(encoded_words.take(chunk.indices), words_per_text), b""
            ).to_pylist()
            yield np.frombuffer(b"".join(joined), TOKEN), np.array(
                [len(ids) for ids in joined]
            ) // TOKEN.itemsize


def load_word_encoder(end_id: int, tokenizer_dir: str | None = None) -> Encoder:
    """Load the 49k word vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return WordEncoder.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY), end_id
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the serialized token ids of each word."""
    stems, suffixes = pc.extract_regex(words, STEM_AND_REST).flatten()
    stem_ids = _encode_stems(tokenizer, pc.utf8_lower(stems.fill_null("")))
    return pc.binary_join_element_wise(
        stem_ids, _encode_pieces(tokenizer, pc.coalesce(suffixes, words)), b""
    )


def _encode_stems(tokenizer: Tokenizer, stems: pa.Array) -> pa.Array:
    """Return the serialized token ids of each lowercase Latin-1 stem, encoding each distinct stem once."""
    stems = stems.dictionary_encode()
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    symbols = [
        byte_level.pre_tokenize_str(chr(code_point))[0][0] for code_point in range(256)
    ]
    encoded_batches = [pa.array([], pa.binary())]
    for start in range(0, len(stems.dictionary), STEM_BATCH_SIZE):
        batch = stems.dictionary.slice(start, STEM_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for tokens in map(
            tokenizer.model.tokenize,
            " ".join(batch).translate(symbols).split(symbols[ord(" ")]),
        ):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        encoded_batches.append(to_binary_array(np.array(ids, TOKEN), np.diff(offsets)))
    return pa.concat_arrays(encoded_batches).take(stems.indices)


def _encode_pieces(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    """Return the serialized token ids of each piece of text, encoding each distinct piece once."""
    pieces = pieces.dictionary_encode()
    ids = [np.empty(0, TOKEN)]
    sizes = [np.empty(0, np.int64)]
    for start in range(0, len(pieces.dictionary), PIECES_PER_CALL):
        batch = (
            pieces.dictionary.slice(start, PIECES_PER_CALL)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary_array(np.concatenate(ids), np.concatenate(sizes)).take(
        pieces.indices
    )
