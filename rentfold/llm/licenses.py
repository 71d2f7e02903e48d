"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match contains at least one
exact seed, so a single Aho-Corasick pass finds all candidates. Fuzzy regexes with bounded edit distance verify them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
)

from rentfold.llm.arrays import slice_text_batches
from rentfold.llm.corpus import select_id_and_text, read_corpus_table


class Notice(NamedTuple):
    """A license label, the phrase that identifies it, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


LICENSE_NAMES = (
    Notice("mit", "MIT License", 1),
    Notice("apache", "Apache License", 2),
    Notice("gpl", "General Public License", 3),
)
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "Permission is hereby granted, free of charge", 5),
    Notice("agpl", "Affero General Public License", 2),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "BSD License", 1),
    Notice("bsd", "Redistribution and use in source and binary forms", 6),
    Notice("cc", "Creative Commons", 2),
    Notice("cc", "Licensed under CC BY", 2),
    Notice("cc-nc", "CC BY-NC", 0),
    Notice("cc-nc", "Attribution-NonCommercial", 3),
    Notice("cc-sa", "CC BY-SA", 0),
    Notice("cc-sa", "Attribution-ShareAlike", 3),
    Notice("public-domain", "Released into the public domain", 3),
    Notice("reserved", "All rights reserved", 2),
)

MATCH_SCHEMA = "struct<label string, phrase string, start long, end long, word long, edits long, similarity double>"
MATCH_TYPE = pa.struct(
    [(name, pa.string()) for name in ("label", "phrase")]
    + [(name, pa.int64()) for name in ("start", "end", "word", "edits")]
    + [("similarity", pa.float64())]
)

# Byte translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map the rest to a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()


def _words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALIZATION_TABLE).split()


def _normalize_text(text: str) -> str:
    return b" ".join(_words(text)).decode()


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (
        np.frombuffer(NORMALIZATION_TABLE, np.uint8)[np.minimum(code_points, 0xFF)]
        != 0x20
    )
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


class NoticeFinder:
    """Finds notices in normalized text (words joined by single spaces). Matches start and end on word boundaries."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.phrases = [_normalize_text(notice.phrase) for notice in notices]
        self.verifiers = []
        seed_index = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            edit_limits = range(notice.max_edits + 1)
            self.verifiers.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                    for edits in edit_limits
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ):
                seed_index[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def _candidates(self, text: str) -> set[tuple[int, int, int]]:
        """Return (notice index, start, end) for each word-aligned span around a seed that could match the notice."""
        candidates = set()
        for last_char_idx, occurrences in self.seeds.iter(text):
            for notice_idx, seed_end in occurrences:
                max_edits = self.notices[notice_idx].max_edits
                length = len(self.phrases[notice_idx])
                offset = last_char_idx + 1 - seed_end
                for start in range(
                    max(offset - max_edits, 1), min(offset + max_edits + 1, len(text))
                ):
                    if text[start - 1] == " ":
                        edits_left = max_edits - abs(start - offset)
                        ends = range(
                            max(offset + length - edits_left, start + 1),
                            min(offset + length + edits_left + 1, len(text)),
                        )
                        candidates.update(
                            (notice_idx, start, end) for end in ends if text[end] == " "
                        )
        return candidates

    def _verified(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        for notice_idx, start, end in self._candidates(text):
            candidate, verifiers = text[start:end], self.verifiers[notice_idx]
            if verifiers[-1].fullmatch(candidate):
                edits = next(
                    edits
                    for edits, verifier in enumerate(verifiers)
                    if verifier.fullmatch(candidate)
                )
                yield edits, start, end, notice_idx

    def search(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and matches, dropping fuzzy matches that overlap a better match of the same notice."""
        words = _words(text)
        normalized = f" {b' '.join(words).decode()} "
        verified = sorted(self._verified(normalized))
        if not verified:
            return len(words), []
        normalized_starts = _word_spans(normalized)[:, 0].copy()
        spans = _word_spans(text)
        matches, matched_words = [], set()
        for edits, start, end, notice_idx in verified:
            start_word, end_word = np.searchsorted(
                normalized_starts, (start, end)
            ).tolist()
            covered_words = {
                (notice_idx, word_idx) for word_idx in range(start_word, end_word)
            }
            if edits == 0 or matched_words.isdisjoint(covered_words):
                matched_words |= covered_words
                label, phrase, _ = self.notices[notice_idx]
                similarity = 1 - edits / len(self.phrases[notice_idx])
                matches.append(
                    (
                        label,
                        phrase,
                        spans[start_word, 0],
                        spans[end_word - 1, 1],
                        start_word,
                        edits,
                        similarity,
                    )
                )
        return len(words), sorted(matches, key=lambda match: match[2:4])


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (in text order) for each input row, without a shuffle.

    Matching ignores ASCII case, punctuation and whitespace. Each match has its notice's `label` and `phrase`, `start`
    and exclusive `end` offsets in code points of the original text, the zero-based index of its first `word`, `edits`
    and a `similarity` of at most 1. Null and empty texts have no words or matches, and long texts are never truncated.
    Null and duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    if not notices or any(
        not 0 <= notice.max_edits < len(_normalize_text(notice.phrase))
        for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each with fewer edits than characters."
        )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in slice_text_batches(batches):
            n_words, matches = zip(*map(finder.search, batch["text"].to_pylist()))
            match_array = pa.array(matches, pa.list_(MATCH_TYPE))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": n_words, "matches": match_array}
            )

    return select_id_and_text(docs).mapInArrow(
        search_batches, f"doc_id long, n_words long, matches array<{MATCH_SCHEMA}>"
    )


def _label_list(matches: Column) -> Column:
    return array_join(array_sort(array_distinct(matches["label"])), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license labels for each document. The base metrics count only exact matches of `LICENSE_NAMES`.

    `score` is the similarity of the best match, or 0 if there are no matches.
    """
    results = find_notices(read_corpus_table(spark, data_dir, "documents"))
    names = [notice.phrase for notice in LICENSE_NAMES]
    results = results.withColumn(
        "base",
        F.filter(
            "matches", lambda match: (match.edits == 0) & match.phrase.isin(names)
        ),
    )
    return results.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _label_list(col("base")).alias("base_labels"),
        _label_list(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )
