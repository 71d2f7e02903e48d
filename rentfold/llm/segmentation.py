"""Segment concatenated names such as `cheappills` into their most likely words using a unigram model.

The vocabulary stays in a DataFrame so that it can hold every word in the corpus. A join looks up the substring counts
for each distinct name, and the Viterbi algorithm finds the lowest-cost segmentation.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    when,
)

from rentfold.operators.joins import salted_lookup

# Maximum length of a DNS label. Longer runs of letters are split into multiple names.
MAX_NAME_LENGTH = 63
# An out-of-vocabulary word has the probability of a word seen once, multiplied by 1/26 per letter.
UNKNOWN_LETTER_COST = math.log(26)


def extract_alpha_tokens(text: Column) -> Column:
    """Extract all runs of letters as lowercase tokens."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_LENGTH}}}"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Build a vocabulary of each `word` in the `text` column and its `count`."""
    return (
        texts.select(explode(extract_alpha_tokens(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )


def find_best_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the segmentation of `name` with the highest joint probability, preferring a longer last word on ties."""
    base_cost = math.log(total_count + 2)

    def word_cost(word: str) -> float:
        return (
            base_cost - math.log(counts[word])
            if word in counts
            else base_cost + UNKNOWN_LETTER_COST * len(word)
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words`. Both inputs are read twice, so they should be materialized.

    Names containing no known word are left unsplit. Null and empty names are dropped.
    """
    total_count = vocabulary.agg(F.sum("count")).first()[0] or 0

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lattices = zip(batch["name"].to_pylist(), batch["counts"].to_pylist())
            words = [
                find_best_segmentation(name, dict(counts), total_count)
                for name, counts in lattices
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    substrings = """array_distinct(flatten(transform(sequence(1, length(name)),
        first -> transform(sequence(1, length(name) - first + 1), size -> substr(name, first, size)))))"""
    candidates = names.where("name != ''").selectExpr(
        "name", f"explode({substrings}) as word"
    )
    vocab_entry = when(col("count") > 0, struct("word", "count"))
    with_counts = salted_lookup(candidates, vocabulary, ["word"], "left")
    lattices = with_counts.groupBy("name").agg(
        map_from_entries(collect_set(vocab_entry)).alias("counts")
    )
    return lattices.mapInArrow(segment_batches, "name string, words array<string>")
