"""Tests for the reusable operators against brute-force and sort-based reference implementations in plain Python."""

import random
import statistics
from datetime import date, timedelta

import pytest
from rentfold.operators.duplicates import repeat_rows
from rentfold.operators.intervals import (
    with_overlap_counts,
    with_overlap_groups,
    drop_overlapping_intervals,
)
from rentfold.operators.merge import greatest_per_key, upsert
from rentfold.operators.ordered import (
    exact_medians,
    with_range_blocks,
    with_dense_rank,
    with_previous_value,
)
from rentfold.operators.sieve import BloomFilter
from rentfold.runtime import Scratch
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df

INTERVALS_SCHEMA = "name string, owner int, start_date date, end_date date"


@pytest.fixture(scope="module")
def partners():
    """Map each random interval to the other intervals with the same owner that overlap it by at least one day."""
    rng, intervals = random.Random(3), []
    for index in range(400):
        start = date(2026, 1, 1) + timedelta(rng.randrange(200))
        end = (
            None
            if rng.random() < 0.02
            else start + timedelta(rng.choice([0, 0, 1, 3, 20]))
        )
        intervals.append(
            (f"n{index}", rng.choice([0, rng.randrange(1, 12)]), start, end)
        )

    def overlaps(left, right):
        return left[1] == right[1] and max(left[2], right[2]) <= min(
            left[3] or date.max, right[3] or date.max
        )

    return {
        left: [right for right in intervals if right != left and overlaps(left, right)]
        for left in intervals
    }


def test_drops_overlapping_intervals(spark, partners):
    non_overlapping_df = drop_overlapping_intervals(
        create_df(spark, partners, INTERVALS_SCHEMA), "owner"
    )
    assert_same_rows(
        collect_rows(non_overlapping_df),
        [interval for interval, overlaps in partners.items() if not overlaps],
    )


def test_overlap_counts_match_pairwise_reference(spark, partners):
    expected = [
        (
            *interval,
            len(overlaps),
            min(max(interval[2], other[2]) for other in overlaps),
        )
        for interval, overlaps in partners.items()
        if overlaps
    ]
    assert_same_rows(
        collect_rows(
            with_overlap_counts(create_df(spark, partners, INTERVALS_SCHEMA), "owner")
        ),
        expected,
    )


def test_overlap_groups_include_transitive_overlaps(spark, partners):
    expected = []
    for interval in filter(partners.get, partners):
        group = [interval]
        for member in group:
            group += [other for other in partners[member] if other not in group]
        names, _, starts, ends = zip(*group, strict=True)
        expected.append(
            (
                *interval,
                min(names),
                len(group),
                min(starts),
                None if None in ends else max(ends),
            )
        )
    assert_same_rows(
        collect_rows(
            with_overlap_groups(
                create_df(spark, partners, INTERVALS_SCHEMA), "owner", "name"
            )
        ),
        expected,
    )


def test_dense_ranks_are_consecutive_across_buckets(spark):
    scores = random.Random(4).choices(range(150), k=400)
    df = create_df(spark, [(score,) for score in scores], "score int")
    sorted_scores = sorted(set(scores), reverse=True)
    expected = [(score, sorted_scores.index(score) + 1) for score in scores]
    assert_same_rows(
        collect_rows(
            with_dense_rank(df, df.columns[0], "score", "score div 16", "place")
        ),
        expected,
    )


def test_previous_value_carries_across_block_boundaries(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    steps = {"hot": list(range(200)), "rare": [3, 190], "new": [100]}
    df = create_df(
        spark,
        [(key, step, step * 10) for key in steps for step in steps[key]],
        "key string, step int, v int",
    )
    blocks_df = with_range_blocks(df.select("step").distinct(), "step")
    assert blocks_df.select("block").distinct().count() > 4
    initial_values = {"hot": -1, "rare": -2, "untouched": -3}
    initial_df = create_df(spark, initial_values.items(), "key string, v int")
    lagged_df = with_previous_value(
        df.join(blocks_df, "step"), initial_df, ["key"], "step", "v"
    )
    expected = [
        (key, step, previous)
        for key, key_steps in steps.items()
        for step, previous in zip(
            key_steps,
            [initial_values.get(key), *(s * 10 for s in key_steps[:-1])],
            strict=True,
        )
    ]
    assert_same_rows(collect_rows(lagged_df, "key", "step", "previous"), expected)


@pytest.mark.parametrize("limit", [5, 100_000])
def test_medians_are_exact_with_and_without_range_narrowing(spark, limit):
    rng = random.Random(5)
    groups = {
        "odd": [rng.random() for _ in range(1001)],
        "even": [rng.expovariate(1) for _ in range(1000)],
        "outlier": [1e12, *(rng.random() for _ in range(499))],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "split": [0.0] * 50 + [9.0] * 50,
        "constant": [2.0] * 20,
        "single": [7.0],
    }
    df = create_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    medians = dict(collect_rows(exact_medians(df, ["name"], "value", limit)))
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_rows_are_repeated_across_chunk_boundaries(spark):
    repeat_counts = {"never": 0, "once": 1, "full chunk": 4, "more": 9}
    repeated_df = repeat_rows(
        create_df(spark, repeat_counts.items(), "name string, times bigint"),
        "times",
        chunk_size=4,
    )
    assert_same_rows(
        collect_rows(repeated_df),
        [(name,) for name, count in repeat_counts.items() for _ in range(count)],
    )


def test_upsert_replaces_matched_rows_keeps_unmatched_rows_and_is_idempotent(spark):
    target_df = create_df(spark, [("a", 1), ("b", 2)], "key string, value int")
    updates_df = create_df(spark, [(None, "b"), (3, "c")], "value int, key string")
    upserted_df = upsert(target_df, updates_df, ["key"])
    for result_df in (upserted_df, upsert(upserted_df, updates_df, ["key"])):
        assert_same_rows(collect_rows(result_df), [("a", 1), ("b", None), ("c", 3)])


def test_greatest_per_key_breaks_ties_by_row_value_with_nulls_lowest(spark):
    df = create_df(
        spark,
        [("a", 9, 1), ("a", None, 2), ("a", 0, 2)],
        "key string, value int, version int",
    )
    assert collect_rows(greatest_per_key(df, ["key"], ["version"])) == [("a", 0, 2)]


@pytest.mark.parametrize(
    "wanted, most_words, most_others",
    [(0, 2**21, 0), (3000, 2**21, 200), (3000, 4, 50_000)],
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, wanted, most_words, most_others
):
    monkeypatch.setattr("rentfold.operators.sieve.MAX_WORDS", most_words)
    with Scratch(spark) as scratch:
        filtered_df = BloomFilter(spark.range(wanted), scratch).passing(
            spark.range(50_000), "id"
        )
        true_positives, false_positives = filtered_df.selectExpr(
            f"count_if(id < {wanted})", f"count_if(id >= {wanted})"
        ).first()
    assert true_positives == wanted and false_positives <= most_others
