"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from rentfold.llm.packing import pack_documents, pack_pieces, packed_pieces
from rentfold.llm.packing_plan import Knapsack, plan_sequences
from rentfold.llm.tokenizing import load_word_encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    serialize_token_ids,
    checksum,
    create_docs_df,
    token_ids,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import read_rows


def chunk_docs(docs, capacity):
    for doc_id, text, *_ in docs:
        ids = token_ids(text, 0)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def count_sequences(placements):
    """Count the sequences in (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks)
        assert (
            list(accumulate(lengths[:-1], initial=0)) == list(offsets)
            and sum(lengths) <= 2048
        )
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def test_knapsack_maximizes_value_for_every_capacity():
    rng = np.random.default_rng(5)
    values = np.arange(101) * rng.random(101) * (rng.random(101) < 0.3)
    knapsack, best_values = Knapsack(values), [0.0]
    for capacity in range(1, 101):
        best_values.append(
            max(
                values[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
        solution = knapsack.filling(capacity)
        assert sum(solution) <= capacity and values[solution].sum() == pytest.approx(
            best_values[capacity]
        )


@pytest.mark.parametrize("typical_length", [3, 20, 60, 150])
def test_plan_preserves_chunks_and_is_no_worse_than_best_fit(typical_length):
    lengths = (
        np.random.default_rng(6)
        .lognormal(np.log(typical_length), 0.7, 1500)
        .astype(int)
        % 256
        + 1
    )
    plan = plan_sequences(Counter(lengths.tolist()), 256)
    assert sorted(
        length for pattern in plan.elements() for length in pattern
    ) == sorted(lengths)
    assert max(map(sum, plan)) <= 256 and plan.total() <= best_fit_decreasing(
        lengths.tolist(), 256
    )


def test_plan_is_near_optimal_where_best_fit_is_not():
    scale = 10**9
    assert best_fit_decreasing([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100) == 11
    assert (
        plan_sequences(
            {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100
        ).total()
        <= 9.01 * scale
    )


def test_packs_all_document_chunks_efficiently(spark, sample_dir):
    expected = [
        (*key, len(ids), checksum(ids))
        for *key, ids in chunk_docs(read_rows(sample_dir, "documents"), 2048)
    ]
    actual = collect_rows(packed_pieces(spark, sample_dir))
    assert_same_rows([row[:5] for row in actual], expected)
    num_sequences = count_sequences([(row[5], row[6], row[3]) for row in actual])
    assert num_sequences <= best_fit_decreasing([row[3] for row in expected], 2048)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_packed_sequences_preserve_token_ids(spark, docs):
    actual = []
    for _, ids, doc_ids, offsets in collect_rows(
        pack_documents(create_docs_df(spark, docs), load_word_encoder(0), capacity=64)
    ):
        assert len(ids) <= 4 * 64
        ends = [*offsets[1:], 64]
        actual += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, ends)
        ]
    assert_same_rows(
        actual,
        [
            (doc_id, serialize_token_ids(ids))
            for doc_id, _, _, ids in chunk_docs(docs, 64)
        ],
    )


def test_encoder_splits_large_batches():
    texts = [f"Made-up words, number {i}. " * 4000 for i in range(4)] * 10
    batches = list(
        load_word_encoder(0).encode(
            [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
        )
    )
    assert max(len(doc_ids) for doc_ids, _, _ in batches) < len(texts) / 3
    assert [
        doc_id for doc_ids, _, _ in batches for doc_id in doc_ids.to_pylist()
    ] == list(range(len(texts)))
    expected = [token for text in texts[:4] for token in token_ids(text, 0)] * 10
    assert np.concatenate([ids for _, ids, _ in batches]).tolist() == expected


def test_packing_limits_arrow_batch_size(spark):
    def report_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"length": [1], "batch_bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) as text")
    packed = pack_pieces(
        texts.mapInArrow(report_batch_sizes, "length long, batch_bytes long")
    )
    assert max(collect_rows(packed, "batch_bytes"))[0] < 8 * 2**20
