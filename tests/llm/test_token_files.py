"""Tests that token files round-trip exactly the ids the tokenizer produces for each full text."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rentfold.llm.token_blocks import BLOCK_VALUES, HEADER, decode_blocks, encode_blocks
from rentfold.llm.token_files import (
    read_token_files,
    read_token_range,
    token_file_digests,
    write_token_files,
)
from rentfold.llm.tokenizing import Encoder, load_word_encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    serialize_token_ids,
    checksum,
    create_docs_df,
    token_ids,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import read_rows

TOKEN_IDS_STRATEGY = st.lists(
    st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=400
)


@settings(deadline=None, database=None)
@given(TOKEN_IDS_STRATEGY, st.sampled_from([1, 50, 90, 100]))
def test_block_encoding_round_trip(values, percentile):
    assert (
        decode_blocks(*encode_blocks(np.array(values), percentile))[
            : len(values)
        ].tolist()
        == values
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1000 + np.arange(2 * BLOCK_VALUES) % 8
    values[200] = 4_000_000_000
    encoded, offsets = encode_blocks(values)
    assert encoded[offsets[1] :][: HEADER.itemsize].view(HEADER).tolist() == [
        (1000, 3, 1, 4)
    ]
    assert (
        decode_blocks(encoded, offsets[1:]).tolist() == values[BLOCK_VALUES:].tolist()
    )


def test_word_level_encoding_matches_full_text_encoding():
    fragments = [
        *"aZéÉßÿ×İΣ1½'.,<|_ \t\n\x0b\x1c\x85\xa0\u0301\u3000\x00😀",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(1)
    texts = [
        "".join(
            fragments[index] for index in rng.integers(len(fragments), size=size % 12)
        )
        for size in range(20_000)
    ]
    for batch_texts in (texts, ["", " "]):
        [(_, ids, sizes)] = load_word_encoder(2).encode(
            [pa.record_batch({"doc_id": [0] * len(batch_texts), "text": batch_texts})]
        )
        actual = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert actual == [token_ids(text, 2) for text in batch_texts]


def test_document_offsets_follow_doc_id_order(spark, sample_dir):
    docs = sorted(
        (doc.doc_id, token_ids(doc.text, 2))
        for doc in read_rows(sample_dir, "documents")
    )
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert_same_rows(collect_rows(token_file_digests(spark, sample_dir)), expected)


def test_edge_case_docs_produce_contiguous_stream_supporting_range_reads(
    spark, tmp_path
):
    tokenizer_file = "byte_bpe_50k.json"
    output_dir = str(tmp_path)
    write_token_files(
        create_docs_df(spark, EDGE_CASE_DOCS),
        output_dir,
        Encoder.from_file(Path(os.environ["TOKENIZER_DIR"], tokenizer_file), 9),
    )
    actual = sorted(
        collect_rows(read_token_files(spark, output_dir), "start", "doc_id", "ids")
    )
    expected = [
        (doc_id, serialize_token_ids(token_ids(text, 9, tokenizer_file)))
        for doc_id, text, _ in EDGE_CASE_DOCS
    ]
    assert_same_rows([row[1:] for row in actual], expected)
    assert [row[1] for row in actual] == [None, -7, 1, 2, 3, 4, 5, 6, 6, 6]
    assert [row[0] for row in actual] == list(
        accumulate((len(row[2]) // 4 for row in actual[:-1]), initial=0)
    )

    stream = b"".join(row[2] for row in actual)
    for start, stop in [(3, 700), (50_000, 10**9)]:
        chunks = sorted(collect_rows(read_token_range(spark, output_dir, start, stop)))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_token_files(create_docs_df(spark, []), str(tmp_path), load_word_encoder(2))
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    assert collect_rows(read_token_range(spark, str(tmp_path), 0, 9)) == []
