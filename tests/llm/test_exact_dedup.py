"""Tests that streaming deduplication matches a batch group-by, regardless of batching or hash collisions."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rentfold.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    exact_copies,
)
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, lower_ascii, write_docs
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import read_rows


def expected_dedup_rows(docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[lower_ascii(text)].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_keeps_max_id_per_duplicate_group(spark, sample_dir):
    expected = expected_dedup_rows(read_rows(sample_dir, "documents"))
    assert not all(row[3] for row in expected)
    assert_same_rows(collect_rows(exact_copies(spark, sample_dir)), expected)


def test_recovers_state_after_failure_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        (5, "abc"),
        (1, "ABC"),
        (2, "xyz"),
        (3, None),
        (4, "Äb"),
        (20, "once only"),
    ]
    second_batch = [(9, "XYZ"), (0, "abc"), (7, ""), (8, "äb"), (6, "new")]
    source = write_docs(tmp_path / "some docs 100%", "early", first_batch)
    deduplicator = ExactDeduplicator(
        spark, source, str(tmp_path / "state"), digest=lambda text: F.hex(length(text))
    )
    deduplicator.catch_up()
    write_docs(source, "a late file", second_batch)

    def simulate_failure(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(ExactDeduplicator, "_false_hits", simulate_failure)
        deduplicator.catch_up()
    deduplicator.catch_up()
    actual = collect_rows(
        deduplicator.verdicts(), "doc_id", "keep_id", "group_size", "kept"
    )
    assert_same_rows(
        actual, [row[:4] for row in expected_dedup_rows(first_batch + second_batch)]
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_docs_df(spark, EDGE_CASE_DOCS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text", "source"),
        [*EDGE_CASE_DOCS[1:6], *EDGE_CASE_DOCS[7:9]],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(exact_copies(spark, write_docs(tmp_path, "documents", []))) == []
    )
