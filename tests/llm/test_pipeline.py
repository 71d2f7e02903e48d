"""End-to-end tests that each pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from rentfold.llm.corpus import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    checksum,
    brute_force_components,
    create_docs_df,
    lower_ascii,
)
from tests.llm.test_packing import count_sequences, chunk_docs
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(collect_rows(docs))
    *filtered, mixed, packed = results
    high_quality, exact_deduped, near_deduped = (
        dict(row[:2] for row in rows) for rows in filtered
    )

    confusion_matrix = Counter(
        (label.quality, label.doc_id in high_quality)
        for label in read_rows(sample_dir, "labels")
    )
    assert (
        confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
    assert set(exact_deduped) == set(
        {
            lower_ascii(text): doc_id for doc_id, text in sorted(high_quality.items())
        }.values()
    )
    assert set(near_deduped) == set(
        brute_force_components(exact_deduped, 5, 80).values()
    )
    assert len(high_quality) > len(exact_deduped) > len(near_deduped)
    repeats = Counter(row[0] for row in mixed)
    assert repeats.keys() < near_deduped.keys() and 1 < max(repeats.values()) <= 3
    expected_chunks = [
        (*key, len(ids), checksum(ids)) for *key, ids in chunk_docs(mixed, 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected_chunks)
    assert count_sequences([(row[5], row[6], row[3]) for row in packed])


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_pipeline_runs_without_labels(spark, tmp_path, docs):
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    placements = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "sequence_id", "offset", "length"
    )
    assert bool(count_sequences(placements)) == bool(docs)
