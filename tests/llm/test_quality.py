"""Tests that the quality classifier learns from document-level labels and attends to the relevant passages."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rentfold.llm.attention import initialize_model, train
from rentfold.llm.passages import extract_passage_features
from rentfold.llm.quality import (
    fit_on_training_labels,
    fit_quality_model,
    filter_by_quality_score,
    quality_scores,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam, one passage long.
SPAM_TEXT = "BUY$$$ 777 " * 32


def test_log_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 0.0])
    bags = extract_passage_features(
        pa.array([generate_text(1, 150), SPAM_TEXT + generate_text(2, 70), ""])
    )
    model = initialize_model(bags, labels, rng)
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)

    def compute_perturbed_loss(name, delta):
        scores = (
            model._replace(weights={**model.weights, name: model.weights[name] + delta})
            .forward(bags)
            .scores
        )
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_peaks_on_spam_passage_at_end_of_long_text():
    texts = [
        generate_text(seed, 64 * (seed % 7 + 1))
        + " "
        + (SPAM_TEXT if seed % 2 else generate_text(-seed, 64))
        for seed in range(200)
    ]
    model = train(extract_passage_features(pa.array(texts)), 1.0 - np.arange(200) % 2)
    result = model.forward(
        extract_passage_features(
            pa.array(
                [
                    generate_text(900, 64 * 12),
                    generate_text(900, 64 * 11) + " " + SPAM_TEXT,
                ]
            )
        )
    )
    assert result.scores[0] > 0.8 > 0.2 > result.scores[1]
    assert result.attention[12:].argmax() == 11


def test_per_class_recall_on_held_out_documents(spark, large_sample_dir):
    labels = {
        label.doc_id: label.quality for label in read_rows(large_sample_dir, "labels")
    }
    scored = collect_rows(quality_scores(spark, large_sample_dir))
    assert sorted(row[0] for row in scored) == sorted(
        doc.doc_id for doc in read_rows(large_sample_dir, "documents")
    )
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.3)
    for quality, min_recall in [(1, 0.97), (0, 0.8)]:
        correct = [
            prediction == quality
            for key, held_out, _, prediction in scored
            if held_out and labels.get(key) == quality
        ]
        assert np.mean(correct) >= min_recall


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    create_df(
        spark, [(doc_id, 1) for doc_id in held_out_ids], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))
    docs = create_docs_df(
        spark, [(doc_id, generate_text(doc_id, 20), None) for doc_id in held_out_ids]
    )
    assert set(
        collect_rows(
            score_quality(docs, fit_on_training_labels(docs, str(tmp_path))), "score"
        )
    ) == {(0.5,)}


def test_scores_and_filters_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *(
            (doc_id, generate_text(doc_id, 4 * (doc_id % 2)), None)
            for doc_id in range(100, 160)
        ),
    ]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (5, 1),
        (6, 1),
        (6, 1),
        (-7, 7),
        (99, 1),
    ]
    docs = create_docs_df(spark, rows)
    labels = create_df(
        spark,
        [*edge_case_labels, *((n, n % 2) for n in range(100, 160))],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs, labels, max_passages=100)
    scored = collect_rows(score_quality(docs, model))
    assert [row[0] for row in scored] == [row[0] for row in rows]
    assert all(
        0 <= score <= 1 and sum(attention) == pytest.approx(1)
        for _, score, attention in scored
    )
    assert (
        scored[0][1] == pytest.approx(scored[1][1])
        and scored[0][1] < 0.5 < scored[5][1]
    )
    filtered = filter_by_quality_score(docs, model, accept_from=0.5)
    assert filtered.columns == docs.columns
    assert_same_rows(
        collect_rows(filtered, "doc_id"),
        [(doc_id,) for doc_id, score, _ in scored if score >= 0.5],
    )
    assert collect_rows(score_quality(create_docs_df(spark, []), model)) == []
