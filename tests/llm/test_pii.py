"""Tests for PII detection using only built-in Spark functions. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from rentfold.llm.boosting import fit_trees, find_threshold_for_precision
from rentfold.llm.pii import detect_pii, fit_span_model, personal_data_spans, redact
from rentfold.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text, write_docs
from tests.support.results import collect_rows
from tests.support.tables import read_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum([*digits[::2], *(sum(divmod(2 * d, 10)) for d in digits[1::2])]) % 10
        == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(
            HIGH_CONFIDENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def carriers(spark):
    return create_docs_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            *((seed, generate_text(seed, 40), None) for seed in range(50)),
        ],
    )


@pytest.fixture(scope="module")
def model(carriers):
    return fit_span_model(generate_synthetic_examples(carriers))


def test_high_confidence_spans_match_reference_regexes(
    spark, tmp_path, sample_dir, capsys
):
    fragments = [
        *"0159 .-+@()a_é😀\n",
        "4111111111111111",
        "1.2.3.4",
        "256",
        "0255",
        "+49 30 1234567",
        "b@example.org",
    ]
    rng = random.Random(9)
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    docs = [
        *read_rows(sample_dir, "documents"),
        *EDGE_CASE_DOCS,
        *enumerate(fuzzed_texts, 10**6),
    ]
    write_docs(tmp_path / "documents.parquet", "all", docs)

    result = personal_data_spans(spark, str(tmp_path))

    for (doc_id, text, *_), (*actual, all_spans) in zip(
        docs, collect_rows(result), strict=True
    ):
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_RULES
        ]
        assert actual == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ], text
        assert set(spans) <= set(all_spans.split(",")) and (
            not all_spans or re.search("[0-9@]", text)
        )
    result.explain()
    assert not re.findall("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_redacts_obfuscated_pii_without_false_positives(spark, model):
    cases = {
        "😀 write to jo [at] example [dot] com today": "😀 write to [EMAIL] today",
        "ring (212) 555-0147, or +1 (212) 555-0148 é": "ring [PHONE], or [PHONE] é",
        "phone: 2125550147 and much later in the text invoice 2125550147": (
            "phone: [PHONE] and much later in the text invoice 2125550147"
        ),
        "4111.1111.1111.1111 but not 4111111111111112": "[CARD] but not 4111111111111112",
        "from 2001:db8::8a2e:370 on 2026-03-14 12:30:45": "from [IP] on 2026-03-14 12:30:45",
        "it reads 000-12-3456.": "it reads [SSN].",
        "both 192.0.2.1@example.org at once": "both [EMAIL] at once",
        "we met at noon. It cost 1 250 000 in version 10.300.2.1": None,
    }
    docs = create_docs_df(
        spark, [*((0, text, None) for text in cases), *EDGE_CASE_DOCS]
    )
    redacted = redact(docs, model)
    assert redacted.columns == docs.columns
    expected = [
        *(after or before for before, after in cases.items()),
        *(doc[1] for doc in EDGE_CASE_DOCS),
    ]
    assert [text for (text,) in collect_rows(redacted, "text")] == expected
    assert collect_rows(detect_pii(create_docs_df(spark, []), model)) == []


def test_precision_and_recall_on_unseen_examples(spark, carriers, model):
    examples = collect_rows(generate_synthetic_examples(carriers, count=1500, seed=1))
    docs = create_docs_df(
        spark, [(doc_id, text, None) for doc_id, (text, _) in enumerate(examples)]
    )
    ground_truth = {
        (doc_id, *span.values())
        for doc_id, (_, spans) in enumerate(examples)
        for span in spans
    }
    spans = [
        (doc_id, span)
        for doc_id, doc_spans in collect_rows(detect_pii(docs, model))
        for span in doc_spans
    ]
    detected = {
        (doc_id, span["kind"], span["start"], span["end"]): span["certain"]
        for doc_id, span in spans
    }
    model_correct = [
        key in ground_truth
        for key, is_high_confidence in detected.items()
        if not is_high_confidence
    ]
    assert (
        len(ground_truth & detected.keys()) >= 0.95 * len(ground_truth)
        and len(model_correct) > 300
        and np.mean(model_correct) >= 0.97
    )


def test_handles_pathological_input_without_stack_overflow_or_hang(spark, model):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 192.0.2.1, " * 5_000,
    ]
    detected = detect_pii(
        create_docs_df(spark, [(0, text, None) for text in texts]), model
    )
    assert collect_rows(detected, "size(filter(spans, span -> span.certain))") == [
        (0,),
        (0,),
        (0,),
        (1,),
        (5_000,),
    ]


def test_trees_learn_feature_interaction_and_sql_scores_match(spark):
    patterns = np.arange(8)
    positives = np.array([0, 90, 60, 0, 0, 90, 60, 0])
    trees = fit_trees(patterns, positives, np.where(positives, 0, 70))
    assert (trees.probabilities(patterns) > 0.5).tolist() == (positives > 0).tolist()
    sql_scores = [
        score for (score,) in collect_rows(spark.range(8), trees.probability_sql("id"))
    ]
    assert sql_scores == pytest.approx(trees.probabilities(patterns))


@pytest.mark.parametrize(
    "precision, expected", [(0.99, 1.0), (0.9, 0.8), (0.8, 0.45), (0.1, 0.1)]
)
def test_threshold_maximizes_recall_at_target_precision(precision, expected):
    scores = np.array([0.2, 0.9, 0.7])
    positives = np.array([1, 19, 6])
    negatives = np.array([50, 1, 4])
    assert find_threshold_for_precision(
        precision, scores, positives, negatives
    ) == pytest.approx(expected)
