"""Detect and redact PII in a single pass with no shuffle, using only built-in Spark functions.

High-recall regexes generate overlapping candidates. Well-formed addresses and numbers are marked `certain` and always
kept. Boosted trees score the rest on format and context features, and the scores are filtered by per-kind thresholds
calibrated on held-out examples.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from rentfold.llm.boosting import BoostedTrees, fit_trees, find_threshold_for_precision
from rentfold.llm.corpus import select_id_and_text, read_corpus_table, text_or_empty
from rentfold.llm.pii_candidates import KINDS, candidates_sql, let, prefix_scan
from rentfold.llm.pii_examples import generate_synthetic_examples


class SpanModel(NamedTuple):
    """A boosted tree classifier and the per-kind score thresholds that candidates must exceed."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame, precision: float = 0.99, max_examples: int = 50_000
) -> SpanModel:
    """Train on rows of `text` and all its ground-truth `spans`, each with `kind`, `start` and exclusive `end`.

    A candidate is positive if it exactly matches one of those spans. Up to `max_examples` candidates are sampled by
    hash. Candidates from a quarter of the texts are held out to calibrate each kind's threshold to `precision`. If a
    kind cannot reach that precision (e.g. it has no examples), only its `certain` spans are detected.
    """
    texts = examples.select(text_or_empty().alias("text"), "spans")
    candidates = texts.selectExpr(
        "xxhash64(text) as draw", "spans", f"inline_outer({candidates_sql()})"
    )
    labelled = candidates.where("kind is not null").selectExpr(
        "xxhash64(draw, kind, start, end) as turn",
        "pmod(draw, 4) = 0 as held_out",
        "kind",
        "features",
        "exists(spans, span -> span.kind = kind and span.start = start and span.end = end) is true as label",
    )
    sample = (
        labelled.orderBy("turn")
        .limit(max_examples)
        .groupBy("held_out", "kind", "features")
    )
    label_counts = sorted(
        sample.agg(count_if("label"), count_if(~col("label"))).collect()
    )
    table = np.array(
        [
            (held_out, KINDS.index(kind), *rest)
            for held_out, kind, *rest in label_counts
        ],
        np.int64,
    )
    held_out, kinds, features, positives, negatives = table.reshape(-1, 5).T

    trees = fit_trees(
        features[held_out == 0], positives[held_out == 0], negatives[held_out == 0]
    )
    scores = trees.probabilities(features)
    thresholds = {}
    for kind_idx, kind in enumerate(KINDS):
        mask = (held_out == 1) & (kinds == kind_idx)
        thresholds[kind] = find_threshold_for_precision(
            precision, scores[mask], positives[mask], negatives[mask]
        )
    return SpanModel(trees, thresholds)


def _select_spans(model: SpanModel) -> Column:
    """Return the accepted spans in `text`, sorted by start. Spans contained in another are dropped unless `certain`."""
    threshold_cases = " ".join(
        f"when '{kind}' then {score!r}D" for kind, score in model.thresholds.items()
    )
    scored = f"""transform({candidates_sql()}, c -> named_struct(
        'start', c.start, 'shortness', -c.end, 'doubtful', not c.certain,
        'doubt', if(c.certain, 0D, 1D - {let("bits", "c.features", model.trees.probability_sql("bits"))}),
        'kind', c.kind))"""
    accepted = f"sort_array(filter({scored}, c -> not c.doubtful or 1D - c.doubt > case c.kind {threshold_cases} end))"
    spans = f"""transform({accepted}, c -> named_struct(
        'kind', c.kind, 'start', c.start, 'end', -c.shortness, 'certain', not c.doubtful, 'score', 1D - c.doubt))"""
    filtered = "filter(spans, (span, i) -> span.certain or span.end > coalesce(get(reach, i - 1), 0))"
    return expr(
        let(
            "spans",
            spans,
            let("reach", prefix_scan("spans.end", "greatest({}, {})"), filtered),
        )
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each row. Each span has `kind`, `start`, `end`, `certain` and `score`.

    Offsets are zero-based code point positions with exclusive ends. Spans may overlap. Null and empty texts have no
    spans, and long texts are not truncated. Null and duplicate IDs pass through, other columns are ignored, and empty
    input yields empty output.
    """
    return select_id_and_text(docs).select(
        "doc_id", _select_spans(model).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null.
    """

    # UTF-32 uses four bytes per code point, so slicing does not require a scan from the start of the text.
    def slice_sql(start: str, end: str) -> str:
        return f"decode(substr(wide, 4 * {start} + 1, 4 * ({end} - {start})), 'UTF-32')"

    prev_max_end = "coalesce(get(reach, i - 1), 0)"
    segment = (
        f"concat({slice_sql(prev_max_end, 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = (
        f"transform(spans, (span, i) -> if(span.start < {prev_max_end}, '', {segment}))"
    )
    joined = f"concat(array_join({segments}, ''), substr(text, array_max(reach) + 1))"
    redacted = let(
        "wide",
        "encode(text, 'UTF-32')",
        let("reach", prefix_scan("spans.end", "greatest({}, {})"), joined),
    )
    rows = docs.select(
        struct("*").alias("row"), text_or_empty().alias("text")
    ).withColumn("spans", _select_spans(model))
    text = expr(f"if(size(spans) = 0, row.text, {redacted})")
    return rows.select(inline(array(col("row").withField("text", text))))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by start and then by `KINDS` order."""
    kind_order = lit(list(KINDS))
    keyed = transform(
        spans,
        lambda s: struct(s.start, array_position(kind_order, s.kind), s.end, s.kind),
    )
    ordered = sort_array(
        keyed.cast("array<struct<start int, rank long, end int, kind string>>")
    )
    return array_join(
        transform(
            ordered, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a SHA-256 digest of its `certain` spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = detect_pii(docs, fit_span_model(generate_synthetic_examples(docs)))
    detections = detections.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    )
    counts = [
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) as n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    digest = sha2(_format_spans(col("base")), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )
