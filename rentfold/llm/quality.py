"""Score document quality with a passage-level attention model trained on document-level labels.

The model is fitted on a bounded sample of the labelled documents. Scoring reads every passage of every document in a
single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from rentfold.llm.arrays import to_binary_array, to_list_array, slice_text_batches
from rentfold.llm.attention import AttentionModel, train
from rentfold.llm.corpus import select_id_and_text, read_corpus_table, text_or_empty
from rentfold.llm.passages import FEATURES, Bags, extract_passage_features
from rentfold.runtime import Scratch

MIN_QUALITY_SCORE = 0.3
EXAMPLE_SCHEMA = "draw long, label double, passages long, features binary"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features, sizes = extract_passage_features(batch["text"])
        with_counts = batch.drop_columns("text").append_column(
            "passages", pa.array(sizes)
        )
        yield with_counts.append_column(
            "features", to_binary_array(features.ravel(), sizes * FEATURES)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    seed: int = 0,
) -> AttentionModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Samples up to `max_documents` in seeded hash order, skipping any that would exceed the `max_passages` budget.
    Documents are never truncated. Null IDs and labels are ignored, multiple labels for an ID are averaged, and rows
    are deduplicated. If there are no labels, the model scores every document 0.5.
    """
    docs = select_id_and_text(docs)
    doc_labels = (
        labels.where("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = sampled_labels.orderBy(xxhash64(lit(seed), "doc_id")).limit(
        max_documents
    )
    sample = docs.join(broadcast(sampled_labels), "doc_id")
    sample = sample.select(
        xxhash64(lit(seed), "doc_id", "text").alias("draw"), "label", "text"
    ).distinct()

    with Scratch(docs.sparkSession) as scratch:
        featurized = scratch.table(sample.mapInArrow(_extract_features, EXAMPLE_SCHEMA))
        selected_keys, passage_budget = [], max_passages
        for sample_key, num_passages in (
            featurized.select("draw", "passages").orderBy("draw").take(max_documents)
        ):
            if num_passages <= passage_budget:
                selected_keys.append(sample_key)
                passage_budget -= num_passages
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        examples = featurized.join(broadcast(keys_df), "draw").toArrow().sort_by("draw")
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float16
    ).reshape(-1, FEATURES)
    return train(
        Bags(features, examples["passages"].to_numpy()),
        examples["label"].to_numpy(),
        seed,
    )


def _score_rows(df: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace the `text` column with a quality `score` and per-passage `attention` weights."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bags = extract_passage_features(batch["text"])
            result = model.forward(bags)
            scored = batch.drop_columns("text").append_column(
                "score", pa.array(result.scores)
            )
            yield scored.append_column(
                "attention", to_list_array(result.attention, bags.sizes)
            )

    score_schema = StructType.fromDDL("score double, attention array<double>")
    return df.mapInArrow(
        score_batches, StructType([*df.drop("text").schema, *score_schema])
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and per-passage `attention` weights that sum to 1.

    The score depends only on the text, so identical texts get the same score. Null or empty text is scored as one
    empty passage. Null and duplicate IDs pass through, other columns are ignored, and empty input yields empty output.
    """
    return _score_rows(select_id_and_text(docs), model)


def filter_by_quality_score(
    docs: DataFrame, model: AttentionModel, accept_from: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows that score at least `accept_from`, preserving all columns."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            model.forward(extract_passage_features(batch["text"])).scores
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.where(score(text_or_empty()) >= accept_from)


def fit_on_training_labels(docs: DataFrame, data_dir: str) -> AttentionModel:
    """Fit the model on the `labels` table in `data_dir`, excluding held-out rows."""
    return fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_on_training_labels(docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
