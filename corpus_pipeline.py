"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Results are materialized to
shared storage, so losing an executor never recomputes an earlier stage. All stages except the last preserve their
input columns. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rentfold.llm.corpus import read_corpus_table
from rentfold.llm.exact_dedup import drop_exact_duplicates
from rentfold.llm.jaccard_join import drop_near_duplicates
from rentfold.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from rentfold.llm.packing import packing_layout
from rentfold.llm.quality import fit_on_training_labels, filter_by_quality_score
from rentfold.runtime import Scratch, materialize_with_stats


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return filter_by_quality_score(docs, fit_on_training_labels(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents get one row per copy."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final result is retained in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_with_stats(last_stage(spark, docs, sf_dir))
