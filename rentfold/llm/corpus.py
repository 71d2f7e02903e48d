"""Corpus table loading and DataFrame helpers shared by several operators."""

import string
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)

from rentfold.operators.joins import salted_lookup
from rentfold.runtime import settings_applied
from rentfold.sources.tables import table_path

# Document rows are much wider than decision rows, so broadcasting is worthwhile well above Spark's default threshold.
BROADCAST_BYTES = 32 * 2**20
# Executors hold several off-heap copies of each batch, in buffers rounded up to the next power of two.
BATCH_BYTES = 7 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the Arrow batches sent to Python at about `BATCH_BYTES`."""
    return settings_applied(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` (null becomes empty) to avoid name collisions with temporary columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_hash_key(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash as a fixed-width join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join wide document rows to a narrow, materialized `decisions` table with one row per join key.

    If its estimated size is at most `BROADCAST_BYTES`, `decisions` is broadcast to avoid shuffling the documents.
    Otherwise both sides are shuffled, with skewed keys salted.
    """
    estimated_bytes = (
        decisions.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return docs.join(broadcast(decisions), join_key, how)
    return salted_lookup(docs, decisions, [join_key], how)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order_by: Sequence[str | Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `value` per `keys` group, ordered by `bucket`, `order_by`.

    One window runs within each bucket and another over the bucket totals, so neither needs all of a group's rows in a
    single partition.
    """
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias(name))
    bucket_offsets = totals.withColumn(
        name, F.sum(name).over(Window.partitionBy(*keys).orderBy(bucket)) - col(name)
    )
    window = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(bucket_offsets, [*keys, bucket]).withColumn(
        name, col(name) + F.sum(value).over(window) - value
    )
