"""Read and write a corpus as a single compressed stream of token ids, in ascending `doc_id` order.

A token directory contains two Parquet datasets, so Spark handles file commits and any file system is supported:

- `segments` has one file per shard (a `doc_id` range). Each row holds whole documents totalling about
  `SEGMENT_TOKENS` tokens: their patched frame-of-reference blocks, the block offset index, and document ids and sizes.
- `shards` stores each shard's offset in the stream. It is written last, so its absence marks an incomplete write.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from rentfold.llm.arrays import to_binary_array, split_balanced_ranges, sizes_to_offsets
from rentfold.llm.corpus import select_id_and_text, read_corpus_table
from rentfold.llm.token_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from rentfold.llm.tokenizing import TOKEN, Encoder, load_word_encoder
from rentfold.runtime import Scratch
from rentfold.sources.files import join_path

SEGMENT_TOKENS = 2**16
SEGMENT_SCHEMA = "n_tokens long, doc_ids array<long>, doc_sizes array<long>, block_starts binary, blocks binary"
BLOCK_START = np.dtype("<u4")
# The blocks are already compressed. Small row groups keep writer and reader memory usage low.
WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 2**20),
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, token_dir: str, encoder: Encoder, percentile: float = 90
) -> None:
    """Tokenize all documents and write the token ids to `token_dir`, which must not already contain token files.

    Each block uses the bit width that covers `percentile` percent of its values. Null or empty text produces only
    the end-of-document token, and a long document produces an oversized segment. Null `doc_id` values sort first.
    Rows with a duplicate `doc_id` are all written, ordered by text hash. Other columns are ignored, and empty input
    produces an empty stream.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for doc_ids, token_ids, sizes in encoder.encode(batches):
            offsets = sizes_to_offsets(sizes)
            for start, stop in split_balanced_ranges(sizes, SEGMENT_TOKENS):
                blocks, block_starts = encode_blocks(
                    token_ids[offsets[start] : offsets[stop]], percentile
                )
                segment = {
                    "start_in_shard": [tokens_written + offsets[start]],
                    "n_tokens": [offsets[stop] - offsets[start]],
                    "doc_ids": pa.array(
                        [doc_ids[start:stop].to_pylist()], pa.list_(pa.int64())
                    ),
                    "doc_sizes": [sizes[start:stop]],
                    "block_starts": [block_starts.astype(BLOCK_START).tobytes()],
                    "blocks": [blocks.tobytes()],
                }
                yield pa.record_batch(segment)
            tokens_written += len(token_ids)

    # Use the input partition id as the final tiebreaker, so duplicate rows can be spread across shards.
    keyed = select_id_and_text(docs).withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    segments = ordered.select("doc_id", "text").mapInArrow(
        encode_shard, f"start_in_shard long, {SEGMENT_SCHEMA}"
    )
    segments = segments.withColumn("shard", spark_partition_id())
    segments.write.options(**WRITER_OPTIONS).parquet(join_path(token_dir, "segments"))

    sizes = (
        _read_segments(docs.sparkSession, token_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shards = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias(
            "shard_start"
        ),
    )
    shards.write.parquet(join_path(token_dir, "shards"))


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(
        f"shard int, start_in_shard long, {SEGMENT_SCHEMA}"
    ).parquet(join_path(token_dir, "segments"))


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema("shard int, shard_start long").parquet(
        join_path(token_dir, "shards")
    )


def _read_segments_with_offsets(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the segments and add their global `start` offset. The broadcast table is only twelve bytes per file."""
    segments = _read_segments(spark, token_dir).join(
        broadcast(_read_shards(spark, token_dir)), "shard"
    )
    return segments.withColumn("start", col("shard_start") + col("start_in_shard"))


def _decode(
    segments: pa.RecordBatch, row_idx: int, start: int, stop: int
) -> np.ndarray:
    """Decode the token ids in `[start, stop)` of a segment, unpacking only the blocks that overlap the range."""
    block_starts = np.frombuffer(
        segments["block_starts"][row_idx].as_buffer(), BLOCK_START
    )
    selected_starts = block_starts[start // BLOCK_VALUES : -(-stop // BLOCK_VALUES)]
    token_ids = decode_blocks(
        np.frombuffer(segments["blocks"][row_idx].as_buffer(), np.uint8),
        selected_starts,
    )
    return token_ids[start % BLOCK_VALUES :][: stop - start]


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return one row per document with its `doc_id`, `start` offset in the stream and serialized token `ids`."""

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batches:
            for row_idx in range(len(segments)):
                sizes = segments["doc_sizes"][row_idx].values.to_numpy()
                offsets = sizes_to_offsets(sizes)
                columns = {
                    "doc_id": segments["doc_ids"][row_idx].values,
                    "start": segments["start"][row_idx].as_py() + offsets[:-1],
                    "ids": to_binary_array(
                        _decode(segments, row_idx, 0, offsets[-1]), sizes
                    ),
                }
                yield pa.record_batch(columns)

    return _read_segments_with_offsets(spark, token_dir).mapInArrow(
        decode_documents, "doc_id long, start long, ids binary"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the range `[start, stop)` of the stream, as one row of `start` and `ids` per overlapping segment."""

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batches:
            for row_idx, (offset, size) in enumerate(
                zip(segments["start"].to_pylist(), segments["n_tokens"].to_pylist())
            ):
                token_ids = _decode(
                    segments, row_idx, max(start - offset, 0), min(stop - offset, size)
                )
                yield pa.record_batch(
                    {"start": [max(start, offset)], "ids": [token_ids.tobytes()]}
                )

    bounds = (
        F.max(when(col("shard_start") <= offset, col("shard")))
        for offset in (max(start, 0), stop)
    )
    first_shard, last_shard = _read_shards(spark, token_dir).agg(*bounds).first()
    segments = _read_segments_with_offsets(spark, token_dir).where(
        col("shard").between(first_shard, last_shard)
    )
    overlap = least(col("start") + col("n_tokens"), lit(stop)) - greatest(
        "start", lit(start)
    )
    return segments.where(overlap > 0).mapInArrow(
        decode_range, "start long, ids binary"
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, token count and checksum."""
    token_dir = out_dir or Scratch(spark).new_path()
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        token_dir,
        load_word_encoder(end_id=2),
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {TOKEN.itemsize} as n_tokens",
        "crc32(ids) as ids_crc32",
    )
