"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Only the length histogram is collected to the driver, where `packing_plan` converts it into packing patterns. Each
chunk is then assigned to a slot based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    crc32,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rentfold.llm.arrays import to_binary_array, positions_within_runs
from rentfold.llm.corpus import (
    select_id_and_text,
    with_exclusive_prefix_sum,
    read_corpus_table,
    limit_batch_size,
)
from rentfold.llm.packing_plan import Pattern, plan_sequences
from rentfold.llm.tokenizing import Encoder, load_word_encoder
from rentfold.runtime import materialize_with_stats, shuffle_partitions

SEQUENCE_TOKENS = 2048
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and binary `ids`. Null or empty text yields one chunk containing the
    end token. Each row is treated as a separate document, even if its ID is null or duplicated. Other columns are
    ignored.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, sizes in encoder.encode(batches):
            chunks_per_doc = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), chunks_per_doc)
            chunk_idx = positions_within_runs(chunks_per_doc)
            lengths = np.minimum(sizes[doc_idx] - chunk_idx * capacity, capacity)
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(token_ids, lengths),
            }
            yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per (pattern, length) with its range of chunk ranks and its starting sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * count,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
    return pa.table(
        dict(
            zip(
                SLOT_COLUMNS, np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
            )
        )
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset` based on its `length` (1 to `capacity`).

    Existing `sequence_id` and `offset` columns are replaced, and all others are preserved. Chunks of equal length are
    ordered by a row hash, so the assignment is deterministic across task retries. Empty input yields empty output.
    """
    spark = chunks.sparkSession
    with limit_batch_size(spark):
        chunks = materialize_with_stats(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().collect())
    # Safe to broadcast: the pattern count is bounded by the solver's iterations, which depend only on the capacity.
    slots = broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(histogram, capacity)))
    )

    # Hash the file name and row index to spread chunks of a common length, even duplicate rows, across all bands.
    position_hash = xxhash64(
        chunks.metadataColumn("_metadata")["file_name"],
        chunks.metadataColumn("_metadata")["row_index"],
    )
    rows = chunks.select(
        struct("*").alias("row"), "length", position_hash.alias("place")
    )
    rows = rows.withColumn("band", pmod("place", lit(shuffle_partitions(spark))))
    ranked = with_exclusive_prefix_sum(
        rows, ["length"], "band", ["place", xxhash64("row")], lit(1), "rank"
    )
    assigned = ranked.join(
        slots, expr("length = slot_length and first_rank <= rank and rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * slot_length as offset",
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, binary `ids`, and its chunks' `doc_ids` and `offsets`."""
    assigned = pack_pieces(chunk_documents(docs, encoder, capacity), capacity)
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in sequences of 2,048 word-level tokens, replacing its token IDs with a checksum."""
    chunks = chunk_documents(docs, load_word_encoder(end_id=0))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with its position."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))
