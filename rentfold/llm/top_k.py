"""Exact top-k maximum inner product search (MIPS).

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each task multiplies one
block by one shard, tile by tile, and keeps the top k per query. The partial results are then merged by tree
aggregation. Nothing is broadcast, so both sides can scale.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    transform,
    xxhash64,
)

from rentfold.llm.arrays import to_list_array
from rentfold.llm.corpus import read_corpus_table

TILE_QUERIES, TILE_CANDIDATES = 256, 4096
# A tile's zero padding may exceed its number of actual components by at most this much.
TILE_PADDING = 2**16
MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component to floor(scale * x), returning `vec_id` and an integer `vector`.

    Rows with a null id, a null `embedding`, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.where(col("vec_id").isNotNull() & all_finite).select(
        "vec_id", vector.alias("vector")
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding the shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. The float64 fast path is exact as long as no sum can reach 2 ** 53."""
    dim = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :dim].astype(np.float64)
    right = candidates[:, :dim].astype(np.float64)
    if dim * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    exact_products = (
        queries[:, :dim].astype(object) @ candidates[:, :dim].astype(object).T
    )
    return np.clip(exact_products, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k scores of each row and their ids, unsorted. Ties are broken by lowest column index."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] <= k:
        return scores, ids
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    top_k_mask = above | tied & (
        np.cumsum(tied, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )
    return scores[top_k_mask].reshape(-1, k), ids[top_k_mask].reshape(-1, k)


def _iter_tiles(
    table: pa.Table, tile_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) tiles of up to `tile_size` rows, in order, splitting tiles that need too much padding."""
    for start in range(0, len(table), tile_size):
        tile = table.slice(start, tile_size)
        lengths = pc.list_value_length(tile["vector"]).to_numpy().astype(np.int64)
        if len(tile) * lengths.max() > 2 * lengths.sum() + TILE_PADDING:
            yield from _iter_tiles(tile, math.ceil(len(tile) / 2))
        else:
            yield tile["vec_id"].to_numpy(), _to_padded_matrix(tile["vector"])


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top k hits in one shard as `best`. Candidates are sorted so ties go to the smaller id."""
    candidate_tiles = list(_iter_tiles(shard.sort_by("vec_id"), TILE_CANDIDATES))
    hit_lists = []
    for query_ids, queries in _iter_tiles(block, TILE_QUERIES):
        best_scores = best_ids = np.empty((len(queries), 0), np.int64)
        for candidate_ids, candidates in candidate_tiles:
            products = _inner_products(queries, candidates)
            if exclude_self:
                products[query_ids[:, None] == candidate_ids] = NO_SCORE
            scores, ids = _select_top_k(products, candidate_ids, k)
            best_scores, best_ids = _select_top_k(
                np.hstack([best_scores, scores]), np.hstack([best_ids, ids]), k
            )
        is_valid = best_scores != NO_SCORE
        hits = pa.StructArray.from_arrays(
            [-best_scores[is_valid], best_ids[is_valid]], ["negated_score", "vec_id"]
        )
        hit_lists.append(to_list_array(hits, is_valid.sum(axis=1)))
    best_hits = pa.chunked_array(
        hit_lists,
        pa.list_(pa.struct({"negated_score": pa.int64(), "vec_id": pa.int64()})),
    )
    return block.select(["vec_id", "vector_hash", "shard"]).append_column(
        "best", best_hits
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall(
        "vector", lambda component: component.isNotNull()
    )
    return vectors.where(is_valid).selectExpr(
        "cast(vec_id as long)", "cast(vector as array<long>)"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    components_per_task: int = 2**23,
    fan_in: int = 8,
) -> DataFrame:
    """Return the top k candidates for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. With `exclude_self`, candidates
    with the same id as the query are skipped. Each block or shard holds about `components_per_task` vector components,
    and each merge combines up to `fan_in` partial results.

    Ties go to the smaller id, and a query with fewer than k candidates returns them all. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and scores are clamped to the range of a long. Duplicate
    candidates are kept and duplicate queries are deduplicated. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2.")
    queries, candidates = _filter_valid_vectors(
        queries
    ).distinct(), _filter_valid_vectors(candidates)
    num_blocks, num_shards = (
        (df.agg(F.sum(size("vector") + 1)).first()[0] or 0) // components_per_task + 1
        for df in (queries, candidates)
    )
    num_shards = max(
        num_shards,
        2 * candidates.sparkSession.sparkContext.defaultParallelism // num_blocks,
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
        *salt: object,
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, pmod(F.hash("vec_id", "vector", *salt), lit(num_buckets))
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    queries = bucket_and_replicate(
        queries.withColumn("vector_hash", xxhash64("vector")),
        "block",
        num_blocks,
        "shard",
        num_shards,
    )
    candidates = bucket_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks, spark_partition_id()
    )
    top_k = (
        queries.groupBy("block", "shard")
        .cogroup(candidates.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, exclude_self),
            "vec_id long, vector_hash long, shard int, best array<struct<negated_score long, vec_id long>>",
        )
    )
    merge_expr = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while num_shards > 1:
        top_k = top_k.groupBy(
            "vec_id", "vector_hash", expr(f"shard div {fan_in}").alias("shard")
        ).agg(merge_expr)
        num_shards = math.ceil(num_shards / fan_in)
    hits = top_k.select(
        col("vec_id").alias("query_id"),
        posexplode(sort_array("best")).alias("place", "hit"),
    )
    return hits.selectExpr(
        "query_id", "place + 1 as rank", "hit.vec_id", "-hit.negated_score as score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM (SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
