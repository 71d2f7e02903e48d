"""Tests that the tiled top-k search matches a brute-force sort of all inner products."""

import random

import duckdb

from rentfold.llm.top_k import (
    NEAREST_EMBEDDINGS_SQL,
    nearest_embeddings,
    quantize_embeddings,
    top_inner_products,
)
from tests.support.results import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_nearest_embeddings_match_reference_sql(spark, large_sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_same_rows(
        collect_rows(nearest_embeddings(spark, large_sample_dir)), expected
    )


def test_breaks_ties_by_lowest_id_across_tiles_shards_and_merges(spark, monkeypatch):
    monkeypatch.setattr("rentfold.llm.top_k.TILE_QUERIES", 3)
    monkeypatch.setattr("rentfold.llm.top_k.TILE_CANDIDATES", 6)
    rng = random.Random(4)
    valid_rows = [
        (vec_id, [rng.randint(-1, 1) for _ in range(rng.choice([0, 2, 3, 3]))])
        for vec_id in range(300)
    ]
    valid_rows += [
        valid_rows[10],
        (300, [2**30 + 1, 2**30, 0]),
        (301, [2**30 + 1, 1, 0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9, 9, 9]), (310, None), (320, [9, None])], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "'clash' as shard", "'clash' as score")

    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        k=4,
        components_per_task=60,
        fan_in=3,
    )

    expected = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_rows if vec_id % 10 == 0
    }.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:4], 1)
        ]
    assert_same_rows(collect_rows(result_df), expected)


def test_oversized_vector_does_not_pad_all_other_vectors(spark):
    vector_expr = "if(id = 10000, array_repeat(id, 2000000), array(id, 1L)) as vector"
    vectors_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id as vec_id", vector_expr
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id in (0, 10000)"), vectors_df, k=1
    )
    assert_same_rows(
        collect_rows(result_df),
        [(0, 1, 10_000, 10_000), (10_000, 1, 49_999, 500_000_000)],
    )


def test_skips_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
    ]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert_same_rows(
        collect_rows(top_inner_products(vectors_df, vectors_df, k=5)),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )
    for queries_df, candidates_df in [
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
    ]:
        assert collect_rows(top_inner_products(queries_df, candidates_df, k=5)) == []
