"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random

import pytest

from rentfold.llm.components import connected_components
from rentfold.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    near_copy_components,
)
from rentfold.runtime import Scratch
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    brute_force_components,
    create_docs_df,
    generate_text,
    get_shingles,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_rows


def generate_near_duplicates(seed):
    """Generate clusters and chains of near-duplicate texts by applying small edits to earlier ones."""
    rng = random.Random(seed)
    boilerplate = generate_text("shared", 25).split()
    texts = [
        generate_text(cluster, rng.choice([2, 12, 40, 90])).split()
        + boilerplate * (cluster % 2)
        for cluster in range(24)
    ]
    while len(texts) < 500:
        words = list(rng.choice([texts[1], rng.choice(texts), texts[-1]]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(3)
            ).split()
        texts.append(words)
    return dict(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


def assert_matches_brute_force(result, texts, width, threshold_percent):
    roots = brute_force_components(texts, width, threshold_percent)
    assert 1 < len(set(roots.values())) < len(set(texts.values()))
    assert_same_rows(
        collect_rows(result),
        [
            (doc_id, len(get_shingles(texts[doc_id], width)), roots[doc_id])
            for doc_id in texts
        ],
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = {doc.doc_id: doc.text for doc in read_rows(sample_dir, "documents")}
    assert_matches_brute_force(near_copy_components(spark, sample_dir), texts, 4, 85)


@pytest.mark.parametrize("width, percent, group_size", [(4, 85, 128), (1, 80, 3)])
def test_finds_similar_pairs_across_groups(
    spark, configure, width, percent, group_size
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    boundary_words = generate_text("tie", 100 + width - 1).split()
    texts = generate_near_duplicates(width) | {
        -1: " ".join(boundary_words),
        -2: " ".join(boundary_words[100 - percent :]),
    }
    texts |= {-3: None, -4: "", -5: "Two words", -6: "two\tWORDS", -7: "Two"}
    docs = create_docs_df(
        spark, [(doc_id, text, None) for doc_id, text in texts.items()]
    )
    assert_matches_brute_force(
        jaccard_components(docs, width, percent / 100, group_size),
        texts,
        width,
        percent,
    )


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = create_df(
        spark, [*zip(nodes, nodes[1:]), (50, 50), (61, 60), (60, 61)], "a int, b int"
    )
    with Scratch(spark) as scratch:
        assert dict(collect_rows(connected_components(edges, scratch))) == {
            **dict.fromkeys(range(1, 40), 0),
            61: 60,
        }


def test_keeps_one_edge_case_row_per_component_and_preserves_columns(spark):
    docs = create_docs_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            (8, EDGE_CASE_DOCS[4][1] + " and a new end", None),
            EDGE_CASE_DOCS[7],
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated, "doc_id", "text", "source"),
        [*EDGE_CASE_DOCS[:5], *EDGE_CASE_DOCS[7:]],
    )


def test_empty_input_returns_no_components(spark):
    assert collect_rows(jaccard_components(create_docs_df(spark, []))) == []
