"""Tests that source mixing reaches the target proportions without exceeding the epoch cap."""

from collections import Counter, defaultdict

from rentfold.llm.mixing import (
    DEFAULT_MIX_CONFIG,
    MixConfig,
    mix_documents,
    plan_mix,
    source_mix,
    weights_by_name,
)
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, generate_text, split_words
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import read_rows


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_mix_matches_plan(plan, docs):
    """Assert that the plan meets the expected source targets for `docs`, given as (doc_id, text, source) rows."""
    doc_sizes_by_source = defaultdict(list)
    sampled_words = Counter()
    for _, text, source in docs:
        doc_sizes_by_source[source].append(len(split_words(text)))
    sizes = {
        source: sum(doc_sizes) for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = expected_source_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for _, size, _, _, num_words, source, repeats in plan:
        assert num_words == size * repeats <= 3 * size
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(doc_sizes_by_source[source])
        for source in sizes
    )


def test_sample_mix_meets_source_targets(spark, sample_dir):
    docs = [
        (doc.doc_id, doc.text, doc.source) for doc in read_rows(sample_dir, "documents")
    ]
    assert_mix_matches_plan(collect_rows(source_mix(spark, sample_dir)), docs)


def test_excess_budget_is_redistributed_and_mix_matches_plan(spark):
    doc_counts = {"a": 2, "b": 75, "c": 400, "ä": 130, "": 150}
    doc_sources = enumerate(Counter(doc_counts).elements(), 100)
    docs = [
        *EDGE_CASE_DOCS,
        (50, "", "mute"),
        *(
            (doc_id, generate_text(doc_id, 60), source)
            for doc_id, source in doc_sources
        ),
    ]
    plan = collect_rows(plan_mix(create_docs_df(spark, docs), DEFAULT_MIX_CONFIG))
    assert_mix_matches_plan(plan, docs)
    assert {row[6] for row in plan} == {0, 1, 2, 3}

    repartitioned = create_docs_df(spark, docs[::-1]).repartition(5)
    mixed = mix_documents(repartitioned, DEFAULT_MIX_CONFIG)
    assert mixed.columns == repartitioned.columns
    assert_same_rows(
        collect_rows(mixed, "doc_id", "source"),
        [(row[0], row[5]) for row in plan for _ in range(row[6])],
    )


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    sources = [f"source {i}" for i in range(8)]
    doc_specs = enumerate(
        (source, num_words) for source in sources for num_words in [5000, *[10] * 300]
    )
    docs = create_docs_df(
        spark,
        [
            (doc_id, generate_text(doc_id, num_words), source)
            for doc_id, (source, num_words) in doc_specs
        ],
    )
    config = MixConfig(weights_by_name({}, default=1), budget=0.25)
    plan = collect_rows(plan_mix(docs, config), "doc_id", "source", "taken")
    for source in sources:
        assert (
            2000 * (1 - config.tolerance)
            <= sum(num_words for _, name, num_words in plan if name == source)
            <= 2000
        )
    assert_same_rows(
        collect_rows(mix_documents(docs, config), "doc_id"),
        [row[:1] for row in plan if row[2]],
    )


def test_oversized_budget_repeats_weighted_sources_for_max_epochs(spark):
    docs = create_docs_df(
        spark, [(1, "one two", "web"), (2, "three", None), (3, "four", "spam")]
    )
    plan = plan_mix(
        docs, MixConfig(weights_by_name({"web": 1, None: 5}), max_epochs=2, budget=100)
    )
    assert dict(collect_rows(plan, "doc_id", "repeats")) == {1: 2, 2: 2, 3: 0}


def test_empty_input_returns_empty_plan(spark):
    assert collect_rows(plan_mix(create_docs_df(spark, []), DEFAULT_MIX_CONFIG)) == []
