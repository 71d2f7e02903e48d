"""Weighted source mixing with a cap on the number of epochs per source.

A word budget is allocated by weight. Sources whose allocation exceeds the epoch limit are capped, and the excess is
redistributed by weight until all allocations are feasible. Each document is then included once per full epoch of its
source. For the fractional epoch, documents are ordered by a seeded hash and the prefix that fits is included once more.
If a long document ends that prefix well short of the target, the shortest remaining documents fill the gap.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rentfold.llm.corpus import (
    join_decisions,
    with_exclusive_prefix_sum,
    read_corpus_table,
    text_or_empty,
)
from rentfold.operators.frames import aggregate
from rentfold.runtime import Scratch, materialize, materialize_with_stats

# Prefix sums are computed over 2 ** 12 buckets of the sampling key, so no single task sorts an entire source.
BAND_BITS = 12

# Adds a `weight` column to a table with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`, falling back to `default`."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_order = col("source").asc_nulls_last()
        partitioned = materialize(
            sources.repartitionByRange(sort_order).withColumn(
                "band", spark_partition_id()
            )
        )
        ranked = with_exclusive_prefix_sum(
            partitioned, [], "band", [sort_order], lit(1), "place"
        )
        weight_idx = (col("place") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("band", "place")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The mix targets `budget` times the corpus word count, or less if limited by `max_epochs`.

    Each source is topped up with shorter documents if its shortfall exceeds `tolerance`, a fraction of its target.
    """

    weigh: WeightFunction
    max_epochs: float = 3.0
    budget: float = 1.0
    seed: int = 0
    tolerance: float = 0.005


DEFAULT_MIX_CONFIG = MixConfig(round_robin_weights([1, 2, 3]))


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that documents with a null source still join."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_key(seed: int) -> Column:
    """Return the sort key for sampling within a source. It depends only on the seed and the row."""
    return xxhash64(
        lit(seed), col("doc_id").cast("long"), _source_key(), text_or_empty()
    )


def allocate_source_targets(
    sources: DataFrame, max_epochs: float, budget: float
) -> DataFrame:
    """Add each source's `target` word count and `epochs`, based on its `source_size` and `weight`.

    Uses water-filling: each iteration caps the sources that exceed their limit, then raises the words per unit of
    weight to redistribute the excess, until no more sources hit the cap. Only totals are collected to the driver.
    """
    cap = col("source_size") * float(max_epochs)
    weight = greatest(col("weight"), lit(0.0))
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        remaining_words, uncapped_weight = sources.agg(
            remaining_budget, F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            break
        words_per_weight = remaining_words / uncapped_weight
    epochs = when(
        col("target") > 0,
        least(col("target") / col("source_size"), lit(float(max_epochs))),
    )
    return sources.withColumn(
        "target", least(cap, weight * words_per_weight)
    ).withColumn("epochs", epochs.otherwise(0.0))


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        _source_key().alias("source_key"),
        regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
        _sampling_key(seed).alias("draw"),
    )


def _build_sampling_queue(candidates: DataFrame) -> DataFrame:
    """Flag rows as `picked` while their source's running word count, ordered by `draw`, is at most `missing`."""
    bucketed = candidates.withColumn("band", shiftright("draw", 64 - BAND_BITS))
    queue = with_exclusive_prefix_sum(
        bucketed, ["source_key"], "band", ["draw"], col("size"), "ahead"
    )
    return queue.withColumn("picked", expr("ahead + size <= missing")).drop("ahead")


def _select_top_ups(queue: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the `draw` keys of the documents selected, shortest first, to fill each source's shortfall.

    A document is selected if it brings the total closer to the target. Shortfalls within `slack` are not filled.
    """
    shortfalls = cutoffs.where("gap > slack").select("source_key", "gap")
    candidates = join_decisions(
        queue.where("not picked"), shortfalls, "source_key"
    ).where("size / 2 < gap")
    bucketed = candidates.withColumn("band", struct("size", "band"))
    running_totals = with_exclusive_prefix_sum(
        bucketed, ["source_key"], "band", ["draw"], col("size"), "ahead"
    )
    return running_totals.where("ahead + size / 2 < gap").select("draw").distinct()


def _with_repeats(df: DataFrame, doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_size`, `target` and `repeats`, computed from `doc_sizes`. `df` must have `source_key` and `draw`.

    A sampled prefix is identified by its last `draw`, so only one row per source and the top-ups are joined to `df`.
    """
    with Scratch(doc_sizes.sparkSession) as scratch:
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = allocate_source_targets(
            scratch.table(config.weigh(sources)), config.max_epochs, config.budget
        )
        sources = sources.withColumns(
            {"source_key": _source_key(), "whole_epochs": floor("epochs")}
        )
        max_shortfall = (col("target") * config.tolerance).alias("slack")
        remainders = sources.select(
            "source_key",
            expr("target - whole_epochs * source_size as missing"),
            max_shortfall,
        )

        candidates = (
            doc_sizes.where("size > 0")
            .groupBy("source_key", "draw")
            .agg(F.sum("size").alias("size"))
        )
        queue = scratch.table(
            _build_sampling_queue(
                join_decisions(
                    candidates, remainders.where("missing > 0"), "source_key"
                )
            )
        )
        cutoff_exprs = (
            "max(if(picked, draw, null)) as last_draw",
            "max(missing) - sum(if(picked, size, 0)) as gap",
        )
        cutoffs = scratch.table(
            aggregate(queue, ["source_key", "slack"], *cutoff_exprs)
        )
        allocations = sources.join(cutoffs, "source_key", "left")
        allocations = materialize_with_stats(
            allocations.select(
                "source_key", "source_size", "target", "whole_epochs", "last_draw"
            )
        )
        top_ups = materialize_with_stats(
            _select_top_ups(queue, cutoffs).withColumn("tops_up", lit(True))
        )
    plan = join_decisions(
        join_decisions(df, allocations, "source_key"), top_ups, "draw", "left"
    )
    return plan.withColumn(
        "repeats", expr("whole_epochs + if(draw <= last_draw or tops_up, 1, 0)")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, `source_size`, `target`, words `taken`, `source` and `repeats`.

    Documents are never truncated. Each source ends within the configured tolerance of its target, or else within half
    the size of the shortest document that did not fit. No document is included more than ceil(`max_epochs`) times. Null
    is treated as a separate source, and sources with no words or no positive weight contribute nothing. Null and empty
    texts have size 0. Duplicate rows are sampled together. Null ids pass through, other columns are ignored, and empty
    input produces empty output. The result does not depend on how the input is partitioned.
    """
    doc_sizes = materialize_with_stats(_compute_document_sizes(docs, config.seed))
    plan = _with_repeats(doc_sizes, doc_sizes, config)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats as taken",
        "source",
        "repeats",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated the number of times given by `plan_mix`."""
    keyed = docs.select(
        struct("*").alias("row"),
        _source_key().alias("source_key"),
        _sampling_key(config.seed).alias("draw"),
    )
    with Scratch(docs.sparkSession) as scratch:
        plan = _with_repeats(
            keyed, scratch.table(_compute_document_sizes(docs, config.seed)), config
        )
    return plan.selectExpr("row", "explode(array_repeat(0, int(repeats)))").select(
        "row.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2 and 3, and at most three epochs per source."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)
