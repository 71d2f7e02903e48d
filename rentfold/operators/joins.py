"""Hot key detection and skew-tolerant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from rentfold.operators.frames import (
    aggregate,
    add_optimizer_barrier,
    repartition_by_keys,
)
from rentfold.period import Period
from rentfold.runtime import fits_broadcast, shuffle_partitions

SAMPLED_SHARE = 0.01
# Sampled key counts at or below this threshold are treated as sampling noise.
HOT_KEY_NOISE_THRESHOLD = 5

# 64-bit hashes of hot keys. A hash collision only causes a non-hot key to be salted too, which is harmless.
HotKeys = tuple[int, ...]


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def fair_share(spark: SparkSession) -> float:
    """Return the fraction of rows per shuffle partition under an even distribution."""
    return 1 / shuffle_partitions(spark)


def is_hot_key(keys: Sequence[str], hot: HotKeys) -> str:
    """Build a SQL predicate that checks whether a row's key hash is in `hot`."""
    return f"{key_hash(keys)} in ({', '.join(map(str, hot))})" if hot else "false"


def find_hot_keys_by_set(
    source_df: DataFrame,
    *key_sets: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> list[HotKeys]:
    """For each set of key expressions, find the keys with more rows than an average shuffle partition.

    Keys are counted in one pass over a sample of `source_df`, which should be cheap to read. Put expensive
    transformations that produce the keys in `derive`, which runs after sampling. The result affects only partitioning,
    never join output. Inputs small enough to broadcast are skipped. Each set has fewer hot keys than there are
    partitions, which bounds the size of the collected result.
    """
    if fits_broadcast(source_df):
        return [()] * len(key_sets)
    hashes_expr = f"posexplode(array({', '.join(map(key_hash, key_sets))})) as (key_set, key_hash)"
    sample_df = derive(source_df.sample(SAMPLED_SHARE, seed=0)).selectExpr(hashes_expr)
    counts_df = aggregate(sample_df, ["key_set", "key_hash"], "count(*) as size")
    threshold_df = aggregate(
        counts_df,
        [],
        f"sum(size) * {fair_share(source_df.sparkSession) / len(key_sets)}D",
    )
    hot_rows = sorted(
        counts_df.where(
            col("size") > greatest(threshold_df.scalar(), lit(HOT_KEY_NOISE_THRESHOLD))
        ).collect()
    )
    return [
        tuple(row.key_hash for row in hot_rows if row.key_set == index)
        for index in range(len(key_sets))
    ]


def hot_keys(
    source_df: DataFrame,
    *key_sets: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> HotKeys:
    """Return the results of `find_hot_keys_by_set` flattened into a single tuple."""
    return sum(find_hot_keys_by_set(source_df, *key_sets, derive=derive), ())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys = (),
    tasks: int = 0,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one row per join key.

    The `hot` keys are salted: their lookup rows are replicated for every salt, so their input rows stay distributed.
    In addition, adaptive query execution (AQE) broadcasts the table if it is small at runtime, or splits partitions
    that are still skewed. AQE does neither when a join shares its partitioning with an adjacent aggregation, so
    optimizer barriers on the keys give the join its own shuffles. A nonzero `tasks` fixes the partition count instead.
    """
    if not hot:
        rows = repartition_by_keys(rows, keys, tasks)
        table = repartition_by_keys(add_optimizer_barrier(table, keys), keys, tasks)
        return add_optimizer_barrier(rows.join(table, list(keys), how), keys)
    is_hot = is_hot_key(keys, hot)
    num_salts = shuffle_partitions(rows.sparkSession)
    # Salt by partition id: unlike a random number it is stable on task retry, and unlike a hash it spreads duplicates.
    salted_df = rows.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) as salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) as salt"
    )
    return lookup(salted_df, replicated_df, [*keys, "salt"], how, tasks=tasks).drop(
        "salt"
    )


def salted_lookup(
    source_df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup` with automatic hot key detection. `source_df` should be cheap enough to read twice."""
    return lookup(source_df, table, keys, how, hot_keys(source_df, keys))


def cross_join_months(rows: DataFrame, period: Period) -> DataFrame:
    """Repeat each row for every month in the period, adding a `month` column."""
    return rows.selectExpr("*", f"explode({period.month_array}) as month")


def join_to_month_spine(
    entities_df: DataFrame,
    totals_df: DataFrame,
    key: str,
    period: Period,
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Left join totals to one row per entity and month, filling missing totals with 0 except in `nullable` columns."""
    fill_cols = [
        column
        for column in totals_df.columns
        if column not in (key, "month", *nullable)
    ]
    return (
        cross_join_months(entities_df, period)
        .join(totals_df, [key, "month"], "left")
        .fillna(0, fill_cols)
    )
