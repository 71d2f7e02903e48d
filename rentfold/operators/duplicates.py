"""Deduplication and key conflict detection.

Heavily skewed input, such as a billion duplicates of one row or a billion rows with a blank id, is never shuffled to a
single task. It is either reduced map-side by fixed-size aggregates, or salted and aggregated in two stages.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rentfold.operators.frames import (
    aggregate,
    add_optimizer_barrier,
    repartition_by_keys,
)
from rentfold.operators.joins import HotKeys, is_hot_key, key_hash, lookup
from rentfold.operators.sieve import BloomFilter
from rentfold.runtime import Scratch, shuffle_partitions

COPIES_PER_CHUNK = 10_000


def build_duplicate_prefilter(
    source_df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    hot: HotKeys,
    tasks: int,
    scratch: Scratch,
) -> Column:
    """Build a predicate matching every row with a duplicate key in any of `key_sets`, plus a few false positives.

    Only key hashes are shuffled. Rows that do not match have no duplicates or key conflicts and can skip comparison.
    """
    hashes_df = source_df.selectExpr(
        f"explode(array({', '.join(map(key_hash, key_sets))})) as id"
    )
    non_hot_df = hashes_df.where(~col("id").isin(*hot)) if hot else hashes_df
    counts_df = aggregate(
        non_hot_df.repartition(tasks, "id"), ["id"], "count(*) as row_count"
    )
    bloom_filter = BloomFilter(counts_df.where("row_count > 1"), scratch)
    return reduce(
        or_,
        (
            bloom_filter.passes(key_hash(keys)) | expr(is_hot_key(keys, hot))
            for keys in key_sets
        ),
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in `copies`."""
    return aggregate(df, df.columns, "count(*) as copies")


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    tasks: int,
    *agg_exprs: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by high-cardinality `keys` and any `extra_keys`, using `tasks` partitions.

    Most keys have few rows, so map-side aggregation would only waste memory. Only `hot` keys use two-stage aggregation.
    """
    group_cols = [*keys, *extra_keys]
    if not (tasks and hot):
        return aggregate(repartition_by_keys(df, keys, tasks), group_cols, *agg_exprs)
    non_hot_df, hot_df = _salted_shuffle(df, keys, hot, tasks)
    return (
        aggregate(non_hot_df, [*group_cols, "salt"], *agg_exprs)
        .drop("salt")
        .union(aggregate(hot_df, group_cols, *agg_exprs))
    )


def _salted_shuffle(
    df: DataFrame, keys: Sequence[str], hot: HotKeys, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Shuffle once and return non-hot rows, partitioned by key and `salt`, and `hot` rows, spread across partitions."""
    salt_expr = f"if({is_hot_key(keys, hot)}, spark_partition_id() % {shuffle_partitions(df.sparkSession)}, -1) as salt"
    salted_df = df.selectExpr("*", salt_expr).repartition(
        *([tasks] if tasks else []), *keys, "salt"
    )
    salted_df = add_optimizer_barrier(
        salted_df.selectExpr("*", "salt >= 0 as is_spread"), ["is_spread"]
    )
    return salted_df.where("not is_spread").drop("is_spread"), salted_df.where(
        "is_spread"
    ).select(df.columns)


def compare_within_keys(
    df: DataFrame, keys: Sequence[str], column: str, hot: HotKeys = (), tasks: int = 0
) -> DataFrame:
    """Return the minimum of `column` per key, with a `unanimous` flag for whether all non-null values are equal."""
    return aggregate_by_key(
        df,
        keys,
        hot,
        tasks,
        f"min({column}) as {column}",
        f"min({column}) = max({column}) as unanimous",
    )


def find_conflicting_keys(
    distinct_df: DataFrame, keys: Sequence[str], hot: HotKeys = (), tasks: int = 0
) -> DataFrame:
    """Return the keys shared by more than one distinct row. Requires a `copies` column."""
    key_flags_df = aggregate_by_key(
        distinct_df, keys, hot, tasks, "sum(copies) > max(copies) as contested"
    )
    return key_flags_df.where("contested").drop("contested")


def flag_key_conflicts(
    distinct_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    hot: HotKeys,
    tasks: int = 0,
) -> DataFrame:
    """Add `flag_col`: true if another row has the same key, otherwise null. Requires a `copies` column."""
    conflicts_df = find_conflicting_keys(distinct_df, keys, hot, tasks).selectExpr(
        "*", f"true as {flag_col}"
    )
    return lookup(distinct_df, conflicts_df, keys, "left", hot, tasks)


def deduplicate_and_flag_conflicts(
    df: DataFrame, key: str, flag_col: str, hot: HotKeys, tasks: int = 0
) -> DataFrame:
    """Deduplicate rows, adding a `copies` count and a `flag_col` that is true if another distinct row has the same key.

    Both steps share one shuffle by key. Only `hot` keys, which are salted in that shuffle, need further stages.
    """

    def deduplicate_and_flag(partitioned_df: DataFrame, keys_sql: str) -> DataFrame:
        return count_copies(partitioned_df).selectExpr(
            "*", f"count(*) over (partition by {keys_sql}) > 1 as {flag_col}"
        )

    if not hot:
        return deduplicate_and_flag(
            df.repartition(tasks, key) if tasks else df.repartition(key), key
        )
    non_hot_df, hot_df = _salted_shuffle(df, [key], hot, tasks)
    non_hot_df = deduplicate_and_flag(non_hot_df, f"{key}, salt").drop("salt")
    return non_hot_df.unionByName(
        flag_key_conflicts(count_copies(hot_df), [key], flag_col, hot)
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    spread: bool = True,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Repetitions are split into chunks. If `spread` is true, the chunks are repartitioned before they are exploded.
    Disable it to avoid the shuffle when no row has a very large count.
    """
    chunks_df = df.where(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size}L)) as done"
    )
    if spread:
        # Use an explicit partition count, or AQE would coalesce the tiny chunks back into a single task.
        chunks_df = chunks_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
    repeat_expr = f"explode(array_repeat(true, int(least({count_col} - done, {chunk_size})))) as repetition"
    return chunks_df.selectExpr("*", repeat_expr).drop(count_col, "done", "repetition")
