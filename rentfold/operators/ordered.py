"""Exact dense rank, lag and median for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentfold.operators.frames import aggregate, union_all
from rentfold.operators.joins import lookup, salted_lookup
from rentfold.runtime import materialize, shuffle_partitions

VALUES_PER_TASK = 100_000
HISTOGRAM_BUCKETS = 4096


def with_dense_rank(
    df: DataFrame, key: str, score_col: str, band_expr: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the descending dense rank of the non-null `score_col`.

    `band_expr` must map scores to small integers from 0, non-decreasing with the score. Distinct scores are ranked
    within each band, then offset by the number of distinct scores in higher bands. Rows are salted by `key` to avoid
    skew when many share the same score.
    """
    df = df.selectExpr(
        "*", f"pmod(hash({key}), {shuffle_partitions(df.sparkSession)}) as salt"
    )
    scores_df = aggregate(df, [score_col], "collect_set(salt) as salts").selectExpr(
        "*", f"{band_expr} as band"
    )
    band_ranks_df = scores_df.selectExpr(
        "*", f"row_number() over (partition by band order by {score_col} desc) as place"
    )
    band_sizes_df = aggregate(
        band_ranks_df, ["band as upper_band"], "max(place) as size"
    )
    band_pairs_df = band_sizes_df.selectExpr(
        "*", "explode(sequence(0, upper_band)) as band"
    )
    offsets_df = aggregate(
        band_pairs_df, ["band"], "sum(if(upper_band > band, size, 0)) as ahead"
    )
    ranks_df = band_ranks_df.join(offsets_df, "band").selectExpr(
        score_col, "explode(salts) as salt", f"ahead + place as {rank_col}"
    )
    return lookup(df, ranks_df, [score_col, "salt"]).drop("salt")


def with_range_blocks(df: DataFrame, order_col: str) -> DataFrame:
    """Range partition by `order_col` and add the partition id as `block`. Blocks are ordered and each fits one task."""
    return materialize(
        df.repartitionByRange(order_col).selectExpr(
            "*", "spark_partition_id() as block"
        )
    )


def with_previous_value(
    df: DataFrame,
    initial_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Add `previous`, the lag of the non-null `value_col` per key by `order_col`, falling back to `initial_df`.

    `df` needs a `block` column as added by `with_range_blocks`. A hot key is sorted within each block, and only the
    last value of a block is carried forward to the next.
    """
    keys_sql = ", ".join(keys)
    block_ends_df = aggregate(
        df, [*keys, "block"], f"max_by({value_col}, {order_col}) as {value_col}"
    )
    carryover_df = block_ends_df.union(
        initial_df.selectExpr(*keys, "-1 as block", value_col)
    ).selectExpr(
        *keys,
        "block",
        f"lag({value_col}) over (partition by {keys_sql} order by block) as before_block",
    )
    lag_expr = (
        f"lag({value_col}) over (partition by {keys_sql}, block order by {order_col})"
    )
    return df.join(carryover_df, [*keys, "block"]).selectExpr(
        *df.columns, f"coalesce({lag_expr}, before_block) as previous"
    )


def _narrow_median_bounds(
    df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Narrow each group's `low` and `high` bounds to the histogram bucket containing its middle values."""
    bucket_expr = f"""case
        when {value_expr} <= low then -1
        when {value_expr} >= high then {HISTOGRAM_BUCKETS + 1}
        else floor(({value_expr} - low) / (high - low) * {HISTOGRAM_BUCKETS})
    end"""
    clamped_df = salted_lookup(df, bounds_df, keys).selectExpr(
        *keys,
        f"{bucket_expr} as bucket",
        f"least(greatest({value_expr}, low), high) as clamped",
    )
    histogram_df = aggregate(
        clamped_df,
        [*keys, "bucket"],
        "count(*) as size",
        "min(clamped) as low",
        "max(clamped) as high",
    )
    window = f"partition by {', '.join(keys)}"
    median_buckets_df = (
        histogram_df.selectExpr(
            "*",
            f"sum(size) over ({window} order by bucket) as last_rank",
            f"sum(size) over ({window}) as total",
        )
        .selectExpr(
            "*",
            "last_rank - size + 1 as first_rank",
            "(total + 1) div 2 as lower",
            "total div 2 + 1 as upper",
        )
        .where("first_rank <= upper and last_rank >= lower")
    )
    # If the middle values span two buckets, they are the max of one and the min of the next, with no values between.
    return aggregate(
        median_buckets_df,
        keys,
        "if(count(*) = 1, min(low), min(high)) as low",
        "if(count(*) = 1, max(high), max(low)) as high",
        "if(count(*) = 1, sum(size), 0) as size",
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str, limit: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute the exact `median` of a non-negative `value_expr` per group. `df` is reread, so materialize it first.

    Spark's built-in median holds all distinct values of a group in one task. For groups with more than `limit` rows,
    histograms first narrow the bounds around the median. Clamping values to those bounds preserves the median and
    leaves at most `limit` distinct values in memory.
    """
    needs_narrowing = f"size > {limit} and low < high"
    stats_df = aggregate(
        df,
        keys,
        f"min({value_expr}) as low",
        f"max({value_expr}) as high",
        "count(*) as size",
    )
    pending_df = materialize(stats_df.where(needs_narrowing))
    converged_dfs = []
    while not pending_df.isEmpty():
        bounds_df = materialize(_narrow_median_bounds(df, pending_df, keys, value_expr))
        converged_dfs.append(bounds_df.where(f"not ({needs_narrowing})"))
        pending_df = bounds_df.where(needs_narrowing)
    if converged_dfs:
        df = salted_lookup(df, union_all(converged_dfs), keys, "left")
        value_expr = f"least(greatest({value_expr}, low), high)"
    return aggregate(df, keys, f"median({value_expr}) as median")
