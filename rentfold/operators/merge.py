"""Helpers for merging updates into a table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentfold.operators.frames import aggregate


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace matching target rows in full, including with nulls, and insert new rows. No rows are deleted.

    Keys must be unique in `updates_df`.
    """
    return (
        target_df.join(updates_df, list(keys), "left_anti")
        .unionByName(updates_df)
        .select(target_df.columns)
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order_cols`. Other columns break ties left to right, with nulls lowest."""
    sort_cols = [
        *order_cols,
        *(column for column in df.columns if column not in (*keys, *order_cols)),
    ]
    max_df = aggregate(df, keys, f"max(struct({', '.join(sort_cols)})) as winner")
    return max_df.selectExpr(
        *(column if column in keys else f"winner.{column}" for column in df.columns)
    )
