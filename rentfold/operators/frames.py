"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def to_schema_string(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy(keys).agg(agg_exprs)` using SQL expression strings."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def compute_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], *agg_exprs: str
) -> DataFrame:
    """Aggregate over a cube of the dimensions. `grain` names each grouping set, with `total` for the grand total."""
    labels_sql = ", ".join(
        f"if(grouping({column}) = 0, '{name}', null)"
        for name, column in dimensions.items()
    )
    cube_df = df.cube(*dimensions.values()).agg(
        expr(f"concat_ws('_', {labels_sql}) as grain"), *map(expr, agg_exprs)
    )
    return cube_df.selectExpr(
        "if(grain = '', 'total', grain) as grain", "* except (grain)"
    )


def sum_exprs(columns: Iterable[str]) -> list[str]:
    """Build a SQL sum expression for each column, aliased to the column's name."""
    return [f"sum({column}) as {column}" for column in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as metadata or summary metrics."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows))).coalesce(1)


def add_optimizer_barrier(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Pass `columns` (all by default) through a single-element generator, leaving their values unchanged.

    Catalyst cannot optimize through a generator, so it neither inlines a column's expensive expression into every
    downstream filter nor plans later stages around that column's partitioning. The barrier also prevents column
    pruning, so two branches that read the result keep an identical shuffle and Spark runs it only once.
    """
    if not columns:
        return df.selectExpr("inline(array(struct(*)))")
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"inline(array(struct({columns_sql})))", f"* except ({columns_sql})"
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions. If `tasks` is 0, leave any shuffle to Spark."""
    return df.repartition(tasks, *keys) if tasks else df


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where `condition` is true and rows where it is false or null."""
    flagged_df = add_optimizer_barrier(
        df.withColumn("is_chosen", condition), ["is_chosen"]
    )
    return flagged_df.where("is_chosen").drop("is_chosen"), flagged_df.where(
        "is_chosen is not true"
    ).drop("is_chosen")
