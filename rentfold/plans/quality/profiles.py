"""Data profiling of the raw extracts, before any validation or filtering."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.parsing import parse_as_type
from rentfold.functions.sketches import estimate_distinct_count, build_distinct_sketch
from rentfold.functions.text import trim_to_empty, build_code_list
from rentfold.operators.duplicates import build_duplicate_prefilter
from rentfold.operators.frames import aggregate, add_optimizer_barrier, split, union_all
from rentfold.operators.joins import hot_keys, lookup
from rentfold.plans.quality.validation import as_text
from rentfold.runtime import Scratch, tasks_for
from rentfold.sources.extracts import SOURCES, UNIT_CHILDREN, UNITS, Source
from rentfold.sources.tables import read_table


def _aggregate_per_column(
    df: DataFrame, column_metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named aggregates for many columns in one pass, and return one row per `column_name`."""
    struct_exprs = [
        f"struct('{column}' as column_name, {', '.join(f'{expr} as {name}' for name, expr in metrics.items())})"
        for column, metrics in column_metrics.items()
    ]
    return aggregate(df, [], f"array({', '.join(struct_exprs)}) as lines").selectExpr(
        "inline(lines)"
    )


def _clean_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    return raw.selectExpr(
        *(f"{trim_to_empty(column)} as {column}" for column in columns)
    )


def profile_columns(raw: DataFrame, source: Source) -> DataFrame:
    """Count rows and blank values per column and, for the key column, the rows that repeat an earlier id."""
    duplicate_count_expr = f"count(*) - count(distinct coalesce({source.key}, ''))"
    column_metrics = {
        column: {
            "row_count": "count(*)",
            "blank_values": f"count_if({trim_to_empty(column)} = '')",
            "duplicate_identifiers": (
                duplicate_count_expr if column == source.key else "bigint(null)"
            ),
        }
        for column in source.columns
    }
    return _aggregate_per_column(raw, column_metrics).selectExpr(
        f"'{source.name}' as source", "*"
    )


def profile_parsing(raw: DataFrame, source: Source) -> DataFrame:
    """Count the empty, parsed, unparseable and negative values in each date or numeric column."""
    numeric_columns = source.columns_of_type("double")
    columns = [*source.columns_of_type("date"), *numeric_columns]
    parsed = _clean_columns(raw, columns).selectExpr(
        *(f"{column} = '' as {column}_empty" for column in columns),
        *(
            f"{parse_as_type(column, source.types[column])} as {column}"
            for column in columns
        ),
    )
    column_metrics = {
        column: {
            "empty_values": f"count_if({column}_empty)",
            "parsed_values": f"count({column})",
            "failed_values": f"count_if({column} is null and not {column}_empty)",
            "negative_values": (
                f"count_if({column} < 0)" if column in numeric_columns else "0L"
            ),
        }
        for column in columns
    }
    return _aggregate_per_column(add_optimizer_barrier(parsed), column_metrics)


def estimate_cardinalities(raw: DataFrame, source: Source) -> DataFrame:
    """Return each column's non-blank count and approximate distinct count, shuffling sketches instead of values."""
    cleaned = _clean_columns(raw, source.columns).selectExpr(
        *(f"nullif({name}, '') as {name}" for name in source.columns)
    )
    column_metrics = {
        column: {
            "filled_values": f"count({column})",
            "approx_distinct": estimate_distinct_count(build_distinct_sketch(column)),
        }
        for column in source.columns
    }
    return _aggregate_per_column(cleaned, column_metrics).selectExpr(
        f"'{source.name}' as source", "*"
    )


def find_key_violations(raw: DataFrame, source: Source) -> DataFrame:
    """Find blank or duplicate ids and classify how their rows differ. Only those rows are compared in full."""
    rows = as_text(raw, source).selectExpr(
        "*", f"{trim_to_empty(source.key)} as record_id"
    )
    hot_ids = hot_keys(rows, ["record_id"])
    if num_tasks := tasks_for(raw):
        scratch = Scratch(raw.sparkSession)
        candidates, _ = split(
            rows,
            build_duplicate_prefilter(
                rows, [["record_id"]], hot_ids, num_tasks, scratch
            )
            | (rows.record_id == ""),
        )
        rows = scratch.table(candidates)
        num_tasks = tasks_for(rows)
    violating_ids = aggregate(rows, ["record_id"], "count(*) as row_count").where(
        "row_count > 1 or record_id = ''"
    )
    violating_rows = lookup(
        rows, violating_ids, ["record_id"], hot=hot_ids, tasks=num_tasks
    ).selectExpr(
        "record_id",
        "row_count",
        f"struct({', '.join(source.columns)}) as raw",
        *(f"{trim_to_empty(column)} as {column}" for column in source.columns),
    )
    compared = aggregate(
        violating_rows,
        ["record_id", "row_count"],
        "min(raw) = max(raw) as identical",
        f"{build_code_list({column: f'min({column}) <> max({column})' for column in source.columns})} as conflicting_columns",
    )
    problem_expr = """case
        when record_id = '' then 'missing'
        when identical then 'repeated'
        when conflicting_columns is null then 'padding'
        else 'conflict'
    end"""
    return compared.selectExpr(
        f"'{source.name}' as source",
        "record_id",
        "row_count",
        f"{problem_expr} as problem",
        "conflicting_columns",
    )


def _profile_sources(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, Source], DataFrame],
    sources: Sequence[Source],
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, data_dir, source.raw_table), source)
        for source in sources
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and blank values of every raw column, and the duplicate ids in each table.

    No validation is applied first, so the metrics describe each extract as received.
    """
    return _profile_sources(spark, data_dir, profile_columns, SOURCES)


def field_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that pass and fail strict parsing in each date and numeric column.

    A jump in failures usually means that a source system changed its format.
    """
    return _profile_sources(spark, data_dir, profile_parsing, (UNITS, *UNIT_CHILDREN))


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column using sketches, without shuffling the values.

    Values are trimmed and blanks are excluded. The standard error is below 1%.
    """
    return _profile_sources(spark, data_dir, estimate_cardinalities, SOURCES)


def source_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per blank or duplicate id, with the violation type in `problem`.

    Exact duplicates and whitespace padding differences are safe to fix. For conflicts, the differing columns are listed.
    """
    return _profile_sources(spark, data_dir, find_key_violations, SOURCES)
