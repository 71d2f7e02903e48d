"""Staging and quarantine: the typed rows that validation accepted, and the original text of those it rejected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import DataCheckError
from rentfold.functions.measures import IS_COMPLIANT
from rentfold.functions.parsing import EARLIEST_DATE, LATEST_DATE
from rentfold.functions.text import trim_to_empty, identifier
from rentfold.operators.frames import (
    aggregate,
    repartition_by_keys,
    to_schema_string,
    union_all,
)
from rentfold.runtime import tasks_for
from rentfold.sources.datasets import read_csv, write_csv
from rentfold.sources.extracts import EXTRAS, WORK_ORDERS, Source
from rentfold.sources.layout import Layout

QUARANTINE_COLUMNS = ("reason_code", "run_id")

# Boolean columns that staging adds. Unlike the monthly counts, `missing_response` also marks open orders.
_FLAGS = {
    WORK_ORDERS: {
        "missing_response": "response_hours is null",
        "sla_compliant": IS_COMPLIANT,
    }
}


def _staged_types(source: Source) -> dict[str, str]:
    return {**source.types, **dict.fromkeys(_FLAGS.get(source, {}), "boolean")}


def _write(df: DataFrame, layout: Layout, path: str) -> None:
    if layout.staging_format == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def _read(
    spark: SparkSession, layout: Layout, path: str, schema: str | None
) -> DataFrame:
    return (
        read_csv(spark, path, schema)
        if layout.staging_format == "csv"
        else spark.read.load(path, "parquet", schema)
    )


def write_staging(accepted: DataFrame, layout: Layout, source: Source) -> None:
    flags = [
        f"{condition} as {name}" for name, condition in _FLAGS.get(source, {}).items()
    ]
    _write(accepted.selectExpr(*source.columns, *flags), layout, layout.staging(source))


def read_staging(spark: SparkSession, layout: Layout, source: Source) -> DataFrame:
    """Read a staged source with its declared schema. A type mismatch fails the job that reads the value."""
    return _read(
        spark, layout, layout.staging(source), to_schema_string(_staged_types(source))
    )


def _has_bad_value(source: Source) -> str:
    required = [
        column
        for column in _staged_types(source)
        if column not in (source.key, *source.optional)
    ]
    checks = {
        "date": f"{{0}} between date'{EARLIEST_DATE}' and date'{LATEST_DATE}'",
        "double": "{0} >= 0 and {0} < double('infinity')",
        "int": "{0} in (0, 1)",
    }
    violations = [f"{column} is null" for column in required]
    violations += [
        f"not ({checks[dtype].format(column)})"
        for column, dtype in source.types.items()
        if dtype in checks
    ]
    return " or ".join(violations)


def _passes_fast_check(df: DataFrame, num_partitions: int) -> bool:
    """Return whether all rows are valid and all id hashes are unique. Shuffles hashes rather than full rows."""
    hashes = df.selectExpr(
        "xxhash64(source, id) as hash",
        f"is_bad or {trim_to_empty('id')} = '' as is_faulty",
    )
    counts = aggregate(
        repartition_by_keys(hashes, ["hash"], num_partitions),
        ["hash"],
        "sum(if(is_faulty, 2, 1)) > 1 as is_doubtful",
    )
    return not counts.where("is_doubtful").count()


def check_staging(staged: Mapping[Source, DataFrame]) -> None:
    """Raise on missing ids, duplicate ids or invalid values. All sources are checked in a single pass."""
    combined_df = union_all(
        df.selectExpr(
            f"'{source.name}' as source",
            f"{source.key} as id",
            f"{_has_bad_value(source)} as is_bad",
        )
        for source, df in staged.items()
    )
    if (num_partitions := tasks_for(combined_df)) and _passes_fast_check(
        combined_df, num_partitions
    ):
        return
    violation_counts = aggregate(
        combined_df,
        ["source"],
        f"count_if({trim_to_empty('id')} = '') as missing",
        "count(id) - count(distinct id) as repeated",
        "count_if(is_bad) as bad",
    )
    keys = {source.name: source.key for source in staged}
    errors = [
        f"{description} in {count} rows of staged {row.source}."
        for row in sorted(violation_counts.collect())
        for description, count in (
            (f"Missing {keys[row.source]}", row.missing),
            (f"Repeated {keys[row.source]}", row.repeated),
            ("Missing or impossible values", row.bad),
        )
        if count
    ]
    if errors:
        raise DataCheckError("\n".join(errors))


def write_quarantine(rejected: DataFrame, layout: Layout, source: Source) -> None:
    extras = [f"{EXTRAS}.*"] if EXTRAS in rejected.columns else []
    _write(
        rejected.select(*source.columns, *extras, *QUARANTINE_COLUMNS),
        layout,
        layout.quarantine(source),
    )


def read_quarantine(spark: SparkSession, layout: Layout, source: Source) -> DataFrame:
    """Read a source's rejected rows, including any extra columns. Nulls become empty strings in either format."""
    df = _read(spark, layout, layout.quarantine(source), None)
    return df.selectExpr(
        *(f"coalesce({name}, '') as {name}" for name in map(identifier, df.columns))
    )
