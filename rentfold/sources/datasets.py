"""Plain file datasets shared with other tools: CSV with a header, and Parquet partitioned by month."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rentfold.runtime import clone_session

# These options let any string round-trip unchanged. Nulls are written as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV dataset. Any sort order is preserved when the part files are read in filename order."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read a dataset written by `write_csv`.

    Fails if a header or value does not match the schema. Without a schema, all columns are read as strings.
    """
    strict_options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "dateFormat": "yyyy-MM-dd",
    }
    return spark.read.options(**_CSV_OPTIONS, **strict_options).csv(path, schema)


def counting_session(spark: SparkSession) -> SparkSession:
    """Return a session that uses aggregate pushdown to compute `count()` from Parquet footers."""
    pushdown_settings = {
        "spark.sql.sources.useV1SourceList": "csv",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return clone_session(spark, pushdown_settings)


def month_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by month.

    Rebalancing writes a small month as one file and splits a large month across tasks.
    """
    return rows.hint("rebalance", "month").write.partitionBy("month")


def write_months(
    rows: DataFrame, path: str, keep_other_months: bool = False, **options: str
) -> None:
    """Overwrite a month-partitioned Parquet dataset, or with `keep_other_months` only the partitions in `rows`."""
    overwrite_mode = "dynamic" if keep_other_months else "static"
    month_writer(rows).mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, **options
    ).parquet(path)


def distinct_months(rows: DataFrame) -> list[str]:
    """Return the distinct months as sorted ISO dates. Months have low cardinality, so collecting them is safe."""
    return sorted(
        row.month
        for row in rows.select("month")
        .distinct()
        .selectExpr("string(month) as month")
        .collect()
    )
