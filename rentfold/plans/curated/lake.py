"""Publish the curated table to the data lake, query it through the catalog and validate its partitions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import DataCheckError, SettingsError
from rentfold.functions.text import to_sql_literal
from rentfold.operators.frames import aggregate, to_schema_string, sum_exprs, union_all
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.arrivals.outcomes import get_latest_objects
from rentfold.plans.curated.kpis import KPI_TYPES, curate, read_curated
from rentfold.plans.mart.reports import energy_by_month
from rentfold.plans.portfolio import accepted_portfolio
from rentfold.sources.datasets import distinct_months, write_months
from rentfold.sources.files import join_path, qualify_path, require_disjoint_paths
from rentfold.sources.layout import Layout
from rentfold.sources.tables import read_table

LAKE_TABLE = "property_month_kpis"
LAKE_PREFIX = "curated/property_month_kpis/"

# Lake crawlers treat every file as data, so disable _SUCCESS markers and local checksum files.
_DATA_FILES_ONLY = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def lake_table_name(layout: Layout) -> str:
    """Return a table name unique to the layout's lake path, since all output directories share one catalog."""
    return f"{LAKE_TABLE}_{hashlib.sha256(layout.lake.encode()).hexdigest()[:12]}"


def _register_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the table if it does not exist. Raise `SettingsError` if it exists with a different location."""
    schema = to_schema_string({**KPI_TYPES, "month": "string"})
    spark.sql(
        f"create table if not exists {table} ({schema}) using parquet "
        f"partitioned by (month) location {to_sql_literal(location)}"
    )
    actual_location = (
        spark.sql(f"describe table extended {table}")
        .where("col_name = 'Location'")
        .first()
        .data_type
    )
    if qualify_path(spark, actual_location) != location:
        raise SettingsError(
            f"Table {table} already exists and points at {actual_location}, not at {location}."
        )


def _sync_partitions(spark: SparkSession, table: str) -> list[str]:
    """Sync the catalog with the table's partition directories and return the sorted months."""
    spark.sql(f"msck repair table {table} sync partitions")
    return sorted(
        row.partition.removeprefix("month=")
        for row in spark.sql(f"show partitions {table}").collect()
    )


def register_lake(spark: SparkSession, lake_dir: str, table: str = LAKE_TABLE) -> None:
    """Register an already published lake table in the catalog without modifying its files."""
    _register_table(spark, table, qualify_path(spark, join_path(lake_dir, LAKE_PREFIX)))
    _sync_partitions(spark, table)


def publish_to_lake(
    spark: SparkSession, layout: Layout, lake_dir: str, table: str = LAKE_TABLE
) -> None:
    """Overwrite the lake's copy of the curated table, register it as `table` and verify its month partitions."""
    location = qualify_path(spark, join_path(lake_dir, LAKE_PREFIX))
    require_disjoint_paths(spark, layout.curated, [location])
    curated = read_curated(spark, layout)
    _register_table(spark, table, location)
    write_months(curated, location, **_DATA_FILES_ONLY)
    actual_months = _sync_partitions(spark, table)
    expected_months = distinct_months(curated)
    if actual_months != expected_months:
        raise DataCheckError(
            f"Table {table} shows the months {actual_months} instead of {expected_months}."
        )


def highest_occupancy(kpis: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` property-months by occupancy, breaking ties by lowest property id, then earliest month."""
    non_null = kpis.where("occupancy_rate is not null")
    top = non_null.orderBy(
        ["occupancy_rate", "property_id", "month"], ascending=[False, True, True]
    ).limit(top_n)
    return top.select(
        "property_id", "month", "total_units", "occupied_units", "occupancy_rate"
    )


def inventory_partitions(
    objects: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the month partitions in an object listing with the expected ones, for each bucket with curated files."""
    is_data_file = (
        f"startswith(object_key, '{LAKE_PREFIX}') and endswith(object_key, '.parquet')"
    )
    partition = f"regexp_extract(object_key, '^{LAKE_PREFIX}month=([^/]*)/', 1) as partition_value"
    files = get_latest_objects(objects.where(is_data_file))
    actual = aggregate(
        files,
        ["bucket_name", partition],
        "count(*) as file_count",
        "sum(size_bytes) as total_bytes",
    )
    buckets = objects.where(is_data_file).select("bucket_name").distinct()
    expected = buckets.selectExpr(
        "bucket_name",
        f"explode(cast({period.month_array} as array<string>)) as partition_value",
        "1 as expected",
    )
    measures = ["file_count", "total_bytes", "expected"]
    status = """case
        when expected > 0 then if(file_count > 0, 'ok', 'missing')
        when partition_value = '' then 'no_month'
        else 'unexpected'
    end"""
    return (
        aggregate(
            union_all([actual, expected]),
            ["bucket_name", "partition_value"],
            *sum_exprs(measures),
        )
        .fillna(0, measures)
        .selectExpr("* except (expected)", f"{status} as status")
    )


def lake_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the curated table to the lake and query monthly property counts and energy use through the catalog."""
    layout = Layout.for_job(spark, "lake", out_dir)
    curate(accepted_portfolio(spark, data_dir, period), layout)
    publish_to_lake(spark, layout, layout.lake, lake_table_name(layout))
    return energy_by_month(spark.table(lake_table_name(layout)))


def top_occupancy_months(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the curated table and return the five property-months with the highest occupancy."""
    layout = Layout.for_job(spark, "curated", out_dir)
    curate(accepted_portfolio(spark, data_dir, period), layout)
    return highest_occupancy(read_curated(spark, layout))


def lake_partition_inventory(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each bucket's curated month partitions in the object listing with the months of the period.

    The month is stored only in the file path, so a misplaced file or missing partition makes lake queries incorrect.
    """
    return inventory_partitions(read_table(spark, data_dir, "stored_objects"), period)
