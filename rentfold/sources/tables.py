"""The input tables of a data folder. Each is a Parquet file or folder called `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentfold.operators.constraints import Table
from rentfold.operators.frames import to_schema_string
from rentfold.sources.extracts import SOURCES
from rentfold.sources.files import is_folder, join_path
from rentfold.sources.mart_tables import MART_TABLES, UNROUNDED_FACT_TYPES

BATCH_BYTES_PER_CORE = 2**30
LEGACY_PREFIX = "legacy_"

SCHEMAS = {
    **{source.raw_table: source.text_schema for source in SOURCES},
    **{
        prefix + table.name: to_schema_string(table.types)
        for table in MART_TABLES
        for prefix in ("", LEGACY_PREFIX)
    },
    "stage_property_month": to_schema_string(
        {"load_id": "bigint", **UNROUNDED_FACT_TYPES}
    ),
    "extract_files": "delivery_id bigint, filename string, uploaded_at timestamp, content binary",
    "arrival_events": "message_id bigint, sent_at timestamp, body string",
    "stored_objects": (
        "bucket_name string, object_key string, version_id string, size_bytes bigint, etag string, "
        "content_type string, last_modified timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_mart_tables(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> dict[Table, DataFrame]:
    """Read the three mart tables from a data folder. Pass `LEGACY_PREFIX` to read the legacy mart."""
    return {
        table: read_table(spark, data_dir, prefix + table.name) for table in MART_TABLES
    }


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a file stream.

    Without `files_per_batch`, micro-batch size scales with the cluster, so a backlog clears in a few large batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # By default Spark skips a file that is a week older than the newest one, such as a late file moved into place.
    reader = reader.option("maxFileAge", "36500d")
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file stream source does not accept a single file path, so use a glob that matches only that file.
    folder, _, name = path.rpartition("/")
    return reader.parquet(join_path(folder or ".", f"{{{name}}}"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )
