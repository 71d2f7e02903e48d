"""Atomic ingestion with a manifest of row counts and file hashes.

Extracts arrive in three forms: multiple deliveries as rows of a table, a folder of CSV files, or a folder of raw
Parquet tables. All five sources are always validated before the manifest is replaced, and raw files are never modified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import ExtractError
from rentfold.operators.frames import create_literal_df, union_all
from rentfold.plans.ingest.csv_folder import read_csv_extract
from rentfold.plans.ingest.deliveries import file_check_results
from rentfold.runtime import Scratch, materialize, new_run_id, run_concurrently
from rentfold.sources.datasets import counting_session
from rentfold.sources.extracts import SOURCES, Source
from rentfold.sources.files import exists, join_path, require_disjoint_paths
from rentfold.sources.layout import Layout
from rentfold.sources.raw_files import file_hashes
from rentfold.sources.store import TableStore
from rentfold.sources.tables import read_table, table_path

T = TypeVar("T")


def read_manifest(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the manifest of the last successful ingestion."""
    return TableStore(spark, layout.manifest).read("manifest")


def read_failures(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the status and missing columns of each file that caused its delivery to be rejected."""
    return TableStore(spark, layout.manifest).read("failures")


def _manifest_entries(files: DataFrame, *keys: str) -> DataFrame:
    return files.selectExpr(
        *keys,
        "filename",
        "row_count",
        f"'{new_run_id()}' as ingest_timestamp_utc",
        "sha256",
    )


def ingest_deliveries(files: DataFrame, layout: Layout) -> None:
    """Write the manifest of all complete deliveries and a report of all files that failed validation."""
    check_results = materialize(file_check_results(files))
    failures = check_results.where("status <> 'ok'").select(
        "delivery_id", "filename", "status", "missing_columns"
    )
    store = TableStore(files.sparkSession, layout.manifest)
    store.commit(
        store.replace(
            "manifest",
            _manifest_entries(check_results.where("delivery_ok"), "delivery_id"),
            "json",
        ),
        store.replace("failures", failures, "json"),
    )


def _check_all_sources(
    spark: SparkSession, check: Callable[[Source], T]
) -> dict[Source, T]:
    """Run `check` on all sources concurrently and return the results, or raise one error listing every failure."""

    def try_check(source: Source) -> T | ExtractError:
        try:
            return check(source)
        except ExtractError as error:
            return error

    results = run_concurrently(
        spark, *(partial(try_check, source) for source in SOURCES)
    )
    if error_messages := [
        str(result) for result in results if isinstance(result, ExtractError)
    ]:
        raise ExtractError("\n".join(error_messages))
    return dict(zip(SOURCES, results, strict=True))


@dataclass(frozen=True)
class ValidatedFolder:
    """The string `rows` of five validated sources and their `files` metadata: `filename`, `row_count` and `sha256`."""

    raw_dir: str
    rows: dict[Source, DataFrame]
    files: DataFrame

    def write_manifest(self, layout: Layout) -> None:
        require_disjoint_paths(self.files.sparkSession, self.raw_dir, [layout.manifest])
        store = TableStore(self.files.sparkSession, layout.manifest)
        store.commit(store.replace("manifest", _manifest_entries(self.files), "json"))


FolderCheck = Callable[[SparkSession, str, Scratch], ValidatedFolder]


def _hash_extract_files(
    spark: SparkSession, raw_dir: str, names: list[str], scratch: Scratch
) -> DataFrame:
    """Compute `file_hashes` for the named extracts. A part file's `filename` is prefixed with its folder name."""
    filename_expr = (
        f"regexp_extract(path, '.*/((?:{'|'.join(names)})(?:/.*)?)$', 1) as filename"
    )
    return file_hashes(
        spark, [join_path(raw_dir, name) for name in names], scratch
    ).selectExpr("*", filename_expr)


def check_csv_folder(
    spark: SparkSession, raw_dir: str, scratch: Scratch
) -> ValidatedFolder:
    """Validate the five CSV extracts in a folder. Their rows remain readable for the lifetime of `scratch`."""
    extracts = _check_all_sources(
        spark, partial(read_csv_extract, spark, raw_dir, scratch=scratch)
    )
    hashes = _hash_extract_files(
        spark, raw_dir, [source.filename for source in SOURCES], scratch
    )
    files = union_all(extract.row_counts for extract in extracts.values()).join(
        hashes, "path"
    )
    return ValidatedFolder(
        raw_dir, {source: extract.rows for source, extract in extracts.items()}, files
    )


def _count_table(
    counting: SparkSession, data_dir: str, source: Source
) -> dict[str, str | int]:
    path = table_path(data_dir, source.raw_table)
    if not exists(counting, path):
        raise ExtractError(f"{source.raw_table}: source table not found")
    df = counting.read.parquet(path)
    if missing := sorted(set(source.columns) - set(df.columns)):
        raise ExtractError(
            f"{source.raw_table}: missing required columns: {', '.join(missing)}"
        )
    if not (row_count := df.count()):
        raise ExtractError(f"{source.raw_table}: no data rows")
    return {"filename": f"{source.raw_table}.parquet", "row_count": row_count}


def check_raw_tables(
    spark: SparkSession, data_dir: str, scratch: Scratch
) -> ValidatedFolder:
    """Validate the five raw tables in a data folder. Row counts are per table and hashes are per part file."""
    row_counts = list(
        _check_all_sources(
            spark, partial(_count_table, counting_session(spark), data_dir)
        ).values()
    )
    hashes = _hash_extract_files(
        spark, data_dir, [entry["filename"] for entry in row_counts], scratch
    )
    tables = {
        source: read_table(spark, data_dir, source.raw_table) for source in SOURCES
    }
    return ValidatedFolder(
        data_dir,
        tables,
        create_literal_df(spark, row_counts).join(hashes, "filename", "full"),
    )


def ingest_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest deliveries whose five files are all valid, and return each file's row count and hash.

    Partial deliveries are excluded entirely because they would create orphan rows. The manifest is written as JSON,
    along with a report of all files that failed validation.
    """
    layout = Layout.for_job(spark, "ingest", out_dir)
    require_disjoint_paths(spark, data_dir, [layout.manifest])
    ingest_deliveries(read_table(spark, data_dir, "extract_files"), layout)
    return read_manifest(spark, layout).drop("ingest_timestamp_utc")
