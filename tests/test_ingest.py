"""Tests that deliveries and extract directories are ingested all-or-nothing, with values unchanged."""

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from rentfold import queries
from rentfold.errors import ExtractError, SettingsError
from rentfold.plans.ingest.manifest import (
    ValidatedFolder,
    check_csv_folder,
    check_raw_tables,
    read_failures,
    read_manifest,
)
from rentfold.runtime import Scratch
from rentfold.sources.extracts import PROPERTIES, SOURCES, UNITS
from rentfold.sources.layout import Layout
from rentfold.sources.raw_files import file_hashes, read_csv_records
from tests.support import by_hand
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import RAW_TABLES, make_raw_tables
from tests.support.tables import (
    csv_bytes,
    file_contents,
    write_csv_extracts,
    write_tables,
)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch:
        yield scratch


@pytest.fixture
def ingest(spark, scratch):
    def validate_and_write_manifest(raw_dir, layout, validate=check_csv_folder):
        validated_folder = validate(spark, raw_dir, scratch)
        validated_folder.write_manifest(layout)
        return validated_folder.rows

    return validate_and_write_manifest


def iter_expected_files(data_dir):
    for delivery_id, files in by_hand.validate_deliveries(data_dir).items():
        for source, file in files.items():
            yield (delivery_id, source.filename), file, by_hand.is_complete(files)


def test_every_delivered_file_gets_expected_validation_status(spark, data_dir):
    expected = [
        (*key, file.status, file.missing_columns, is_complete)
        for key, file, is_complete in iter_expected_files(data_dir)
    ]
    assert_same_rows(
        collect_rows(queries.extract_file_checks(spark, data_dir)), expected
    )


def test_edge_case_deliveries_cover_every_validation_status(odd_dir):
    statuses = {file.status for _, file, _ in iter_expected_files(odd_dir)}
    assert statuses == {"missing", "unreadable", "missing_columns", "no_rows", "ok"}


def test_valid_files_are_read_by_column_name(spark, data_dir):
    expected = [
        (*key, *numbered_record)
        for key, file, _ in iter_expected_files(data_dir)
        for numbered_record in enumerate(file.records, 1)
    ]
    assert_same_rows(collect_rows(queries.extract_text_rows(spark, data_dir)), expected)


def test_manifest_lists_complete_deliveries_and_failures_are_reported(
    spark, data_dir, layout
):
    files = list(iter_expected_files(data_dir))
    expected_manifest = [
        (*key, len(file.records), hashlib.sha256(file.upload.content).hexdigest())
        for key, file, is_complete in files
        if is_complete
    ]
    expected_failures = [
        (*key, file.status, file.missing_columns)
        for key, file, _ in files
        if file.status != "ok"
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(queries.ingest_manifest(spark, data_dir, layout.root)),
            expected_manifest,
        )
    assert_same_rows(collect_rows(read_failures(spark, layout)), expected_failures)


@pytest.mark.parametrize(
    "block_bytes", ["1m", "64"], ids=["whole files", "files in blocks"]
)
def test_csv_ingest_preserves_values_and_writes_manifest(
    spark, tmp_path, layout, ingest, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    tables = make_raw_tables(
        properties=[("007", ' two\r\nlines, "quoted" ', "NULL"), ("007", "", "NaN")] * 3
    )
    raw_dir = write_csv_extracts(tmp_path / "raw files 100%", tables)
    reordered_csv = csv_bytes(
        [*reversed(UNITS.columns), "extra"],
        [row[::-1] for row in tables["raw_units"]],
        "\n",
    )
    Path(raw_dir, "units.csv").write_bytes(b"\xef\xbb\xbf" + reordered_csv + b"\n")
    original_files = file_contents(raw_dir)

    ingested_dfs = ingest(raw_dir, layout)

    for source in SOURCES:
        assert_same_rows(
            collect_rows(ingested_dfs[source], *source.columns),
            tables[source.raw_table],
        )
    manifest_df = read_manifest(spark, layout)
    expected = [
        (
            path.name,
            len(tables[f"raw_{path.stem}"]),
            hashlib.sha256(content).hexdigest(),
        )
        for path, content in original_files.items()
    ]
    assert_same_rows(
        collect_rows(manifest_df, "filename", "row_count", "sha256"), expected
    )
    assert datetime.fromisoformat(
        manifest_df.first().ingest_timestamp_utc
    ).utcoffset() == timedelta(0)
    assert file_contents(raw_dir) == original_files


def test_ingests_directory_of_part_files_with_separate_headers(
    spark, tmp_path, layout, ingest
):
    for source in SOURCES:
        first_row, *remaining_rows = RAW_TABLES[source.raw_table]
        parts_dir = tmp_path / "raw" / source.filename
        parts_dir.mkdir(parents=True)
        (parts_dir / "a.csv").write_bytes(csv_bytes(source.columns, [first_row]))
        (parts_dir / "b.csv").write_bytes(
            csv_bytes(source.columns[::-1], [row[::-1] for row in remaining_rows])
        )
    ingested_dfs = ingest(str(tmp_path / "raw"), layout)
    assert_same_rows(
        collect_rows(ingested_dfs[PROPERTIES]), RAW_TABLES["raw_properties"]
    )
    row_counts = dict(
        collect_rows(read_manifest(spark, layout), "filename", "row_count")
    )
    assert (
        row_counts["units.csv/a.csv"],
        row_counts["units.csv/b.csv"],
        len(row_counts),
    ) == (1, 3, 10)


def test_failed_ingest_reports_all_errors_and_preserves_previous_manifest(
    tmp_path, layout, ingest
):
    ingest(write_csv_extracts(tmp_path / "good", RAW_TABLES), layout)
    original_files = file_contents(layout.root)
    # Synthetic invalid files; meter_readings.csv is deliberately missing.
    invalid_files = {
        "properties.csv": b"",
        "units.csv": b"unit_id,floor_area_sqm\n1,2\n",
        "leases.csv": b"lease_id,unit_id,start_date,end_date,monthly_rent_usd\r\n",
        "work_orders.csv": b'work_order_id\n"cut off',
    }
    (tmp_path / "bad").mkdir()
    for name, content in invalid_files.items():
        (tmp_path / "bad" / name).write_bytes(content)
    with pytest.raises(ExtractError) as exc_info:
        ingest(str(tmp_path / "bad"), layout)
    assert str(exc_info.value).splitlines() == [
        "properties.csv: empty, or not valid UTF-8 CSV",
        "units.csv: missing required columns: active, property_id",
        "leases.csv: no data rows",
        "work_orders.csv: empty, or not valid UTF-8 CSV",
        "meter_readings.csv: source file not found",
    ]
    assert file_contents(layout.root) == original_files


def test_invalid_raw_tables_are_rejected_before_any_write(
    spark, tmp_path, layout, ingest
):
    tables = {
        "raw_properties": [],
        "raw_leases": RAW_TABLES["raw_leases"],
        "raw_work_orders": RAW_TABLES["raw_work_orders"],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    spark.sql("select '1' as unit_id, '1' as active").write.parquet(
        f"{data_dir}/raw_units.parquet"
    )
    with pytest.raises(ExtractError) as exc_info:
        ingest(data_dir, layout, check_raw_tables)
    assert str(exc_info.value).splitlines() == [
        "raw_properties: no data rows",
        "raw_units: missing required columns: floor_area_sqm, property_id",
        "raw_meter_readings: source table not found",
    ]
    assert not Path(layout.root).exists()


@pytest.mark.parametrize("out", ["raw", "raw/out", "other/../raw/out", "link/out"])
def test_rejects_manifest_path_inside_raw_dir(spark, tmp_path, out):
    raw_dir = write_csv_extracts(tmp_path / "raw", RAW_TABLES)
    (tmp_path / "link").symlink_to(raw_dir)
    with pytest.raises(SettingsError, match="outside the raw folder"):
        ValidatedFolder(raw_dir, {}, spark.range(0)).write_manifest(
            Layout(str(tmp_path / out))
        )


@pytest.mark.parametrize("block_bytes", ["7", "29", "1m"])
def test_records_are_parsed_across_block_boundaries(
    spark, tmp_path, scratch, configure, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rng = random.Random(block_bytes)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "é", " ", "\\"]
    random_texts = ("".join(rng.choices(tokens, k=40)) + "z" for _ in range(50))
    texts = [
        '\r\na,b\r\n1,"x\r\n""y"""\r\n\r\n2,5" pipe\n"é",\n3,last',
        *filter(by_hand.csv_records, random_texts),
    ]
    expected = []
    for file_index, text in enumerate(texts):
        (tmp_path / str(file_index)).write_bytes(
            ("\ufeff" * (file_index % 2) + text).encode()
        )
        expected += [
            (str(file_index), fields, record_index == 0)
            for record_index, fields in enumerate(by_hand.csv_records(text))
        ]
    records_df = read_csv_records(spark, str(tmp_path), scratch)
    assert_same_rows(
        collect_rows(
            records_df, "substring_index(path, '/', -1)", "fields", "is_header"
        ),
        expected,
    )


def test_detects_malformed_records_at_end_of_file(tmp_path, layout, ingest, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    raw_dir = write_csv_extracts(tmp_path / "raw", RAW_TABLES)
    # Synthetic malformed records: Latin-1 encoding, an extra field, and an unclosed quote spanning several blocks.
    malformed_records = {
        "properties.csv": b"04,Caf\xe9,X\n",
        "units.csv": b"1,2,3,4,\n",
        "leases.csv": b'"open' + b"\nmore" * 50,
    }
    for name, record in malformed_records.items():
        Path(raw_dir, name).write_bytes(Path(raw_dir, name).read_bytes() + record)
    with pytest.raises(ExtractError) as exc_info:
        ingest(raw_dir, layout)
    assert str(exc_info.value).splitlines() == [
        f"{name}: empty, or not valid UTF-8 CSV" for name in malformed_records
    ]


def test_file_hashes_match_sha256_of_raw_bytes(spark, tmp_path, scratch):
    bom = b"\xef\xbb\xbf"
    random_bytes = random.Random(1).randbytes(3_000_000)
    contents = [
        b"\n",
        b"a",
        b"a\r\n\n",
        b"\n\ra\r",
        bom + b"a",
        bom + b"a\n",
        bom * 2 + b"\n" + bom,
        random_bytes,
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / str(file_index)).write_bytes(content)
    hashes = [
        sha256
        for _, sha256 in sorted(
            collect_rows(file_hashes(spark, [str(tmp_path)], scratch))
        )
    ]
    assert hashes == [hashlib.sha256(content).hexdigest() for content in contents]


def test_ingests_very_large_record_from_viewfs_mount(spark, tmp_path, layout, ingest):
    long_name = ("x" * 9_999 + "\n") * 7_000
    raw_dir = write_csv_extracts(
        tmp_path / "raw", make_raw_tables(properties=[("04", long_name, "Ålvik")])
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.extracts.link./raw", Path(raw_dir).as_uri()
    )
    properties_df = ingest("viewfs://extracts/raw", layout)[PROPERTIES]
    assert dict(collect_rows(properties_df, "property_id", "length(property_name)"))[
        "04"
    ] == len(long_name)
    manifest_rows = collect_rows(
        read_manifest(spark, layout).where("filename = 'properties.csv'"),
        "row_count",
        "sha256",
    )
    assert manifest_rows == [
        (4, hashlib.sha256(Path(raw_dir, "properties.csv").read_bytes()).hexdigest())
    ]
