"""Tests for propagating late deliveries to the curated table, mart and lake, and for detecting a stale lake."""

import re
from datetime import UTC, datetime

import pytest

from rentfold import queries
from rentfold.period import Period
from rentfold.plans.curated.lake import lake_table_name
from rentfold.plans.curated.refresh import CuratedRefresh, affected_properties
from rentfold.plans.ingest.deliveries import complete_delivery_rows, source_rows
from rentfold.plans.mart.exports import export_reports
from rentfold.plans.portfolio import Extracts
from rentfold.runtime import Scratch
from rentfold.sources.datasets import write_months
from rentfold.sources.extracts import SOURCES, WORK_ORDERS
from rentfold.sources.tables import read_table
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import (
    JANUARY,
    MART_ROWS,
    RAW_TABLES,
    make_stored_fact,
)
from tests.support.tables import (
    csv_bytes,
    create_extracts,
    file_contents,
    create_df,
    write_tables,
)

ONE_MONTH = Period(JANUARY, JANUARY)
# Synthetic delivery: a new property, a late reading for an existing one, and a key conflict with the empty lot (03).
DELIVERED_ROWS = {
    "properties": [("04", "New Yard", "Ålvik"), ("03", "Not So Empty", "Brenholt")],
    "units": [("04-a", "04", "10", "1")],
    "leases": [("L9", "04-a", "2026-01-01", "", "100.5")],
    "work_orders": [
        ("W9", "04-a", "2026-01-05", "2026-01-06", "LOW", "1", "5", "RESOLVED")
    ],
    "meter_readings": [("R9", "01-b", "2026-01-01", "25")],
}
DELIVERY_FILES = [
    (
        1,
        source.filename,
        datetime(2026, 7, 1, tzinfo=UTC),
        csv_bytes(source.columns, DELIVERED_ROWS[source.name]),
    )
    for source in SOURCES
]


def test_rerun_after_interruption_publishes_delivery_to_mart_lake_and_reports(
    spark, tmp_path, layout, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", {**RAW_TABLES, **MART_ROWS, "extract_files": DELIVERY_FILES}
    )

    def raise_interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(CuratedRefresh, "_put_in_place", raise_interrupt)
        queries.late_delivery_publish(spark, data_dir, ONE_MONTH, layout.root)

    expected = [
        (JANUARY, "Ålvik", 2, 1, 2, 1000.5, 5, 325, 100.5, 1, 25),
        (JANUARY, "Brenholt", 3, 0, 1, 1200, 5, 640, 0, 0, 0),
    ]
    for _ in range(2):
        changes_df = queries.late_delivery_publish(
            spark, data_dir, ONE_MONTH, layout.root
        )
        assert set(collect_rows(changes_df)) == set(expected)
    assert_same_rows(
        collect_rows(spark.table(lake_table_name(layout)), "property_id"),
        [("01",), ("02",), ("04",)],
    )
    assert b"New Yard" in b"".join(file_contents(layout.export("query_1")).values())


def test_reports_include_all_facts_without_rescanning_history(
    spark, tmp_path, layout, monkeypatch
):
    # Synthetic invalid facts in the stored mart: one dated mid-month, which no load overwrites,
    # and one with a null property ID.
    mid_month = JANUARY.replace(day=15)
    facts = [
        *MART_ROWS["fact_property_month"],
        make_stored_fact("09", mid_month),
        make_stored_fact(None, mid_month),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {**RAW_TABLES, **MART_ROWS, "fact_property_month": facts, "extract_files": []},
    )
    scanned_source_files = []

    def export_reports_spy(facts_df, *args):
        scanned_source_files.extend(
            path for path in facts_df.inputFiles() if data_dir in path
        )
        return export_reports(facts_df, *args)

    monkeypatch.setattr(
        "rentfold.plans.late_deliveries.export_reports", export_reports_spy
    )
    queries.late_delivery_publish(spark, data_dir, ONE_MONTH, layout.root)

    exported_df = spark.read.csv(layout.export("query_5"), header=True)
    assert_same_rows(
        collect_rows(exported_df, "month", "total_units"),
        [("2026-01-01", "6"), ("2026-01-15", "8")],
    )
    dashboard_months = collect_rows(spark.table("portfolio_dashboard"), "string(month)")
    assert_same_rows(
        dashboard_months, [("2025-12-01",), ("2026-01-01",), ("2026-01-15",)]
    )
    assert not scanned_source_files


def test_complete_delivery_rows_uses_single_file_scan(spark, tmp_path, capsys):
    incomplete_delivery = [(2, *file[1:]) for file in DELIVERY_FILES[:-1]]
    data_dir = write_tables(
        tmp_path, {"extract_files": DELIVERY_FILES + incomplete_delivery}
    )
    delivered_df = complete_delivery_rows(read_table(spark, data_dir, "extract_files"))
    delivered_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    expected = [
        (1, source.filename, list(row))
        for source in SOURCES
        for row in DELIVERED_ROWS[source.name]
    ]
    assert sorted(map(tuple, delivered_df.drop("record_number").collect())) == sorted(
        expected
    )


def test_reading_one_delivered_source_uses_partition_pruning(
    spark, layout, monkeypatch, capsys
):
    monkeypatch.setattr(CuratedRefresh, "start", lambda _: None)
    monkeypatch.setattr(CuratedRefresh, "_put_in_place", lambda _: None)
    monkeypatch.setattr(
        CuratedRefresh,
        "_commit",
        lambda _, df, scratch: source_rows(df, WORK_ORDERS).explain(),
    )
    CuratedRefresh(spark, create_extracts(spark, RAW_TABLES), layout).take_in(
        create_df(spark, DELIVERY_FILES, "extract_files")
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{WORK_ORDERS.filename}", capsys.readouterr().out
    )


def test_affected_properties_reads_only_id_columns_of_raw_tables(spark, tmp_path):
    stored_extracts = Extracts.from_tables(spark, write_tables(tmp_path, RAW_TABLES))

    def read_with_failing_non_id_columns(source):
        columns = [
            name if name.endswith("_id") else f"string(raise_error({name}))"
            for name in source.columns
        ]
        return stored_extracts.raw(source).selectExpr(*columns).toDF(*source.columns)

    late_df = spark.sql(
        "select 'meter_readings.csv' as filename, array('R3', '01-b', '2026-02-01', '5') as field_values"
    )
    affected_df = affected_properties(
        Extracts(read_with_failing_non_id_columns), late_df, Scratch(spark)
    )
    assert_same_rows(collect_rows(affected_df), [("01",), ("02",)])
