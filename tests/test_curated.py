"""Tests for the curated table: metrics, validation, backfill, refresh and publishing."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from rentfold import queries
from rentfold.errors import DataCheckError
from rentfold.operators.frames import aggregate
from rentfold.period import Period
from rentfold.plans.curated import backfill
from rentfold.plans.curated.refresh import (
    affected_properties,
    filter_extracts_by_property,
)
from rentfold.plans.curated.snapshot import snapshot_units
from rentfold.plans.portfolio import Portfolio
from rentfold.runtime import Scratch
from rentfold.sources.extracts import LEASES, UNITS
from rentfold.sources.layout import Layout
from rentfold.sources.staging import check_staging, read_staging
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import (
    FEBRUARY,
    JANUARY,
    MARCH,
    RAW_TABLES,
    make_raw_tables,
)
from tests.support.tables import create_extracts, create_df, write_tables

QUARTER = Period(JANUARY, MARCH)
STAGED_UNITS_SCHEMA = (
    "unit_id string, property_id string, floor_area_sqm double, active int"
)
NO_ORDERS = (0, 0, 0, 0, 0, 0)
EXPECTED_METRICS = [
    ("01", JANUARY, 2, 1, 900.0, 4, 4, 2, 2, 1, 1, 300.0, 200.0, 0.5, 0.5, 1.5),
    ("01", FEBRUARY, 2, 1, 400.0, 0, 0, 0, 0, 0, 1, 0.0, 200.0, 0.5, None, 0.0),
    ("01", MARCH, 2, 1, 400.0, *NO_ORDERS, 0.0, 200.0, 0.5, None, 0.0),
    ("02", JANUARY, 0, 0, 0.0, *NO_ORDERS, 40.0, 80.0, None, None, 0.5),
    *(
        ("02", month, 0, 0, 0.0, *NO_ORDERS, 0.0, 80.0, None, None, 0.0)
        for month in (FEBRUARY, MARCH)
    ),
    *(
        ("03", month, 0, 0, 0.0, *NO_ORDERS, 0.0, None, None, None, None)
        for month in (JANUARY, FEBRUARY, MARCH)
    ),
]


def list_month_partitions(path):
    return sorted(
        partition_dir.name.removeprefix("month=")
        for partition_dir in Path(path).glob("month=*")
    )


def test_snapshot_raises_on_overlapping_leases_at_month_end(spark):
    unchecked = create_extracts(
        spark, make_raw_tables(leases=[("second", "01-b", "2026-06-30", "", "5")])
    ).sound
    with pytest.raises(
        Exception, match="Overlapping leases cover unit 01-b on 2026-06-30"
    ):
        snapshot_units(Portfolio(unchecked)).collect()


@pytest.mark.parametrize(
    "unit, complaint",
    [
        ((None, "01", 5.0, 1), "Missing unit_id"),
        (("\t", "01", 5.0, 1), "Missing unit_id"),
        (("a", None, 5.0, 1), "impossible values"),
        (("a", "01", float("nan"), 1), "impossible values"),
        (("a", "01", 5.0, 2), "impossible values"),
    ],
)
def test_staging_check_rejects_invalid_rows(spark, unit, complaint):
    with pytest.raises(DataCheckError, match=f"{complaint} in 1 rows of staged units"):
        check_staging({UNITS: create_df(spark, [unit], STAGED_UNITS_SCHEMA)})


def test_large_staging_check_compares_string_ids_only_on_suspected_violations(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.rentfold.rowsPerTask": "10",
        }
    )
    units = [(str(i), "01", 5.0, 1) for i in range(30)]
    invalid_units = {
        "Repeated unit_id": units[0],
        "Missing unit_id": (None, "01", 5.0, 1),
        "values": ("a", "01", 5.0, 2),
    }
    for expected_error, unit in invalid_units.items():
        with pytest.raises(
            DataCheckError, match=f"{expected_error} in 1 rows of staged units"
        ):
            check_staging(
                {UNITS: create_df(spark, [*units, unit], STAGED_UNITS_SCHEMA)}
            )

    def aggregate_hashes_only(df, *args):
        assert "string" not in dict(df.dtypes).values()
        return aggregate(df, *args)

    monkeypatch.setattr("rentfold.sources.staging.aggregate", aggregate_hashes_only)
    check_staging({UNITS: create_df(spark, units, STAGED_UNITS_SCHEMA)})


def test_malformed_optional_value_in_csv_staging_is_not_read_as_null(spark, tmp_path):
    layout = Layout(str(tmp_path), staging_format="csv")
    staging_dir = Path(layout.staging(LEASES))
    staging_dir.mkdir(parents=True)
    (staging_dir / "part.csv").write_text(
        f"{','.join(LEASES.columns)}\nL1,01-a,2026-01-01,never,5\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        check_staging({LEASES: read_staging(spark, layout, LEASES)})


def test_backfill_overwrites_only_requested_month_partitions(spark, tmp_path, layout):
    queries.occupancy_backfill(
        spark, write_tables(tmp_path / "before", RAW_TABLES), QUARTER, layout.root
    )
    updated_dir = write_tables(
        tmp_path / "after", make_raw_tables(units=[("01-d", "01", "10", "1")])
    )
    history_df = queries.occupancy_backfill(
        spark, updated_dir, Period(FEBRUARY, FEBRUARY), layout.root
    )
    unit_counts = collect_rows(
        history_df.where("property_id = '01'"), "month", "total_units"
    )
    assert_same_rows(unit_counts, [(JANUARY, 2), (FEBRUARY, 3), (MARCH, 2)])


def test_failed_backfill_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, layout, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", RAW_TABLES)
    original_write = backfill.write_months
    expected = collect_rows(
        queries.occupancy_backfill(spark, data_dir, QUARTER, layout.root)
    )

    def write_and_fail_on_march(df, *args, **kwargs):
        failing_col = when(col("month") == MARCH, raise_error("power cut")).otherwise(
            col("total_units")
        )
        sorted_df = (
            df.repartition(1)
            .sortWithinPartitions("month")
            .withColumn("total_units", failing_col)
        )
        monkeypatch.setattr(
            "rentfold.sources.datasets.month_writer",
            lambda df: df.write.partitionBy("month"),
        )
        original_write(sorted_df, *args, **kwargs)

    monkeypatch.setattr(backfill, "write_months", write_and_fail_on_march)
    with pytest.raises(Exception, match="power cut"):
        queries.occupancy_backfill(spark, data_dir, QUARTER, layout.root)
    monkeypatch.undo()
    assert_same_rows(
        collect_rows(backfill.read_occupancy_history(spark, layout)), expected
    )
    assert_same_rows(
        collect_rows(queries.occupancy_backfill(spark, data_dir, QUARTER, layout.root)),
        expected,
    )


def test_reading_without_id_still_causes_conflict_when_property_is_recomputed(spark):
    extracts = create_extracts(
        spark, make_raw_tables(meter_readings=[("", "01-a", "2026-01-15", "9")])
    )
    filtered_extracts = filter_extracts_by_property(
        extracts, spark.sql("select '01' as id"), Scratch(spark)
    )
    assert collect_rows(filtered_extracts.accepted.meter_readings, "reading_id") == [
        ("R2",)
    ]


def test_late_row_with_conflicting_key_affects_properties_of_both_rows(spark):
    conflicting_row_expr = "array('R3', '01-b', '2026-02-01', '5') as field_values"
    late_df = spark.sql(
        f"select 'meter_readings.csv' as filename, {conflicting_row_expr}"
    )
    affected_df = affected_properties(
        create_extracts(spark, RAW_TABLES), late_df, Scratch(spark)
    )
    assert_same_rows(collect_rows(affected_df), [("01",), ("02",)])
