"""Tests for validated, atomic and idempotent mart loads, and for accurate verification and exports."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from rentfold import queries
from rentfold.functions.measures import row_rates
from rentfold.period import Period
from rentfold.plans.mart.batches import LOAD_LOG, apply_loads
from rentfold.plans.mart.model import Mart
from rentfold.plans.mart.reports import above_portfolio_intensity, rank_by_occupancy
from rentfold.sources.datasets import write_months
from rentfold.sources.extracts import PROPERTIES
from rentfold.sources.mart_tables import DIM_MONTH, DIM_PROPERTY, FACTS, MART_TABLES
from rentfold.sources.staging import write_staging
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MART_ROWS,
    make_staged_fact,
    make_stored_fact,
)
from tests.support.tables import create_df, write_tables

DECEMBER = date(2025, 12, 1)
TWO_MONTHS = Period(JANUARY, FEBRUARY)
RENAMED_PROPERTIES = [("01", "Harbour House East", "Ålvik")]


@pytest.fixture
def mart(spark, tmp_path, layout):
    return Mart.copy_of(spark, write_tables(tmp_path / "stored", MART_ROWS), layout)


def write_mart_inputs(spark, layout, facts, properties=RENAMED_PROPERTIES):
    write_staging(create_df(spark, properties, DIM_PROPERTY.name), layout, PROPERTIES)
    write_months(
        create_df(spark, facts, "stage_property_month").selectExpr(
            *FACTS.columns, *row_rates()
        ),
        layout.curated,
    )


def make_two_month_facts(property_id="01", **overrides):
    return [
        make_staged_fact(0, property_id, JANUARY, **overrides),
        make_staged_fact(0, property_id, FEBRUARY),
    ]


def test_apply_loads_handles_out_of_order_loads_and_retries_rejected_loads(spark, mart):
    newer_facts = [
        make_staged_fact(5, "01", MARCH, open_orders=5),
        make_staged_fact(6, "02", MARCH),
    ]
    apply_loads(create_df(spark, newer_facts, "stage_property_month"), mart)
    assert dict(collect_rows(mart.read(LOAD_LOG), "load_id", "refusal_causes")) == {
        5: None,
        6: "property_fk",
    }

    new_properties_df = create_df(
        spark, [("02", "Old Mill", "Brenholt")], DIM_PROPERTY.name
    )
    mart.commit(
        mart.replace(DIM_PROPERTY.name, mart.properties_with(new_properties_df))
    )
    backlog_df = create_df(
        spark,
        [*newer_facts, make_staged_fact(4, "01", MARCH, open_orders=4)],
        "stage_property_month",
    )
    for _ in range(2):
        apply_loads(backlog_df, mart)
        march_rows = collect_rows(
            mart.tracked_facts([str(MARCH)]),
            "property_id",
            "open_orders",
            "last_load_id",
        )
        assert_same_rows(march_rows, [("01", 5, 5), ("02", 2, 6)])
    assert mart.table(FACTS).count() == 5
    assert dict(
        collect_rows(mart.read(LOAD_LOG), "load_id", "refusal_causes")
    ) == dict.fromkeys([4, 5, 6])
    assert_same_rows(
        collect_rows(mart.table(DIM_MONTH)), [(DECEMBER,), (JANUARY,), (MARCH,)]
    )


def test_constraint_audit_counts_violations(spark, tmp_path):
    tables = {
        "dim_property": [*MART_ROWS["dim_property"], ("09", "", "Brenholt")],
        "dim_month": [*MART_ROWS["dim_month"], (date(2026, 1, 2),)],
        "fact_property_month": [
            make_stored_fact("77", JANUARY),
            make_stored_fact("09", MARCH, occupied_units=5),
        ],
    }
    audit_df = queries.mart_constraint_audit(spark, write_tables(tmp_path, tables))
    violations = {
        (table, name): count for table, name, _, count in collect_rows(audit_df)
    }
    assert violations.keys() == {
        (table.name, name) for table in MART_TABLES for name in table.constraints
    }
    assert {key: count for key, count in violations.items() if count} == {
        ("dim_property", "primary_key"): 2,
        ("dim_property", "property_name"): 1,
        ("dim_month", "month"): 1,
        ("fact_property_month", "property_fk"): 1,
        ("fact_property_month", "month_fk"): 1,
        ("fact_property_month", "occupied_units"): 1,
    }


def test_occupancy_rank_preserves_ties_despite_floating_point_error(spark):
    occupied_units = {"a": [1, 2], "b": [0, 3], "c": [0, 0], "d": [10, 10]}
    facts = [
        make_stored_fact(property_id, month, total_units=10, occupied_units=units)
        for property_id in occupied_units
        for month, units in zip(
            (JANUARY, FEBRUARY), occupied_units[property_id], strict=True
        )
    ]
    facts.append(make_stored_fact("e", JANUARY, total_units=0, occupied_units=0))
    properties_df = create_df(
        spark, [(name, name, "Ålvik") for name in "abcde"], DIM_PROPERTY.name
    )
    ranked_df = rank_by_occupancy(create_df(spark, facts, FACTS.name), properties_df)
    assert collect_rows(ranked_df, "property_id", "occupancy_rank") == [
        ("d", 1),
        ("a", 2),
        ("b", 2),
        ("c", 3),
        ("e", 4),
    ]


def test_above_portfolio_intensity_excludes_equal_intensity(spark):
    facts = [
        make_stored_fact(str(n), JANUARY, energy_kwh=3 * n / 10, floor_area_sqm=n / 10)
        for n in range(1, 30)
    ]
    assert above_portfolio_intensity(create_df(spark, facts, FACTS.name)).isEmpty()


def read_exported_records(export_dir):
    """Return the header and records of an export's part files, read in filename order."""
    header, records = None, []
    for part_path in sorted(Path(export_dir).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        records += part_records
    return header, records
