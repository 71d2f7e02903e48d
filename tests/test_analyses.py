"""Tests for the small portfolio's leasing, maintenance and trend metrics against hand-computed values."""

from datetime import date

import pytest

from rentfold import queries
from rentfold.period import Period
from rentfold.sources.mart_tables import FACTS
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MART_ROWS,
    make_raw_tables,
    make_stored_fact,
)
from tests.support.tables import write_tables

QUARTER = Period(JANUARY, MARCH)
LAST_MARCH = date(2025, 3, 1)

# Expected rows for property 01, without the property_id column.
EXPECTED_QUARTER_RESULTS = {
    queries.prorated_occupancy_rent: [
        (JANUARY, 62, 31, 0.5, 900.0, 900.0),
        (FEBRUARY, 56, 1, 1 / 56, 400 / 28, 400.0),
        (MARCH, 62, 60, 60 / 62, 400 + 950 * 29 / 31, 400.0),
    ],
    queries.rent_roll_bridge: [
        (JANUARY, 900.0, 0.0, 0.0, 900.0, 0, 0, 0),
        (FEBRUARY, 900.0, 400.0, 900.0, 400.0, 1, 1, 0),
        (MARCH, 400.0, 0.0, 0.0, 400.0, 0, 0, 0),
    ],
    queries.vacancy_spells: [
        ("01-a", FEBRUARY, MARCH, 29, "L1", "L4"),
        ("01-a", date(2026, 3, 31), date(2026, 3, 31), 1, "L4", None),
        ("01-b", JANUARY, date(2026, 2, 27), 58, None, "L2"),
    ],
    queries.lease_expiry_schedule: [("open", 1, 60.0, 400.0, 1.0)],
    queries.work_order_backlog: [
        (JANUARY, 2, 1, 0, 0, 26),
        (FEBRUARY, 2, 0, 0, 0, 28),
        (MARCH, 2, 0, 2, 0, 59),
    ],
    queries.lease_maintenance_cost: [
        ("L1", "01-a", 900.0, 3, 60.0, 60 / 900),
        ("L2", "01-b", 800.0, 0, 0.0, 0.0),
        ("L4", "01-a", 0.0, 1, 8.0, None),
    ],
}
EXPECTED_ALL_TIME_RESULTS = {
    queries.sla_by_priority: [
        (JANUARY, "CRITICAL", 0, 1, 1, 0, 1.0, 1.0, 28.0, 30.0),
        (JANUARY, "HIGH", 1, 0, 0, 0, None, None, None, 0.0),
        (JANUARY, "MEDIUM", 0, 1, 0, 0, 0.0, 0.0, 1.0, 20.0),
        (JANUARY, "LOW", 0, 2, 1, 1, 0.5, 1.0, 0.5, 20.0),
        (FEBRUARY, "HIGH", 1, 0, 0, 0, None, None, None, 0.0),
        (MARCH, "LOW", 0, 1, 1, 0, 1.0, 1.0, 0.0, 8.0),
    ],
    queries.repeat_work_orders: [("W4", "01-a", date(2026, 1, 8), 1, "W2", 1)],
    queries.kpi_trends: [
        (LAST_MARCH, 0.75, None, None, 0.8, 600, 1),
        (date(2025, 12, 1), 0.75, None, None, 0.8, 1200, 2),
        (JANUARY, 0.75, 0.75, None, 0.8, 1800, 3),
        (MARCH, 0.25, None, 1.5, 0.5, 1800, 3),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    raw_tables = make_raw_tables(
        work_orders=[
            ("W7", "01-a", "2026-03-30", "2026-03-30", "LOW", "1", "8", "RESOLVED")
        ]
    )
    march_fact = make_stored_fact(
        "01",
        MARCH,
        occupied_units=1,
        earned_monthly_rent_usd=1800.0,
        sla_compliant_orders=1,
    )
    facts = [*MART_ROWS[FACTS.name], make_stored_fact("01", LAST_MARCH), march_fact]
    return write_tables(
        tmp_path_factory.mktemp("small"), {**raw_tables, FACTS.name: facts}
    )


@pytest.mark.parametrize(
    "query", [*EXPECTED_QUARTER_RESULTS, *EXPECTED_ALL_TIME_RESULTS]
)
def test_metrics_match_hand_computed_values(spark, small_dir, query):
    result_df = (
        query(spark, small_dir, QUARTER)
        if query in EXPECTED_QUARTER_RESULTS
        else query(spark, small_dir)
    )
    if "property_id" in result_df.columns:
        result_df = result_df.where("property_id = '01'").drop("property_id")
    assert_same_rows(
        collect_rows(result_df),
        (EXPECTED_QUARTER_RESULTS | EXPECTED_ALL_TIME_RESULTS)[query],
    )


def test_legacy_mart_audit_counts_violations_per_constraint(spark, tmp_path):
    invalid_rows = {
        "dim_property": [("01", "Twin", "")],
        "dim_month": [(None,)],
        FACTS.name: [make_stored_fact("1", date(2026, 1, 15), open_orders=-(2**31))],
    }
    data_dir = write_tables(
        tmp_path,
        {
            f"legacy_{name}": MART_ROWS[name] + rows
            for name, rows in invalid_rows.items()
        },
    )
    violations_df = (
        queries.legacy_mart_audit(spark, data_dir)
        .where("violations > 0")
        .drop("constraint_type")
    )
    dimension_violations = [
        ("dim_property", "primary_key", 2),
        ("dim_property", "city", 1),
        ("dim_month", "not_null", 1),
    ]
    fact_violations = [
        (FACTS.name, name, 1)
        for name in ("property_fk", "month_fk", "month", "open_orders")
    ]
    assert_same_rows(
        collect_rows(violations_df), dimension_violations + fact_violations
    )
