"""A clean synthetic portfolio, small enough to compute its expected metrics by hand."""

from datetime import date
from decimal import Decimal

from rentfold.sources.mart_tables import AMOUNT, FACTS

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)

RAW_TABLES = {
    "raw_properties": [
        ("01", 'Harbour House, "East"', "Ålvik"),
        ("02", "Old Mill", "Brenholt"),
        ("03", "Empty Lot", "Brenholt"),
    ],
    "raw_units": [
        ("01-a", "01", "100", "1"),
        ("01-b", "01", "60", "1"),
        ("01-c", "01", "40", "0"),
        ("02-a", "02", "80", "0"),
    ],
    "raw_leases": [
        ("L1", "01-a", "2025-11-01", "2026-01-31", "900"),
        ("L2", "01-b", "2026-02-28", "", "400"),
        ("L3", "01-c", "2026-01-01", "", "77"),
        ("L4", "01-a", "2026-03-02", "2026-03-30", "950"),
    ],
    "raw_work_orders": [
        ("W1", "01-a", "2026-01-05", "2026-02-02", "CRITICAL", "4", "30", "RESOLVED"),
        ("W2", "01-a", "2026-01-06", "2026-01-07", "MEDIUM", "48.5", "20", "RESOLVED"),
        ("W3", "01-c", "2026-01-07", "2026-01-07", "LOW", "", "10", "RESOLVED"),
        ("W4", "01-a", "2026-01-08", "2026-01-09", "LOW", "72", "10", "RESOLVED"),
        ("W5", "01-b", "2026-01-31", "", "HIGH", "1", "0", "OPEN"),
        ("W6", "01-b", "2026-02-01", "", "HIGH", "", "0", "OPEN"),
    ],
    "raw_meter_readings": [
        ("R1", "01-a", "2026-01-01", "250"),
        ("R2", "01-c", "2026-01-20", "50"),
        ("R3", "02-a", "2026-01-01", "40"),
    ],
}

_DEFAULT_MEASURES = {
    "total_units": 4,
    "occupied_units": 3,
    "earned_monthly_rent_usd": 1200.0,
    "resolved_orders": 5,
    "sla_eligible_orders": 5,
    "sla_compliant_orders": 4,
    "sla_noncompliant_orders": 1,
    "missing_response_orders": 1,
    "open_orders": 2,
    "energy_kwh": 600.0,
    "floor_area_sqm": 300.0,
}


def make_raw_tables(**extra_rows):
    """Return the raw tables with `extra_rows`, keyed by source name, appended."""
    return {
        name: [*rows, *extra_rows.get(name.removeprefix("raw_"), [])]
        for name, rows in RAW_TABLES.items()
    }


def make_staged_fact(load_id, property_id, month, **overrides):
    """Build a staged fact row from defaults that satisfy all constraints, with `overrides` applied."""
    return (load_id, property_id, month, *(_DEFAULT_MEASURES | overrides).values())


def make_stored_fact(property_id, month, **overrides):
    """Build the same row as `make_staged_fact`, converted to the stored fact table's schema."""
    typed_values = zip(
        make_staged_fact(None, property_id, month, **overrides)[1:],
        FACTS.types.values(),
        strict=True,
    )
    return tuple(
        Decimal(str(value)) if sql_type == AMOUNT and value is not None else value
        for value, sql_type in typed_values
    )


MART_ROWS = {
    "dim_property": [
        ("01", "Harbour House", "Ålvik"),
        ("09", "Sold Tower", "Brenholt"),
    ],
    "dim_month": [(date(2025, 12, 1),), (JANUARY,)],
    "fact_property_month": [
        make_stored_fact("01", date(2025, 12, 1)),
        make_stored_fact("01", JANUARY),
        make_stored_fact("09", JANUARY),
    ],
}
