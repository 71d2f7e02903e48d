"""Validation tests using one synthetic invalid row per rule, paired with its expected reason codes."""

import pytest

from rentfold.period import Period
from rentfold.plans.quality.validation import accepted_rows, expand_validation_results
from rentfold.sources.extracts import (
    LEASES,
    METER_READINGS,
    PROPERTIES,
    SOURCES,
    UNITS,
    WORK_ORDERS,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import RAW_TABLES, make_raw_tables
from tests.support.tables import create_extracts

CASES = {
    PROPERTIES: [
        ("10", "Twin", "Ålvik", None),
        ("10", "Twin", "Ålvik", "EXACT_DUPLICATE"),
        ("11", "Padded", "Ålvik", "DUPLICATE_ID"),
        ("11 ", "Padded", "Ålvik", "DUPLICATE_ID"),
        ("11", "Padded", "Ålvik", "EXACT_DUPLICATE"),
        ("12", None, "\t", "MISSING_CITY;MISSING_PROPERTY_NAME"),
        ("12", "", "\t", "EXACT_DUPLICATE;MISSING_CITY;MISSING_PROPERTY_NAME"),
        (None, "Nameless", "Ålvik", "DUPLICATE_ID;MISSING_ID"),
        (" ", "Nameless", "Ålvik", "DUPLICATE_ID;MISSING_ID"),
    ],
    UNITS: [
        (" u ", "\n10", "+5.", " 1", None),
        ("u1", "11", "5", "1", "UNKNOWN_PROPERTY"),
        ("u2", "1", "5", "1", "UNKNOWN_PROPERTY"),
        ("u3", "01", "0.0", "1", "ZERO_AREA"),
        ("u4", "01", "-0", "01", "INVALID_ACTIVE;ZERO_AREA"),
        ("u5", "01", "-1", "", "INVALID_ACTIVE;INVALID_FLOOR_AREA_SQM"),
    ],
    LEASES: [
        ("l1", "u", "2026-01-01", "2026-01-10", "0", "OVERLAPPING_LEASE"),
        ("l2", "u", "2026-01-10", "2026-01-20", "5", "OVERLAPPING_LEASE"),
        ("l2", "u", "2026-01-10", "2026-01-20", "5", "EXACT_DUPLICATE"),
        ("l3", "u", "2026-1-21", "", "5", None),
        ("l4", "u", "2026-01-21", "", "inf", "INVALID_MONTHLY_RENT_USD"),
        ("l5", "u", "soon", "9999-12-31", "5", "INVALID_END_DATE;INVALID_START_DATE"),
        ("l6", "u", "2026-02-02", "2026-02-01", "5", "LEASE_DATE_ORDER"),
        ("l7", "u1", "2026-01-01", "", "5", "UNKNOWN_UNIT"),
        ("l8", "u1", "2026-01-01", "", "5", "UNKNOWN_UNIT"),
    ],
    WORK_ORDERS: [
        ("w1", "u", "2020-01-01", "2020-01-01", "LOW", " ", "0", "RESOLVED", None),
        (
            "w2",
            "u",
            "",
            "",
            "low",
            "1",
            "5",
            "DONE",
            "INVALID_OPENED_DATE;INVALID_PRIORITY;INVALID_STATUS",
        ),
        (
            "w3",
            "u",
            "2026-01-02",
            "2026-01-01",
            "LOW",
            "1",
            "5",
            "RESOLVED",
            "WORK_ORDER_DATE_ORDER",
        ),
        (
            "w4",
            "u",
            "2026-01-01",
            "later",
            "LOW",
            "1",
            "5",
            "RESOLVED",
            "INVALID_CLOSED_DATE;MISSING_CLOSED_DATE",
        ),
        (
            "w5",
            "u",
            "2026-01-01",
            "2026-01-01",
            "LOW",
            "1",
            "5",
            "OPEN",
            "OPEN_WITH_CLOSED_DATE",
        ),
        (
            "w6",
            "u",
            "2026-01-01",
            "",
            "LOW",
            "NaN",
            "",
            "OPEN",
            "INVALID_COST_USD;INVALID_RESPONSE_HOURS",
        ),
        (
            "w7",
            "u3",
            "2026-01-01",
            "",
            "LOW",
            "-1",
            "5",
            "OPEN",
            "INVALID_RESPONSE_HOURS;UNKNOWN_UNIT",
        ),
    ],
    METER_READINGS: [
        ("r1", "u", "2026-06-30", "0", None),
        ("r2", "u", "2026-07-01", "5", "READING_OUT_OF_RANGE"),
        ("r3", "u", "2026-02-01", "5", "DUPLICATE_UNIT_MONTH"),
        ("r4", " u", "2026-02-28", "-5", "DUPLICATE_UNIT_MONTH;INVALID_ENERGY_KWH"),
        (
            "r5",
            "u",
            "2026-03",
            "5",
            "DUPLICATE_UNIT_MONTH;INVALID_READING_MONTH;READING_OUT_OF_RANGE",
        ),
        (
            "r6",
            "u",
            None,
            "5",
            "DUPLICATE_UNIT_MONTH;INVALID_READING_MONTH;READING_OUT_OF_RANGE",
        ),
        ("r7", "", "2026-01-01", "5", "UNKNOWN_UNIT"),
    ],
}
TABLES = make_raw_tables(
    **{source.name: [case[:-1] for case in cases] for source, cases in CASES.items()}
)


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_validation_assigns_all_reason_codes_and_preserves_raw_values(spark, source):
    clean_rows = [(*row, None) for row in RAW_TABLES[source.raw_table]]
    case_rows = [
        (*(value or "" for value in case[:-1]), case[-1]) for case in CASES[source]
    ]
    assert_same_rows(
        collect_rows(
            expand_validation_results(create_extracts(spark, TABLES).judged(source))
        ),
        clean_rows + case_rows,
    )


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_fast_path_accepts_same_rows_as_full_validation(spark, source):
    extracts = create_extracts(spark, TABLES)
    expected = collect_rows(accepted_rows(extracts.judged(source), source))
    assert_same_rows(
        collect_rows(extracts.accepted.rows(source), *source.columns), expected
    )


def test_readings_are_filtered_to_requested_period(spark):
    accepted = create_extracts(spark, TABLES, Period.of("2026-06", "2026-07")).accepted
    assert_same_rows(
        collect_rows(accepted.meter_readings, "reading_id"), [("r1",), ("r2",)]
    )
