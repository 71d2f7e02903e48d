"""Tests that replay revalidates only the rows that deliveries could affect and still detects every status change."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from rentfold import queries
from rentfold.plans.portfolio import Extracts
from rentfold.sources.extracts import SOURCES, WORK_ORDERS
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import RAW_TABLES, make_raw_tables
from tests.support.tables import csv_bytes, write_tables

SETTLED_ORDER_COUNT = 200
OPEN_ORDER = ("2026-01-05", "", "LOW", "", "5", "OPEN")
# Synthetic rows with missing IDs, duplicates, orphans and conflicts, plus a synthetic delivery that affects them.
DIRTY_TABLES = make_raw_tables(
    leases=[
        ("L5", "01-b", "2026-03-01", "", "410"),
        (None, "01-a", "2026-01-01", "", "1"),
    ],
    work_orders=[
        *(
            (f"settled {index}", "01-a", *OPEN_ORDER)
            for index in range(SETTLED_ORDER_COUNT)
        ),
        ("orphan", " 04-a", *OPEN_ORDER),
        *[("copied orphan", "04-a", *OPEN_ORDER)] * 2,
        ("rivalled orphan", "04-a", *OPEN_ORDER),
        ("rivalled orphan", "01-a", *OPEN_ORDER),
        (None,) * 8,
    ],
    meter_readings=[
        ("R4", "01-b", "2026-02-01", "5"),
        (None, "01-b", "2026-02-02", "6"),
        ("R5", None, None, None),
    ],
)
DELIVERED_ROWS = {
    "properties": [("04", "New Yard", "Ålvik")],
    "units": [("04-a", "04", "10", "1"), ("02-a", "02", "81", "0")],
    "leases": [
        ("L5 ", "04-a", "2026-03-01", "", "410"),
        ("L6", "01-c", "2026-05-01", "", "80"),
    ],
    "work_orders": [
        RAW_TABLES["raw_work_orders"][0],
        *[("W9", "04-a", *OPEN_ORDER)] * 2,
        ("", "01-a", *OPEN_ORDER),
    ],
    "meter_readings": [
        ("", "01-a", "2026-01-15", "9"),
        ("R4", "04-a", "2026-02-01", "5"),
    ],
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


@pytest.fixture
def judged_rows(monkeypatch):
    """Force the large-input plan for every source and count the rows validated per source."""
    row_counts = Counter()
    original_validate = Extracts.verdicts

    def count_and_validate(extracts, source, *parents):
        row_counts[source] += extracts.raw(source).count()
        return original_validate(extracts, source, *parents)

    monkeypatch.setattr("rentfold.plans.portfolio.tasks_for", lambda _: 2)
    monkeypatch.setattr(Extracts, "verdicts", count_and_validate)
    return row_counts


def test_replay_detects_all_changes_without_revalidating_unaffected_rows(
    spark, tmp_path, judged_rows
):
    changes_df = queries.quarantine_replay(
        spark, write_tables(tmp_path, {**DIRTY_TABLES, "extract_files": DELIVERY_FILES})
    )
    assert_same_rows(
        collect_rows(changes_df),
        [
            ("properties", "04", "added", None),
            ("units", "04-a", "added", None),
            ("units", "02-a", "revoked", "DUPLICATE_ID"),
            ("leases", "L2", "released", None),
            ("leases", "L3", "revoked", "OVERLAPPING_LEASE"),
            ("work_orders", "orphan", "released", None),
            ("work_orders", "copied orphan", "released", None),
            ("work_orders", "W9", "added", None),
            ("meter_readings", "R1", "revoked", "DUPLICATE_UNIT_MONTH"),
            ("meter_readings", "R3", "revoked", "UNKNOWN_UNIT"),
        ],
    )
    assert judged_rows[WORK_ORDERS] < 1.5 * SETTLED_ORDER_COUNT


def test_replay_of_empty_tables_with_incomplete_delivery_returns_no_changes(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        {**dict.fromkeys(RAW_TABLES, []), "extract_files": DELIVERY_FILES[:-1]},
    )
    assert collect_rows(queries.quarantine_replay(spark, data_dir)) == []
