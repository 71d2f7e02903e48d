"""Tests for the data quality run, quarantine replay after new deliveries, and repair proposals."""

import json
from pathlib import Path

import pytest

from rentfold import queries
from rentfold.errors import DataCheckError, ExtractError
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.repair import apply_repairs, propose_repairs
from rentfold.plans.quality.run import reconcile, run_quality
from rentfold.runtime import materialize
from rentfold.sources.extracts import PROPERTIES, SOURCES
from rentfold.sources.layout import Layout
from rentfold.sources.staging import read_quarantine
from tests.support import by_hand
from tests.support.results import assert_same_rows, collect_rows, query_reference_rows
from tests.support.small_portfolio import RAW_TABLES, make_raw_tables
from tests.support.tables import (
    csv_bytes,
    create_extracts,
    write_csv_extracts,
    write_tables,
)


@pytest.mark.parametrize("staging_format", ["parquet", "csv"])
def test_extra_columns_are_included_in_deduplication_quarantine_and_report(
    spark, tmp_path, staging_format
):
    layout = Layout(str(tmp_path / "out"), staging_format)
    raw_dir = write_csv_extracts(
        tmp_path / "raw",
        {**RAW_TABLES, "raw_work_orders": RAW_TABLES["raw_work_orders"][:2]},
    )
    header = ["owner", *PROPERTIES.columns, "City", "reason_code", "a.`b` c", ""]
    rows = [
        ("Ada", "01", "House", "Ålvik"),
        ("Bo", "01", "House", "Ålvik"),
        *[(" ", "02", "Mill", "B", *"wxyz")] * 2,
    ]
    Path(raw_dir, "properties.csv").write_bytes(csv_bytes(header, rows))

    report = run_quality(spark, raw_dir, layout, run_id="june")

    quarantine = read_quarantine(spark, layout, PROPERTIES)
    extra_columns = ["owner", "City_2", "reason_code_2", "a.`b` c", "_2"]
    assert quarantine.columns == [
        *PROPERTIES.columns,
        *extra_columns,
        "reason_code",
        "run_id",
    ]
    expected = [
        ("01", "House", "Ålvik", owner, "", "", "", "", "DUPLICATE_ID", "june")
        for owner in ("Ada", "Bo")
    ]
    assert_same_rows(
        collect_rows(quarantine),
        [*expected, ("02", "Mill", "B", " ", *"wxyz", "EXACT_DUPLICATE", "june")],
    )
    assert report["properties"]["blank_values"] == dict.fromkeys(
        PROPERTIES.columns, 0
    ) | dict.fromkeys(extra_columns, 2)
    assert report["work_orders"]["rule_counts"] == {
        "MISSING_RESPONSE_RETAINED": 0,
        "UNKNOWN_UNIT": 2,
    }


def test_nothing_is_written_if_a_source_is_missing(spark, tmp_path, layout):
    with pytest.raises(ExtractError, match="leases.csv: source file not found"):
        run_quality(spark, str(tmp_path / "raw"), layout)
    assert not Path(layout.root).exists()


def test_profiles_of_empty_tables_still_list_every_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, dict.fromkeys(RAW_TABLES, []))
    assert (
        collect_rows(
            queries.source_profile(spark, data_dir), "row_count", "blank_values"
        )
        == [(0, 0)] * 24
    )
    assert (
        collect_rows(
            queries.approx_source_cardinality(spark, data_dir), "approx_distinct"
        )
        == [(0,)] * 24
    )
    assert (
        collect_rows(queries.field_parse_profile(spark, data_dir), "parsed_values")
        == [(0,)] * 10
    )


def test_reconciliation_fails_on_row_count_mismatch():
    with pytest.raises(DataCheckError, match="units: 5 input rows"):
        reconcile(
            {"units": {"input_rows": 5, "accepted_rows": 3, "quarantined_rows": 1}}
        )


def validation_results_by_id(data_dir):
    """Map each (source, record_id) to whether any of its rows is accepted and its distinct reason codes."""
    query = """SELECT source, record_id, bool_or(reasons = []), list_sort(list_distinct(flatten(list(reasons))))
        FROM result GROUP BY ALL"""
    return {
        row[:2]: row[2:] for row in query_reference_rows("judged_rows", data_dir, query)
    }


def test_a_replay_lists_what_differs_between_two_whole_validations(
    spark, tmp_path, data_dir
):
    before = validation_results_by_id(data_dir)
    after = validation_results_by_id(
        write_tables(tmp_path, by_hand.read_raw_with_deliveries(data_dir))
    )
    expected = []
    for key, (accepted, reasons) in after.items():
        was_accepted = key in before and before[key][0]
        if was_accepted and not accepted:
            expected.append((*key, "revoked", ";".join(reasons)))
        elif accepted and not was_accepted:
            expected.append((*key, "released" if key in before else "added", None))
    assert {row[2] for row in expected} == {"added", "released", "revoked"}
    assert_same_rows(collect_rows(queries.quarantine_replay(spark, data_dir)), expected)


def test_replay_of_large_sources_does_not_checkpoint(
    spark, tmp_path, odd_dir, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.rentfold.rowsPerTask": "200",
        }
    )
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    test_a_replay_lists_what_differs_between_two_whole_validations(
        spark, tmp_path, odd_dir
    )


def test_repairs_are_proposed_only_for_unambiguous_values(spark):
    # Synthetic rows with intentionally malformed values.
    tables = make_raw_tables(
        properties=[("002", "Annex", "Ålvik"), ("03 ", "Empty Lot", "Brenholt")],
        units=[
            ("zeros", "1", "$20", "Y"),
            ("two parents", "2", "20", "1"),
            ("negative", "01", "-20", "1"),
        ],
        leases=[
            ("clear", "02-a", "24/03/2020", "9999-12-31", "1,200"),
            ("ambiguous", "01-b", "04/03/2020", "20200501", "5"),
        ],
        work_orders=[
            ("W1", "01-a", "2026-01-05", "", "CRITICAL", "", "0", "OPEN"),
            ("case", "1-A", "2026-01-05 10:00", "", "high", "", "0", "OPEN"),
            ("unknown", "01-a", "2026-01-05", "", "URGENT", "", "0", "OPEN"),
        ],
        meter_readings=[("month", "01-a", "2026-03", "5d")],
    )
    proposals = propose_repairs(spark, create_extracts(spark, tables))
    assert_same_rows(
        collect_rows(
            proposals,
            "record_id",
            "action",
            "column_name",
            "proposed_value",
            "accepted_after_repair",
        ),
        [
            ("03", "drop_row", None, None, True),
            ("zeros", "set_value", "property_id", "01", True),
            ("zeros", "set_value", "floor_area_sqm", "20", True),
            ("zeros", "set_value", "active", "1", True),
            ("clear", "set_value", "start_date", "2020-03-24", True),
            ("clear", "set_value", "end_date", "", True),
            ("clear", "set_value", "monthly_rent_usd", "1200", True),
            ("ambiguous", "set_value", "end_date", "2020-05-01", False),
            ("W1", "drop_row", None, None, True),
            ("case", "set_value", "unit_id", "01-a", True),
            ("case", "set_value", "opened_date", "2026-01-05", True),
            ("case", "set_value", "priority", "HIGH", True),
            ("month", "set_value", "reading_month", "2026-03-01", True),
            ("month", "set_value", "energy_kwh", "5", True),
        ],
    )


@pytest.mark.parametrize("sample", ["odd_dir", "large_sample_dir"])
def test_applying_all_repairs_matches_predicted_acceptance(
    spark, tmp_path, request, sample
):
    data_dir = request.getfixturevalue(sample)
    extracts = Extracts.from_tables(spark, data_dir)
    proposals = materialize(queries.quarantine_repair(spark, data_dir))
    repaired = {
        source.raw_table: collect_rows(
            apply_repairs(extracts.raw(source), source, proposals)
        )
        for source in SOURCES
    }
    before = validation_results_by_id(data_dir)
    after = validation_results_by_id(write_tables(tmp_path, repaired))
    for source, record_id, expected_accepted in collect_rows(
        proposals, "source", "record_id", "accepted_after_repair"
    ):
        assert not before[source, record_id][0]
        assert after[source, record_id][0] == expected_accepted
    assert sum(accepted for accepted, _ in after.values()) > sum(
        accepted for accepted, _ in before.values()
    )
