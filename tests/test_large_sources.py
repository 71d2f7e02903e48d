"""Tests for sources above the rows-per-task target: bounded partitions, minimal shuffling and unchanged results."""

import pytest

from rentfold import queries
from rentfold.operators import joins
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.repair import _materialize_rejected_rows
from rentfold.plans.quality.validation import distinct_rows
from rentfold.sources.extracts import LEASES, METER_READINGS, PROPERTIES, UNITS
from tests.support.results import assert_matches_reference, collect_rows

ROW_COUNT = 12_000


@pytest.fixture
def large(spark, configure):
    """Return valid synthetic extracts whose leases and readings each have 12 times the rows-per-task target."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.rentfold.rowsPerTask": str(ROW_COUNT // 12),
        }
    )
    unit_id_expr = "string(id div 6)"
    month_expr = "concat('2026-', id % 6 + 1, '-1')"
    raw_dfs = {
        PROPERTIES: spark.range(200).selectExpr("string(id)", "'House'", "'Ålvik'"),
        UNITS: spark.range(ROW_COUNT // 6).selectExpr(
            "string(id)", "string(id % 200)", "'50'", "'1'"
        ),
        LEASES: spark.range(ROW_COUNT).selectExpr(
            "string(id)", unit_id_expr, month_expr, f"{month_expr} || '5'", "'900'"
        ),
        METER_READINGS: spark.range(ROW_COUNT).selectExpr(
            "string(id)", unit_id_expr, month_expr, "'7'"
        ),
    }
    return Extracts(lambda source: raw_dfs[source].toDF(*source.columns))


@pytest.fixture
def check_as_large(spark, odd_dir, configure, monkeypatch):
    """Return a function that checks a query against its reference SQL on the edge-case tables.

    The query is planned as if the tables were large and had skewed join keys.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.rentfold.rowsPerTask": "200",
        }
    )
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "fair_share", lambda _: 0.005)
    return lambda name: assert_matches_reference(
        getattr(queries, name)(spark, odd_dir).toArrow(), name, odd_dir
    )


def assert_partition_sizes_bounded(df):
    sizes = [
        size
        for _, size in collect_rows(
            df.selectExpr("spark_partition_id() as task").groupBy("task").count()
        )
    ]
    assert sum(sizes) == ROW_COUNT and max(sizes) < 1.3 * ROW_COUNT / 12


def test_reading_validation_uses_bounded_partitions(large):
    assert_partition_sizes_bounded(large.judged(METER_READINGS))


def test_meter_reading_coverage_matches_reference(check_as_large):
    check_as_large("meter_reading_coverage")


def test_lease_overlap_check_uses_bounded_partitions(large):
    assert_partition_sizes_bounded(large.accepted.own_rows(LEASES))


def test_validation_does_not_shuffle_readings_without_duplicates_conflicts_or_unknown_units(
    large,
):
    actual = collect_rows(
        large.verdicts(METER_READINGS),
        "reading_id",
        "spark_partition_id()",
        "reason_code",
    )
    expected = collect_rows(
        large.raw(METER_READINGS), "reading_id", "spark_partition_id()", "string(null)"
    )
    assert sorted(actual) == sorted(expected)


def test_quality_run_does_not_checkpoint_uncompressed_rows(
    spark, check_as_large, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    check_as_large("quality_run")


def test_quality_rule_counts_avoid_full_deduplication(
    odd_tables, check_as_large, monkeypatch
):
    dedup_input_counts = {}

    def distinct_rows_spy(raw_df, source, *args):
        dedup_input_counts[source] = raw_df.count()
        return distinct_rows(raw_df, source, *args)

    monkeypatch.setattr("rentfold.plans.portfolio.distinct_rows", distinct_rows_spy)
    check_as_large("quality_rule_counts")
    assert dedup_input_counts[METER_READINGS] < len(
        odd_tables[METER_READINGS.raw_table]
    )


def test_key_violation_check_joins_only_candidate_rows(
    spark, odd_tables, check_as_large, monkeypatch
):
    join_input_counts = []

    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return joins.lookup(df, *args, **kwargs)

    monkeypatch.setattr("rentfold.plans.quality.profiles.lookup", lookup_spy)
    check_as_large("source_key_violations")
    assert join_input_counts[-1] < len(odd_tables[METER_READINGS.raw_table]) * 0.75


def test_valid_readings_without_duplicates_or_conflicts_are_not_shuffled(large):
    columns = ["reading_id", "spark_partition_id()"]
    assert sorted(collect_rows(large.sound(METER_READINGS), *columns)) == sorted(
        collect_rows(large.raw(METER_READINGS), *columns)
    )


def test_reading_to_unit_join_uses_bounded_partitions_and_avoids_sort_merge(
    large, capsys
):
    readings_df = large.accepted.at_units(
        large.raw(METER_READINGS), tasks=large.tasks(METER_READINGS)
    )
    readings_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert_partition_sizes_bounded(readings_df)


def test_quarantine_impact_avoids_full_deduplication(
    odd_tables, check_as_large, monkeypatch
):
    dedup_input_counts = {}

    def distinct_rows_spy(raw_df, source, *args):
        dedup_input_counts[source] = raw_df.count()
        return distinct_rows(raw_df, source, *args)

    monkeypatch.setattr("rentfold.plans.portfolio.distinct_rows", distinct_rows_spy)
    check_as_large("quarantine_impact")
    assert dedup_input_counts[METER_READINGS] < len(
        odd_tables[METER_READINGS.raw_table]
    )


def test_rejected_rows_are_found_without_joining_valid_rows_to_units(
    large, monkeypatch
):
    join_input_counts = []

    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return joins.lookup(df, *args)

    monkeypatch.setattr("rentfold.plans.quality.validation.lookup", lookup_spy)
    assert (
        _materialize_rejected_rows(large, METER_READINGS).count() == 0
        and max(join_input_counts) == 0
    )
