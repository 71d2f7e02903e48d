"""Tests that estimates match the exact values within their error bounds."""

import math

import numpy as np
import pytest

from rentfold import queries
from rentfold.plans.quality.profiles import estimate_cardinalities
from rentfold.sources.extracts import PROPERTIES
from tests.support.results import assert_same_rows, collect_rows, query_reference_rows
from tests.support.small_portfolio import make_raw_tables
from tests.support.tables import write_tables


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing the count in the last column to differ by 5% or 2, whichever is larger."""
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, 0.05, 2
    )


def test_raw_column_cardinality_estimates_are_within_tolerance(spark, data_dir):
    reference_sql = """SELECT source, column_name, count(nullif(field, '')), count(DISTINCT nullif(field, ''))
        FROM result GROUP BY ALL"""
    estimated = collect_rows(queries.approx_source_cardinality(spark, data_dir))
    assert_close_counts(
        estimated, query_reference_rows("raw_fields", data_dir, reference_sql)
    )


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    df = (
        spark.range(0, 60_000, 1, 1)
        .selectExpr("string(id)", "string(id % 5000)", "''")
        .toDF(*PROPERTIES.columns)
    )
    baseline, with_duplicates = (
        dict(
            collect_rows(
                estimate_cardinalities(raw_df, PROPERTIES),
                "column_name",
                "approx_distinct",
            )
        )
        for raw_df in (df, df.union(df).repartition(5))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx(
            {"property_id": 60_000, "property_name": 5000, "city": 0}, 0.05
        )
    )


def test_serviced_units_count_once_in_every_subtotal(spark, data_dir):
    reference_sql = """SELECT ['city_month', 'city', 'month', 'total'][grouping(city, month) + 1], city, month, count(*),
        count(DISTINCT unit_id) FROM result GROUP BY CUBE (city, month)"""
    estimated = collect_rows(queries.serviced_units_estimate(spark, data_dir))
    assert_close_counts(
        estimated, query_reference_rows("accepted_work_orders", data_dir, reference_sql)
    )


def test_response_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    reference_sql = """SELECT city, priority, count(*), limit_hours, list(response_hours ORDER BY response_hours)
        FROM result WHERE resolved AND response_hours IS NOT NULL GROUP BY ALL"""
    response_times = {
        row[:4]: row[4]
        for row in query_reference_rows("accepted_work_orders", data_dir, reference_sql)
    }
    estimates = {
        row[:4]: row[4:]
        for row in collect_rows(queries.response_time_percentiles(spark, data_dir))
    }
    assert estimates.keys() == response_times.keys()
    for group, hours in response_times.items():
        tolerance = 0.002 * len(hours) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[group], strict=True):
            assert estimate in [
                value
                for rank, value in enumerate(hours, 1)
                if abs(rank - quantile * len(hours)) <= tolerance
            ]


def least_squares_estimates(data_dir):
    """Yield reference estimates for missing readings from a dense least-squares fit.

    A sum of effects is estimable only if its design row lies in the row space of the readings' design matrix.
    """
    units = query_reference_rows(
        "accepted_units", data_dir, "SELECT unit_id, property_id, city FROM result"
    )
    readings = query_reference_rows(
        "accepted_meter_readings",
        data_dir,
        "SELECT unit_id, city, month, energy_kwh FROM result",
    )
    months = [month for (month,) in query_reference_rows("reporting_months", data_dir)]
    effects = [
        *(unit[0] for unit in units),
        *{(unit[2], month) for unit in units for month in months},
    ]

    def build_design_row(unit_id, city, month):
        return np.array(
            [float(effect in (unit_id, (city, month))) for effect in effects]
        )

    positive_readings = [reading for reading in readings if reading[3] > 0]
    design_matrix = np.array(
        [build_design_row(*reading[:3]) for reading in positive_readings]
    )
    pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
    coefs = pseudoinverse @ np.log([reading[3] for reading in positive_readings])
    projection = pseudoinverse @ design_matrix
    observed_keys = {reading[:3] for reading in readings}
    for unit_id, property_id, city in units:
        reading_count = sum(reading[0] == unit_id for reading in positive_readings)
        for month in months:
            if (unit_id, city, month) not in observed_keys:
                row = build_design_row(unit_id, city, month)
                yield unit_id, month, property_id, reading_count, (
                    math.exp(row @ coefs)
                    if np.allclose(projection @ row, row)
                    else None
                )


@pytest.fixture
def disconnected_dir(tmp_path):
    """Write tables whose unit-month readings form two connected components: January to March, and May to June."""
    readings = [
        ("a2", "01-a", "2026-02-01", "500"),
        ("b2", "01-b", "2026-02-01", "30"),
        ("b3", "01-b", "2026-03-01", "90"),
        ("b4", "01-b", "2026-04-01", "0"),
        ("d5", "01-d", "2026-05-01", "7"),
        ("d6", "01-d", "2026-06-01", "8"),
    ]
    units = [("01-d", "01", "5", "1"), ("unmetered", "01", "5", "1")]
    return write_tables(tmp_path, make_raw_tables(units=units, meter_readings=readings))


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "odd_dir", "disconnected_dir"], indirect=True
)
def test_missing_readings_are_imputed_by_least_squares_when_estimable(spark, data_dir):
    estimates = collect_rows(queries.missing_energy_estimates(spark, data_dir))
    assert_same_rows(estimates, list(least_squares_estimates(data_dir)))
