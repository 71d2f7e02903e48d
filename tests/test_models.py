"""Tests that models beat their baselines on holdout data, avoid target leakage and handle small training sets."""

import json
import math
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from rentfold import queries
from rentfold.plans.models.energy_use import forecast_last_month
from rentfold.plans.models.market_rent import predict_rents
from rentfold.plans.models.peer_groups import group_peers
from rentfold.plans.models.sla_breach import score_orders, train_breach_model
from rentfold.plans.portfolio import accepted_portfolio
from rentfold.sources.mart_tables import FACTS
from rentfold.sources.store import TableStore
from tests.support.results import assert_same_rows, collect_rows, query_reference_rows
from tests.support.small_portfolio import JANUARY, RAW_TABLES, make_stored_fact
from tests.support.tables import create_extracts, create_df, read_rows, write_tables


def assert_beats_baseline(
    predictions, holdout_rows, loss_fn, max_error_ratio, model_dir
):
    """Check model and baseline errors on (id, actual, baseline) holdout rows, and that the saved evaluation matches."""
    model_error = fmean(
        loss_fn(predictions[key] - actual) for key, actual, _ in holdout_rows
    )
    baseline_error = fmean(
        loss_fn(baseline - actual) for _, actual, baseline in holdout_rows
    )
    assert model_error <= max_error_ratio * baseline_error
    evaluation = json.loads(Path(model_dir, "evaluation.json").read_text())
    saved_metrics = (
        evaluation["held_out_rows"],
        evaluation["model_error"],
        evaluation["baseline_error"],
    )
    assert saved_metrics == pytest.approx(
        (len(holdout_rows), model_error, baseline_error)
    )


def test_breach_model_beats_base_rate_and_is_saved(spark, large_sample_dir, layout):
    sql = """SELECT work_order_id, if(resolved, NOT compliant, NULL),
        (SELECT avg((NOT compliant)::INT) FROM result WHERE resolved AND opened_date < '2026-06-01')
        FROM result WHERE opened_date >= '2026-06-01'"""
    orders = query_reference_rows("accepted_work_orders", large_sample_dir, sql)
    scored_rows = collect_rows(
        queries.sla_breach_model(spark, large_sample_dir, out_dir=layout.root)
    )
    assert_same_rows([row[:2] for row in scored_rows], [row[:2] for row in orders])
    probabilities = {row[0]: row[2] for row in scored_rows}
    resolved = [row for row in orders if row[1] is not None]
    assert_beats_baseline(
        probabilities,
        resolved,
        lambda error: error**2,
        0.95,
        layout.model("sla_breach"),
    )

    holdout_df = accepted_portfolio(spark, large_sample_dir).work_orders.where(
        "opened_date >= '2026-06-01'"
    )
    features_df = holdout_df.select(
        "work_order_id", "property_id", "priority", "opened_date"
    )
    rescored_df = score_orders(
        features_df, TableStore(spark, layout.model("sla_breach"))
    )
    assert_same_rows(
        collect_rows(rescored_df, "work_order_id", "breach_probability"),
        probabilities.items(),
    )


def test_breach_model_recovers_known_rates_from_large_training_set(spark, layout):
    labelled_df = spark.range(2_000_000).selectExpr(
        "string(id % 11) as property_id",
        "if(id % 2 = 0, 'LOW', 'CRITICAL') as priority",
        "date_add(date'2025-12-01', int(id % 7)) as opened_date",
        "pmod(xxhash64(id), 100) < if(id % 2 = 0, 2, 45) as breached",
    )
    model_store = TableStore(spark, layout.model("sla_breach"))
    train_breach_model(labelled_df, JANUARY, model_store)
    probabilities_df = (
        score_orders(labelled_df.limit(154), model_store)
        .groupBy("priority")
        .avg("breach_probability")
    )
    assert dict(collect_rows(probabilities_df)) == pytest.approx(
        {"LOW": 0.02, "CRITICAL": 0.45}, abs=0.005
    )


def test_energy_forecasts_beat_flat_rate_per_sqm(spark, large_sample_dir, layout):
    sql = """SELECT unit_id, energy_kwh,
        floor_area_sqm * (SELECT sum(energy_kwh) / sum(floor_area_sqm) FROM result WHERE month < '2026-06-01')
        FROM result WHERE month = '2026-06-01'"""
    june_readings = query_reference_rows(
        "accepted_meter_readings", large_sample_dir, sql
    )
    actual_kwh = dict(row[:2] for row in june_readings)
    units = query_reference_rows(
        "accepted_units", large_sample_dir, "SELECT unit_id, property_id FROM result"
    )
    forecasts = collect_rows(
        queries.energy_forecast_model(spark, large_sample_dir, out_dir=layout.root)
    )
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(*unit, actual_kwh.get(unit[0])) for unit in units],
    )
    assert_beats_baseline(
        {row[0]: row[3] for row in forecasts},
        june_readings,
        abs,
        0.8,
        layout.model("energy_forecast"),
    )


def test_predicted_rents_beat_flat_rate_per_sqm(spark, large_sample_dir, layout):
    sql = """SELECT lease_id, monthly_rent_usd, floor_area_sqm * (
            SELECT sum(monthly_rent_usd) / sum(floor_area_sqm) FROM result WHERE start_date < '2026-01-01'
        ) FROM result WHERE start_date >= '2026-01-01'"""
    leases = query_reference_rows("accepted_leases", large_sample_dir, sql)
    rents = collect_rows(
        queries.market_rent_model(spark, large_sample_dir, out_dir=layout.root)
    )
    assert_same_rows([(row[0], row[2]) for row in rents], [row[:2] for row in leases])
    assert_beats_baseline(
        {row[0]: row[3] for row in rents}, leases, abs, 0.8, layout.model("market_rent")
    )


def test_forecast_uses_oldest_reading_of_fully_metered_unit(spark):
    january_kwh = {"01-a": "100", "01-b": "115"}
    units = [(unit, "01", "50", "1") for unit in january_kwh]
    readings = [(unit, unit, "2026-01-01", kwh) for unit, kwh in january_kwh.items()]
    readings += [
        (f"{unit}{month}", unit, f"2026-{month}-01", "100")
        for unit in january_kwh
        for month in range(2, 6)
    ]
    portfolio = create_extracts(
        spark, {**RAW_TABLES, "raw_units": units, "raw_meter_readings": readings}
    ).accepted
    forecasts = dict(
        collect_rows(forecast_last_month(portfolio), "unit_id", "forecast_kwh")
    )
    assert forecasts["01-b"] > forecasts["01-a"] + 0.3


def test_rent_growth_uses_actual_dates_of_old_leases(spark):
    leases = [
        (str(y), "01-a", f"{y}-01-01", f"{y}-12-31", str(1.03 ** (y - 1900)))
        for y in (1970, 1990, 2010, 2026)
    ]
    scored_df = predict_rents(
        create_extracts(spark, {**RAW_TABLES, "raw_leases": leases}).accepted, JANUARY
    )
    [(actual_rent, predicted_rent)] = collect_rows(
        scored_df, "monthly_rent_usd", "predicted_rent_usd"
    )
    assert predicted_rent == pytest.approx(actual_rent, rel=0.01)


def add_holdout_rows(tables, outcome):
    """Return the tables with one extra holdout row per model, using the given outcome."""
    holdout_rows = {
        "raw_properties": ("held out", "New House", "Nowhere"),
        "raw_units": ("held out", "held out", "50", "1"),
        "raw_leases": ("held out", "held out", "2026-01-01", "", outcome),
        "raw_work_orders": (
            "held out",
            "held out",
            "2026-06-01",
            "2026-06-09",
            "LOW",
            outcome,
            outcome,
            "RESOLVED",
        ),
        "raw_meter_readings": ("held out", "held out", "2026-06-01", outcome),
    }
    return {name: [*tables.get(name, []), row] for name, row in holdout_rows.items()}


def predict(spark, model, data_dir, tables):
    predictions = {
        row[0]: row[-1]
        for row in collect_rows(model(spark, write_tables(data_dir, tables)))
    }
    upper_bound = 1 if model is queries.sla_breach_model else math.inf
    assert "held out" in predictions and all(
        0 <= value < upper_bound for value in predictions.values()
    )
    return predictions


MODELS = [
    queries.sla_breach_model,
    queries.energy_forecast_model,
    queries.market_rent_model,
]


@pytest.mark.parametrize("model", MODELS)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, odd_tables, model
):
    low, high = (
        predict(spark, model, tmp_path / value, add_holdout_rows(odd_tables, value))
        for value in ("1", "1e9")
    )
    assert low == pytest.approx(high, rel=1e-9)


@pytest.mark.parametrize(
    "history", [{}, RAW_TABLES], ids=["no history", "little history"]
)
@pytest.mark.parametrize("model", MODELS)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, tmp_path, model, history
):
    predict(spark, model, tmp_path, add_holdout_rows(history, "5"))


def test_peer_groups_are_compact_clusters_of_standardized_rates(
    spark, large_sample_dir
):
    totals = {}
    for fact in read_rows(large_sample_dir, FACTS.name):
        numerators = [fact.occupied_units, fact.sla_compliant_orders, fact.energy_kwh]
        denominators = [
            fact.total_units,
            fact.sla_eligible_orders,
            fact.floor_area_sqm or 0,
        ]
        totals[fact.property_id] = totals.get(fact.property_id, 0) + np.array(
            [numerators, denominators], dtype=float
        )
    peer_rows = collect_rows(queries.property_peer_groups(spark, large_sample_dir))
    expected = [
        (property_id, *(num / denom).tolist())
        for property_id, (num, denom) in totals.items()
        if denom.all()
    ]
    assert_same_rows([row[:4] for row in peer_rows], expected)

    rates = np.array([row[1:4] for row in peer_rows])
    groups = np.array([row[4] for row in peer_rows])
    scaled_rates = (rates - rates.mean(axis=0)) / rates.std(axis=0)
    assert set(groups) == set(range(5))
    centroids = np.array(
        [scaled_rates[groups == group].mean(axis=0) for group in range(5)]
    )
    nearest_groups = (
        ((scaled_rates[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_groups == groups).mean() >= 0.95
    assert ((scaled_rates - centroids[groups]) ** 2).sum() <= (
        scaled_rates**2
    ).sum() / 2


def test_group_peers_warns_on_low_explained_variance(spark, monkeypatch, caplog):
    monkeypatch.setattr("rentfold.plans.models.peer_groups.ATTEMPTS", 2)
    cube_vertices = [
        dict(occupied_units=n % 2, sla_compliant_orders=n // 2 % 2, energy_kwh=n // 4)
        for n in range(8)
    ]
    facts = [
        make_stored_fact(str(index), JANUARY, **measures)
        for index, measures in enumerate(cube_vertices)
    ]
    assert group_peers(create_df(spark, facts, FACTS.name), groups=2).count() == 8
    assert "The peer groups are loose" in caplog.text


@pytest.mark.parametrize(
    "occupied, groups", [([], []), ([2, 2], [0, 0]), ([4, 0, 4, 1], [2, 0, 2, 1])]
)
def test_small_inputs_get_one_peer_group_per_distinct_feature_vector(
    spark, occupied, groups
):
    facts = [
        make_stored_fact(str(index), JANUARY, occupied_units=units)
        for index, units in enumerate(occupied)
    ]
    assert [
        row[-1]
        for row in sorted(
            collect_rows(group_peers(create_df(spark, facts, FACTS.name)))
        )
    ] == groups
