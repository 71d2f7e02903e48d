"""Forecast next month's energy use and impute missing meter readings."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.operators.joins import salted_lookup
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.models.evaluation import report_error
from rentfold.plans.models.pooling import pool_levels, amount_from_log_per_sqm
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.extracts import METER_READINGS
from rentfold.sources.layout import Layout

# Units vary widely within a property, so the property prior gets little weight relative to a unit's own readings.
PROPERTY_WEIGHT = 0.05
# Shrink each city's monthly trend towards zero, as if it had this many extra units with no trend.
TREND_PRIOR_UNITS = 20
# Exponential decay factor applied to a reading's weight for each month of age.
MONTHLY_DECAY = 0.65
# A reading's weight is halved at this log-scale distance from its unit's median.
RESIDUAL_SCALE = 0.2

# Pickle `solve_month_effects` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unit_series(portfolio: Portfolio) -> DataFrame:
    """Return all units with a `kwh` array holding the accepted reading for each month of the period, or null."""
    period = portfolio.period
    month_position = f"{period.months_before('reading_month')} as position"
    readings = portfolio.own_rows(METER_READINGS).selectExpr("*", month_position)
    pivot_sql = ", ".join(
        f"max(if(position = {position}, energy_kwh, null))"
        for position in range(len(period))
    )
    series = portfolio.units.join(
        aggregate(readings, ["unit_id"], f"array({pivot_sql}) as kwh"),
        "unit_id",
        "left",
    )
    return series.selectExpr(
        "* except (kwh)",
        f"coalesce(kwh, array_repeat(double(null), {len(period)})) as kwh",
    )


def _array_sum_sql(points: str, term: str) -> str:
    """Build SQL that sums `term` over each element `p` of the `points` array."""
    return f"aggregate({points}, 0D, (total, p) -> total + {term})"


def _weighted_mean_sql(points: str, value: str, weight: str = "p.weight") -> str:
    return f"try_divide({_array_sum_sql(points, f'{weight} * {value}')}, {_array_sum_sql(points, weight)})"


def _with_robust_level(units: DataFrame) -> DataFrame:
    """Add `level`, a robust mean of `points` that downweights values far from the weighted median."""
    distance = _array_sum_sql("points", "p.weight * abs(p.level - centre)")
    median = f"array_min(transform(points.level, centre -> struct({distance} as distance, centre as level))).level"
    robust_weight = f"p.weight / (1 + pow((p.level - median) / {RESIDUAL_SCALE}D, 2))"
    return units.selectExpr("*", f"{median} as median").selectExpr(
        "*", f"{_weighted_mean_sql('points', 'p.level', robust_weight)} as level"
    )


def forecast_last_month(portfolio: Portfolio) -> DataFrame:
    """Compute each unit's `forecast_kwh` and `baseline` for the period's last month, training on the earlier months.

    Readings are extrapolated along the city's trend and averaged. Downweighting older readings and outliers lets the
    forecast track a unit becoming vacant while discounting a single spike. Unmetered units use their property's level.
    """
    target_index = len(portfolio.period) - 1
    point = f"""struct({target_index} - position as age, ln(use) - ln(floor_area_sqm) as level,
        pow({MONTHLY_DECAY}D, {target_index} - position) as weight)"""
    slope = f"""try_divide({_array_sum_sql("points", "p.weight * (mean_age - p.age) * p.level")},
        {_array_sum_sql("points", "p.weight * pow(mean_age - p.age, 2)")})"""
    units = materialize(
        _unit_series(portfolio)
        .selectExpr(
            "* except (kwh)",
            f"kwh[{target_index}] as actual_kwh",
            f"slice(kwh, 1, {target_index}) as earlier",
        )
        .selectExpr(
            "* except (earlier)",
            "size(array_compact(earlier)) as readings",
            "aggregate(earlier, 0D, (total, use) -> total + coalesce(use, 0)) as energy",
            f"filter(transform(earlier, (use, position) -> {point}), p -> p.level is not null) as points",
        )
        .selectExpr("*", f"{_weighted_mean_sql('points', 'p.age')} as mean_age")
        .selectExpr(
            "* except (mean_age)", f"if(size(points) > 1, {slope}, null) as slope"
        )
    )
    global_fit = aggregate(
        units,
        [],
        f"coalesce(avg({_weighted_mean_sql('points', 'p.level')}), 0) as level",
        "coalesce(try_divide(sum(energy), sum(readings * floor_area_sqm)), 0) as kwh_per_sqm",
    ).first()

    trends = aggregate(
        units,
        ["city"],
        f"coalesce(sum(slope), 0) / (count(slope) + {TREND_PRIOR_UNITS}) as trend",
    )
    extrapolated = salted_lookup(units, trends, ["city"]).selectExpr(
        "* except (points)",
        "transform(points, p -> struct(p.level + trend * p.age as level, p.weight as weight)) as points",
        "size(points) as weight",
    )
    levels = _with_robust_level(extrapolated)
    return pool_levels(levels, global_fit.level, PROPERTY_WEIGHT).selectExpr(
        "unit_id",
        "property_id",
        "actual_kwh",
        f"if(readings > 0 and energy = 0, 0, {amount_from_log_per_sqm('pooled_level')}) as forecast_kwh",
        f"floor_area_sqm * double('{global_fit.kwh_per_sqm}') as baseline",
    )


def solve_month_effects(equations: pa.Table) -> pa.Table:
    """Solve one city's normal equations (one row per month) and label the connected components of its months.

    Two months are connected when they share a unit.
    """
    equations = equations.sort_by("position")
    adjacency = np.array(equations["shared"].to_pylist())
    connected = np.linalg.matrix_power(
        (adjacency > 0) | np.eye(len(adjacency), dtype=bool), len(adjacency)
    )
    # Effects are identifiable only up to a constant per component. Adding `connected` makes each component sum to zero.
    effects = np.linalg.solve(
        np.diag(adjacency.sum(axis=1)) - adjacency + connected,
        equations["excess"].to_pylist(),
    )
    solution = {
        "effects": [effects.tolist()],
        "month_groups": [connected.argmax(axis=1).tolist()],
    }
    return pa.table({"city": equations["city"][:1], **solution})


def _month_effects(units: DataFrame, month_count: int) -> DataFrame:
    """Fit least-squares month `effects` per city, with connected component labels in `month_groups`.

    Demeaning each unit's log readings removes its fixed effect. This leaves one equation per city and month, whose
    coefficients are sums over units, so the exact fit needs a single aggregation and no iteration.
    """
    readings = units.selectExpr("*", "posexplode(logs) as (position, log_kwh)")
    weights = ", ".join(
        f"sum(if(log_kwh + logs[{other_month}] is null, 0, 1D / readings_used))"
        for other_month in range(month_count)
    )
    equations = aggregate(
        readings,
        ["city", "position"],
        f"array({weights}) as shared",
        "coalesce(sum(log_kwh - mean_log), 0) as excess",
    )
    output_schema = "city string, effects array<double>, month_groups array<bigint>"
    return equations.groupBy("city").applyInArrow(solve_month_effects, output_schema)


def estimate_missing_readings(portfolio: Portfolio) -> DataFrame:
    """Impute missing unit-month readings, modelling log energy use as a unit effect plus a city-month effect.

    The estimate is null if no chain of positive readings connects the unit to that month in its city.
    """

    def mean_sql(values: str) -> str:
        return f"try_divide(aggregate({values}, 0D, (total, value) -> total + coalesce(value, 0)), readings_used)"

    units = materialize(
        _unit_series(portfolio)
        .selectExpr(
            "unit_id",
            "property_id",
            "city",
            "kwh",
            "transform(kwh, use -> ln(use)) as logs",
        )
        .selectExpr("*", "bigint(size(array_compact(logs))) as readings_used")
        .selectExpr("*", f"{mean_sql('logs')} as mean_log")
    )
    incomplete = units.where("exists(kwh, use -> use is null)")
    fitted = salted_lookup(
        incomplete, _month_effects(units, len(portfolio.period)), ["city"]
    ).selectExpr(
        "*",
        f"{mean_sql('zip_with(logs, effects, (observed, effect) -> observed - effect)')} as unit_effect",
        "array_max(zip_with(logs, month_groups, (observed, label) -> if(observed is null, null, label))) as unit_group",
    )
    return (
        fitted.selectExpr(
            "*", f"posexplode({portfolio.period.month_array}) as (position, month)"
        )
        .where("kwh[position] is null")
        .selectExpr(
            "unit_id",
            "month",
            "property_id",
            "readings_used",
            "if(month_groups[position] = unit_group, exp(unit_effect + effects[position]), null) as estimated_kwh",
        )
    )


def energy_forecast_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each unit's energy use for the period's last month, alongside the actual reading if available.

    Trains on earlier months only. Saves the holdout error of the model and of a flat per-square-metre baseline.
    """
    scored = materialize(
        forecast_last_month(accepted_portfolio(spark, data_dir, period))
    )
    model_dir = Layout.for_job(spark, "models", out_dir).model("energy_forecast")
    report_error(scored, "mean_absolute_error", "actual_kwh", "forecast_kwh", model_dir)
    return scored.drop("baseline")


def missing_energy_estimates(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate energy use for each unit and month without a reading.

    Estimates combine a unit effect with a city-month effect. They are never included in reported energy totals.
    """
    return estimate_missing_readings(accepted_portfolio(spark, data_dir, period))
