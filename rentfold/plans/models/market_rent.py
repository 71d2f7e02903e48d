"""Estimate a unit's market rent from historical leases.

Log rent per square metre is modelled as a per-unit level plus a shared growth rate over time. Growth is estimated from
leases of the same unit, so a change in the property mix is not mistaken for inflation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.operators.joins import lookup
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.models.evaluation import report_error
from rentfold.plans.models.pooling import pool_levels, amount_from_log_per_sqm
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.extracts import LEASES
from rentfold.sources.layout import Layout

# Rents within a property are similar, so the property prior has the weight of several of a unit's own leases.
PROPERTY_WEIGHT = 3.0


def predict_rents(portfolio: Portfolio, cutoff: date) -> DataFrame:
    """Compute `predicted_rent_usd` and `baseline` for leases starting on or after `cutoff`, trained on earlier ones."""
    years = f"datediff(start_date, date'{cutoff}') / 365.25D"
    leases = materialize(
        portfolio.own_rows(LEASES).selectExpr(
            "lease_id", "unit_id", "monthly_rent_usd", f"{years} as years"
        )
    )
    # Log rent is null for rent-free leases, so they contribute only to the baseline.
    history = aggregate(
        leases.where("years < 0").selectExpr("*", "ln(monthly_rent_usd) as log_rent"),
        ["unit_id"],
        "count(*) as leases",
        "sum(monthly_rent_usd) as rent",
        "count(log_rent) as weight",
        "avg(log_rent) as log_rent",
        "regr_avgx(log_rent, years) as years",
        "regr_sxy(log_rent, years) as covariation",
        "regr_sxx(log_rent, years) as variation",
    )
    units = materialize(portfolio.units.join(history, "unit_id", "left"))
    global_fit = aggregate(
        units,
        [],
        "coalesce(sum(covariation / weight) / (sum(variation / weight) + 1), 0) as growth",
        "coalesce(avg(log_rent - ln(floor_area_sqm)), 0) as level",
        "coalesce(avg(years), 0) as years",
        "coalesce(sum(rent) / sum(leases * floor_area_sqm), 0) as rent_per_sqm",
    ).first()

    growth = f"double('{global_fit.growth}')"
    at_cutoff = units.selectExpr(
        "*", f"log_rent - ln(floor_area_sqm) - {growth} * years as level"
    )
    levels = pool_levels(
        at_cutoff,
        global_fit.level - global_fit.growth * global_fit.years,
        PROPERTY_WEIGHT,
    )
    return lookup(
        leases.where("years >= 0"),
        levels.select("unit_id", "floor_area_sqm", "pooled_level"),
        ["unit_id"],
    ).selectExpr(
        "lease_id",
        "unit_id",
        "monthly_rent_usd",
        f"{amount_from_log_per_sqm(f'pooled_level + {growth} * years')} as predicted_rent_usd",
        f"floor_area_sqm * double('{global_fit.rent_per_sqm}') as baseline",
    )


def market_rent_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict market rent for each lease starting in or after the period, based on earlier leases.

    Rent far below the prediction indicates an underpriced unit. Saves the holdout error of the model and of a flat
    per-square-metre baseline.
    """
    portfolio = accepted_portfolio(spark, data_dir, period)
    scored = materialize(predict_rents(portfolio, portfolio.period.first_month))
    model_dir = Layout.for_job(spark, "models", out_dir).model("market_rent")
    report_error(
        scored,
        "mean_absolute_error",
        "monthly_rent_usd",
        "predicted_rent_usd",
        model_dir,
    )
    return scored.drop("baseline")
