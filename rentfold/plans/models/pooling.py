"""Partial pooling of per-square-metre metrics across the unit, property and city hierarchy."""

from pyspark.sql import DataFrame

from rentfold.operators.frames import aggregate
from rentfold.operators.joins import hot_keys, lookup

# Prior weight of the parent's level, in observations. It matters most for cities and properties with little data.
PARENT_WEIGHT = 0.2


def _shrinkage_sql(prior: str, prior_weight: float) -> str:
    return f"coalesce((level * weight + {prior} * {prior_weight}D) / (weight + {prior_weight}D), {prior})"


def pool_levels(
    units: DataFrame, global_level: float, property_weight: float
) -> DataFrame:
    """Add a `pooled_level` to every unit, including units with no observations.

    `units` must have `city`, `property_id` and a nullable `level` estimated from `weight` observations. Units are
    shrunk towards their property (weighted as `property_weight` observations), properties towards their city, and
    cities towards `global_level`. Children are weighted equally within a parent, so a unit with many rows cannot
    dominate.
    """
    agg_exprs = ["avg(level) as level", "count(level) as weight"]
    properties = aggregate(units, ["city", "property_id"], *agg_exprs)
    cities = aggregate(properties, ["city"], *agg_exprs).selectExpr(
        "city",
        f"{_shrinkage_sql(f'double({global_level!r})', PARENT_WEIGHT)} as city_level",
    )
    hot = hot_keys(units, ["city"], ["property_id"])
    property_levels = lookup(properties, cities, ["city"], hot=hot).selectExpr(
        "property_id",
        f"{_shrinkage_sql('city_level', PARENT_WEIGHT)} as property_level",
    )
    return lookup(units, property_levels, ["property_id"], hot=hot).selectExpr(
        *units.columns,
        f"{_shrinkage_sql('property_level', property_weight)} as pooled_level",
    )


def amount_from_log_per_sqm(log_per_sqm: str) -> str:
    """Build SQL that converts a log amount per square metre to the unit's total, capped to keep the result finite."""
    return f"exp(least({log_per_sqm} + ln(floor_area_sqm), 700))"
