"""Energy waste analysis: consumption by occupancy state and outlier meter readings."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import truncate_to_month, weighted_rate
from rentfold.operators.frames import aggregate
from rentfold.operators.joins import salted_lookup
from rentfold.operators.ordered import exact_medians
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.snapshot import with_lease_calendar
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.extracts import LEASES, METER_READINGS

OUTLIER_FACTOR = 3


def split_energy_by_unit_state(portfolio: Portfolio) -> DataFrame:
    """Aggregate metered energy by property, month and unit state (occupied, vacant or inactive)."""
    units_df = with_lease_calendar(
        portfolio.units, portfolio.own_rows(LEASES), portfolio.period
    )
    readings_df = portfolio.own_rows(METER_READINGS).selectExpr(
        "*", f"{truncate_to_month('reading_month')} as month"
    )
    state_expr = "case when active = 0 then 'inactive' when lease_in[month] is null then 'vacant' else 'occupied' end"
    return aggregate(
        readings_df.join(units_df, "unit_id"),
        ["property_id", "month", f"{state_expr} as unit_state"],
        "count(*) as metered_units",
        "sum(energy_kwh) as energy_kwh",
        "sum(floor_area_sqm) as metered_area_sqm",
        f"{weighted_rate('energy_intensity_kwh_sqm')} as energy_intensity_kwh_sqm",
    )


def find_energy_outliers(
    portfolio: Portfolio, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Find readings whose energy per square metre exceeds `factor` times the median for their property and month."""
    group_cols = ["property_id", "month"]
    readings_df = materialize(
        portfolio.meter_readings.selectExpr(
            "reading_id",
            "unit_id",
            "property_id",
            f"{truncate_to_month('reading_month')} as month",
            "energy_kwh / floor_area_sqm as intensity",
        )
    )
    joined_df = salted_lookup(
        readings_df, exact_medians(readings_df, group_cols, "intensity"), group_cols
    )
    return joined_df.where(f"intensity > {factor} * median").selectExpr(
        *readings_df.columns, "median as median_intensity"
    )


def vacant_unit_energy(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report metered energy and intensity for occupied, vacant and inactive units, per property and month.

    Vacant units that use nearly as much energy as occupied ones indicate unnecessary heating or lighting.
    """
    return split_energy_by_unit_state(accepted_portfolio(spark, data_dir, period))


def energy_outliers(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report readings with more than three times the median intensity for their property and month.

    These suggest a leak, a faulty meter or a misplaced decimal point.
    """
    return find_energy_outliers(accepted_portfolio(spark, data_dir, period))
