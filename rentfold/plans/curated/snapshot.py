"""Month-end snapshot of the active lease for each unit."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.operators.joins import cross_join_months
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.sources.extracts import LEASES


def explode_month_ends(leases: DataFrame, period: Period) -> DataFrame:
    """Explode each lease into one row per `month` in the period whose last day it covers.

    This turns a range join into an equi-join.
    """
    return leases.selectExpr(
        "*",
        f"explode({period.months_ending_within('start_date', 'end_date')}) as month",
    )


def month_end_leases(leases: DataFrame, period: Period) -> DataFrame:
    """Return the month-end lease for each occupied unit and month.

    The job fails if leases overlap at a month end, since rent would be double-counted.
    """
    active_leases = aggregate(
        explode_month_ends(leases, period),
        ["unit_id", "month"],
        "count(*) as leases",
        "min(lease_id) as lease_id",
        "sum(monthly_rent_usd) as monthly_rent_usd",
    )
    error_message_expr = (
        "concat('Overlapping leases cover unit ', unit_id, ' on ', last_day(month))"
    )
    return active_leases.where(
        f"assert_true(leases = 1, {error_message_expr}) is null"
    ).drop("leases")


def with_lease_calendar(
    units: DataFrame, leases: DataFrame, period: Period
) -> DataFrame:
    """Add `lease_in`, a map from each occupied month to the unit's lease. Its size is bounded by the period.

    Only one row per unit is shuffled, regardless of how many months the units are later expanded to.
    """
    calendar_expr = "map_from_entries(collect_list(struct(month, struct(lease_id, monthly_rent_usd)))) as lease_in"
    return units.join(
        aggregate(month_end_leases(leases, period), ["unit_id"], calendar_expr),
        "unit_id",
        "left",
    )


def snapshot_units(portfolio: Portfolio) -> DataFrame:
    """Return one row per active unit and month, including vacant units."""
    units = with_lease_calendar(
        portfolio.active_units, portfolio.own_rows(LEASES), portfolio.period
    )
    return cross_join_months(units, portfolio.period).selectExpr(
        "unit_id",
        "month",
        "property_id",
        "last_day(month) as month_end",
        "lease_in[month].lease_id as lease_id",
        "int(lease_in[month] is not null) as occupied",
        "coalesce(lease_in[month].monthly_rent_usd, 0) as monthly_rent_usd",
    )


def unit_month_snapshot(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per active unit and month, with the lease and full rent in effect at month end.

    A unit with no lease at month end counts as vacant for that month, even if it was occupied earlier in the month.
    """
    return snapshot_units(accepted_portfolio(spark, data_dir, period))
