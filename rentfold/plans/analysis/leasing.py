"""Detailed rent roll analysis. As in the curated table, only active units are included."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import safe_divide
from rentfold.operators.frames import aggregate
from rentfold.operators.intervals import gaps
from rentfold.operators.joins import join_to_month_spine
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.sources.extracts import LEASES


def _covers(date_expr: str) -> str:
    return (
        f"(start_date <= {date_expr} and (end_date is null or end_date >= {date_expr}))"
    )


def prorate_occupancy(portfolio: Portfolio) -> DataFrame:
    """Compute daily prorated occupancy and rent, along with month-end rent, per property and month."""
    lease_months_df = (
        portfolio.leases.where("active = 1")
        .selectExpr(
            "*",
            f"explode({portfolio.period.months_touching('start_date', 'end_date')}) as month",
        )
        .selectExpr("*", "last_day(month) as month_end")
        .selectExpr(
            "*",
            "datediff(least(end_date, month_end), greatest(start_date, month)) + 1 as days_let",
        )
    )
    totals_df = aggregate(
        lease_months_df,
        ["property_id", "month"],
        "sum(days_let) as occupied_unit_days",
        "sum(monthly_rent_usd * days_let / day(month_end)) as prorated_rent_usd",
        f"sum(if({_covers('month_end')}, monthly_rent_usd, 0)) as month_end_rent_usd",
    )
    available_unit_days = "total_units * day(last_day(month))"
    return join_to_month_spine(
        portfolio.property_sizes, totals_df, "property_id", portfolio.period
    ).selectExpr(
        "property_id",
        "month",
        f"{available_unit_days} as available_unit_days",
        "occupied_unit_days",
        f"{safe_divide('occupied_unit_days', available_unit_days)} as daily_occupancy_rate",
        "prorated_rent_usd",
        "month_end_rent_usd",
    )


def build_rent_roll_bridge(portfolio: Portfolio) -> DataFrame:
    """Build the rent roll bridge per property and month: opening rent + started rent - ended rent = closing rent."""
    # A lease that ends on the last day of a month still counts towards the next month's opening rent.
    months_expr = portfolio.period.months_touching(
        "start_date", "date_add(end_date, 1)"
    )
    lease_months_df = (
        portfolio.own_rows(LEASES)
        .selectExpr("*", f"explode({months_expr}) as month")
        .selectExpr(
            "*",
            f"{_covers('date_sub(month, 1)')} as opens",
            f"{_covers('last_day(month)')} as closes",
        )
    )
    unit_months_df = aggregate(
        lease_months_df,
        ["unit_id", "month"],
        "max(if(opens, monthly_rent_usd, null)) as opening_rent",
        "max(if(closes, monthly_rent_usd, null)) as closing_rent",
        "bool_or(opens and closes) as same_lease",
    )
    totals_df = aggregate(
        portfolio.at_units(unit_months_df).where("active = 1"),
        ["property_id", "month"],
        "sum(opening_rent) as opening_rent_usd",
        "sum(if(same_lease, 0, closing_rent)) as started_rent_usd",
        "sum(if(same_lease, 0, opening_rent)) as ended_rent_usd",
        "sum(closing_rent) as closing_rent_usd",
        "count_if(opening_rent is null and closing_rent is not null) as move_ins",
        "count_if(opening_rent is not null and closing_rent is null) as move_outs",
        "count_if(opening_rent is not null and closing_rent is not null and not same_lease) as relets",
    )
    return join_to_month_spine(
        portfolio.properties.select("property_id"),
        totals_df,
        "property_id",
        portfolio.period,
    )


def find_vacancy_spells(portfolio: Portfolio) -> DataFrame:
    """Find the maximal date ranges within the period during which an active unit had no lease."""
    units_df = portfolio.active_units.select("unit_id", "property_id")
    return gaps(
        units_df, portfolio.own_rows(LEASES), "unit_id", "lease_id", portfolio.period
    ).selectExpr(
        "unit_id",
        "gap_start as spell_start",
        "gap_end as spell_end",
        "datediff(gap_end, gap_start) + 1 as vacant_days",
        "property_id",
        "name_before as previous_lease_id",
        "name_after as next_lease_id",
    )


def build_expiry_schedule(portfolio: Portfolio) -> DataFrame:
    """Aggregate the leases in force on the period's last day by property and expiry quarter."""
    quarterly_df = aggregate(
        portfolio.leases.where(f"active = 1 and {_covers(portfolio.period.last_day)}"),
        [
            "property_id",
            "coalesce(concat(year(end_date), '-Q', quarter(end_date)), 'open') as expiry_quarter",
        ],
        "count(*) as lease_count",
        "sum(floor_area_sqm) as leased_area_sqm",
        "sum(monthly_rent_usd) as monthly_rent_usd",
    )
    # Years have four digits, so the labels sort chronologically, with 'open' last.
    window_prefix = "partition by property_id order by expiry_quarter rows between unbounded preceding and"
    cumulative_rent = f"sum(monthly_rent_usd) over ({window_prefix} current row)"
    total_rent = f"sum(monthly_rent_usd) over ({window_prefix} unbounded following)"
    return quarterly_df.selectExpr(
        "*", f"{safe_divide(cumulative_rent, total_rent)} as cumulative_rent_share"
    )


def prorated_occupancy_rent(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report daily prorated occupancy and rent, along with month-end rent, per property and month.

    Prorated and month-end rent differ when leases start or end mid-month, or are too short to include a month end.
    """
    return prorate_occupancy(accepted_portfolio(spark, data_dir, period))


def rent_roll_bridge(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile opening to closing rent through started and ended leases, per property and month.

    Also counts move-ins, move-outs and relets.
    """
    return build_rent_roll_bridge(accepted_portfolio(spark, data_dir, period))


def vacancy_spells(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report one row per continuous vacancy of an active unit within the period.

    This captures short vacancies that month-end occupancy misses. The adjacent leases may fall outside the period.
    """
    return find_vacancy_spells(accepted_portfolio(spark, data_dir, period))


def lease_expiry_schedule(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report totals for the leases in force at the end of the period, per property and expiry quarter.

    `cumulative_rent_share` is the fraction of a property's rent that is due for renewal by the end of that quarter.
    """
    return build_expiry_schedule(accepted_portfolio(spark, data_dir, period))
