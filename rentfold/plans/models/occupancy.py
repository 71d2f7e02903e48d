"""Project future occupancy from historical move-in and move-out rates."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.snapshot import snapshot_units
from rentfold.plans.portfolio import Portfolio, accepted_portfolio


def project_occupancy(portfolio: Portfolio, months_ahead: int = 12) -> DataFrame:
    """Run a two-state Markov chain forward from the period's last month for each property with active units."""
    last_month = f"date'{portfolio.period.last_month}'"
    transitions = snapshot_units(portfolio).selectExpr(
        "*", "lag(occupied) over (partition by unit_id order by month) as was_occupied"
    )
    rates = aggregate(
        transitions,
        ["property_id"],
        "coalesce(avg(occupied) filter (where was_occupied = 0), 0) as move_in_rate",
        "coalesce(avg(1 - occupied) filter (where was_occupied = 1), 0) as move_out_rate",
        f"avg(occupied) filter (where month = {last_month}) as occupancy",
    )
    transition_sql = "(share, step) -> least(share * (1 - move_out_rate) + (1 - share) * move_in_rate, 1)"
    return rates.selectExpr(
        "*", f"explode(sequence(1, {months_ahead})) as ahead"
    ).selectExpr(
        "property_id",
        f"add_months({last_month}, ahead) as month",
        "move_in_rate",
        "move_out_rate",
        f"aggregate(sequence(1, ahead), occupancy, {transition_sql}) as projected_occupancy",
    )


def occupancy_projection(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Project each property's occupancy for the twelve months after the period, assuming constant turnover rates."""
    return project_occupancy(accepted_portfolio(spark, data_dir, period))
