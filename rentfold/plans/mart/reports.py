"""Business reports built on the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rentfold.functions.measures import RATES, row_rate, weighted_rate
from rentfold.operators.frames import aggregate, add_optimizer_barrier, sum_exprs
from rentfold.operators.ordered import with_dense_rank
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, TOTAL
from rentfold.sources.tables import read_table

DASHBOARD_VIEW = "portfolio_dashboard"
DASHBOARD_MEASURES = (
    "total_units",
    "occupied_units",
    "occupancy_rate",
    "earned_monthly_rent_usd",
    "sla_eligible_orders",
    "sla_compliant_orders",
    "open_orders",
    "sla_compliance_rate",
    "energy_kwh",
    "floor_area_sqm",
    "energy_intensity_kwh_sqm",
)

# Round averages to this many decimals before ranking, so floating-point noise cannot break a tie.
RANK_DECIMALS = 9
RANK_BANDS = 1000


def rank_by_occupancy(
    facts: DataFrame, properties: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank properties by the unweighted mean of their non-null monthly occupancy rates, with null means last."""
    rate = row_rate("occupancy_rate")
    averages = aggregate(
        facts.where(period.contains("month")),
        ["property_id"],
        f"avg({rate}) as average_monthly_occupancy",
        "sum(occupied_units) as occupied_unit_months",
        "sum(total_units) as available_unit_months",
        f"count({rate}) as months_with_defined_rate",
    )
    scored = averages.join(
        properties.select("property_id", "property_name"), "property_id"
    ).selectExpr(
        "*",
        f"coalesce(round(average_monthly_occupancy, {RANK_DECIMALS}), double('-infinity')) as score",
    )
    # Each bucket covers a thousandth of [0, 1], so at nine decimals it holds at most a million distinct scores.
    bucket = f"floor(least(greatest(score, 0), 1) * {RANK_BANDS})"
    ranked = with_dense_rank(
        add_optimizer_barrier(scored), "property_id", "score", bucket, "occupancy_rank"
    )
    return ranked.selectExpr(
        "property_id", "property_name", "occupancy_rank", *averages.columns[1:]
    ).orderBy("occupancy_rank", "property_id")


def total_rent_by_city(
    facts: DataFrame, properties: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Sum contracted rent (not cash collected) by month and the property's current city."""
    joined = facts.where(period.contains("month")).join(properties, "property_id")
    return aggregate(
        joined, ["month", "city"], *sum_exprs(["earned_monthly_rent_usd"])
    ).orderBy("month", "city")


def service_levels(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute SLA compliance per property.

    Open orders are excluded. Resolved orders without a response count as noncompliant.
    """
    return aggregate(
        facts.where(period.contains("month")),
        ["property_id"],
        "sum(resolved_orders) as resolved_orders",
        "sum(sla_eligible_orders) as eligible_resolved_orders",
        "sum(sla_compliant_orders) as compliant_orders",
        "sum(sla_noncompliant_orders) as noncompliant_orders",
        "sum(open_orders) as excluded_unresolved_orders",
        "sum(missing_response_orders) as included_missing_response_orders",
        "0L as excluded_missing_response_orders",
        f"{weighted_rate('sla_compliance_rate')} as sla_compliance_rate",
    ).orderBy("property_id")


def monthly_dashboard(facts: DataFrame) -> DataFrame:
    """Compute portfolio totals and weighted rates for each month in the fact table."""
    measures = {
        name: weighted_rate(name) if name in RATES else f"sum({name})"
        for name in DASHBOARD_MEASURES
    }
    return aggregate(
        facts,
        ["month"],
        *(f"{measure} as {name}" for name, measure in measures.items()),
    )


def register_dashboard(facts: DataFrame) -> DataFrame:
    """Offer the dashboard of all months to SQL as the view `portfolio_dashboard`, and return it."""
    dashboard = monthly_dashboard(facts)
    dashboard.createOrReplaceTempView(DASHBOARD_VIEW)
    return dashboard


def period_dashboard(facts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Register the dashboard view and return its rows for the period."""
    return register_dashboard(facts).where(period.contains("month")).orderBy("month")


def above_portfolio_intensity(
    facts: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return property-months whose energy intensity (kWh per square metre) exceeds the portfolio's for that month."""
    facts = facts.where(period.contains("month"))
    benchmark = monthly_dashboard(facts).selectExpr(
        "month",
        "energy_kwh as all_energy",
        "floor_area_sqm as all_area",
        "energy_intensity_kwh_sqm as portfolio_energy_intensity",
    )
    intensity = row_rate("energy_intensity_kwh_sqm")
    # Cross-multiply the decimals for an exact comparison. Fall back to comparing the ratios only on overflow.
    excess = "try_subtract(try_multiply(energy_kwh, all_area), try_multiply(all_energy, floor_area_sqm))"
    exceeds_benchmark = f"sign({excess}) * sign(floor_area_sqm) * sign(all_area) > 0"
    # The benchmark is safe to broadcast: it has at most one row per month of the period.
    return (
        facts.join(broadcast(benchmark), "month")
        .where(
            f"coalesce({exceeds_benchmark}, {intensity} > portfolio_energy_intensity)"
        )
        .selectExpr(
            *FACTS.key,
            "energy_kwh",
            f"{intensity} as energy_intensity_kwh_sqm",
            "portfolio_energy_intensity",
        )
        .orderBy("month", "property_id")
    )


def energy_by_month(df: DataFrame) -> DataFrame:
    """Compute monthly row counts and energy totals, using a common schema to reconcile the mart and the lake."""
    totals = aggregate(
        df,
        ["month"],
        "count(*) as property_count",
        f"cast(sum(energy_kwh) as {TOTAL}) as total_energy_kwh",
    )
    return totals.selectExpr(
        "string(month) as month", "property_count", "total_energy_kwh"
    )


def occupancy_ranking(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank properties by mean monthly occupancy over the period. Ties share a rank.

    Occupied and available unit-months are included to show the sample size behind each mean.
    """
    facts = read_table(spark, data_dir, FACTS.name)
    properties = read_table(spark, data_dir, DIM_PROPERTY.name)
    return rank_by_occupancy(facts, properties, period)


def rent_by_city(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report contracted rent at each month end in the period, grouped by the property's current city."""
    facts = read_table(spark, data_dir, FACTS.name)
    properties = read_table(spark, data_dir, DIM_PROPERTY.name)
    return total_rent_by_city(facts, properties, period)


def sla_by_property(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each property's share of resolved orders that met the response SLA over the whole period.

    Open orders are excluded and resolved orders without a response count as noncompliant. Both counts are reported.
    """
    return service_levels(read_table(spark, data_dir, FACTS.name), period)


def energy_above_portfolio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report property-months with a higher energy intensity than the portfolio as a whole.

    The benchmark divides total energy by total area, so small buildings cannot distort it.
    """
    return above_portfolio_intensity(read_table(spark, data_dir, FACTS.name), period)


def portfolio_dashboard(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report portfolio totals and weighted rates, with one row per month of the period.

    Also registers the view `portfolio_dashboard`, which covers all months.
    """
    return period_dashboard(read_table(spark, data_dir, FACTS.name), period)


def monthly_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mart's monthly row counts and energy totals, in the schema `lake_publish` returns for the lake."""
    return energy_by_month(read_table(spark, data_dir, FACTS.name))
