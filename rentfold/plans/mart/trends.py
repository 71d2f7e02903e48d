"""KPI trends, gap detection and city rollups built on the mart."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import RATES, safe_divide, row_rate, weighted_rates
from rentfold.operators.frames import aggregate, compute_subtotals, sum_exprs
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, TOTAL
from rentfold.sources.tables import read_table


def _trailing_months_window(max_lag: int, min_lag: int) -> str:
    """Build a per-property window spec over calendar months. A range frame keeps older rows from filling gaps."""
    frame = f"range between {max_lag} preceding and {min_lag} preceding"
    return f"(partition by property_id order by month_number {frame})"


def compare_over_time(facts: DataFrame) -> DataFrame:
    """Compute previous-month, year-over-year and rolling metrics. Expects one row per property and month."""
    rent = "earned_monthly_rent_usd"
    compliant, eligible = (
        f"sum({column}) over {_trailing_months_window(2, 0)}"
        for column in RATES["sla_compliance_rate"]
    )
    numbered = facts.selectExpr(
        "*",
        "year(month) * 12 + month(month) as month_number",
        f"{row_rate('occupancy_rate')} as occupancy_rate",
    )
    return numbered.selectExpr(
        "property_id",
        "month",
        "occupancy_rate",
        f"max(occupancy_rate) over {_trailing_months_window(1, 1)} as previous_occupancy_rate",
        f"{safe_divide(rent, f'max({rent}) over {_trailing_months_window(12, 12)}')} as rent_vs_last_year",
        f"{safe_divide(compliant, eligible)} as sla_rate_3m",
        f"sum(energy_kwh) over {_trailing_months_window(11, 0)} as energy_kwh_12m",
        f"count(*) over {_trailing_months_window(11, 0)} as months_in_12m",
    )


def find_month_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing months between each property's first and last fact rows."""
    lagged = facts.selectExpr(
        *FACTS.key,
        "lag(month) over (partition by property_id order by month) as previous",
    )
    return lagged.selectExpr(
        "property_id",
        "add_months(previous, 1) as first_missing_month",
        "add_months(month, -1) as last_missing_month",
        "int(months_between(month, previous)) - 1 as missing_months",
    ).where("missing_months > 0")


def roll_up(facts: DataFrame, properties: DataFrame) -> DataFrame:
    """Compute totals and weighted rates by city and quarter, by city, by quarter and overall."""
    measures = ["earned_monthly_rent_usd", "energy_kwh"]
    sum_columns = dict.fromkeys(
        [*measures, *(column for operands in RATES.values() for column in operands)]
    )
    quarterly = aggregate(
        facts,
        ["property_id", "trunc(month, 'quarter') as quarter_start"],
        *sum_exprs(sum_columns),
    )
    return compute_subtotals(
        quarterly.join(properties, "property_id"),
        {"city": "city", "quarter": "quarter_start"},
        "count(distinct property_id) as property_count",
        *(f"cast(sum({measure}) as {TOTAL}) as {measure}" for measure in measures),
        *weighted_rates(),
    )


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report previous-month occupancy, year-over-year rent, and rolling SLA compliance and energy per fact row.

    Comparisons use calendar months, so a missing month yields null rather than an older month's value.
    """
    return compare_over_time(read_table(spark, data_dir, FACTS.name))


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rent, energy and rates across all months by city and quarter, by city, by quarter and overall.

    Rates are non-additive, so each `grain` computes them from its own sums.
    """
    return roll_up(
        read_table(spark, data_dir, FACTS.name),
        read_table(spark, data_dir, DIM_PROPERTY.name),
    )


def mart_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in each property's monthly facts. Missing months cause artificial dips in portfolio totals."""
    return find_month_gaps(read_table(spark, data_dir, FACTS.name))
