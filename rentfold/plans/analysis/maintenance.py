"""Detailed work order analysis. Orders can be heavily skewed toward one unit, such as a building's common areas."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import (
    IS_RESOLVED,
    ORDER_COUNTS,
    RESPONSE_LIMIT,
    truncate_to_month,
    safe_divide,
)
from rentfold.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_sketches,
)
from rentfold.functions.text import trim_whitespace
from rentfold.operators.frames import aggregate, compute_subtotals
from rentfold.operators.joins import join_to_month_spine, salted_lookup
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.extracts import LEASES, WORK_ORDERS
from rentfold.sources.tables import read_table

# The relative rank error of approx_percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
FREQUENT_UNIT_SHARE = 0.001


def service_levels_by_priority(portfolio: Portfolio) -> DataFrame:
    """Aggregate order counts, SLA compliance, time to close and cost by property, month opened and priority."""
    totals = aggregate(
        portfolio.work_orders,
        ["property_id", f"{truncate_to_month('opened_date')} as month", "priority"],
        *(
            f"count_if({condition}) as {name}"
            for name, condition in ORDER_COUNTS.items()
        ),
        "avg(datediff(closed_date, opened_date)) as mean_days_to_close",
        "sum(cost_usd) as cost_usd",
    )
    return totals.selectExpr(
        "property_id",
        "month",
        "priority",
        "open_orders",
        "resolved_orders",
        "sla_compliant_orders as compliant_orders",
        "missing_response_orders",
        f"{safe_divide('sla_compliant_orders', 'resolved_orders')} as sla_compliance_rate",
        f"{safe_divide('sla_compliant_orders', 'resolved_orders - missing_response_orders')} as rate_without_missing",
        "mean_days_to_close",
        "cost_usd",
    )


def reconstruct_backlog(portfolio: Portfolio) -> DataFrame:
    """Count the orders still open at month end per property and month, broken down by age."""
    open_months_expr = portfolio.period.months_ending_within(
        "opened_date", "date_sub(closed_date, 1)"
    )
    backlog = (
        portfolio.own_rows(WORK_ORDERS)
        .where("closed_date is null or closed_date > last_day(opened_date)")
        .selectExpr(
            "unit_id",
            "priority",
            "opened_date",
            f"explode({open_months_expr}) as month",
        )
        .selectExpr("*", "datediff(last_day(month), opened_date) as age")
    )
    totals = aggregate(
        portfolio.at_units(backlog, skewed_like=WORK_ORDERS),
        ["property_id", "month"],
        "count(*) as backlog_orders",
        "count_if(priority = 'CRITICAL') as critical_orders",
        "count_if(age > 30) as over_30_days",
        "count_if(age > 90) as over_90_days",
        "max(age) as oldest_age_days",
    )
    properties = portfolio.properties.select("property_id")
    return join_to_month_spine(
        properties,
        totals,
        "property_id",
        portfolio.period,
        nullable=["oldest_age_days"],
    )


def find_repeat_orders(portfolio: Portfolio, within_days: int = 7) -> DataFrame:
    """Return orders opened 1 to `within_days` days after another order for the same unit was closed.

    To avoid a self-join of the orders, a sliding window runs over each unit's daily closure counts, and the result is
    joined to the orders on unit and opened date.
    """
    required_columns = ["work_order_id", "unit_id", "opened_date", "closed_date"]
    orders = materialize(portfolio.own_rows(WORK_ORDERS).select(required_columns))
    events = orders.selectExpr(
        "unit_id",
        "stack(2, opened_date, null, closed_date, work_order_id) as (day, closed_id)",
    )
    daily_closures = aggregate(
        events.where("day is not null"),
        ["unit_id", "day"],
        "count(closed_id) as closures",
        "max(closed_id) as closed_id",
    )
    lookback_window = f"(partition by unit_id order by day range between {within_days} preceding and 1 preceding)"
    recent_closures = daily_closures.selectExpr(
        "unit_id",
        "day as opened_date",
        f"sum(closures) over {lookback_window} as recent_closures",
        f"last(closed_id, true) over {lookback_window} as previous_work_order_id",
        f"datediff(day, max(if(closures > 0, day, null)) over {lookback_window}) as days_since_closure",
    ).where("recent_closures > 0")
    repeat_orders = salted_lookup(
        orders, portfolio.at_units(recent_closures), ["unit_id", "opened_date"]
    )
    return repeat_orders.select("work_order_id", *recent_closures.columns)


def attribute_costs_to_leases(portfolio: Portfolio) -> DataFrame:
    """Compute each lease's earned rent and the cost of orders opened during it, for active units in the period."""
    period = portfolio.period
    month_ends = period.months_ending_within("start_date", "end_date")
    leases = (
        portfolio.own_rows(LEASES)
        .selectExpr(
            "unit_id",
            "lease_id",
            f"greatest(start_date, {period.first_day}) as day",
            f"least(end_date, {period.last_day}) as last_day",
            f"monthly_rent_usd * size({month_ends}) as earned_rent_usd",
        )
        .where("day <= last_day")
    )
    daily_orders = aggregate(
        portfolio.own_rows(WORK_ORDERS).where(period.contains("opened_date")),
        ["unit_id", "opened_date as day"],
        "count(*) as orders",
        "sum(cost_usd) as cost",
    )
    # As-of join: a unit's leases never overlap, so each day maps to the most recently started lease, unless it has
    # ended. Each window partition has at most two rows per day of the period.
    as_of_window = "(partition by unit_id order by day, lease_id nulls last rows unbounded preceding)"
    attributed = (
        leases.unionByName(daily_orders, allowMissingColumns=True)
        .selectExpr(
            "* except (lease_id, last_day)",
            f"last(lease_id, true) over {as_of_window} as lease_id",
            f"last(last_day, true) over {as_of_window} as last_day",
        )
        .where("day <= last_day")
    )
    totals = aggregate(
        attributed,
        ["unit_id", "lease_id"],
        "max(earned_rent_usd) as earned_rent_usd",
        "coalesce(sum(orders), 0) as order_count",
        "coalesce(sum(cost), 0) as maintenance_cost_usd",
    )
    active_unit_leases = portfolio.at_units(totals).where("active = 1")
    return active_unit_leases.selectExpr(
        "lease_id",
        "unit_id",
        "property_id",
        "earned_rent_usd",
        "order_count",
        "maintenance_cost_usd",
        f"{safe_divide('maintenance_cost_usd', 'earned_rent_usd')} as cost_to_rent",
    )


def estimate_response_percentiles(portfolio: Portfolio) -> DataFrame:
    """Estimate median and tail response times of resolved orders by city and priority, using mergeable sketches."""
    percentiles = aggregate(
        portfolio.work_orders.where(f"{IS_RESOLVED} and response_hours is not null"),
        ["city", "priority"],
        "count(*) as order_count",
        f"approx_percentile(response_hours, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) as hours",
    )
    return percentiles.selectExpr(
        "* except (hours)",
        f"{RESPONSE_LIMIT} as limit_hours",
        "hours[0] as p50_hours",
        "hours[1] as p90_hours",
        "hours[2] as p99_hours",
    )


def estimate_serviced_units(portfolio: Portfolio) -> DataFrame:
    """Count orders and estimate distinct units by city and month. Subtotals merge sketches to avoid a second scan."""
    city_month_sketches = aggregate(
        portfolio.work_orders,
        ["city", f"{truncate_to_month('opened_date')} as month"],
        "count(*) as orders",
        f"{build_distinct_sketch('unit_id')} as units",
    )
    return compute_subtotals(
        city_month_sketches,
        {"city": "city", "month": "month"},
        "sum(orders) as order_count",
        f"{estimate_distinct_count(merge_sketches('units'))} as approx_units",
    )


def find_frequent_units(
    raw_orders: DataFrame, min_share: float = FREQUENT_UNIT_SHARE
) -> DataFrame:
    """Return the unit ids that account for at least `min_share` of the raw orders with a non-blank unit id.

    Counts are exact. Partial aggregation runs before the shuffle, so hot keys are the cheapest to count.
    """
    unit_ids = raw_orders.selectExpr(f"{trim_whitespace('unit_id')} as unit_id").where(
        "unit_id <> ''"
    )
    counts = aggregate(unit_ids, ["unit_id"], "count(*) as approx_orders")
    total = aggregate(counts, [], "sum(approx_orders)").scalar()
    return counts.withColumn("total_orders", total).where(
        f"approx_orders >= {min_share} * total_orders"
    )


def sla_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, SLA compliance, days to close and cost by property, month opened and priority.

    `rate_without_missing` is the compliance rate excluding orders with no recorded response time.
    """
    return service_levels_by_priority(accepted_portfolio(spark, data_dir))


def work_order_backlog(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the count and age of orders still open at month end, per property and month.

    The curated table counts an order only in the month it was opened, which hides a growing backlog.
    """
    return reconstruct_backlog(accepted_portfolio(spark, data_dir, period))


def repeat_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders opened one to seven days after another order for the same unit was closed.

    These may indicate a failed repair. Each row references the most recently closed order in that window.
    """
    return find_repeat_orders(accepted_portfolio(spark, data_dir))


def lease_maintenance_cost(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each lease's earned rent and the cost of orders opened during it, for active units in the period.

    A high `cost_to_rent` indicates a lease whose rent barely covers its maintenance cost.
    """
    return attribute_costs_to_leases(accepted_portfolio(spark, data_dir, period))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 response hours by city and priority, with the applicable SLA limit.

    The compliance rate shows how often the limit is exceeded; these estimates show by how much.
    """
    return estimate_response_percentiles(accepted_portfolio(spark, data_dir))


def serviced_units_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and approximate distinct units by city and month, by city, by month and overall.

    This distinguishes many units with one order each from a few units with many orders.
    """
    return estimate_serviced_units(accepted_portfolio(spark, data_dir))


def frequent_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit ids that appear on at least 0.1% of raw work orders, with their counts.

    These ids are often placeholders for common areas or an unknown unit.
    """
    return find_frequent_units(read_table(spark, data_dir, WORK_ORDERS.raw_table))
