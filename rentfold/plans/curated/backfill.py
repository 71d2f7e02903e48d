"""Backfill multiple years of month-end occupancy and rent."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import row_rate
from rentfold.operators.frames import aggregate, to_schema_string, sum_exprs, union_all
from rentfold.period import Period
from rentfold.plans.curated.kpis import KPI_TYPES
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.sources.datasets import write_months
from rentfold.sources.layout import Layout

DEFAULT_HISTORY = Period.of("2021-01", "2026-06")

_MEASURES = ["total_units", "occupied_units", "earned_monthly_rent_usd"]
_COLUMNS = ["property_id", "month", *_MEASURES, "occupancy_rate"]


def build_occupancy_history(portfolio: Portfolio, period: Period) -> DataFrame:
    """Return one row per property and month of `period`, based on the current snapshot of units.

    A lease can cover dozens of month ends, so leases are pre-aggregated by property and month range, and the ranges
    are exploded only after the last shuffle. The length of the period bounds the number of ranges per property.
    """
    leases = portfolio.leases.where("active = 1").selectExpr(
        "property_id",
        f"{period.months_before('start_date')} as span_start",
        f"{period.months_before('date_add(end_date, 1)')} as span_stop",
        "1 as occupied_units",
        "monthly_rent_usd as earned_monthly_rent_usd",
    )
    occupied_spans = aggregate(
        leases, ["property_id", "span_start", "span_stop"], *sum_exprs(_MEASURES[1:])
    )
    capacity_spans = portfolio.property_sizes.selectExpr(
        "property_id", "0 as span_start", f"{len(period)} as span_stop", "total_units"
    )
    monthly_rows = (
        union_all([occupied_spans, capacity_spans])
        .repartition("property_id")
        .selectExpr(
            "*", f"explode({period.month_slice('span_start', 'span_stop')}) as month"
        )
    )
    totals = aggregate(
        monthly_rows, ["property_id", "month"], *sum_exprs(_MEASURES)
    ).fillna(0, _MEASURES)
    return totals.selectExpr("*", f"{row_rate('occupancy_rate')} as occupancy_rate")


def backfill_occupancy(
    portfolio: Portfolio, layout: Layout, period: Period = DEFAULT_HISTORY
) -> None:
    """Overwrite only the month partitions in `period`, so reruns and restarts never duplicate rows."""
    write_months(
        build_occupancy_history(portfolio, period),
        layout.occupancy_history,
        keep_other_months=True,
    )


def read_occupancy_history(spark: SparkSession, layout: Layout) -> DataFrame:
    schema = to_schema_string({column: KPI_TYPES[column] for column in _COLUMNS})
    return (
        spark.read.schema(schema)
        .parquet(layout.occupancy_history)
        .selectExpr(*_COLUMNS)
    )


def occupancy_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_HISTORY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill monthly occupancy and rent per property and return the stored history.

    Lease data goes back further than the mart. Units have no history, so the current snapshot is used for every month.
    """
    layout = Layout.for_job(spark, "backfill", out_dir)
    backfill_occupancy(accepted_portfolio(spark, data_dir), layout, period)
    return read_occupancy_history(spark, layout)
