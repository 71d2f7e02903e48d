"""SLA and energy metrics, updated incrementally from streams of work orders and meter readings."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import ORDER_COUNTS, safe_divide, row_rate
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Portfolio, accepted_portfolio
from rentfold.runtime import materialize
from rentfold.sources.extracts import METER_READINGS, WORK_ORDERS
from rentfold.sources.layout import Layout
from rentfold.sources.store import RowFilter, TableStore
from rentfold.sources.tables import stream_table
from rentfold.streaming.running_totals import RunningTotals

# Adding and later subtracting a double leaves a rounding error that depends on batch order. Energy is therefore summed
# as a decimal, and only the remainder that the decimal cannot represent (normally zero) is summed as a double.
_EXACT_ENERGY = "coalesce(try_cast(energy_kwh as decimal(28,10)), 0)"
_ENERGY_PARTS = {
    "exact_kwh": _EXACT_ENERGY,
    "remainder_kwh": f"energy_kwh - double({_EXACT_ENERGY})",
}


def build_sla_totals(store: TableStore) -> RunningTotals:
    """Build running order counts and SLA compliance per property and month opened."""

    def add_compliance_rate(totals: DataFrame, _: RowFilter) -> DataFrame:
        return totals.selectExpr(
            "*",
            f"{safe_divide('sla_compliant_orders', 'resolved_orders')} as sla_compliance_rate",
        )

    count_exprs = {
        name: f"int({condition})" for name, condition in ORDER_COUNTS.items()
    }
    return RunningTotals(
        WORK_ORDERS, "opened_date", count_exprs, store, add_compliance_rate
    )


def build_energy_totals(store: TableStore, portfolio: Portfolio) -> RunningTotals:
    """Build running energy totals per property and month, with intensity based on the floor area of all its units."""
    areas = materialize(
        portfolio.property_sizes.select("property_id", "floor_area_sqm")
    )

    def add_energy_intensity(totals: DataFrame, key_filter: RowFilter) -> DataFrame:
        totals_with_area = totals.join(key_filter(areas), "property_id")
        energy = totals_with_area.selectExpr(
            "*", "double(exact_kwh) + remainder_kwh as energy_kwh"
        )
        return energy.selectExpr(
            "*", f"{row_rate('energy_intensity_kwh_sqm')} as energy_intensity_kwh_sqm"
        )

    return RunningTotals(
        METER_READINGS, "reading_month", _ENERGY_PARTS, store, add_energy_intensity
    )


def work_order_sla_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw work orders and maintain order counts and SLA compliance per property and month opened.

    Validation matches the batch pipeline, so a counted row is retracted if a later row conflicts with it.
    """
    store = TableStore(
        spark, Layout.for_job(spark, "streams", out_dir).stream("service_levels")
    )
    sla_totals = build_sla_totals(store)
    sla_totals.follow(
        stream_table(spark, data_dir, WORK_ORDERS.raw_table),
        accepted_portfolio(spark, data_dir),
    )
    return sla_totals.totals().drop("row_count")


def meter_energy_stream(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Stream raw meter readings and maintain energy use and intensity per property and month.

    A counted reading is retracted if a later reading has the same id, or the same unit and month.
    """
    portfolio = accepted_portfolio(spark, data_dir, period)
    energy_totals = build_energy_totals(
        TableStore(spark, Layout.for_job(spark, "streams", out_dir).stream("energy")),
        portfolio,
    )
    energy_totals.follow(
        stream_table(spark, data_dir, METER_READINGS.raw_table), portfolio
    )
    return energy_totals.totals().selectExpr(
        "property_id",
        "month",
        "row_count as reading_count",
        "energy_kwh",
        "energy_intensity_kwh_sqm",
    )
