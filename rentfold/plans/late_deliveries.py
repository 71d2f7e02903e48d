"""Propagate deliveries that arrived after period close to the curated table, mart, lake and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate, sum_exprs
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.lake import lake_table_name, publish_to_lake
from rentfold.plans.curated.refresh import CuratedRefresh
from rentfold.plans.mart.exports import export_reports
from rentfold.plans.mart.load import load_mart
from rentfold.plans.mart.model import Mart
from rentfold.plans.portfolio import Extracts
from rentfold.runtime import materialize_with_stats, new_run_id, run_concurrently
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, TOTAL
from rentfold.sources.run_lock import RunLock
from rentfold.sources.tables import read_table

FACTS_AT_CLOSE = "facts_at_close"

# Maps each tracked measure to the name and SQL type of its delta column.
_CHANGES = {
    "earned_monthly_rent_usd": ("rent_change_usd", TOTAL),
    "resolved_orders": ("resolved_change", "bigint"),
    "energy_kwh": ("energy_change_kwh", TOTAL),
}


def publish_late_deliveries(
    extracts: Extracts, files: DataFrame, layout: Layout, lake_table: str
) -> Mart:
    """Load and publish the extracts if needed, then do the same for the deliveries in `files` and re-export reports.

    The mart stores a snapshot of the facts from before any late delivery, so a rerun reports the same changes.
    """
    spark = files.sparkSession
    period = extracts.period

    def load_and_publish() -> Mart:
        publish = partial(publish_to_lake, spark, layout, layout.lake, lake_table)
        return run_concurrently(
            spark, partial(load_mart, spark, layout, period), publish
        )[0]

    with RunLock(spark, layout.runs, new_run_id(), period.months):
        refresh = CuratedRefresh(spark, extracts, layout)
        if FACTS_AT_CLOSE not in Mart(spark, layout.mart):
            refresh.start()
            mart = load_and_publish()
            facts_at_close = (
                mart.table(FACTS)
                .where(period.contains("month"))
                .select(*FACTS.key, *_CHANGES)
            )
            mart.commit(mart.replace(FACTS_AT_CLOSE, facts_at_close))
        refresh.take_in(files)
        mart = load_and_publish()
        # Every report scans the facts, so materialize the period to avoid filtering the full history each time.
        facts = materialize_with_stats(
            mart.table(FACTS).where(period.contains("month"))
        )
        export_reports(facts, mart.table(DIM_PROPERTY), layout, period)
        # The export points the dashboard view at this period's facts, so re-register it to cover all months.
        mart.register_views()
    return mart


def changes_since_close(
    mart: Mart, lake: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return property counts, rent, resolved orders and energy by month and current city, with changes since close."""
    baseline = mart.read(FACTS_AT_CLOSE).selectExpr(
        *FACTS.key, f"struct({', '.join(_CHANGES)}) as before"
    )
    lake_keys = lake.selectExpr(
        "property_id", "try_cast(month as date) as month", "true as in_lake"
    )
    facts = mart.table(FACTS).where(period.contains("month"))
    comparison = facts.join(baseline, list(FACTS.key), "left").join(
        lake_keys, list(FACTS.key), "left"
    )
    return aggregate(
        comparison.join(mart.table(DIM_PROPERTY), "property_id"),
        ["month", "city"],
        "count(*) as property_count",
        "count_if(before is null) as new_properties",
        "count(in_lake) as lake_properties",
        *sum_exprs(_CHANGES),
        *(
            f"cast(sum({measure}) - coalesce(sum(before.{measure}), 0) as {sql_type}) as {delta_column}"
            for measure, (delta_column, sql_type) in _CHANGES.items()
        ),
    )


def late_delivery_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply late deliveries to a copy of the mart and its lake, and return the changes by city and month."""
    layout = Layout.for_job(spark, "late", out_dir)
    Mart.copy_of(spark, data_dir, layout)
    extracts = Extracts.from_tables(spark, data_dir, period)
    files = read_table(spark, data_dir, "extract_files")
    mart = publish_late_deliveries(extracts, files, layout, lake_table_name(layout))
    return changes_since_close(mart, spark.table(lake_table_name(layout)), period)
