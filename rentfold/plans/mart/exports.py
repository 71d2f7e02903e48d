"""CSV exports of the five business reports and the mart's declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate, create_literal_df, union_all
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.mart import reports
from rentfold.runtime import run_concurrently
from rentfold.sources.datasets import read_csv, write_csv
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, MART_TABLES
from rentfold.sources.tables import read_table


def declared_constraints(spark: SparkSession) -> DataFrame:
    """List all constraints that loads are validated against."""
    constraint_rows = [
        {
            "table_name": table.name,
            "constraint_name": name,
            "constraint_type": constraint_type,
        }
        for table in MART_TABLES
        for name, constraint_type in table.constraints.items()
    ]
    return create_literal_df(spark, constraint_rows)


def _export(
    layout: Layout, export_name: str, report: str, rows: DataFrame
) -> DataFrame:
    write_csv(rows, layout.export(export_name))
    written = read_csv(rows.sparkSession, layout.export(export_name), rows.schema)
    labels = {
        "export_name": export_name,
        "report": report,
        "header": ",".join(written.columns),
    }
    return aggregate(
        written,
        [],
        *(f"'{value}' as {name}" for name, value in labels.items()),
        "count(*) as row_count",
    )


def export_reports(
    facts: DataFrame,
    properties: DataFrame,
    layout: Layout,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Overwrite the `query_1` to `query_5` and `constraints` exports, and return each report's header and row count."""
    spark = facts.sparkSession
    report_dfs = {
        "occupancy_ranking": reports.rank_by_occupancy(facts, properties, period),
        "rent_by_city": reports.total_rent_by_city(facts, properties, period),
        "sla_by_property": reports.service_levels(facts, period),
        "energy_above_portfolio": reports.above_portfolio_intensity(facts, period),
        "portfolio_dashboard": reports.period_dashboard(facts, period),
    }
    writes = [
        partial(_export, layout, f"query_{number}", *item)
        for number, item in enumerate(report_dfs.items(), 1)
    ]
    write_constraints = partial(
        write_csv, declared_constraints(spark), layout.export("constraints")
    )
    *summaries, _ = run_concurrently(spark, *writes, write_constraints)
    return union_all(summaries)


def report_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the stored mart's five reports and its constraint list as CSV."""
    facts = read_table(spark, data_dir, FACTS.name)
    properties = read_table(spark, data_dir, DIM_PROPERTY.name)
    return export_reports(
        facts, properties, Layout.for_job(spark, "exports", out_dir), period
    )
