"""Reconcile the published lake table with the mart to detect stale data in the lake."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate, union_all
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.lake import lake_table_name, publish_to_lake
from rentfold.plans.mart.batches import apply_loads
from rentfold.plans.mart.load import load_mart, prepare_load
from rentfold.plans.mart.model import Mart
from rentfold.runtime import run_concurrently
from rentfold.sources.datasets import read_csv, write_csv
from rentfold.sources.files import write_json
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, TOTAL
from rentfold.sources.tables import read_table

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    f"month string, lake_rows bigint, mart_rows bigint, lake_energy_kwh {TOTAL}, mart_energy_kwh {TOTAL}, "
    f"difference_kwh {TOTAL}, unmatched_properties bigint, stale_properties bigint, status string"
)
_STATUS = """case
    when lake_rows = 0 then 'not_in_lake'
    when mart_rows = 0 then 'not_in_mart'
    when difference_kwh <> 0 or unmatched_properties + stale_properties > 0 then 'differs'
    else 'match'
end"""


@dataclass(frozen=True)
class LakeVerificationResult:
    """The months in the period that failed reconciliation, and the number of lake rows with a null or blank month."""

    failing_months: list[str]
    blank_month_rows: int

    @property
    def passed(self) -> bool:
        return not self.failing_months and not self.blank_month_rows


def compare_lake_with_mart(lake: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one comparison row per month present in the lake or the mart.

    Properties are compared individually so that offsetting errors cannot cancel out.
    """
    datasets = {"lake": lake, "mart": facts}
    combined = union_all(
        df.selectExpr(
            "trim(coalesce(string(month), '')) as month",
            "property_id",
            f"struct(energy_kwh) as {name}",
        )
        for name, df in datasets.items()
    )
    property_totals = aggregate(
        combined,
        ["month", "property_id"],
        *(f"count({name}) as {name}_rows" for name in datasets),
        *(f"sum({name}.energy_kwh) as {name}" for name in datasets),
    )
    is_matched = "lake_rows > 0 and mart_rows > 0"
    monthly_totals = aggregate(
        property_totals,
        ["month"],
        *(f"sum({name}_rows) as {name}_rows" for name in datasets),
        *(f"cast(sum({name}) as {TOTAL}) as {name}_energy_kwh" for name in datasets),
        f"cast(cast(sum(lake) as {TOTAL}) - cast(sum(mart) as {TOTAL}) as {TOTAL}) as difference_kwh",
        f"count_if(not ({is_matched})) as unmatched_properties",
        f"count_if({is_matched} and not cast(lake as {TOTAL}) <=> mart) as stale_properties",
    )
    return monthly_totals.selectExpr("*", f"{_STATUS} as status")


def read_lake_comparison(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the latest comparison. Lake rows with no month are grouped under the empty string."""
    return read_csv(spark, layout.lake_comparison, _COMPARISON_SCHEMA).fillna(
        "", ["month"]
    )


def verify_lake(
    spark: SparkSession, layout: Layout, table: str, period: Period = DEFAULT_PERIOD
) -> LakeVerificationResult:
    """Reconcile the registered lake `table` with the layout's mart, and write the comparison and result.

    Neither the lake table nor the mart is modified.
    """
    comparison = compare_lake_with_mart(
        spark.table(table), Mart(spark, layout.mart).table(FACTS)
    )
    # There is only one row per month, so the output fits in a single file.
    write_csv(
        comparison.repartition(1).sortWithinPartitions("month"), layout.lake_comparison
    )
    by_month = {row.month: row for row in read_lake_comparison(spark, layout).collect()}
    failing_months = [
        month
        for month in period.months
        if month not in by_month or by_month[month].status != "match"
    ]
    result = LakeVerificationResult(
        failing_months, by_month[""].lake_rows if "" in by_month else 0
    )
    if result.blank_month_rows:
        log.warning(
            "%d rows of table %s have no month.", result.blank_month_rows, table
        )
    write_json(spark, layout.lake_verdict, {"passed": result.passed, **asdict(result)})
    return result


def lake_mart_reconcile(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Load and publish, apply the staged loads to the mart only, and report by month where the lake is stale."""
    layout = prepare_load(spark, data_dir, period, out_dir)

    def load_and_apply() -> None:
        staged, properties = (
            read_table(spark, data_dir, name)
            for name in ("stage_property_month", DIM_PROPERTY.name)
        )
        apply_loads(staged, load_mart(spark, layout, period), properties)

    run_concurrently(
        spark,
        load_and_apply,
        partial(publish_to_lake, spark, layout, layout.lake, lake_table_name(layout)),
    )
    verify_lake(spark, layout, lake_table_name(layout), period)
    return read_lake_comparison(spark, layout)
