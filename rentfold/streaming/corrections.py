"""Stream row-level fact corrections into the mart and incrementally update its materialized dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentfold.functions.measures import RATES, row_rates
from rentfold.functions.text import build_code_list
from rentfold.operators.constraints import breaks, flag_violations
from rentfold.operators.frames import aggregate
from rentfold.operators.merge import greatest_per_key
from rentfold.plans.mart.batches import cast_to_mart_types
from rentfold.plans.mart.model import Mart
from rentfold.plans.mart.reports import DASHBOARD_MEASURES
from rentfold.runtime import Scratch
from rentfold.sources.datasets import distinct_months
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS, STAGED_FACTS, TOTAL
from rentfold.sources.store import Change
from rentfold.sources.tables import stream_table
from rentfold.streaming.runner import apply_stream, build_key_filter

DASHBOARD = "dashboard"
REJECTED_CORRECTIONS = "rejected_corrections"

# The sums use exact types, so deltas can be applied without drift. `known_areas` distinguishes a null area from zero.
_SUMS = {
    **{
        name: "bigint" if FACTS.types[name] == "int" else TOTAL
        for name in DASHBOARD_MEASURES
        if name not in RATES
    },
    "known_areas": "bigint",
}


def _signed_measures(facts: DataFrame, sign: str = "+") -> DataFrame:
    measures = facts.selectExpr("*", "int(floor_area_sqm is not null) as known_areas")
    return measures.selectExpr(
        "month",
        *(f"{sign}cast({name} as {dtype}) as {name}" for name, dtype in _SUMS.items()),
    )


def _apply_dashboard_deltas(
    mart: Mart, old_facts: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Return the dashboard after replacing `old_facts` with `new_facts`.

    Totals are fully recomputed only if the dashboard is missing or another job has changed the facts.
    """
    if DASHBOARD in mart and (
        FACTS.name not in mart
        or mart.last_change(DASHBOARD) >= mart.last_change(FACTS.name)
    ):
        baseline = mart.read(DASHBOARD).select("month", *_SUMS)
    else:
        baseline = _signed_measures(mart.table(FACTS))
    terms = baseline.union(_signed_measures(new_facts)).union(
        _signed_measures(old_facts, "-")
    )
    totals = aggregate(
        terms,
        ["month"],
        *(f"cast(sum({name}) as {dtype}) as {name}" for name, dtype in _SUMS.items()),
    )
    area_expr = "if(known_areas > 0, floor_area_sqm, null) as floor_area_sqm"
    return totals.selectExpr("* except (floor_area_sqm)", area_expr).selectExpr(
        "*", *row_rates()
    )


def apply_corrections(
    staged: DataFrame, mart: Mart, interval: str | None = None
) -> StreamingQuery:
    """Validate each staged row independently, upsert the valid facts and apply their deltas to the dashboard."""

    def build_changes(batch: DataFrame, scratch: Scratch) -> list[Change]:
        key_filter = build_key_filter(batch, DIM_PROPERTY.key, scratch)
        violations_expr = build_code_list(
            {name: breaks(name) for name in STAGED_FACTS.row_constraints}
        )
        flagged_df = flag_violations(
            batch, STAGED_FACTS, {DIM_PROPERTY: key_filter(mart.table(DIM_PROPERTY))}
        )
        checked_df = scratch.table(
            flagged_df.selectExpr(
                *batch.columns, f"{violations_expr} as broken_constraints"
            )
        )
        valid_df = cast_to_mart_types(checked_df.where("broken_constraints is null"))
        months = distinct_months(valid_df)
        batch_keys = valid_df.select(*FACTS.key).distinct()
        old_facts = scratch.table(
            mart.tracked_facts(months, key_filter).join(
                batch_keys, list(FACTS.key), "left_semi"
            )
        )
        new_facts = scratch.table(
            greatest_per_key(
                valid_df.unionByName(old_facts), FACTS.key, ["last_load_id"]
            )
        )
        return [
            *mart.corrections(new_facts, months),
            mart.replace(
                DASHBOARD, _apply_dashboard_deltas(mart, old_facts, new_facts)
            ),
            mart.append(
                REJECTED_CORRECTIONS, checked_df.where("broken_constraints is not null")
            ),
        ]

    return apply_stream(staged, "corrections", mart, build_changes, interval)


def dashboard_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream staged fact rows into a copy of the mart and return its materialized dashboard for all months.

    Each row is validated independently and rejected if it violates a constraint. For each key, the row with the
    highest `load_id` is kept.
    """
    mart = Mart.copy_of(spark, data_dir, Layout.for_job(spark, "streams", out_dir))
    apply_corrections(stream_table(spark, data_dir, "stage_property_month"), mart)
    return mart.read(DASHBOARD).select("month", *DASHBOARD_MEASURES)
