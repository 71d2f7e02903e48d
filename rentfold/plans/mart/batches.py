"""Validate staged fact loads as whole batches, apply the valid ones and audit their restatements."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import RATES
from rentfold.functions.text import build_code_list
from rentfold.operators.constraints import (
    breaks,
    flag_violations,
    build_violation_report,
    count_violations_per_key,
)
from rentfold.operators.frames import aggregate, sum_exprs
from rentfold.operators.joins import salted_lookup
from rentfold.operators.ordered import with_range_blocks, with_previous_value
from rentfold.plans.mart.model import Mart
from rentfold.runtime import materialize
from rentfold.sources.datasets import distinct_months
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import (
    DIM_PROPERTY,
    FACT_MEASURES,
    FACTS,
    STAGED_FACTS,
)
from rentfold.sources.tables import read_table

LOAD_LOG = "load_log"

_BOUNDED_RATES = (RATES["occupancy_rate"], RATES["sla_compliance_rate"])
_HAS_BAD_RATE = " or ".join(
    f"({denom} > 0 and {numer} not between 0 and {denom})"
    for numer, denom in _BOUNDED_RATES
)
_KEY_AGGREGATES = (
    "count(*) as key_rows",
    f"count_if({_HAS_BAD_RATE}) as bad_rate_rows",
)
_LOAD_AGGREGATES = (
    "sum(key_rows) as row_count",
    "count(property_id, month) as distinct_keys",
    "count(distinct property_id) * count(distinct month) as expected_rows",
    "sum(bad_rate_rows) as bad_rate_rows",
)
_PRECHECK_FAILURE_CONDITIONS = {
    "repeated_or_lost_keys": "row_count <> distinct_keys",
    "incomplete": "distinct_keys <> expected_rows",
    "rate_out_of_range": "bad_rate_rows > 0",
}


def precheck_loads(staged: DataFrame) -> DataFrame:
    """Check that each load has exactly one row per property and month, with all rates in range."""
    load_stats = aggregate(
        aggregate(staged, ["load_id", *FACTS.key], *_KEY_AGGREGATES),
        ["load_id"],
        *_LOAD_AGGREGATES,
    )
    return load_stats.selectExpr(
        "*", f"not ({' or '.join(_PRECHECK_FAILURE_CONDITIONS.values())}) as passed"
    )


def validate_loads(staged: DataFrame, properties: DataFrame) -> DataFrame:
    """Return each load's failed prechecks and violated constraints as `refusal_causes`, which is null if valid."""
    flagged = flag_violations(staged, STAGED_FACTS, {DIM_PROPERTY: properties})
    key_stats = count_violations_per_key(
        flagged, STAGED_FACTS, ["load_id"], *_KEY_AGGREGATES
    )
    load_stats = aggregate(
        key_stats,
        ["load_id"],
        *_LOAD_AGGREGATES,
        *sum_exprs(map(breaks, STAGED_FACTS.constraints)),
    )
    conditions = {
        **_PRECHECK_FAILURE_CONDITIONS,
        **{name: f"{breaks(name)} > 0" for name in STAGED_FACTS.constraints},
    }
    return load_stats.selectExpr(
        "load_id", "row_count", f"{build_code_list(conditions)} as refusal_causes"
    )


def cast_to_mart_types(valid_rows: DataFrame) -> DataFrame:
    """Cast staged rows to the mart's column types. The rows must already satisfy all constraints."""
    return valid_rows.selectExpr(*FACTS.casts, "load_id as last_load_id")


def _valid_load_ids(check_results: DataFrame) -> DataFrame:
    return check_results.where("refusal_causes is null").select("load_id")


def apply_loads(
    staged: DataFrame, mart: Mart, properties: DataFrame | None = None
) -> None:
    """Apply pending valid loads and log all validation results in a single commit.

    A load may only reference the given `properties`, which default to the mart's. Rejected loads are revalidated on
    the next run, since the properties they reference may have arrived by then.
    """
    if LOAD_LOG in mart:
        staged = salted_lookup(
            staged, _valid_load_ids(mart.read(LOAD_LOG)), ["load_id"], "left_anti"
        )
    check_results = materialize(
        validate_loads(
            staged, mart.table(DIM_PROPERTY) if properties is None else properties
        )
    )
    updates = cast_to_mart_types(
        salted_lookup(staged, _valid_load_ids(check_results), ["load_id"])
    )
    months = distinct_months(updates)
    mart.commit(
        *mart.fact_changes(mart.facts_with_loads(updates, months), months),
        mart.upsert(LOAD_LOG, check_results, ["load_id"]),
    )


def audit_restatements(
    staged: DataFrame, properties: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare each row of the valid loads with its previous version, from an earlier load or else the stored facts."""
    # A key has at most one row per valid load, so grouping loads into blocks bounds the rows a task sorts per key.
    valid_loads = with_range_blocks(
        _valid_load_ids(validate_loads(staged, properties)), "load_id"
    )
    measures = f"struct({', '.join(FACT_MEASURES)}) as figures"
    versions = (
        salted_lookup(staged, valid_loads, ["load_id"])
        .selectExpr("load_id", "block", *FACTS.casts)
        .selectExpr("load_id", "block", *FACTS.key, measures)
    )
    action = "case when previous is null then 'inserted' when previous = figures then 'unchanged' else 'updated' end"
    return with_previous_value(
        versions,
        facts.selectExpr(*FACTS.key, measures),
        FACTS.key,
        "load_id",
        "figures",
    ).selectExpr(
        "load_id",
        *FACTS.key,
        f"{action} as load_action",
        "figures.occupied_units",
        "previous.occupied_units as previous_occupied_units",
        "figures.earned_monthly_rent_usd",
        "previous.earned_monthly_rent_usd as previous_rent_usd",
        "figures.energy_kwh",
        "previous.energy_kwh as previous_energy_kwh",
    )


def staged_load_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged load has one row per property and month, with all rates in range.

    A failure indicates rows were dropped or duplicated upstream, and the load is never applied.
    """
    return precheck_loads(read_table(spark, data_dir, "stage_property_month"))


def fact_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violating rows for each staged load and fact table constraint.

    Unlike a database, which stops at the first violation, this reports them all so a load can be fixed in one pass.
    """
    parents = {DIM_PROPERTY: read_table(spark, data_dir, DIM_PROPERTY.name)}
    return build_violation_report(
        read_table(spark, data_dir, "stage_property_month"),
        STAGED_FACTS,
        parents,
        ["load_id"],
    )


def staged_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged load as a dry run, reporting all rejection reasons without modifying the mart."""
    staged = read_table(spark, data_dir, "stage_property_month")
    return validate_loads(staged, read_table(spark, data_dir, DIM_PROPERTY.name))


def fact_batch_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the valid staged loads into a copy of the mart, and return its facts with their `last_load_id`.

    One invalid row rejects its entire load. When loads share a key, the highest `load_id` takes precedence.
    """
    mart = Mart.copy_of(spark, data_dir, Layout.for_job(spark, "mart", out_dir))
    apply_loads(read_table(spark, data_dir, "stage_property_month"), mart)
    return mart.tracked_facts()


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the valid staged loads with the occupancy, rent and energy values it replaces.

    Use this to trace why a previously reported value changed and which load changed it.
    """
    table_names = ("stage_property_month", DIM_PROPERTY.name, FACTS.name)
    return audit_restatements(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
