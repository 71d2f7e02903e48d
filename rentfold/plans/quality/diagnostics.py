"""Quarantine diagnostics: root causes of rejections and their impact on the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.measures import truncate_to_month, safe_divide
from rentfold.functions.text import join_codes, split_codes
from rentfold.operators.frames import aggregate, union_all
from rentfold.operators.joins import join_to_month_spine
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.rules import UNKNOWN_PARENT
from rentfold.plans.quality.validation import weighted_validation_results
from rentfold.sources.extracts import (
    LEASES,
    METER_READINGS,
    PROPERTIES,
    UNIT_CHILDREN,
    UNITS,
    WORK_ORDERS,
    Source,
)

_AMOUNTS = {
    LEASES: "monthly_rent_usd",
    WORK_ORDERS: "cost_usd",
    METER_READINGS: "energy_kwh",
}


def reasons_by_id(validation_results: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's distinct reasons into one `reason_code`. The collected set is bounded by the number of rules."""
    reasons = validation_results.selectExpr(
        *keys, f"explode({split_codes('reason_code')}) as reason"
    )
    return aggregate(
        reasons, keys, f"{join_codes('collect_set(reason)')} as reason_code"
    )


def _trace_orphans(
    extracts: Extracts, parent: Source, children: Sequence[Source]
) -> DataFrame:
    def find_orphans(child: Source) -> DataFrame:
        orphans = extracts.judged(child).where("has_parent is null")
        return weighted_validation_results(
            orphans, f"'{child.name}' as source", "parent_id"
        )

    orphan_counts = aggregate(
        union_all(map(find_orphans, children)),
        ["source", "parent_id"],
        "sum(row_count) as rejected_rows",
        f"count_if(reason_code = '{UNKNOWN_PARENT[parent]}') as sole_reason_rows",
    )
    # An orphan's parent has no accepted row, so it always has a reason code if it exists in the extract.
    parent_reasons = reasons_by_id(
        weighted_validation_results(extracts.judged(parent), "record_id as parent_id"),
        "parent_id",
    )
    return orphan_counts.join(
        parent_reasons.where("parent_id <> ''"), "parent_id", "left"
    ).selectExpr(
        "source",
        "parent_id",
        "case when parent_id = '' then 'blank' when reason_code is null then 'absent' else 'rejected' end as cause",
        "reason_code as parent_reasons",
        "rejected_rows",
        "sole_reason_rows",
    )


def trace_rejections(extracts: Extracts) -> DataFrame:
    """Count orphan rows per source and parent id, and classify the parent as blank, absent or rejected."""
    return _trace_orphans(extracts, PROPERTIES, [UNITS]).union(
        _trace_orphans(extracts, UNITS, UNIT_CHILDREN)
    )


def measure_withheld_amounts(extracts: Extracts) -> DataFrame:
    """Total the accepted and quarantined rows and amounts per property and source.

    Exact duplicates and rows that reference unknown units are excluded.
    """
    rows = union_all(
        extracts.judged(source)
        .where("has_parent")
        .selectExpr(
            "property_id",
            f"'{source.name}' as source",
            "reason_code is null as accepted",
            f"greatest({amount_column}, 0D) as amount",
        )
        for source, amount_column in _AMOUNTS.items()
    )
    totals = aggregate(
        rows,
        ["property_id", "source"],
        "count_if(accepted) as accepted_rows",
        "count_if(not accepted) as quarantined_rows",
        "sum(if(accepted, amount, 0)) as accepted_amount",
        "sum(if(accepted, 0, amount)) as withheld_amount",
    )
    return totals.selectExpr(
        "*",
        f"{safe_divide('withheld_amount', 'accepted_amount + withheld_amount')} as withheld_share",
    )


def measure_reading_coverage(extracts: Extracts) -> DataFrame:
    """Count units with an accepted reading, only rejected readings, or no readings, per property and month."""
    portfolio = extracts.accepted
    period = extracts.period
    readings = extracts.judged(METER_READINGS).where(
        f"has_parent and {period.contains('reading_month')}"
    )
    # Accepted readings are already unique per unit and month, so only rejected ones need grouping by unit.
    unit_months = aggregate(
        readings,
        [
            "property_id",
            "if(reason_code is null, null, unit_id) as rejected",
            f"{truncate_to_month('reading_month')} as month",
        ],
        "count_if(reason_code is null) as metered_units",
        "sum(if(reason_code is null, floor_area_sqm, null)) as metered_area",
    )
    monthly_coverage = aggregate(
        unit_months,
        ["property_id", "month"],
        "sum(metered_units) as metered_units",
        "count(rejected) as quarantined_units",
        "sum(metered_area) as metered_area",
    )
    return join_to_month_spine(
        portfolio.property_sizes, monthly_coverage, "property_id", period
    ).selectExpr(
        "property_id",
        "month",
        "all_units as expected_units",
        "metered_units",
        "quarantined_units",
        "all_units - metered_units - quarantined_units as silent_units",
        f"{safe_divide('metered_area', 'floor_area_sqm')} as area_coverage",
    )


def rejection_cascade(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report, per source and unknown parent id, whether the parent is blank, absent or itself rejected.

    `sole_reason_rows` counts rows that fail no other rule, so they only need the parent to be fixed.
    """
    return trace_rejections(Extracts.from_tables(spark, data_dir, period))


def quarantine_impact(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the accepted and quarantined rent, repair cost or energy per property and source.

    A high `withheld_share` indicates that the property's reported metrics are understated.
    """
    return measure_withheld_amounts(Extracts.from_tables(spark, data_dir, period))


def meter_reading_coverage(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count units with an accepted reading, only rejected readings, or no readings, per property and month.

    The curated table shows no energy for units without an accepted reading, which could be mistaken for savings.
    """
    return measure_reading_coverage(Extracts.from_tables(spark, data_dir, period))
