"""Row-level validation results and row counts per quality rule."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.text import split_codes
from rentfold.operators.frames import aggregate, create_literal_df, union_all
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.rules import MISSING_RESPONSE_RETAINED
from rentfold.plans.quality.validation import (
    expand_validation_results,
    weighted_validation_results,
)
from rentfold.sources.extracts import (
    LEASES,
    METER_READINGS,
    PROPERTIES,
    SOURCES,
    UNITS,
    WORK_ORDERS,
    Source,
)


def count_reasons(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the `row_count` for each individual `reason`.

    For work orders, the count of accepted rows without a response time is always included, even if it is zero.
    """
    if source is WORK_ORDERS:
        reason_expr = f"coalesce(reason_code, if(response_hours is null, '{MISSING_RESPONSE_RETAINED}', null))"
        results_df = weighted_validation_results(
            validated_df.selectExpr(
                "copies", "copy_reason_code", f"{reason_expr} as reason_code"
            )
        )
        zero_count_df = create_literal_df(
            validated_df.sparkSession,
            [{"reason_code": MISSING_RESPONSE_RETAINED, "row_count": 0}],
        )
        results_df = results_df.unionByName(zero_count_df)
    else:
        results_df = weighted_validation_results(validated_df)
    reasons_df = results_df.selectExpr(
        f"explode({split_codes('reason_code')}) as reason", "row_count"
    )
    return aggregate(
        reasons_df,
        [f"'{source.name}' as source", "reason"],
        "sum(row_count) as row_count",
    )


def _validate(
    spark: SparkSession, data_dir: str, source: Source, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    extracts = Extracts.from_tables(spark, data_dir, period)
    return expand_validation_results(
        extracts.verdicts(source), has_hot_copies=bool(extracts.hot_keys(source).ids)
    )


def validate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejection reasons to each raw property: duplicates, key conflicts, and a missing id, name or city."""
    return _validate(spark, data_dir, PROPERTIES)


def validate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejection reasons to each raw unit. Units of a rejected property are also rejected."""
    return _validate(spark, data_dir, UNITS)


def validate_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejection reasons to each raw lease, including overlaps with other leases of the same unit."""
    return _validate(spark, data_dir, LEASES)


def validate_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejection reasons to each raw work order, including a status inconsistent with its dates."""
    return _validate(spark, data_dir, WORK_ORDERS)


def validate_meter_readings(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Add rejection reasons to each raw meter reading, including multiple readings for the same unit and month."""
    return _validate(spark, data_dir, METER_READINGS, period)


def quality_rule_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count rows by source and reason, to help prioritize data quality fixes.

    A row with several reasons counts under each. Accepted orders without a response time are counted as well.
    """
    extracts = Extracts.from_tables(spark, data_dir, period)
    return union_all(
        count_reasons(extracts.verdicts(source), source) for source in SOURCES
    )
