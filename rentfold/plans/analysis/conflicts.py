"""Analysis of double-booked units: overlap counts, first conflict dates and groups of conflicting leases."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.operators.intervals import with_overlap_counts, with_overlap_groups
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.snapshot import explode_month_ends
from rentfold.plans.portfolio import Extracts
from rentfold.runtime import materialize
from rentfold.sources.extracts import LEASES


def _lease_terms(extracts: Extracts) -> DataFrame:
    return materialize(extracts.sound(LEASES).drop("monthly_rent_usd"))


def count_lease_overlaps(extracts: Extracts) -> DataFrame:
    """Return the overlap count and first conflict date for each lease rejected as overlapping."""
    overlapping_df = with_overlap_counts(_lease_terms(extracts), "unit_id")
    return extracts.accepted.at_units(overlapping_df, skewed_like=LEASES).selectExpr(
        "lease_id",
        "unit_id",
        "partners as overlapping_leases",
        "first_shared_day as first_conflict_date",
    )


def group_lease_conflicts(extracts: Extracts) -> DataFrame:
    """Assign each lease rejected as overlapping to its transitive overlap group."""
    grouped_df = with_overlap_groups(_lease_terms(extracts), "unit_id", "lease_id")
    return extracts.accepted.at_units(grouped_df, skewed_like=LEASES).select(
        "lease_id", "unit_id", "group_id", "group_size", "group_start", "group_end"
    )


def find_month_end_conflicts(extracts: Extracts) -> DataFrame:
    """Find active units with multiple otherwise valid leases at month end, with their combined rent per month."""
    unit_months_df = aggregate(
        explode_month_ends(extracts.sound(LEASES), extracts.period),
        ["unit_id", "month"],
        "count(*) as lease_count",
        "sum(monthly_rent_usd) as claimed_rent_usd",
    )
    conflicts_df = extracts.accepted.at_units(
        unit_months_df.where("lease_count > 1")
    ).where("active = 1")
    return conflicts_df.select(
        "unit_id", "month", "property_id", "lease_count", "claimed_rent_usd"
    )


def lease_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap count and first conflict date for each lease rejected as overlapping.

    This helps distinguish a one-day overlap at handover from a unit with many concurrent leases.
    """
    return count_lease_overlaps(Extracts.from_tables(spark, data_dir))


def lease_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id, size and date range of the overlap group for each lease rejected as overlapping.

    Changing one lease's dates can affect every other lease in its group, so a lease manager resolves them together.
    """
    return group_lease_conflicts(Extracts.from_tables(spark, data_dir))


def month_end_lease_conflicts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report active units with two or more leases at month end, with their combined rent per month.

    These overlaps would have inflated occupancy and rent if validation had not rejected them.
    """
    return find_month_end_conflicts(Extracts.from_tables(spark, data_dir, period))
