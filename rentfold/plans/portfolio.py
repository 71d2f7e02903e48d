"""Access to the five sources, as raw rows with validation results or as accepted rows joined to their parents."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rentfold.operators.frames import aggregate
from rentfold.operators.intervals import drop_overlapping_intervals
from rentfold.operators.joins import HotKeys, hot_keys, lookup
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.quality.validation import (
    distinct_rows,
    filter_by_row_rules,
    find_hot_raw_keys,
    validate_rows,
    split_suspect_rows,
    filter_valid_unique_rows,
)
from rentfold.runtime import materialize, materialize_with_stats, tasks_for
from rentfold.sources.extracts import (
    LEASES,
    METER_READINGS,
    PROPERTIES,
    UNITS,
    WORK_ORDERS,
    Source,
)
from rentfold.sources.layout import Layout
from rentfold.sources.staging import read_staging
from rentfold.sources.tables import read_table

RowsBySource = Callable[[Source], DataFrame]


def _prepare_hash_join(parents: DataFrame, tasks: int) -> DataFrame:
    """Hint `parents` as the build side of a shuffle hash join if `tasks` is nonzero, to avoid sorting child rows."""
    return parents.hint("shuffle_hash") if tasks else parents


class Portfolio:
    """Accepted, typed rows enriched with parent columns.

    Units include their city. Child rows of a unit include its property, city, floor area and active flag.

    `own_rows` may still contain orphan rows whose parent was not accepted. The parent joins drop them, so no separate
    existence check is needed. Sources are read lazily. Hot parent keys are detected by sampling `own_rows`. If those
    rows are expensive to compute, supply the hot keys through `hot_parents` and the task count per source through
    `tasks`.
    """

    def __init__(
        self,
        own_rows: RowsBySource,
        period: Period = DEFAULT_PERIOD,
        hot_parents: Callable[[Source], HotKeys] | None = None,
        tasks: Callable[[Source], int] | None = None,
    ):
        self.own_rows = cache(own_rows)
        self.hot_parents = hot_parents or cache(
            lambda source: hot_keys(self.own_rows(source), [source.parent.key])
        )
        self.tasks = tasks or cache(lambda source: tasks_for(self.own_rows(source)))
        self.period = period

    @cached_property
    def properties(self) -> DataFrame:
        return self.own_rows(PROPERTIES)

    @cached_property
    def units(self) -> DataFrame:
        cities = self.properties.select("property_id", "city")
        hot = self.hot_parents(UNITS)
        tasks = self.lookup_tasks(PROPERTIES, self.tasks(UNITS))
        return lookup(
            self.own_rows(UNITS),
            _prepare_hash_join(cities, tasks),
            ["property_id"],
            hot=hot,
            tasks=tasks,
        )

    @cached_property
    def active_units(self) -> DataFrame:
        return self.units.where("active = 1")

    @cached_property
    def property_sizes(self) -> DataFrame:
        """Unit counts and floor area per property.

        `all_units` counts every unit and `total_units` only active ones. `floor_area_sqm` covers all units and is null
        for a property with none.
        """
        sizes = aggregate(
            self.own_rows(UNITS),
            ["property_id"],
            "count(*) as all_units",
            "count_if(active = 1) as total_units",
            "sum(floor_area_sqm) as floor_area_sqm",
        )
        properties = self.properties.select("property_id")
        return properties.join(sizes, "property_id", "left").fillna(
            0, ["all_units", "total_units"]
        )

    @cached_property
    def leases(self) -> DataFrame:
        return self.at_units(self.own_rows(LEASES), tasks=self.tasks(LEASES))

    @cached_property
    def work_orders(self) -> DataFrame:
        return self.at_units(
            self.own_rows(WORK_ORDERS),
            skewed_like=WORK_ORDERS,
            tasks=self.tasks(WORK_ORDERS),
        )

    @cached_property
    def meter_readings(self) -> DataFrame:
        return self.at_units(
            self.own_rows(METER_READINGS), tasks=self.tasks(METER_READINGS)
        )

    def store_properties(self) -> None:
        """Materialize the accepted properties for reuse across multiple Spark actions."""
        self.properties = materialize_with_stats(self.properties)

    def store_units(self) -> None:
        """Materialize the accepted units for lookups across multiple Spark actions."""
        self.units = materialize(self.units)

    def lookup_tasks(self, parent: Source, tasks: int) -> int:
        """Raise a nonzero `tasks` to at least the parent's task count, to bound the parent rows held per task."""
        return tasks and max(tasks, self.tasks(parent))

    def at_units(
        self, df: DataFrame, skewed_like: Source | None = None, tasks: int = 0
    ) -> DataFrame:
        """Inner join `df` to the accepted units on `unit_id`.

        Accepted leases and readings per unit are bounded by the calendar, so they need no skew handling. For other
        rows, pass their source as `skewed_like`.
        """
        hot = self.hot_parents(skewed_like) if skewed_like else ()
        tasks = self.lookup_tasks(UNITS, tasks)
        return lookup(
            df, _prepare_hash_join(self.units, tasks), ["unit_id"], hot=hot, tasks=tasks
        )

    def rows(self, source: Source) -> DataFrame:
        return getattr(self, source.name)


class Extracts:
    """Raw string-typed rows from the five sources and their validation results for one reporting period."""

    def __init__(self, raw: RowsBySource, period: Period = DEFAULT_PERIOD):
        self.raw = cache(raw)
        self.hot_keys = cache(
            lambda source: find_hot_raw_keys(self.raw(source), source)
        )
        self.tasks = cache(lambda source: tasks_for(self.raw(source)))
        self._screened = cache(
            lambda source: split_suspect_rows(
                self.raw(source),
                source,
                None,
                self.hot_keys(source),
                self.tasks(source),
            )
        )
        self._stored_ids = cache(
            lambda source: materialize_with_stats(
                self.accepted.rows(source).select(source.key)
            )
        )
        self.period = period
        self.accepted = Portfolio(
            self._own_rows,
            period,
            lambda source: self.hot_keys(source).others,
            self.tasks,
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
    ) -> Extracts:
        return cls(lambda source: read_table(spark, data_dir, source.raw_table), period)

    def doubtful(self, source: Source) -> DataFrame:
        """Return raw rows that may be duplicates or have key conflicts.

        For large sources, these rows are materialized during validation.
        """
        return self._screened(source)[0] if self.tasks(source) else self.raw(source)

    def sound(self, source: Source) -> DataFrame:
        """Return rows that pass validation, before the referential integrity and lease overlap checks."""
        if not self.tasks(source):
            return filter_valid_unique_rows(
                self.raw(source), source, self.period, self.hot_keys(source)
            )
        suspect, unique = self._screened(source)
        deduplicated = filter_valid_unique_rows(
            suspect, source, self.period, self.hot_keys(source), tasks_for(suspect)
        )
        return filter_by_row_rules(unique, source, self.period).unionByName(
            deduplicated
        )

    def judged(self, source: Source, parents: DataFrame | None = None) -> DataFrame:
        """Return each distinct row with its rejection reasons; see `validation.validate_rows`.

        `parents` optionally supplies the accepted parent rows.
        """
        if source.parent and parents is None:
            parents = self.accepted.rows(source.parent)
        hot = self.hot_keys(source)
        tasks = self.tasks(source)
        if not tasks:
            return validate_rows(
                distinct_rows(self.raw(source), source, hot),
                source,
                parents,
                self.period,
                hot.others,
            )
        suspect, unique = self._screened(source)
        deduplicated = distinct_rows(
            suspect, source, hot, tasks_for(suspect)
        ).unionByName(unique)
        if source.parent:
            tasks = self.accepted.lookup_tasks(source.parent, tasks)
            parents = _prepare_hash_join(parents, tasks)
        return validate_rows(
            deduplicated, source, parents, self.period, hot.others, tasks
        )

    def verdicts(self, source: Source, parents: DataFrame | None = None) -> DataFrame:
        """Return the `judged` rows without parent columns. For large sources, only suspect rows are compared."""
        if not source.parent:
            return self.judged(source)
        hot = self.hot_keys(source)
        tasks = self.tasks(source)
        if parents is None:
            parents = (
                self._stored_ids(source.parent)
                if tasks
                else self.accepted.rows(source.parent)
            )
        parents = parents.select(source.parent.key)
        if not tasks:
            return self.judged(source, parents)
        suspect, unique = split_suspect_rows(
            self.raw(source), source, parents, hot, tasks
        )
        deduplicated = distinct_rows(suspect, source, hot, tasks_for(suspect))
        return validate_rows(
            deduplicated, source, parents, self.period, hot.others, tasks, unique
        )

    def _own_rows(self, source: Source) -> DataFrame:
        # A unit's leases all pass or fail the parent check together, so overlaps can be dropped before the unit join.
        valid = self.sound(source)
        hot = self.hot_keys(source).others
        return (
            drop_overlapping_intervals(valid, "unit_id", self.tasks(source), hot)
            if source is LEASES
            else valid
        )


def accepted_portfolio(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> Portfolio:
    """Build a portfolio from the raw table rows in `data_dir` that pass validation."""
    return Extracts.from_tables(spark, data_dir, period).accepted


def staged_portfolio(
    spark: SparkSession, layout: Layout, period: Period = DEFAULT_PERIOD
) -> Portfolio:
    """Build a portfolio from the rows staged by the quality job, avoiding the cost of revalidating them."""
    return Portfolio(partial(read_staging, spark, layout), period)
