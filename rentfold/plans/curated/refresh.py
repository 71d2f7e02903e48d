"""Incrementally refresh the curated table as deliveries arrive, recomputing only the affected properties.

This is the same table that the load and publish steps read. Each month partition is sharded by property, and a refresh
rewrites only the affected shards. Monthly aggregates per unit are stored alongside it. Affected properties are
re-aggregated from those, so a late-arriving row in a large building only requires revalidating its own unit. Bloom
filters are applied while scanning the raw tables, so only rows for those units are shuffled.

New shards are first committed together with their deliveries, then copied into the curated table. If a refresh is
interrupted between these steps, the next run completes it.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentfold.errors import SettingsError
from rentfold.functions.text import trim_to_empty
from rentfold.operators.frames import (
    add_optimizer_barrier,
    to_schema_string,
    split,
    union_all,
)
from rentfold.operators.joins import lookup, salted_lookup
from rentfold.operators.sieve import BloomFilter
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.kpis import (
    KPI_TYPES,
    checked_kpis,
    read_curated,
    sum_by_unit,
)
from rentfold.plans.ingest.deliveries import complete_delivery_rows, source_rows
from rentfold.plans.portfolio import Extracts, RowsBySource
from rentfold.plans.quality.replay import with_delivered_rows
from rentfold.runtime import Scratch, run_concurrently
from rentfold.sources.extracts import PROPERTIES, UNIT_CHILDREN, UNITS, Source
from rentfold.sources.files import exists, join_path, publish_json
from rentfold.sources.layout import Layout
from rentfold.sources.staging import read_staging, write_staging
from rentfold.sources.store import TableStore
from rentfold.sources.tables import read_table

APPLIED_DELIVERIES = "applied_deliveries"
DELIVERED_ROWS = "delivered_rows"
PENDING_KPIS = "pending_kpis"
PENDING_PROPERTIES = "pending_properties"
UNIT_SUMS = "unit_sums"
REVISED_UNIT_SUMS = "revised_unit_sums"

MIN_SHARDS = 16
PROPERTIES_PER_SHARD = 100_000


def _select_ids(rows: DataFrame, column: str) -> DataFrame:
    """Select the non-blank ids in a column. Rows with blank ids are always rejected, so they need no matching."""
    return rows.selectExpr(f"{trim_to_empty(column)} as id").where("id <> ''")


def _filter_by_ids(
    raw: DataFrame, source: Source, ids: DataFrame, bloom: BloomFilter, scratch: Scratch
) -> DataFrame:
    """Return exactly the raw rows whose key is in `ids`, prefiltering with their Bloom filter before the semi join."""
    candidates = bloom.passing(
        raw.selectExpr("*", f"{trim_to_empty(source.key)} as id"), "id"
    )
    return salted_lookup(
        scratch.table(candidates), ids.distinct(), ["id"], "left_semi"
    ).drop("id")


def _affected_parent_ids(
    known: Extracts,
    new_rows: DataFrame,
    scratch: Scratch,
    source: Source,
    *more_ids: DataFrame,
) -> DataFrame:
    key_columns = [source.key, source.parent.key]
    new_keys = source_rows(new_rows, source).select(key_columns)
    known_keys = known.raw(source).select(key_columns)
    ids = union_all([_select_ids(new_keys, source.key), *more_ids])
    matched_keys = _filter_by_ids(
        known_keys, source, ids, BloomFilter(ids, scratch), scratch
    )
    return _select_ids(new_keys.unionByName(matched_keys), source.parent.key)


def affected_units(known: Extracts, new_rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `id` of every unit whose aggregates are affected by adding `new_rows` to the `known` rows.

    A new row can change the validation result of every row with the same id, even in another unit. Lease overlaps and
    conflicting readings are confined to one unit, so they affect no additional units.
    """
    tasks = [
        partial(_affected_parent_ids, known, new_rows, scratch, source)
        for source in UNIT_CHILDREN
    ]
    return scratch.table(union_all(run_concurrently(scratch.spark, *tasks)).distinct())


def affected_properties(
    known: Extracts,
    new_rows: DataFrame,
    scratch: Scratch,
    unit_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the `id` of every property affected by `new_rows`. Pass `unit_ids` to reuse an `affected_units` result."""
    if unit_ids is None:
        unit_ids = affected_units(known, new_rows, scratch)
    new_properties = _select_ids(source_rows(new_rows, PROPERTIES), PROPERTIES.key)
    return scratch.table(
        new_properties.union(
            _affected_parent_ids(known, new_rows, scratch, UNITS, unit_ids)
        ).distinct()
    )


def _child_ids(
    rows: RowsBySource, source: Source, parent_ids: BloomFilter
) -> DataFrame:
    """Return the ids of rows whose parent key passes the Bloom filter. May include false positives."""
    key_pairs = rows(source).selectExpr(
        source.key, f"{trim_to_empty(source.parent.key)} as parent_id"
    )
    return _select_ids(parent_ids.passing(key_pairs, "parent_id"), source.key)


def filter_extracts_by_property(
    extracts: Extracts,
    property_ids: DataFrame,
    scratch: Scratch,
    unit_ids: DataFrame | None = None,
    get_duplicate_ids: Callable[[Source, BloomFilter], DataFrame] | None = None,
) -> Extracts:
    """Return the raw rows needed for the given properties' KPIs: their own rows and any that share an id with them.

    Bloom filter false positives are harmless, since they belong to none of these properties. If `unit_ids` is given,
    leases, orders and readings are limited to those needed for these units' aggregates.

    `get_duplicate_ids` avoids the scan for child row ids. Given a source and a Bloom filter of its parent ids, it must
    return every id that a child of those parents shares with another row, and may return a superset.
    """
    get_duplicate_ids = get_duplicate_ids or partial(_child_ids, extracts.raw)

    def get_related_rows(source: Source, parent_ids: BloomFilter) -> DataFrame:
        id_exprs = [
            f"{trim_to_empty(source.key)} as id",
            f"{trim_to_empty(source.parent.key)} as parent_id",
        ]
        raw = add_optimizer_barrier(
            extracts.raw(source).selectExpr("*", *id_exprs), ["id", "parent_id"]
        )
        is_child = parent_ids.passes("parent_id")
        id_bloom = BloomFilter(get_duplicate_ids(source, parent_ids), scratch)
        # Keep child rows without an id too: such a reading can still conflict with others for the same unit and month.
        return scratch.table(
            split(raw, is_child | id_bloom.passes("id"))[0].drop("id", "parent_id")
        )

    property_bloom = BloomFilter(property_ids, scratch)
    properties, units = run_concurrently(
        scratch.spark,
        lambda: scratch.table(
            _filter_by_ids(
                extracts.raw(PROPERTIES),
                PROPERTIES,
                property_ids,
                property_bloom,
                scratch,
            )
        ),
        lambda: get_related_rows(UNITS, property_bloom),
    )
    unit_bloom = BloomFilter(
        _select_ids(units, "unit_id") if unit_ids is None else unit_ids, scratch
    )
    children = run_concurrently(
        scratch.spark,
        *(partial(get_related_rows, source, unit_bloom) for source in UNIT_CHILDREN),
    )
    rows_by_source = {
        PROPERTIES: properties,
        UNITS: units,
        **dict(zip(UNIT_CHILDREN, children, strict=True)),
    }
    return Extracts(rows_by_source.get, extracts.period)


def _apply_revisions(
    unit_sums: DataFrame, unit_ids: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Replace all monthly aggregates for `unit_ids` with their `revisions`."""
    return unit_sums.join(unit_ids, "unit_id", "left_anti").unionByName(revisions)


class CuratedRefresh:
    """Maintains the curated table and staged properties of one output directory, and tracks applied deliveries."""

    def __init__(self, spark: SparkSession, extracts: Extracts, layout: Layout):
        self.spark = spark
        self.extracts = extracts
        self.layout = layout
        self.store = TableStore(spark, layout.deliveries)
        # Existing rows that may have duplicate ids, cached from a full build until the next deliveries are committed.
        self._doubtful: RowsBySource | None = None

    def start(self) -> None:
        """Build the table if it is missing or was replaced since the last refresh, or resume an interrupted refresh."""
        months = self.extracts.period.months
        stored_months = self.store.notes.get("months")
        if stored_months not in (None, months):
            raise SettingsError(
                f"{self.layout.root} holds the months {stored_months}; use a new folder for {months}."
            )
        if UNIT_SUMS not in self.store or not exists(self.spark, self._build_mark()):
            self._build()
        elif self.store.notes["pending_shards"]:
            self._put_in_place()

    def take_in(self, files: DataFrame) -> None:
        """Apply the complete deliveries in `files` that have not been applied yet."""
        self.start()
        if APPLIED_DELIVERIES in self.store:
            files = lookup(
                files, self.store.read(APPLIED_DELIVERIES), ["delivery_id"], "left_anti"
            )
        with Scratch(self.spark) as scratch:
            new_rows = scratch.table_by(complete_delivery_rows(files), "filename")
            if not new_rows.isEmpty():
                self._commit(new_rows, scratch)
                self._put_in_place()

    def _known_rows(self) -> Extracts:
        if DELIVERED_ROWS not in self.store:
            return self.extracts
        return with_delivered_rows(self.extracts, self.store.read(DELIVERED_ROWS))

    def _build_mark(self) -> str:
        """Return the path of the hidden build marker file in the curated table.

        The marker is deleted when another job, such as the monthly close, overwrites the table.
        """
        return join_path(
            self.layout.curated, f"_build-{self.store.notes['build']}.json"
        )

    def _shard(self, id_column: str) -> str:
        return (
            f"int(pmod(xxhash64({id_column}), {self.store.notes['shards']})) as shard"
        )

    def _shards_of(self, rows: DataFrame, id_column: str) -> list[int]:
        return sorted(
            row.shard
            for row in rows.selectExpr(self._shard(id_column)).distinct().collect()
        )

    def _write(self, kpis: DataFrame, properties: DataFrame, mode: str) -> None:
        sharded = kpis.selectExpr("*", self._shard("property_id")).hint(
            "rebalance", "month", "shard"
        )
        writer = (
            sharded.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy("month", "shard")
        )
        stage_properties = partial(write_staging, properties, self.layout, PROPERTIES)
        run_concurrently(
            self.spark, partial(writer.parquet, self.layout.curated), stage_properties
        )

    def _build(self) -> None:
        known = self._known_rows()
        accepted, period = known.accepted, known.period
        accepted.store_properties()
        unit_sums = sum_by_unit(accepted)
        # The marker is written only once the build completes, so a failure from here on triggers a rebuild.
        self.store.commit(
            self.store.replace(UNIT_SUMS, unit_sums),
            self.store.replace(REVISED_UNIT_SUMS, unit_sums.limit(0)),
            build=uuid.uuid4().hex,
        )
        kpis = checked_kpis(accepted, self.store.read(UNIT_SUMS))
        num_shards = max(
            MIN_SHARDS, kpis.count() // len(period) // PROPERTIES_PER_SHARD
        )
        self.store.commit(months=period.months, shards=num_shards, pending_shards=[])
        self._write(kpis, accepted.properties, "static")
        publish_json(self.spark, self._build_mark(), {"shards": num_shards})
        self._doubtful = known.doubtful

    def _commit(self, new_rows: DataFrame, scratch: Scratch) -> None:
        known = self._known_rows()
        candidates, self._doubtful = self._doubtful or known.raw, None

        # If two rows share an id, either both are already duplicate candidates or at least one is new.
        def get_duplicate_ids(source: Source, parent_ids: BloomFilter) -> DataFrame:
            return _child_ids(candidates, source, parent_ids).union(
                _select_ids(source_rows(new_rows, source), source.key)
            )

        unit_ids = affected_units(known, new_rows, scratch)
        property_ids = affected_properties(known, new_rows, scratch, unit_ids)
        filtered = filter_extracts_by_property(
            with_delivered_rows(known, new_rows),
            property_ids,
            scratch,
            unit_ids,
            get_duplicate_ids,
        )
        accepted = filtered.accepted
        shards = self._shards_of(property_ids, "id")
        accepted.store_properties()

        changed_units = unit_ids.selectExpr("id as unit_id")
        prior_revisions = self.store.read(REVISED_UNIT_SUMS)
        # A unit with no remaining rows gets a tombstone row (null month) that masks its previous aggregates.
        recomputed_sums = scratch.table(
            changed_units.join(sum_by_unit(accepted), "unit_id", "left")
        )
        revisions = _apply_revisions(prior_revisions, changed_units, recomputed_sums)
        revised_units = (
            prior_revisions.select("unit_id").union(changed_units).distinct()
        )
        base_sums = BloomFilter(
            _select_ids(filtered.raw(UNITS), "unit_id"), scratch
        ).passing(self.store.read(UNIT_SUMS), "unit_id")
        unit_sums = _apply_revisions(base_sums, revised_units, revisions).where(
            "month is not null"
        )

        # An affected property that is no longer accepted has no recomputed rows, so the merge deletes it.
        def merge_updates(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
            unaffected = stored.join(
                property_ids.selectExpr("id as property_id"), "property_id", "left_anti"
            )
            return unaffected.unionByName(recomputed)

        stored = self.spark.read.schema(
            to_schema_string({**KPI_TYPES, "shard": "int"})
        ).parquet(self.layout.curated)
        kpis = merge_updates(
            stored.where(col("shard").isin(shards)).drop("shard"),
            checked_kpis(accepted, unit_sums),
        )
        properties = merge_updates(
            read_staging(self.spark, self.layout, PROPERTIES), accepted.properties
        )
        self.store.commit(
            self.store.replace(PENDING_KPIS, kpis),
            self.store.replace(PENDING_PROPERTIES, properties),
            self.store.replace(REVISED_UNIT_SUMS, revisions),
            self.store.append(DELIVERED_ROWS, new_rows),
            self.store.append(
                APPLIED_DELIVERIES, new_rows.select("delivery_id").distinct()
            ),
            pending_shards=shards,
        )

    def _put_in_place(self) -> None:
        kpis = self.store.read(PENDING_KPIS)
        self._write(kpis, self.store.read(PENDING_PROPERTIES), "dynamic")
        # Dynamic partition overwrite skips shards with no remaining properties, so clear their partitions explicitly.
        for shard in set(self.store.notes["pending_shards"]).difference(
            self._shards_of(kpis, "property_id")
        ):
            for month in self.extracts.period.months:
                partition_path = join_path(
                    self.layout.curated, f"month={month}", f"shard={shard}"
                )
                kpis.drop("month").limit(0).write.mode("overwrite").parquet(
                    partition_path
                )
        self.store.commit(pending_shards=[])


def kpi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the curated table if it does not exist, apply new deliveries and return the full table.

    The result matches a full rebuild from the raw tables and deliveries, but only affected properties are recomputed.
    """
    layout = Layout.for_job(spark, "refresh", out_dir)
    refresh = CuratedRefresh(
        spark, Extracts.from_tables(spark, data_dir, period), layout
    )
    refresh.take_in(read_table(spark, data_dir, "extract_files"))
    return read_curated(spark, layout)
