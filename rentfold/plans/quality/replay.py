"""Revalidation after new deliveries.

Late-arriving parents release their children from quarantine, and late-arriving conflicts revoke accepted rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.text import trim_to_empty
from rentfold.operators.frames import aggregate, split, union_all
from rentfold.operators.sieve import BloomFilter
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.ingest.deliveries import complete_delivery_rows, source_rows
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.diagnostics import reasons_by_id
from rentfold.plans.quality.rules import DUPLICATE_ID, EXACT_DUPLICATE
from rentfold.plans.quality.run import stage_extracts
from rentfold.runtime import (
    Scratch,
    materialize_with_stats,
    new_run_id,
    run_concurrently,
)
from rentfold.sources.extracts import (
    LEASES,
    PROPERTIES,
    SOURCES,
    UNIT_CHILDREN,
    UNITS,
    Source,
)
from rentfold.sources.layout import Layout
from rentfold.sources.staging import read_quarantine
from rentfold.sources.tables import read_table


def with_delivered_rows(extracts: Extracts, delivered: DataFrame) -> Extracts:
    """Union the extracts with the unparsed rows from deliveries."""
    return Extracts(
        lambda source: union_all(
            [extracts.raw(source), source_rows(delivered, source)]
        ),
        extracts.period,
    )


def _materialize_by_source(delivered: DataFrame) -> DataFrame:
    """Materialize one table per source so each can be scanned separately. Unlike a partitioned write, this needs no sort."""

    def materialize_source(source: Source) -> DataFrame:
        field_values = materialize_with_stats(
            delivered.where(f"filename = '{source.filename}'").select("field_values")
        )
        return field_values.selectExpr(
            f"'{source.filename}' as filename", "field_values"
        )

    return union_all(
        run_concurrently(
            delivered.sparkSession,
            *(partial(materialize_source, source) for source in SOURCES),
        )
    )


def _rows_to_revalidate(
    extracts: Extracts, new_units: DataFrame, layout: Layout, source: Source
) -> DataFrame:
    """Select the raw leases, work orders or readings that may be rejected with or without the deliveries.

    All other rows are accepted in both cases. Deliveries never remove a rule violation, duplicate or conflicting row, so
    a row that had one has its id in the new quarantine. Any other row was rejected only if its unit is in `new_units`,
    or if it overlapped a lease whose id is now duplicated. Both sides of every conflict are therefore included, and
    validating this subset gives the same results for these rows as validating the full dataset.
    """
    raw = extracts.raw(source)
    rejected = read_quarantine(raw.sparkSession, layout, source)
    scratch = Scratch(raw.sparkSession)
    # Prefix unit ids so they do not collide with record ids in the Bloom filter.
    record_id = trim_to_empty(source.key)
    unit_id = f"concat('unit ', {trim_to_empty(UNITS.key)})"
    id_dfs = [
        rejected.selectExpr(f"{record_id} as id"),
        new_units.selectExpr(f"{unit_id} as id"),
    ]
    if source is LEASES:
        id_dfs.append(
            rejected.where(f"contains(reason_code, '{DUPLICATE_ID}')").selectExpr(
                f"{unit_id} as id"
            )
        )
    bloom_filter = BloomFilter(union_all(id_dfs), scratch)
    return scratch.table(
        split(raw, bloom_filter.passes(record_id) | bloom_filter.passes(unit_id))[0]
    )


def _previous_validation_results(
    previous_extracts: Extracts, source: Source, parents: DataFrame | None = None
) -> DataFrame:
    return previous_extracts.verdicts(source, parents).selectExpr(
        "record_id", "reason_code is null as was_accepted"
    )


def _changed_validation_results(
    previous_results: DataFrame, delivered: DataFrame, layout: Layout, source: Source
) -> DataFrame:
    record_id = f"{trim_to_empty(source.key)} as record_id"
    id_dfs = [
        previous_results.selectExpr("*", "true as was_known"),
        source_rows(delivered, source).selectExpr(record_id),
    ]
    flag_exprs = [
        f"any({flag} is true) as {flag}" for flag in ("was_known", "was_accepted")
    ]
    previous_status = aggregate(union_all(id_dfs), ["record_id"], *flag_exprs)
    rejected = read_quarantine(
        previous_results.sparkSession, layout, source
    ).selectExpr(record_id, "reason_code")
    # Every row is either staged or quarantined, so an id is staged if its quarantined rows, if any, are only exact duplicates.
    is_accepted = f"(reason_code is null or reason_code = '{EXACT_DUPLICATE}')"
    compared = previous_status.join(
        reasons_by_id(rejected, "record_id"), "record_id", "left"
    )
    return compared.where(f"was_accepted <> {is_accepted}").selectExpr(
        f"'{source.name}' as source",
        "record_id",
        "case when was_accepted then 'revoked' when was_known then 'released' else 'added' end as change_type",
        "if(was_accepted, reason_code, null) as reason_code",
    )


def replay_with_deliveries(
    extracts: Extracts, files: DataFrame, layout: Layout
) -> DataFrame:
    """Rewrite staging and quarantine to include complete deliveries, and return the ids whose validation status changed."""
    spark = files.sparkSession
    delivered = _materialize_by_source(
        materialize_with_stats(complete_delivery_rows(files))
    )
    combined_extracts = with_delivered_rows(extracts, delivered)
    stage_extracts(spark, combined_extracts, layout, new_run_id())

    property_changes = _changed_validation_results(
        _previous_validation_results(extracts, PROPERTIES),
        delivered,
        layout,
        PROPERTIES,
    )
    previous_unit_results = materialize_with_stats(
        _previous_validation_results(extracts, UNITS)
    )
    unit_changes = materialize_with_stats(
        _changed_validation_results(previous_unit_results, delivered, layout, UNITS)
    )
    previous_units = previous_unit_results.where("was_accepted").selectExpr(
        "record_id as unit_id"
    )
    new_units = unit_changes.where("change_type <> 'revoked'").selectExpr(
        "record_id as unit_id"
    )
    extracts_to_revalidate = Extracts(
        partial(_rows_to_revalidate, extracts, new_units, layout), extracts.period
    )

    def find_child_changes(source: Source) -> DataFrame:
        # A Bloom filter is not worth the overhead for a source that fits in a single task.
        previous_extracts = (
            extracts_to_revalidate if combined_extracts.tasks(source) else extracts
        )
        return _changed_validation_results(
            _previous_validation_results(previous_extracts, source, previous_units),
            delivered,
            layout,
            source,
        )

    child_changes = run_concurrently(
        spark, *(partial(find_child_changes, source) for source in UNIT_CHILDREN)
    )
    return union_all([property_changes, unit_changes, *child_changes])


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Revalidate with the new deliveries, and list the rows that were added, released or revoked."""
    extracts = Extracts.from_tables(spark, data_dir, period)
    files = read_table(spark, data_dir, "extract_files")
    return replay_with_deliveries(
        extracts, files, Layout.for_job(spark, "replay", out_dir)
    )
