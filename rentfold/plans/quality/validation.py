"""Applies the data quality rules to the raw rows of one source.

Two plans share the same rules. `validate_rows` annotates every row with all its reason codes.
`filter_valid_unique_rows` only returns rows that pass, which takes a single shuffle by id and feeds every metric.

Large sources are prefiltered with `split_suspect_rows`, so only potential duplicates and key conflicts are compared.
When only validation results are needed, only potential orphans are joined to the parent table.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rentfold.functions.measures import truncate_to_month
from rentfold.functions.parsing import parse_as_type, strict_date
from rentfold.functions.text import (
    trim_to_empty,
    build_code_list,
    identifier,
    trim_whitespace,
)
from rentfold.operators.duplicates import (
    compare_within_keys,
    deduplicate_and_flag_conflicts,
    flag_key_conflicts,
    build_duplicate_prefilter,
    repeat_rows,
)
from rentfold.operators.frames import add_optimizer_barrier, split
from rentfold.operators.intervals import find_overlapping_starts
from rentfold.operators.joins import HotKeys, find_hot_keys_by_set, lookup
from rentfold.operators.sieve import BloomFilter
from rentfold.period import Period
from rentfold.plans.quality import rules
from rentfold.runtime import Scratch
from rentfold.sources.extracts import EXTRAS, LEASES, METER_READINGS, Source

# Sentinel month used to check readings without a valid date for conflicts. No valid date can fall in this month.
_UNDATED_MONTH = "date'9999-01-01'"


def unique_keys(source: Source) -> dict[str, list[str]]:
    """Return the columns of each unique key, keyed by the reason code for violating it."""
    id_keys = {rules.DUPLICATE_ID: ["record_id"]}
    return (
        {**id_keys, rules.DUPLICATE_UNIT_MONTH: ["slot_unit", "slot_month"]}
        if source is METER_READINGS
        else id_keys
    )


def _unit_month_key(unit_id_expr: str, date_expr: str) -> list[str]:
    return [
        f"{unit_id_expr} as slot_unit",
        f"coalesce({truncate_to_month(date_expr)}, {_UNDATED_MONTH}) as slot_month",
    ]


def extra_columns(raw_df: DataFrame) -> list[str]:
    """Return the names of an extract's columns beyond the required ones."""
    return (
        raw_df.schema[EXTRAS].dataType.fieldNames() if EXTRAS in raw_df.columns else []
    )


def as_text(raw_df: DataFrame, source: Source) -> DataFrame:
    """Select the source's columns and any `extras`, untrimmed, replacing nulls with empty strings."""
    columns = [f"coalesce({column}, '') as {column}" for column in source.columns]
    if extras := [
        f"coalesce({EXTRAS}.{name}, '') as {name}"
        for name in map(identifier, extra_columns(raw_df))
    ]:
        columns.append(f"struct({', '.join(extras)}) as {EXTRAS}")
    return raw_df.selectExpr(*columns)


def with_unique_keys(packed_df: DataFrame, source: Source) -> DataFrame:
    """Add the columns listed by `unique_keys`, derived from the text in the `raw` struct."""
    keyed_df = packed_df.selectExpr(
        "*", f"{trim_whitespace(f'raw.{source.key}')} as record_id"
    )
    if source is not METER_READINGS:
        return keyed_df
    dated_df = keyed_df.selectExpr(
        "*", f"{trim_whitespace('raw.reading_month')} as day_text"
    )
    return dated_df.selectExpr(
        "* except (day_text)",
        *_unit_month_key(trim_whitespace("raw.unit_id"), strict_date("day_text")),
    )


def pack_raw_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Pack each row's text into a `raw` struct and add its unique key columns."""
    return with_unique_keys(
        as_text(raw_df, source).selectExpr("struct(*) as raw"), source
    )


class HotRawKeys(NamedTuple):
    """A source's hot keys: record ids in `ids`; parent keys, unit-month keys and lease starts in `others`."""

    ids: HotKeys
    others: HotKeys


def find_hot_raw_keys(raw_df: DataFrame, source: Source) -> HotRawKeys:
    """Detect hot keys for every shuffle key used in validation, from a single sample."""
    key_sets = list(unique_keys(source).values())
    if source.parent:
        key_sets.append([trim_whitespace(f"raw.{source.parent.key}")])
    if source is LEASES:
        key_sets.append(
            [
                trim_whitespace("raw.unit_id"),
                strict_date(trim_whitespace("raw.start_date")),
            ]
        )
    hot_ids, *other_hot_keys = find_hot_keys_by_set(
        raw_df, *key_sets, derive=lambda df: pack_raw_rows(df, source)
    )
    return HotRawKeys(hot_ids, sum(other_hot_keys, ()))


def split_suspect_rows(
    raw_df: DataFrame,
    source: Source,
    parents_df: DataFrame | None,
    hot_keys: HotRawKeys,
    num_tasks: int,
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into suspects (potential duplicates, key conflicts or orphans) and all other rows.

    Returns the suspects as a materialized table of raw rows, and the rest in the `distinct_rows` schema.
    Only ids and hashes are shuffled. The orphan check is skipped if `parents_df` is None.
    """
    packed_df = pack_raw_rows(raw_df, source)
    scratch = Scratch(raw_df.sparkSession)
    is_suspect = build_duplicate_prefilter(
        packed_df,
        list(unique_keys(source).values()),
        hot_keys.ids + hot_keys.others,
        num_tasks,
        scratch,
    )
    if parents_df is not None:
        parent_key = source.parent.key
        # Without the optimizer barrier, Spark runs the join before deduplicating the ids.
        referenced_ids_df = add_optimizer_barrier(
            raw_df.selectExpr(f"{trim_to_empty(parent_key)} as id").distinct()
        )
        orphan_filter = BloomFilter(
            referenced_ids_df.join(
                parents_df.selectExpr(f"{parent_key} as id"), "id", "left_anti"
            ),
            scratch,
        )
        is_suspect |= orphan_filter.passes(trim_whitespace(f"raw.{parent_key}"))
    suspect_df, unique_df = split(packed_df, is_suspect)
    no_conflict_flags = [f"false as {flag_of(code)}" for code in unique_keys(source)]
    return scratch.table(suspect_df.select("raw.*")), unique_df.selectExpr(
        "*", "1L as copies", *no_conflict_flags
    )


def _with_parsed_columns(packed_df: DataFrame, source: Source) -> DataFrame:
    """Add the trimmed and parsed columns that the rules reference."""
    trimmed_df = packed_df.selectExpr(
        "*",
        *(
            f"{trim_whitespace(f'raw.{column}')} as {column}_text"
            for column in source.columns
        ),
    )
    parse_exprs = [
        f"{parse_as_type(f'{column}_text', sql_type)} as {column}"
        for column, sql_type in source.types.items()
    ]
    return trimmed_df.selectExpr("*", *parse_exprs)


def filter_by_row_rules(
    packed_df: DataFrame, source: Source, period: Period, *reject_conditions: str
) -> DataFrame:
    """Parse `pack_raw_rows` output, dropping rows that fail a row-level rule or match any `reject_conditions`."""
    is_invalid = " or ".join(
        f"({condition})"
        for condition in [*reject_conditions, *rules.row_rules(source, period).values()]
    )
    checked_df = _with_parsed_columns(packed_df, source).selectExpr(
        *source.columns, f"({is_invalid}) is not true as sound"
    )
    return add_optimizer_barrier(checked_df).where("sound").drop("sound")


def filter_valid_unique_rows(
    raw_df: DataFrame,
    source: Source,
    period: Period,
    hot_keys: HotRawKeys,
    num_tasks: int = 0,
) -> DataFrame:
    """Return deduplicated, typed rows that pass all row-level rules and have no key conflicts.

    Parent references and lease overlaps are not checked here.
    """
    packed_df = pack_raw_rows(raw_df, source)
    distinct_df = deduplicate_and_flag_conflicts(
        packed_df.select("raw", "record_id"),
        "record_id",
        "rivalled",
        hot_keys.ids,
        num_tasks,
    )
    valid_df = filter_by_row_rules(distinct_df, source, period, "rivalled")
    if source is METER_READINGS:
        unit_month_key = unique_keys(source)[rules.DUPLICATE_UNIT_MONTH]
        # The remaining readings have no id conflicts, so any unit-month conflict must involve a different id.
        comparison_df = compare_within_keys(
            packed_df, unit_month_key, "record_id", hot_keys.others, num_tasks
        )
        conflicting_keys_df = comparison_df.where("not unanimous").selectExpr(
            *unit_month_key
        )
        keyed_df = valid_df.selectExpr(
            "*", *_unit_month_key("unit_id", "reading_month")
        )
        valid_df = lookup(
            keyed_df,
            conflicting_keys_df,
            unit_month_key,
            "left_anti",
            hot_keys.others,
            num_tasks,
        )
    return valid_df.selectExpr(*source.columns)


def flag_of(code: str) -> str:
    """Return the name of the boolean flag column for a reason code."""
    return f"has_{code.lower()}"


def distinct_rows(
    raw_df: DataFrame, source: Source, hot_keys: HotRawKeys, num_tasks: int = 0
) -> DataFrame:
    """Pack and deduplicate raw rows, adding a `copies` count and a conflict flag for each unique key."""
    distinct_df = deduplicate_and_flag_conflicts(
        pack_raw_rows(raw_df, source),
        "record_id",
        flag_of(rules.DUPLICATE_ID),
        hot_keys.ids,
        num_tasks,
    )
    if unit_month_key := unique_keys(source).get(rules.DUPLICATE_UNIT_MONTH):
        return flag_key_conflicts(
            distinct_df,
            unit_month_key,
            flag_of(rules.DUPLICATE_UNIT_MONTH),
            hot_keys.others,
            num_tasks,
        )
    return distinct_df


def _with_parent_id(packed_df: DataFrame, parent_key: str) -> DataFrame:
    return packed_df.selectExpr(
        "*", f"{trim_whitespace(f'raw.{parent_key}')} as parent_id"
    )


def _with_parent(
    packed_df: DataFrame,
    parent_key: str,
    parents_df: DataFrame,
    hot_keys: HotKeys,
    num_tasks: int,
) -> DataFrame:
    lookup_df = parents_df.withColumnRenamed(parent_key, "parent_id").selectExpr(
        "*", "true as has_parent"
    )
    return lookup(
        _with_parent_id(packed_df, parent_key),
        lookup_df,
        ["parent_id"],
        "left",
        hot_keys,
        num_tasks,
    )


def _with_rule_flags(
    packed_df: DataFrame, source: Source, row_rules: Mapping[str, str]
) -> DataFrame:
    """Add the parsed columns and a violation flag for each rule."""
    flag_exprs = [
        f"({condition}) is true as {flag_of(code)}"
        for code, condition in row_rules.items()
    ]
    flagged_df = _with_parsed_columns(packed_df, source).selectExpr(
        *packed_df.columns, *source.columns, *flag_exprs
    )
    # Keep `copies` even if the caller does not need it, so all branches of the plan reuse one shuffle of the raw rows.
    return add_optimizer_barrier(
        flagged_df, ["copies", *source.columns, *map(flag_of, row_rules)]
    )


def validate_rows(
    distinct_df: DataFrame,
    source: Source,
    parents_df: DataFrame | None,
    period: Period,
    hot_keys: HotKeys,
    num_tasks: int = 0,
    prematched_df: DataFrame | None = None,
) -> DataFrame:
    """Assign reason codes to `distinct_rows` output, checking references against the accepted rows in `parents_df`.

    The result has the original text in the `raw` struct, the parsed columns, `copies`, `reason_code` for the first
    occurrence (null if accepted) and `copy_reason_code` for its duplicates. Child sources also get `parent_id`,
    `has_parent` and the parent's columns. Other columns of `distinct_df` are passed through.

    If `parents_df` contains only ids, additional rows known to have a parent can be passed as `prematched_df` to
    skip the join.
    """
    row_rules = rules.row_rules(source, period)
    conflict_conditions = {code: flag_of(code) for code in unique_keys(source)}
    violation_conditions = {code: flag_of(code) for code in row_rules}
    flag_columns = [*conflict_conditions.values(), *violation_conditions.values()]

    df = distinct_df
    if source.parent:
        df = _with_parent(df, source.parent.key, parents_df, hot_keys, num_tasks)
        if prematched_df is not None:
            df = df.unionByName(
                _with_parent_id(prematched_df, source.parent.key).selectExpr(
                    "*", "true as has_parent"
                )
            )
        violation_conditions[rules.UNKNOWN_PARENT[source.parent]] = "has_parent is null"
    # Parse after the joins so that only the raw text is shuffled.
    validated_df = _with_rule_flags(df, source, row_rules).selectExpr(
        f"* except ({', '.join(flag_columns)})",
        f"{build_code_list({**violation_conditions, **conflict_conditions})} as reason_code",
        f"if(copies > 1, {build_code_list({**violation_conditions, rules.EXACT_DUPLICATE: 'true'})}, null) as copy_reason_code",
    )
    return (
        _with_overlap_reasons(validated_df, hot_keys, num_tasks)
        if source is LEASES
        else validated_df
    )


def _with_overlap_reasons(
    leases_df: DataFrame, hot_keys: HotKeys, num_tasks: int
) -> DataFrame:
    """Reject overlapping leases. Only otherwise valid leases are included in the overlap check."""
    overlaps_df = find_overlapping_starts(
        leases_df.where("reason_code is null"), "unit_id", num_tasks, hot_keys
    )
    flagged_df = overlaps_df.selectExpr("*", f"'{rules.OVERLAPPING_LEASE}' as overlap")
    return lookup(
        leases_df, flagged_df, ["unit_id", "start_date"], "left", hot_keys, num_tasks
    ).selectExpr(
        "* except (reason_code, overlap)",
        "coalesce(reason_code, overlap) as reason_code",
    )


def accepted_rows(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the typed rows accepted by `validate_rows`."""
    return validated_df.where("reason_code is null").selectExpr(*source.columns)


def weighted_validation_results(
    validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each `reason_code` with a `row_count` weight, so rows can be counted without expanding duplicates."""
    stack_expr = "stack(2, reason_code, 1L, copy_reason_code, copies - 1) as (reason_code, row_count)"
    return validated_df.selectExpr(*passthrough_columns, stack_expr).where(
        "row_count > 0"
    )


def expand_validation_results(
    validated_df: DataFrame, has_hot_copies: bool = True
) -> DataFrame:
    """Expand the results back to one row per input row, with its original text and `reason_code`."""
    return repeat_rows(
        weighted_validation_results(validated_df, "raw.*"),
        "row_count",
        spread=has_hot_copies,
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, in the same format as `expand_validation_results`."""
    return repeat_rows(
        weighted_validation_results(validated_df, "raw.*").where(
            "reason_code is not null"
        ),
        "row_count",
    )
