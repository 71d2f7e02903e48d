"""Repair proposals for quarantined rows, each with a justification, for data owners to approve.

Values are never guessed: a repair is proposed only when the row itself, rows with the same id or the accepted parents
make it unambiguous. All proposals are then applied together in a dry run to flag whether each record would be accepted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from rentfold.functions import repairs
from rentfold.functions.measures import RESPONSE_LIMIT_HOURS, STATUSES
from rentfold.functions.parsing import parse_as_type
from rentfold.functions.text import trim_to_empty, to_sql_literal, trim_whitespace
from rentfold.operators.frames import aggregate, add_optimizer_barrier, union_all
from rentfold.operators.joins import HotKeys, lookup, salted_lookup
from rentfold.operators.sieve import BloomFilter
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.portfolio import Extracts
from rentfold.plans.quality.rules import DUPLICATE_ID
from rentfold.plans.quality.validation import as_text
from rentfold.runtime import Scratch, materialize, run_concurrently
from rentfold.sources.extracts import (
    LEASES,
    SOURCES,
    UNIT_CHILDREN,
    UNITS,
    WORK_ORDERS,
    Source,
)

# Minimum agreement and sample size among a source's unambiguous dates to infer its day/month order.
MIN_DATE_ORDER_SHARE = 0.95
MIN_DATE_ORDER_SAMPLES = 3

_CATEGORIES = {"priority": tuple(RESPONSE_LIMIT_HOURS), "status": STATUSES}
_ROW_COLUMNS = ["source", "record_id", "field_values", "reason_code"]


def _field_values(source: Source, prefix: str = "") -> str:
    return f"array({', '.join(prefix + column for column in source.columns)}) as field_values"


def _find_invalid_fields(rejected: DataFrame, source: Source) -> DataFrame:
    """Return one row per non-empty field that is unparseable or an unknown category, with its expected type in `kind`."""
    invalid_conditions = {
        column: f"{column} is null"
        for column, sql_type in source.types.items()
        if sql_type != "string"
    }
    invalid_conditions |= {
        column: f"{column} not in {allowed}"
        for column, allowed in _CATEGORIES.items()
        if column in source.types
    }
    stack_rows = [
        f"'{column}', '{source.types[column]}', {column in source.optional}, raw.{column}, {condition}"
        for column, condition in invalid_conditions.items()
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (column_name, kind, optional, current_value, faulty)"
    return rejected.selectExpr(*_ROW_COLUMNS, unpivot_expr).where(
        "faulty and current_value <> ''"
    )


def _with_inferred_date_order(fields: DataFrame) -> DataFrame:
    """Add `habit`, the source's date order (`day` or `month` first), if its unambiguous dates agree on one."""
    day_first = repairs.parse_day_first_date("text")
    month_first = repairs.parse_month_first_date("text")
    unambiguous = fields.where(
        f"kind = 'date' and ({day_first} is null) <> ({month_first} is null)"
    )
    date_order_stats = aggregate(
        unambiguous,
        ["source"],
        f"count({day_first}) / count(*) as day_share",
        "count(*) as examples",
    )
    date_order_expr = f"case when day_share >= {MIN_DATE_ORDER_SHARE} then 'day' when 1 - day_share >= {MIN_DATE_ORDER_SHARE} then 'month' end"
    date_orders = date_order_stats.where(
        f"examples >= {MIN_DATE_ORDER_SAMPLES}"
    ).selectExpr("source", f"{date_order_expr} as habit")
    # Safe to broadcast: there is at most one row per source.
    return fields.join(broadcast(date_orders), "source", "left")


def _propose_format_fixes(invalid_fields: DataFrame) -> DataFrame:
    """Propose the first candidate repair that passes strict parsing for each invalid field."""
    repairs_by_condition = {
        "optional": repairs.placeholder_repairs("text"),
        "kind = 'date'": repairs.date_repairs("text", "habit"),
        "column_name = 'reading_month'": repairs.month_repairs("text"),
        "kind = 'double'": repairs.number_repairs("text"),
        "kind = 'int'": repairs.flag_repairs("text"),
        **{
            f"column_name = '{name}'": repairs.category_repairs("text", allowed)
            for name, allowed in _CATEGORIES.items()
        },
    }
    candidates = ", ".join(
        f"struct(if({condition}, {value}, null) as proposed_value, {to_sql_literal(justification)} as justification)"
        for condition, repair_exprs in repairs_by_condition.items()
        for justification, value in repair_exprs.items()
    )
    value = "candidate.proposed_value"
    is_valid = f"{value} = '' or {value} is not null and (kind <> 'date' or {parse_as_type(value, 'date')} is not null)"
    fields = add_optimizer_barrier(
        invalid_fields.selectExpr("*", f"{trim_whitespace('current_value')} as text")
    )
    first_valid = f"slice(filter(array({candidates}), candidate -> {is_valid}), 1, 1)"
    return _with_inferred_date_order(fields).selectExpr(
        *_ROW_COLUMNS, "column_name", "current_value", f"inline({first_valid})"
    )


def _propose_parent_id_fixes(
    rejected: DataFrame, source: Source, parents: DataFrame
) -> DataFrame:
    """Propose fixes for unknown parent ids matching exactly one accepted id after normalizing case, dashes and leading zeros."""
    parent_key = source.parent.key
    normalized_key = rf"regexp_replace(regexp_replace(upper({parent_key}), r'\p{{Pd}}', '-'), '(?<![0-9])0+(?=[0-9])', '') as plain"
    unique_matches = aggregate(
        parents,
        [normalized_key],
        f"min({parent_key}) as proposed_value",
        "count(*) as matches",
    ).where("matches = 1")
    return salted_lookup(
        rejected.where("has_parent is null").selectExpr("*", normalized_key),
        unique_matches,
        ["plain"],
    ).selectExpr(
        *_ROW_COLUMNS,
        f"'{parent_key}' as column_name",
        f"raw.{parent_key} as current_value",
        "proposed_value",
        "'the only accepted id that differs just in case, dashes or leading zeros' as justification",
    )


def _find_redundant_duplicates(
    rejected: DataFrame, source: Source, hot_ids: HotKeys
) -> DataFrame:
    """Find duplicates that differ only in whitespace padding, and open work orders superseded by a resolved row."""

    def build_trimmed_array(columns: list[str]) -> str:
        return f"array({', '.join(trim_whitespace(f'raw.{column}') for column in columns)})"

    is_work_order = source is WORK_ORDERS
    duplicates = rejected.where(
        f"record_id <> '' and contains(reason_code, '{DUPLICATE_ID}')"
    ).selectExpr(
        *_ROW_COLUMNS,
        f"{build_trimmed_array(source.columns)} as content",
        f"{build_trimmed_array(['unit_id', 'opened_date', 'priority'] if is_work_order else source.columns)} as subject",
        f"{'status' if is_work_order else 'string(null)'} as state",
    )
    duplicate_groups = aggregate(
        duplicates,
        ["record_id"],
        "min(content) = max(content) as same_content",
        "min(subject) = max(subject) and bool_or(state = 'RESOLVED') as since_resolved",
        "min(struct(field_values <> content as padded, field_values)).field_values as tidiest",
    )
    justification = """case
        when same_content and field_values <> tidiest then 'copy that differs only in padding'
        when since_resolved and state = 'OPEN' then 'earlier state of an order that has been resolved since'
    end"""
    classified = lookup(
        duplicates, duplicate_groups, ["record_id"], hot=hot_ids
    ).selectExpr(*_ROW_COLUMNS, f"{justification} as justification")
    return classified.where("justification is not null")


def _materialize_rejected_rows(extracts: Extracts, source: Source) -> DataFrame:
    rejected = extracts.verdicts(source).where("reason_code is not null")
    return materialize(
        rejected.selectExpr(
            "*", f"'{source.name}' as source", _field_values(source, "raw.")
        )
    )


def apply_repairs(
    raw: DataFrame, source: Source, approved_proposals: DataFrame
) -> DataFrame:
    """Apply approved proposals to a source's raw rows, including all exact duplicates of the targeted rows."""
    edits = aggregate(
        approved_proposals.where(f"source = '{source.name}'"),
        ["field_values"],
        "bool_or(action = 'drop_row') as dropped",
        *(
            f"max(if(column_name = '{column}', proposed_value, null)) as new_{column}"
            for column in source.columns
        ),
    )
    rows = as_text(raw, source).selectExpr("*", _field_values(source))
    retained_rows = salted_lookup(rows, edits, ["field_values"], "left").where(
        "dropped is not true"
    )
    return retained_rows.selectExpr(
        *(f"coalesce(new_{column}, {column}) as {column}" for column in source.columns)
    )


def _affected_rows(
    extracts: Extracts,
    proposals: DataFrame,
    rejected_leases: DataFrame,
    scratch: Scratch,
) -> Extracts:
    """Return the repaired rows needed to revalidate the records with proposals. No other rows are revalidated.

    This covers rows with a record's id, its parents, its unit's leases and readings, and leases sharing an id with those.
    """
    child_proposals = proposals.where(
        col("source").isin([source.name for source in UNIT_CHILDREN])
    )
    unit_id = f"if(column_name = 'unit_id', proposed_value, {trim_whitespace('field_values[1]')}) as id"
    record_id_filter = BloomFilter(proposals.selectExpr("record_id as id"), scratch)
    unit_id_filter = BloomFilter(child_proposals.selectExpr(unit_id), scratch)

    def repair_source(source: Source) -> DataFrame:
        raw = extracts.raw(source)
        subsets = (
            [record_id_filter.passing(raw, trim_to_empty(source.key))]
            if source.parent
            else [raw]
        )
        if source is not WORK_ORDERS and UNITS.key in source.columns:
            subsets.append(unit_id_filter.passing(raw, trim_to_empty(UNITS.key)))
        if source is LEASES:
            subsets.append(
                rejected_leases.where(
                    f"contains(reason_code, '{DUPLICATE_ID}')"
                ).select("raw.*")
            )
        return scratch.table(apply_repairs(union_all(subsets), source, proposals))

    repaired_dfs = run_concurrently(
        scratch.spark, *(partial(repair_source, source) for source in SOURCES)
    )
    return Extracts(dict(zip(SOURCES, repaired_dfs, strict=True)).get, extracts.period)


def propose_repairs(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return one row per `set_value` or `drop_row` proposal. The original `field_values` identify the target row."""
    extracts.accepted.store_units()
    rejected_dfs = run_concurrently(
        spark,
        *(partial(_materialize_rejected_rows, extracts, source) for source in SOURCES),
    )
    rejected = dict(zip(SOURCES, rejected_dfs, strict=True))
    children = [source for source in SOURCES if source.parent]
    proposal_dfs = [
        _propose_format_fixes(
            union_all(
                _find_invalid_fields(rejected[source], source) for source in children
            )
        ),
        *(
            _propose_parent_id_fixes(
                rejected[source], source, extracts.accepted.rows(source.parent)
            )
            for source in children
        ),
        *(
            _find_redundant_duplicates(
                rejected[source], source, extracts.hot_keys(source).ids
            )
            for source in SOURCES
        ),
    ]
    proposals = materialize(union_all(proposal_dfs)).selectExpr(
        *_ROW_COLUMNS,
        "if(column_name is null, 'drop_row', 'set_value') as action",
        f"* except ({', '.join(_ROW_COLUMNS)})",
    )

    with Scratch(spark) as scratch:
        repaired = _affected_rows(
            extracts, proposals, rejected[LEASES], scratch
        ).accepted
        repaired.store_units()
        accepted_ids = union_all(
            repaired.rows(source).selectExpr(
                f"'{source.name}' as source", f"{source.key} as record_id", "true as ok"
            )
            for source in SOURCES
        )
        dry_run_results = salted_lookup(
            proposals, accepted_ids, ["source", "record_id"], "left"
        )
        return materialize(
            dry_run_results.selectExpr(
                *proposals.columns, "ok is not null as accepted_after_repair"
            )
        )


def quarantine_repair(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Propose justified repairs for quarantined rows: malformed ids, nonstandard formats and redundant duplicates."""
    return propose_repairs(spark, Extracts.from_tables(spark, data_dir, period))
