"""Data quality job: validate raw extracts and write typed staging, a quarantine with reason codes and a reconciled report."""

from collections import Counter
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentfold.errors import DataCheckError
from rentfold.functions.text import identifier, trim_whitespace
from rentfold.operators.frames import aggregate, create_literal_df
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.ingest.manifest import (
    FolderCheck,
    check_csv_folder,
    check_raw_tables,
)
from rentfold.plans.portfolio import Extracts, accepted_portfolio
from rentfold.plans.quality.rules import (
    DUPLICATE_ID,
    EXACT_DUPLICATE,
    MISSING_RESPONSE_RETAINED,
)
from rentfold.plans.quality.validation import (
    accepted_rows,
    extra_columns,
    rejected_rows,
)
from rentfold.runtime import Scratch, new_run_id, run_concurrently
from rentfold.sources.datasets import counting_session
from rentfold.sources.extracts import EXTRAS, PROPERTIES, SOURCES, WORK_ORDERS, Source
from rentfold.sources.files import require_disjoint_paths, write_json
from rentfold.sources.layout import Layout
from rentfold.sources.staging import (
    check_staging,
    read_quarantine,
    read_staging,
    write_quarantine,
    write_staging,
)

QualityReport = dict[str, dict[str, Any]]

_SUMMARY_METRICS = (
    "input_rows",
    "accepted_rows",
    "quarantined_rows",
    "exact_duplicates",
    "duplicate_identifiers",
)


def _is_blank(column: str, sql_type: str) -> str:
    """Build a SQL check for a blank value. Validated strings are already trimmed, and a parsed value is never blank."""
    return (
        f"{column} = ''"
        if sql_type == "string"
        else f"if({column} is null, {trim_whitespace(f'raw.{column}')} = '', false)"
    )


def _materialize_validation_results(
    scratch: Scratch, extracts: Extracts, source: Source, layout: Layout
) -> DataFrame:
    """Validate a source against its staged parents and materialize the results, with blank flags for profiling."""
    parents = (
        read_staging(scratch.spark, layout, source.parent) if source.parent else None
    )
    extras = [
        f"raw.{EXTRAS}.{identifier(name)}"
        for name in extra_columns(extracts.raw(source))
    ]
    blank_checks = [
        *(_is_blank(*column) for column in source.types.items()),
        *(f"{trim_whitespace(field)} = ''" for field in extras),
    ]
    blank_flags = [
        f"{check} as blank_{index}" for index, check in enumerate(blank_checks)
    ]
    # Keep the raw text only for rows that will be written to quarantine.
    raw_expr = "if(reason_code is null and copies = 1, null, raw) as raw"
    validation_columns = ["copies", "reason_code", "copy_reason_code"]
    return scratch.table(
        extracts.verdicts(source, parents).selectExpr(
            *source.columns, raw_expr, *validation_columns, *blank_flags
        )
    )


def _profile(
    judged: DataFrame, source: Source, extras: list[str]
) -> tuple[dict[str, Any], dict[str, int]]:
    """Return a source's input metrics and the count for the warning-only rule."""
    types = {**source.types, **dict.fromkeys(extras, "string")}
    is_retained = (
        "reason_code is null and response_hours is null"
        if source is WORK_ORDERS
        else "false"
    )
    # Only rows flagged DUPLICATE_ID can share an id, so only those need grouping by id.
    counts_by_id = aggregate(
        judged,
        [
            f"if(contains(reason_code, '{DUPLICATE_ID}'), raw.{source.key}, null) as shared_id"
        ],
        "count(*) as distinct_rows",
        "sum(copies) as row_count",
        f"count_if({is_retained}) as retained",
        *(
            f"sum(if(blank_{index}, copies, 0)) as blank_{index}"
            for index in range(len(types))
        ),
    )
    count_exprs = ["if(shared_id is null, distinct_rows, 1)", *counts_by_id.columns[2:]]
    id_count, row_count, retained_count, *blank_counts = aggregate(
        counts_by_id, [], *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
    ).first()
    metrics = {
        "input_rows": row_count,
        "duplicate_identifiers": row_count - id_count,
        "blank_values": dict(zip(types, blank_counts, strict=True)),
        "types": types,
    }
    return metrics, (
        {MISSING_RESPONSE_RETAINED: retained_count} if source is WORK_ORDERS else {}
    )


def _quarantine_and_report(
    judged: DataFrame, extracts: Extracts, source: Source, layout: Layout, run_id: str
) -> QualityReport:
    """Write a source's quarantine, and report its input metrics and the counts read back from the quarantine."""

    def write_and_count_quarantine() -> dict[str, int]:
        write_quarantine(
            rejected_rows(judged).withColumn("run_id", lit(run_id)), layout, source
        )
        return dict(
            read_quarantine(judged.sparkSession, layout, source)
            .groupBy("reason_code")
            .count()
            .collect()
        )

    compute_profile = partial(
        _profile, judged, source, extra_columns(extracts.raw(source))
    )
    quarantine_counts, (profile, warning_counts) = run_concurrently(
        judged.sparkSession, write_and_count_quarantine, compute_profile
    )
    rule_counts = Counter(warning_counts)
    for reason_codes, row_count in quarantine_counts.items():
        rule_counts.update(dict.fromkeys(reason_codes.split(";"), row_count))
    counts = {
        "quarantined_rows": sum(quarantine_counts.values()),
        "exact_duplicates": rule_counts[EXACT_DUPLICATE],
    }
    return {
        source.name: {
            "run_id": run_id,
            **profile,
            "rule_counts": dict(sorted(rule_counts.items())),
            **counts,
        }
    }


def _stage_and_quarantine(
    spark: SparkSession, extracts: Extracts, source: Source, layout: Layout, run_id: str
) -> QualityReport:
    """Split a source into staging and quarantine, then recursively process its children against the staged rows."""

    def stage_with_children(judged: DataFrame) -> list[QualityReport]:
        write_staging(accepted_rows(judged, source), layout, source)
        children = [child for child in SOURCES if child.parent is source]
        return run_concurrently(
            spark,
            *(
                partial(_stage_and_quarantine, spark, extracts, child, layout, run_id)
                for child in children
            ),
        )

    with Scratch(spark) as scratch:
        validation_results = _materialize_validation_results(
            scratch, extracts, source, layout
        )
        quarantine_source = partial(
            _quarantine_and_report, validation_results, extracts, source, layout, run_id
        )
        source_report, child_reports = run_concurrently(
            spark, quarantine_source, partial(stage_with_children, validation_results)
        )
    return {
        name: metrics
        for report in (source_report, *child_reports)
        for name, metrics in report.items()
    }


def reconcile(report: QualityReport) -> None:
    """Raise unless each source's input row count equals its accepted plus quarantined row counts."""
    for name, metrics in report.items():
        if (
            metrics["input_rows"]
            != metrics["accepted_rows"] + metrics["quarantined_rows"]
        ):
            raise DataCheckError(
                f"{name}: {metrics['input_rows']} input rows, but {metrics['accepted_rows']} accepted "
                f"and {metrics['quarantined_rows']} quarantined."
            )


def stage_extracts(
    spark: SparkSession, extracts: Extracts, layout: Layout, run_id: str
) -> QualityReport:
    """Overwrite staging, quarantine and the quality report, and return the report."""
    report = _stage_and_quarantine(spark, extracts, PROPERTIES, layout, run_id)
    count_session = counting_session(spark)
    staged_counts = run_concurrently(
        spark,
        *(read_staging(count_session, layout, source).count for source in SOURCES),
    )
    for source, row_count in zip(SOURCES, staged_counts, strict=True):
        report[source.name]["accepted_rows"] = row_count
    reconcile(report)
    write_json(spark, layout.quality_report, report)
    return report


def run_quality(
    spark: SparkSession,
    raw_dir: str,
    layout: Layout,
    period: Period = DEFAULT_PERIOD,
    run_id: str | None = None,
    check: FolderCheck = check_csv_folder,
) -> QualityReport:
    """Ingest and validate a folder of extracts. Nothing is written unless all five sources can be ingested."""
    output_paths = [
        get_path(source)
        for source in SOURCES
        for get_path in (layout.staging, layout.quarantine)
    ]
    require_disjoint_paths(spark, raw_dir, [layout.manifest, *output_paths])
    with Scratch(spark) as scratch:
        folder = check(spark, raw_dir, scratch)
        run_staging = partial(
            stage_extracts,
            spark,
            Extracts(folder.rows.get, period),
            layout,
            run_id or new_run_id(),
        )
        return run_concurrently(
            spark, run_staging, partial(folder.write_manifest, layout)
        )[0]


def summarize_quality_report(spark: SparkSession, report: QualityReport) -> DataFrame:
    """Return the summary metrics of a quality report, one row per source."""
    rows = [
        {"source": name, **{key: metrics[key] for key in _SUMMARY_METRICS}}
        for name, metrics in report.items()
    ]
    return create_literal_df(spark, rows)


def quality_run(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Split the raw extracts into staging and quarantine, and return the reconciled row counts per source."""
    layout = Layout.for_job(spark, "quality", out_dir)
    return summarize_quality_report(
        spark, run_quality(spark, data_dir, layout, period, check=check_raw_tables)
    )


def staged_work_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the accepted work orders as CSV with their SLA flags, then read them back as typed rows and validate them."""
    layout = replace(Layout.for_job(spark, "staging", out_dir), staging_format="csv")
    write_staging(accepted_portfolio(spark, data_dir).work_orders, layout, WORK_ORDERS)
    staged = read_staging(spark, layout, WORK_ORDERS)
    check_staging({WORK_ORDERS: staged})
    return staged
