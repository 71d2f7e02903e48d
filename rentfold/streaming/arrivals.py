"""Audit raw file arrivals and monitor hourly activity from object-store notifications."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentfold.errors import DataCheckError
from rentfold.functions.object_keys import audit_key
from rentfold.operators.frames import aggregate, to_schema_string, sum_exprs, union_all
from rentfold.operators.merge import greatest_per_key
from rentfold.plans.arrivals.outcomes import (
    IS_AUDITED,
    IS_FAILURE,
    build_object_lookup,
    classify_arrivals,
    summarize_messages,
)
from rentfold.plans.arrivals.records import unpack_messages
from rentfold.runtime import Scratch
from rentfold.sources.layout import Layout
from rentfold.sources.store import Change, TableStore
from rentfold.sources.tables import read_table, stream_table
from rentfold.streaming.runner import apply_stream, build_key_filter

log = logging.getLogger(__name__)

AUDITS = "audits"
PROBLEMS = "problems"
AUDIT_COUNTS = "audit_counts"
HOURLY_ACTIVITY = "hourly_activity"

_AUDIT_FIELDS = {
    "source_bucket": "string",
    "source_file": "string",
    "size_bytes": "bigint",
    "content_type": "string",
    "version_id": "string",
    "etag": "string",
    "status": "string",
}
_BATCH_COUNTS = [
    f"count_if({IS_AUDITED}) as files_audited",
    f"count_if({IS_FAILURE}) as records_failed",
    "count_if(outcome = 'superseded') as records_superseded",
]
_HOURLY_COUNTS = ["messages", "redeliveries", "files_audited", "failed_messages"]


class AuditCounts(NamedTuple):
    """Cumulative outcome counts across all notifications. A redelivered message is counted once."""

    files_audited: int = 0
    records_failed: int = 0
    records_superseded: int = 0


def _with_delivery_counts(events: DataFrame) -> DataFrame:
    """Union the events with one row per message holding its `deliveries_so_far` count from Spark's state store."""
    return union_all(
        [events, aggregate(events, ["message_id"], "count(*) as deliveries_so_far")]
    )


def _classify_batch(
    batch: DataFrame, objects: DataFrame, scratch: Scratch
) -> DataFrame:
    """Classify a micro-batch from `_with_delivery_counts`, flagging records of first-seen messages with `is_new`."""
    events = batch.where("deliveries_so_far is null")
    key_filter = build_key_filter(
        unpack_messages(events.select("body")), ["bucket_name", "object_key"], scratch
    )
    counts = batch.where("deliveries_so_far is not null").select(
        "message_id", "deliveries_so_far"
    )
    outcomes = classify_arrivals(events, build_object_lookup(key_filter(objects))).join(
        counts, "message_id"
    )
    return scratch.table(
        outcomes.selectExpr("*", "deliveries = deliveries_so_far as is_new")
    )


def audit_records(outcomes: DataFrame) -> DataFrame:
    """Serialize the audited outcomes to JSON, deduplicated to one `record` per `audit_key`."""
    audited = outcomes.where(IS_AUDITED).selectExpr(
        "*",
        "bucket_name as source_bucket",
        "object_key as source_file",
        "outcome as status",
    )
    records = audited.selectExpr(
        f"{audit_key('bucket_name', 'object_key', 'coalesce(version_id, etag)')} as audit_key",
        f"to_json(struct({', '.join(_AUDIT_FIELDS)}), map('ignoreNullFields', 'false')) as record",
    )
    return greatest_per_key(records, ["audit_key"], ["record"])


def audit_arrivals(
    events: DataFrame,
    objects: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running counts and one audit record per object identity.

    Failed and superseded records are stored in a separate table.
    """

    def build_changes(batch: DataFrame, scratch: Scratch) -> list[Change]:
        outcomes = _classify_batch(batch, objects, scratch)
        problems = outcomes.where(f"{IS_FAILURE} or outcome = 'superseded'").selectExpr(
            "message_id",
            "record_index",
            "bucket_name",
            "object_key",
            "version_id",
            "outcome",
            "reached",
        )
        counts = aggregate(outcomes.where("is_new"), [], *_BATCH_COUNTS)
        if AUDIT_COUNTS in store:
            counts = aggregate(
                counts.union(store.read(AUDIT_COUNTS)),
                [],
                *sum_exprs(AuditCounts._fields),
            )
        return [
            store.upsert(AUDITS, audit_records(outcomes), ["audit_key"]),
            store.upsert(PROBLEMS, problems, ["message_id", "record_index"]),
            store.replace(AUDIT_COUNTS, counts),
        ]

    return apply_stream(
        _with_delivery_counts(events), "arrival_audit", store, build_changes, interval
    )


def read_audit_counts(store: TableStore) -> AuditCounts:
    """Return the counts as of the last committed batch."""
    return (
        AuditCounts(*store.read(AUDIT_COUNTS).first())
        if AUDIT_COUNTS in store
        else AuditCounts()
    )


def audit_data_folder(
    spark: SparkSession, data_dir: str, store: TableStore
) -> AuditCounts:
    """Audit a data folder's unprocessed notifications and return the cumulative counts."""
    events = stream_table(spark, data_dir, "arrival_events")
    objects = read_table(spark, data_dir, "stored_objects")
    audit_arrivals(events, objects, store)
    counts = read_audit_counts(store)
    log.info("The audit under %s stands at %s", store.root, counts)
    return counts


def read_audits(store: TableStore) -> DataFrame:
    """Read the stored audit records and parse their JSON fields into columns."""
    parsed = store.read(AUDITS).selectExpr(
        "audit_key", f"from_json(record, '{to_schema_string(_AUDIT_FIELDS)}') as record"
    )
    return parsed.selectExpr("audit_key", "record.*")


def export_audits(store: TableStore, path: str) -> DataFrame:
    """Overwrite `path` with the audit records as JSON Lines, verify the row count and return the exported data."""
    audits = read_audits(store)
    audits.write.mode("overwrite").json(path, ignoreNullFields=False)
    exported = store.spark.read.json(path, audits.schema, mode="FAILFAST")
    if (actual := exported.count()) != (expected := audits.count()):
        raise DataCheckError(
            f"{path} holds {actual} audit records instead of {expected}."
        )
    return exported


def monitor_arrivals(
    events: DataFrame,
    objects: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of messages, redeliveries, audited files and failures per UTC hour of `sent_at`."""

    def build_changes(batch: DataFrame, scratch: Scratch) -> list[Change]:
        counts = aggregate(
            summarize_messages(_classify_batch(batch, objects, scratch), "is_new"),
            [
                "timestamp_seconds(unix_seconds(sent_at) - pmod(unix_seconds(sent_at), 3600)) as hour_start"
            ],
            "count_if(is_new) as messages",
            "sum(deliveries) - count_if(is_new) as redeliveries",
            "sum(if(is_new, files_audited, 0)) as files_audited",
            "count_if(is_new and status = 'failed') as failed_messages",
        )
        if HOURLY_ACTIVITY in store:
            existing = (
                store.read(HOURLY_ACTIVITY)
                .join(counts, "hour_start", "left_semi")
                .drop("nothing_audited")
            )
            counts = aggregate(
                existing.unionByName(counts), ["hour_start"], *sum_exprs(_HOURLY_COUNTS)
            )
        hourly_activity = counts.selectExpr("*", "files_audited = 0 as nothing_audited")
        return [store.upsert(HOURLY_ACTIVITY, hourly_activity, ["hour_start"])]

    return apply_stream(
        _with_delivery_counts(events),
        "arrival_activity",
        store,
        build_changes,
        interval,
    )


def arrival_audit_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume object-store notifications and maintain one audit record per raw CSV object received.

    Records are keyed by object identity, so writes are idempotent for redelivered and late messages.
    """
    store = TableStore(
        spark, Layout.for_job(spark, "streams", out_dir).stream("arrival_audit")
    )
    audit_data_folder(spark, data_dir, store)
    return read_audits(store)


def audit_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the audit, export it as JSON Lines for downstream tools and return a per-bucket summary."""
    layout = Layout.for_job(spark, "streams", out_dir)
    store = TableStore(spark, layout.stream("arrival_audit"))
    audit_data_folder(spark, data_dir, store)
    return aggregate(
        export_audits(store, layout.export("audit_log")),
        ["source_bucket"],
        "count(*) as audit_records",
        "count(distinct source_file) as distinct_files",
        "count(version_id) as versioned_records",
        "count_if(content_type is null) as untyped_records",
        "sum(size_bytes) as total_bytes",
    )


def arrival_activity_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume notifications and maintain counts of messages, audited files and failures per hour sent.

    An hour with messages but `nothing_audited` suggests that files are being uploaded to the wrong location.
    """
    store = TableStore(
        spark, Layout.for_job(spark, "streams", out_dir).stream("arrival_activity")
    )
    events = stream_table(spark, data_dir, "arrival_events")
    objects = read_table(spark, data_dir, "stored_objects")
    monitor_arrivals(events, objects, store)
    return store.read(HOURLY_ACTIVITY)
