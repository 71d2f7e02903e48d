"""Classify notification records by joining them to the objects they reference."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.object_keys import strip_etag_quotes, is_raw_csv
from rentfold.operators.frames import aggregate
from rentfold.operators.joins import hot_keys, lookup
from rentfold.operators.merge import greatest_per_key
from rentfold.plans.arrivals.records import deduplicate_messages, unpack_messages
from rentfold.sources.tables import read_table

IS_FAILURE = "outcome in ('malformed', 'not_found', 'empty')"
IS_AUDITED = "outcome = 'accepted' and reached"

_OUTCOME = f"""case
    when record_index is null then null
    when (event_source = 'aws:s3' and startswith(event_name, 'ObjectCreated:')) is not true then 'ignored_event'
    when bucket_name is null or object_key is null then 'malformed'
    when not {is_raw_csv("object_key")} then 'ignored_key'
    when size_bytes is null then 'not_found'
    when size_bytes = 0 then 'empty'
    when version_id is null and event_etag <> etag then 'superseded'
    else 'accepted'
end"""


def get_latest_objects(objects: DataFrame) -> DataFrame:
    """Return the latest version of each object in a listing."""
    return greatest_per_key(
        objects, ["bucket_name", "object_key"], ["last_modified", "version_id"]
    )


def build_object_lookup(objects: DataFrame) -> DataFrame:
    """Build a lookup of raw CSV objects by `requested_version`: the version id, or an empty string for the latest."""
    raw_csvs = objects.where(is_raw_csv("object_key"))
    by_version = raw_csvs.where("version_id <> ''").selectExpr(
        "*", "version_id as requested_version"
    )
    return by_version.union(
        get_latest_objects(raw_csvs).selectExpr("*", "'' as requested_version")
    ).selectExpr(
        "bucket_name",
        "object_key",
        "requested_version",
        "version_id as stored_version_id",
        "size_bytes",
        "content_type",
        f"{strip_etag_quotes('etag')} as etag",
    )


def _unpack_object_requests(messages: DataFrame) -> DataFrame:
    return unpack_messages(messages).selectExpr(
        "*", "coalesce(version_id, '') as requested_version"
    )


def classify_arrivals(events: DataFrame, object_lookup: DataFrame) -> DataFrame:
    """Join each record to its object and add the `outcome` and `reached` columns.

    `reached` is false for records after the first failure in their message. A message with no records yields one row
    with a null `record_index`. Each window partition holds one message's records, which come from a single input row.
    """
    join_keys = ["bucket_name", "object_key", "requested_version"]
    skewed = hot_keys(events, join_keys, derive=_unpack_object_requests)
    joined = lookup(
        _unpack_object_requests(deduplicate_messages(events)),
        object_lookup,
        join_keys,
        "left",
        skewed,
    )
    first_failure = (
        f"min(if({IS_FAILURE}, record_index, null)) over (partition by message_id)"
    )
    return joined.selectExpr("*", f"{_OUTCOME} as outcome").selectExpr(
        "*", f"coalesce(record_index <= {first_failure}, true) as reached"
    )


def summarize_messages(outcomes: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return one row per message with its record count, audited file count, first failure and status."""
    totals = aggregate(
        outcomes,
        ["message_id", "sent_at", "deliveries", *extra_group_columns],
        "count(record_index) as record_count",
        f"count_if({IS_AUDITED}) as files_audited",
        f"max(if({IS_FAILURE} and reached, outcome, null)) as failure",
    )
    status = "case when failure is not null then 'failed' when files_audited = 0 then 'nothing_audited' else 'ok' end"
    return totals.selectExpr("*", f"{status} as status")


def find_unaudited(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return every raw CSV object version with no matching audited record, along with the `cause`."""
    accepted = classify_arrivals(events, build_object_lookup(objects)).where(
        "outcome = 'accepted'"
    )
    # A struct join key is null-safe, so unversioned objects still match on their null version id.
    key_template = "struct(bucket_name, object_key, {} as version_id) as identity"
    audit_status = aggregate(
        accepted,
        [key_template.format("stored_version_id")],
        "bool_or(reached) as audited",
    )
    raw_csvs = objects.where(is_raw_csv("object_key")).selectExpr(
        key_template.format("version_id"), "size_bytes"
    )
    cause = "case when size_bytes = 0 then 'empty' when not audited then 'blocked' else 'no_valid_event' end"
    unaudited = raw_csvs.join(audit_status, "identity", "left").where(
        "audited is not true"
    )
    return unaudited.selectExpr("identity.*", "size_bytes", f"{cause} as cause")


def _load_arrival_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    object_lookup = build_object_lookup(read_table(spark, data_dir, "stored_objects"))
    return classify_arrivals(
        read_table(spark, data_dir, "arrival_events"), object_lookup
    )


def arrival_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `outcome` of validating each notification record against the object it references.

    A malformed record, or one whose object is missing or empty, fails its message: later records are not `reached`.
    """
    records = _load_arrival_outcomes(spark, data_dir).where("record_index is not null")
    return records.select("message_id", "record_index", "outcome", "reached")


def arrival_message_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification's delivery, record and audited file counts, and its first failure, if any.

    `nothing_audited` flags messages that raise no error but audit no files, for example because of a wrong key prefix.
    """
    return summarize_messages(_load_arrival_outcomes(spark, data_dir)).drop("sent_at")


def unaudited_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored raw CSV objects that have no audit record, along with the `cause`.

    The check starts from the object listing, so it also finds uploads whose notification was lost.
    """
    return find_unaudited(
        read_table(spark, data_dir, "arrival_events"),
        read_table(spark, data_dir, "stored_objects"),
    )
