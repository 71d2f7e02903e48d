"""Parse notification messages into typed records."""

from pyspark.sql import DataFrame, SparkSession

from rentfold.functions.object_keys import strip_etag_quotes, url_decode
from rentfold.operators.frames import aggregate
from rentfold.sources.tables import read_table

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_STRING_TEXT = r'(?:[^"\\]++|\\.)*+'
_RECORD_SCHEMA = (
    "eventSource string, eventName string, "
    "s3 struct<bucket: struct<name: string>, object: struct<key: string, versionId: string, eTag: string>>"
)


def deduplicate_messages(events: DataFrame) -> DataFrame:
    """Deduplicate messages and count their `deliveries`. Redelivered copies are identical in all columns."""
    return aggregate(
        events, ["message_id", "sent_at", "body"], "count(*) as deliveries"
    )


def unpack_messages(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per record. A message with no records yields one row with a null `record_index`."""
    # Spark's JSON parser returns partial results on error and ignores trailing text. Parsing a sentinel appended after
    # the body proves the body is one complete JSON value. The sentinel is the body's hash, so it cannot occur in it.
    wrapped_body = """concat('[', body, ',{"end_mark":"', end_mark, '"}]')"""
    # Parse records as strings first, so a type mismatch in one does not affect the others.
    parts = f"from_json({wrapped_body}, 'array<struct<Records: array<string>, end_mark: string>>', {_STRICT_JSON})"
    # As text, a JSON object looks the same as a string containing one. Blanking all string values distinguishes them.
    blanked_body = rf"""regexp_replace(body, r'("{_STRING_TEXT}"\s*+:)|("){_STRING_TEXT}(")', '$1$2$3')"""
    shapes = (
        f"from_json({blanked_body}, 'Records array<string>', {_STRICT_JSON}).Records"
    )
    objects = f"zip_with(get(parts, 0).Records, {shapes}, (text, shape) -> if(startswith(shape, '{{'), text, null))"
    records = (
        f"if(size(parts) = 2 and get(parts, 1).end_mark = end_mark, {objects}, null)"
    )
    metadata_columns = [column for column in messages.columns if column != "body"]
    return (
        messages.selectExpr("*", "sha2(body, 256) as end_mark")
        .selectExpr("*", f"{parts} as parts")
        .selectExpr(
            *metadata_columns, f"posexplode_outer({records}) as (record_index, text)"
        )
        .selectExpr(
            *metadata_columns,
            "record_index",
            f"from_json(text, '{_RECORD_SCHEMA}', {_STRICT_JSON}) as record",
        )
        .selectExpr(
            *metadata_columns,
            "record_index",
            "record.eventSource as event_source",
            "record.eventName as event_name",
            "record.s3.bucket.name as bucket_name",
            f"{url_decode('record.s3.object.key')} as object_key",
            "nullif(record.s3.object.versionId, '') as version_id",
            f"{strip_etag_quotes('record.s3.object.eTag')} as event_etag",
        )
    )


def arrival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of each deduplicated notification, with the object key URL-decoded.

    Records are not filtered, so the result shows what the object store sent. Invalid JSON messages yield no records.
    """
    messages = deduplicate_messages(
        read_table(spark, data_dir, "arrival_events")
    ).select("message_id", "body")
    return unpack_messages(messages).where("record_index is not null")
