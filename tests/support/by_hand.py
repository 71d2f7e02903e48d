"""Row-by-row, pure Python reference implementations of the file delivery and S3 notification jobs."""

import hashlib
import json
from collections import Counter, defaultdict, namedtuple
from urllib.parse import unquote_plus

from rentfold.sources.extracts import SOURCES
from tests.support.tables import read_rows

File = namedtuple(
    "File", "status missing_columns records upload", defaults=[None, (), None]
)
Record = namedtuple(
    "Record", "event_source event_name bucket_name object_key version_id event_etag"
)
Judged = namedtuple("Judged", "record stored outcome reached")

FAILURE_OUTCOMES = ("malformed", "not_found", "empty")


def csv_records(text):
    """Parse CSV text into records, character by character. Return None if a quoted field is unterminated."""
    records, fields, state = [], [""], "start"
    text += "\n"
    for position, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            records += [] if (fields, state) == ([""], "start") else [fields]
            fields, state = [""], "start"
        elif text[position : position + 2] != "\r\n" or position == len(text) - 2:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else records


def validate_file(upload, source):
    if upload is None:
        return File("missing")
    try:
        records = csv_records(upload.content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        records = None
    if not records or max(map(len, records)) > len(records[0]):
        return File("unreadable")
    header, *data = records
    if missing := sorted(set(source.columns) - set(header)):
        return File("missing_columns", ", ".join(missing))
    values = [
        [(fields + [""] * len(header))[header.index(name)] for name in source.columns]
        for fields in data
    ]
    return File("ok" if data else "no_rows", None, values, upload)


def validate_deliveries(data_dir):
    """Return the `File` validation result for each source, keyed by delivery id."""
    uploads = {
        (upload.delivery_id, upload.filename): upload
        for upload in read_rows(data_dir, "extract_files")
    }
    return {
        delivery_id: {
            source: validate_file(uploads.get((delivery_id, source.filename)), source)
            for source in SOURCES
        }
        for delivery_id in {delivery_id for delivery_id, _ in uploads}
    }


def is_complete(files):
    return all(file.status == "ok" for file in files.values())


def read_raw_with_deliveries(data_dir):
    """Read the raw tables and append the records from all complete deliveries."""
    complete_deliveries = list(
        filter(is_complete, validate_deliveries(data_dir).values())
    )
    return {
        source.raw_table: read_rows(data_dir, source.raw_table)
        + [record for files in complete_deliveries for record in files[source].records]
        for source in SOURCES
    }


def delivery_states(data_dir):
    for delivery_id, files in validate_deliveries(data_dir).items():
        status_counts = Counter(file.status for file in files.values())
        received_count = len(files) - status_counts["missing"]
        valid_count = status_counts["ok"]
        if is_complete(files):
            ready_at = max(file.upload.uploaded_at for file in files.values())
            yield delivery_id, received_count, valid_count, "ready", ready_at, sum(
                len(file.records) for file in files.values()
            )
        else:
            yield delivery_id, received_count, valid_count, (
                "waiting" if valid_count == received_count else "failed"
            ), None, None


def _get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_s3_event(body):
    try:
        records = _get_nested(json.loads(body or ""), "Records")
    except ValueError:
        records = None
    for record in records if isinstance(records, list) else []:
        key, version, etag = (
            _get_nested(record, "s3", "object", name)
            for name in ("key", "versionId", "eTag")
        )
        event_fields = (
            _get_nested(record, "eventSource"),
            _get_nested(record, "eventName"),
            _get_nested(record, "s3", "bucket", "name"),
        )
        yield Record(
            *event_fields,
            key and unquote_plus(key),
            version or None,
            etag and etag.strip('"'),
        )


def is_raw_csv(key):
    return key[:4] == "raw/" and key[-4:].lower() == ".csv"


def _classify_record(record, stored_object):
    conditions = {
        "ignored_event": lambda: (record.event_source, str(record.event_name)[:14])
        != ("aws:s3", "ObjectCreated:"),
        "malformed": lambda: None in (record.bucket_name, record.object_key),
        "ignored_key": lambda: not is_raw_csv(record.object_key),
        "not_found": lambda: stored_object is None,
        "empty": lambda: stored_object.size_bytes == 0,
        "superseded": lambda: not record.version_id
        and record.event_etag not in (None, stored_object.etag.strip('"')),
    }
    return next(
        (outcome for outcome, predicate in conditions.items() if predicate()),
        "accepted",
    )


def classify_messages(data_dir):
    """Map each distinct message to its classified records, as `Judged` tuples."""
    versions = defaultdict(list)
    for stored_object in read_rows(data_dir, "stored_objects"):
        versions[stored_object.bucket_name, stored_object.object_key].append(
            stored_object
        )
    messages = {}
    for message in set(read_rows(data_dir, "arrival_events")):
        classified = messages[message] = []
        for record in parse_s3_event(message.body):
            candidates = versions[record.bucket_name, record.object_key]
            matches = [
                obj for obj in candidates if record.version_id in (None, obj.version_id)
            ]
            stored_object = max(
                matches,
                key=lambda obj: (obj.last_modified, obj.version_id or ""),
                default=None,
            )
            reached = not any(
                previous.outcome in FAILURE_OUTCOMES for previous in classified
            )
            classified.append(
                Judged(
                    record,
                    stored_object,
                    _classify_record(record, stored_object),
                    reached,
                )
            )
    return messages


def audited(classified):
    return [
        entry for entry in classified if entry.outcome == "accepted" and entry.reached
    ]


def first_failure(classified):
    return next(
        (entry.outcome for entry in classified if entry.outcome in FAILURE_OUTCOMES),
        None,
    )


def build_audit_key(*key_parts):
    return f"audit/{hashlib.sha256(json.dumps(key_parts).encode()).hexdigest()}.json"


def audits(data_dir):
    audit_rows = set()
    for classified in classify_messages(data_dir).values():
        for record, stored_object, *_ in audited(classified):
            bucket = stored_object.bucket_name
            key = stored_object.object_key
            version = record.version_id
            etag = stored_object.etag[1:-1]
            audit_key = build_audit_key(bucket, key, version or etag)
            audit_rows.add(
                (
                    audit_key,
                    bucket,
                    key,
                    stored_object.size_bytes,
                    stored_object.content_type,
                    version,
                    etag,
                    "accepted",
                )
            )
    return audit_rows


def hourly_activity(data_dir):
    delivery_counts = Counter(read_rows(data_dir, "arrival_events"))
    counts_by_hour = defaultdict(list)
    for message, classified in classify_messages(data_dir).items():
        counts = (
            1,
            delivery_counts[message] - 1,
            len(audited(classified)),
            first_failure(classified) is not None,
        )
        counts_by_hour[
            message.sent_at.replace(minute=0, second=0, microsecond=0)
        ].append(counts)
    for hour, counts in counts_by_hour.items():
        messages, redeliveries, files, failed = map(sum, zip(*counts, strict=True))
        yield hour, messages, redeliveries, files, failed, files == 0
