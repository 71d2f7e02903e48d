"""Tests that S3 notification parsing and classification match the sequential reference implementation."""

import json
from collections import Counter

from rentfold import queries
from rentfold.plans.arrivals.records import unpack_messages
from tests.support import by_hand
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_rows


def iter_expected_records(data_dir):
    for message, classified in by_hand.classify_messages(data_dir).items():
        for index, entry in enumerate(classified):
            yield (message.message_id, index), entry


def test_edge_case_messages_cover_every_outcome(odd_dir):
    outcomes = {entry.outcome for _, entry in iter_expected_records(odd_dir)}
    assert outcomes == {
        "ignored_event",
        "ignored_key",
        "superseded",
        "accepted",
        *by_hand.FAILURE_OUTCOMES,
    }


def test_records_are_unpacked_once_per_message(spark, data_dir):
    expected = [(*key, *entry.record) for key, entry in iter_expected_records(data_dir)]
    assert_same_rows(collect_rows(queries.arrival_records(spark, data_dir)), expected)


def test_rejects_trailing_content_and_does_not_parse_strings_as_records(spark):
    # Synthetic messages, deliberately crafted to look valid to the parser.
    record = {"eventSource": "aws:s3", "eventName": 'say "a": \\'}
    valid_body = json.dumps(
        {"Records": [json.dumps(record), record, None, 7, [record]]}, indent=1
    )
    bodies = [
        valid_body,
        valid_body + ',{"end_mark":true}] junk',
        valid_body + ',{"end_mark":"true"}]',
        valid_body + "]",
        valid_body + " {}",
    ]
    result_df = unpack_messages(
        create_df(spark, list(enumerate(bodies)), "message_id int, body string")
    )
    expected = [
        (0, index, *fields)
        for index, fields in enumerate(by_hand.parse_s3_event(valid_body))
    ]
    assert_same_rows(
        collect_rows(result_df.where("record_index is not null")), expected
    )


def test_failure_skips_remaining_records_in_message(spark, data_dir):
    expected = [
        (*key, entry.outcome, entry.reached)
        for key, entry in iter_expected_records(data_dir)
    ]
    assert_same_rows(collect_rows(queries.arrival_outcomes(spark, data_dir)), expected)


def test_every_message_has_a_result(spark, data_dir):
    delivery_counts = Counter(read_rows(data_dir, "arrival_events"))
    expected = []
    for message, classified in by_hand.classify_messages(data_dir).items():
        audited_count = len(by_hand.audited(classified))
        failure = by_hand.first_failure(classified)
        status = "failed" if failure else "ok" if audited_count else "nothing_audited"
        expected.append(
            (
                message.message_id,
                delivery_counts[message],
                len(classified),
                audited_count,
                failure,
                status,
            )
        )
    assert_same_rows(
        collect_rows(queries.arrival_message_results(spark, data_dir)), expected
    )


def test_unaudited_uploads_are_listed_with_cause(spark, data_dir):
    accepted = [
        entry
        for _, entry in iter_expected_records(data_dir)
        if entry.outcome == "accepted"
    ]
    accepted_objects = {entry.stored for entry in accepted}
    audited_objects = {entry.stored for entry in by_hand.audited(accepted)}
    expected = [
        (
            *obj[:4],
            (
                "empty"
                if not obj.size_bytes
                else "blocked" if obj in accepted_objects else "no_valid_event"
            ),
        )
        for obj in read_rows(data_dir, "stored_objects")
        if by_hand.is_raw_csv(obj.object_key) and obj not in audited_objects
    ]
    assert_same_rows(collect_rows(queries.unaudited_uploads(spark, data_dir)), expected)
