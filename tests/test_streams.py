"""Streaming results match a single batch run, regardless of how the input is split or where a run fails."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentfold import queries
from rentfold.operators.joins import lookup
from rentfold.plans.mart.model import Mart
from rentfold.sources.mart_tables import FACTS
from rentfold.sources.store import TableStore
from rentfold.sources.tables import stream_table
from rentfold.streaming.arrivals import PROBLEMS, read_audit_counts
from rentfold.streaming.corrections import REJECTED_CORRECTIONS
from rentfold.streaming.intake import DELIVERY_STATES, track_delivery_status
from rentfold.streaming.operations import build_sla_totals
from tests.support import by_hand
from tests.support.results import (
    assert_matches_reference,
    assert_same_rows,
    collect_rows,
    query_reference_rows,
)
from tests.support.small_portfolio import (
    FEBRUARY,
    JANUARY,
    MART_ROWS,
    make_raw_tables,
    make_staged_fact,
    make_stored_fact,
)
from tests.support.tables import write_tables


class StreamRecoveryHarness:
    """Streams a table in three parts, injecting one failure just before a commit and one just after it."""

    def __init__(self, spark, tables, data_dir, layout):
        self.spark = spark
        self.tables = tables
        self.data_dir = str(data_dir)
        self.layout = layout

    def __call__(self, job, source_table):
        rows = self.tables[source_table]
        write_tables(self.data_dir, {**self.tables, source_table: rows[0::3]})
        self._run(job)
        write_tables(self.data_dir, {source_table: rows[1::3]})
        self._run_and_stop(job, commit=lambda *_, **__: None)
        self._run_and_stop(job, commit=TableStore.commit)
        write_tables(self.data_dir, {source_table: rows[2::3]})
        return self._run(job)

    def _run(self, job):
        return job(self.spark, self.data_dir, out_dir=self.layout.root)

    def _run_and_stop(self, job, commit):
        def commit_and_fail(*args, **kwargs):
            commit(*args, **kwargs)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            monkeypatch.setattr(TableStore, "commit", commit_and_fail)
            self._run(job)


@pytest.fixture
def run_roughly(spark, odd_tables, tmp_path, layout):
    return StreamRecoveryHarness(spark, odd_tables, tmp_path / "data", layout)


def expected_rejected_rows(query_name, data_dir):
    return query_reference_rows(
        query_name, data_dir, "FROM result WHERE reason_code IS NOT NULL"
    )


def test_audit_stream_audits_each_object_once_and_records_problems(
    spark, run_roughly, odd_dir, layout
):
    assert_same_rows(
        collect_rows(run_roughly(queries.arrival_audit_stream, "arrival_events")),
        by_hand.audits(odd_dir),
    )
    expected = [
        (message.message_id, index, record.outcome)
        for message, records in by_hand.classify_messages(odd_dir).items()
        for index, record in enumerate(records)
        if record.outcome in (*by_hand.FAILURE_OUTCOMES, "superseded")
    ]
    store = TableStore(spark, layout.stream("arrival_audit"))
    assert_same_rows(
        collect_rows(store.read(PROBLEMS), "message_id", "record_index", "outcome"),
        expected,
    )
    audited_count = sum(
        len(by_hand.audited(records))
        for records in by_hand.classify_messages(odd_dir).values()
    )
    superseded_count = sum(outcome == "superseded" for *_, outcome in expected)
    assert read_audit_counts(store) == (
        audited_count,
        len(expected) - superseded_count,
        superseded_count,
    )


def test_audit_export_contains_each_record_once_for_any_json_reader(
    spark, odd_dir, layout
):
    audits = by_hand.audits(odd_dir)
    export_dir = layout.export("audit_log")
    for _ in range(2):
        summary = collect_rows(queries.audit_log_export(spark, odd_dir, layout.root))
    lines = [
        line
        for path in Path(export_dir).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert_same_rows([tuple(json.loads(line).values()) for line in lines], audits)
    assert spark.read.json(export_dir).count() == len(audits)
    expected = []
    for bucket in {audit[1] for audit in audits}:
        _, _, files, sizes, types, versions, *_ = zip(
            *(audit for audit in audits if audit[1] == bucket), strict=True
        )
        expected.append(
            (
                bucket,
                len(files),
                len(set(files)),
                sum(map(bool, versions)),
                types.count(None),
                sum(sizes),
            )
        )
    assert_same_rows(summary, expected)


def test_late_and_redelivered_messages_count_in_the_hour_they_were_sent(
    run_roughly, odd_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    hourly_df = run_roughly(queries.arrival_activity_stream, "arrival_events")
    assert_same_rows(collect_rows(hourly_df), list(by_hand.hourly_activity(odd_dir)))


def test_delivery_becomes_ready_when_files_arrive_in_separate_batches(
    run_roughly, odd_dir
):
    states_df = run_roughly(queries.delivery_intake_stream, "extract_files")
    assert_same_rows(collect_rows(states_df), list(by_hand.delivery_states(odd_dir)))


def test_older_correction_does_not_overwrite_newer_correction(
    spark, run_roughly, odd_dir, layout
):
    dashboard_df = run_roughly(queries.dashboard_stream, "stage_property_month")
    assert_matches_reference(dashboard_df.toArrow(), "dashboard_stream", odd_dir)
    invalid_rows_sql = "SELECT load_id, property_id, month FROM result WHERE broken NOT IN ([], ['primary_key'])"
    rejected = collect_rows(
        Mart(spark, layout.mart).read(REJECTED_CORRECTIONS),
        "load_id",
        "property_id",
        "month",
    )
    assert_same_rows(
        rejected, query_reference_rows("checked_stage_rows", odd_dir, invalid_rows_sql)
    )


def count_rows_written(job, layout):
    before = set(Path(layout.root).rglob("*.parquet"))
    job()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(Path(layout.root).rglob("*.parquet")) - before
    )


def test_new_row_with_blank_id_does_not_rewrite_existing_rows(spark, tmp_path, layout):
    *initial_rows, new_row = [
        ("", "01-a", "2026-01-05", "", "LOW", "", str(cost), "OPEN")
        for cost in range(500)
    ]
    data_dir = write_tables(
        tmp_path / "data", make_raw_tables(work_orders=initial_rows)
    )
    queries.work_order_sla_stream(spark, data_dir, layout.root)
    write_tables(data_dir, {"raw_work_orders": [new_row]})
    assert (
        count_rows_written(
            lambda: queries.work_order_sla_stream(spark, data_dir, layout.root), layout
        )
        == 2
    )
    assert (
        build_sla_totals(TableStore(spark, layout.stream("service_levels")))
        .quarantine()
        .count()
        == 500
    )


def test_correction_is_written_incrementally_and_merged_by_later_upsert(
    spark, tmp_path, layout
):
    other_facts = [make_stored_fact(f"p{i}", JANUARY) for i in range(300)]
    corrections = [
        make_staged_fact(1, "01", month, open_orders=50)
        for month in (JANUARY, FEBRUARY)
    ]
    tables = {
        **MART_ROWS,
        FACTS.name: MART_ROWS[FACTS.name] + other_facts,
        "stage_property_month": corrections,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    assert (
        count_rows_written(
            lambda: queries.dashboard_stream(spark, data_dir, layout.root), layout
        )
        < 10
    )

    load_dir = write_tables(
        tmp_path / "load",
        {"stage_property_month": [make_staged_fact(2, "01", JANUARY, open_orders=60)]},
    )
    facts_df = queries.fact_batch_upsert(spark, load_dir, layout.root)
    assert dict(
        collect_rows(facts_df.where("open_orders > 2"), "month", "open_orders")
    ) == {JANUARY: 60, FEBRUARY: 50}
    assert facts_df.count() == 304


@pytest.mark.parametrize(
    "job, expected",
    [
        (queries.arrival_audit_stream, by_hand.audits),
        (queries.arrival_activity_stream, by_hand.hourly_activity),
        (queries.delivery_intake_stream, by_hand.delivery_states),
    ],
)
def test_stream_ingests_single_file_table(spark, sample_dir, job, expected):
    assert_same_rows(collect_rows(job(spark, sample_dir)), list(expected(sample_dir)))


def test_stream_with_trigger_interval_ingests_new_files(
    spark, tmp_path, odd_tables, odd_dir, layout
):
    files = odd_tables["extract_files"]
    store = TableStore(spark, layout.root)
    data_dir = write_tables(tmp_path / "data", {"extract_files": files[:20]})
    query = track_delivery_status(
        stream_table(spark, data_dir, "extract_files", files_per_batch=1),
        store,
        "1 second",
    )
    try:
        query.processAllAvailable()
        staging_dir = write_tables(tmp_path / "arriving", {"extract_files": files[20:]})
        Path(staging_dir, "extract_files.parquet/part-0.parquet").rename(
            f"{data_dir}/extract_files.parquet/late.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(store.read(DELIVERY_STATES)),
        list(by_hand.delivery_states(odd_dir)),
    )
