"""Tests for stage ordering, retries, restarts and locking in the monthly close."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import pytest

from rentfold.errors import ConcurrentRunError, SettingsError, StageError
from rentfold.period import Period
from rentfold.plans import close
from rentfold.plans.close import STAGES, MonthlyClose
from rentfold.plans.ingest.manifest import check_raw_tables
from rentfold.plans.mart.model import Mart
from rentfold.plans.mart.reports import period_dashboard
from rentfold.sources.files import Journal, write_json
from rentfold.sources.mart_tables import FACTS
from rentfold.sources.run_lock import RunLock
from rentfold.sources.store import TableStore
from tests.support.results import assert_matches_reference


@dataclass(frozen=True)
class StubClosePipeline(MonthlyClose):
    """A monthly close whose stages only record their attempts. Each entry in `failures` fails that stage once."""

    failures: list[str] = field(default_factory=list)
    attempts: list[str] = field(default_factory=list)

    def extraction(self):
        self._attempt("extraction")

    def transformation(self):
        self._attempt("transformation")

    def loading(self):
        self._attempt("loading")

    def _attempt(self, stage):
        self.attempts.append(stage)
        if stage in self.failures:
            self.failures.remove(stage)
            raise OSError("disk gone")


@pytest.fixture
def rehearsal(spark, tmp_path, layout):
    return StubClosePipeline(
        spark, str(tmp_path / "raw"), layout, run_id="june", retry_delay_seconds=0
    )


def test_selected_stages_run_in_pipeline_order(rehearsal):
    rehearsal.run(["loading", "extraction"])
    assert rehearsal.attempts == ["extraction", "loading"]


def test_failed_stage_is_retried_once(rehearsal):
    replace(rehearsal, failures=["transformation"]).run()
    assert rehearsal.attempts == [
        "extraction",
        "transformation",
        "transformation",
        "loading",
    ]


def test_second_failure_alerts_and_restart_resumes_from_failed_stage(rehearsal):
    alerts = []
    with pytest.raises(
        StageError, match="Run june stopped in stage transformation: disk gone"
    ):
        replace(
            rehearsal, failures=["transformation"] * 2, on_failure=alerts.append
        ).run()
    assert [(alert.run_id, alert.stage) for alert in alerts] == [
        ("june", "transformation")
    ]
    rehearsal.run()
    assert rehearsal.attempts == ["extraction", *["transformation"] * 3, "loading"]


def test_restart_reruns_all_stages_if_another_run_used_output_dir(rehearsal):
    rehearsal.run(["extraction"])
    replace(rehearsal, run_id="other", attempts=[]).run(["extraction"])
    rehearsal.run()
    assert rehearsal.attempts == ["extraction", *STAGES]


def test_rejects_output_inside_raw_dir(rehearsal, tmp_path):
    with pytest.raises(SettingsError, match="outside the raw folder"):
        replace(rehearsal, raw_dir=str(tmp_path)).run()


def test_lock_prevents_concurrent_runs_on_same_output_dir(spark, layout, rehearsal):
    with RunLock(spark, layout.runs, "may"), pytest.raises(
        ConcurrentRunError, match="Run may is still working"
    ):
        rehearsal.run()
    rehearsal.run()
    assert rehearsal.attempts == list(STAGES)


def test_stale_lock_expires_but_slow_run_keeps_its_lock(spark, layout):
    Journal(spark, layout.runs).take(1, {"run_id": "dead", "first_number": 1})
    time.sleep(2.5)
    with RunLock(spark, layout.runs, "slow", stale_after=2):
        time.sleep(2.5)
        with pytest.raises(ConcurrentRunError), RunLock(
            spark, layout.runs, "impatient", stale_after=2
        ):
            pass


def test_run_cannot_resume_with_different_period(rehearsal):
    rehearsal.run(["extraction"])
    with pytest.raises(SettingsError, match="other months need a new id"):
        replace(rehearsal, period=Period.of("2026-02", "2026-07")).run()


def test_heartbeat_continues_after_failed_write(spark, layout, monkeypatch):
    failures = [OSError("store busy")]
    renewed = threading.Event()

    def flaky_write(*args):
        if failures:
            raise failures.pop()
        write_json(*args)
        renewed.set()

    monkeypatch.setattr("rentfold.sources.run_lock.write_json", flaky_write)
    with RunLock(spark, layout.runs, "june", stale_after=1):
        assert renewed.wait(30)


def claim_lock(spark, folder, name):
    with RunLock(spark, folder, name):
        pass


def claim_commit(spark, folder, name):
    TableStore(spark, folder).commit(by=name)


@pytest.mark.parametrize("claim", [claim_lock, claim_commit])
def test_exactly_one_of_two_concurrent_claims_succeeds(
    spark, tmp_path, monkeypatch, claim
):
    barrier = threading.Barrier(2, timeout=60)
    original_take = Journal.take

    def take_after_barrier(*args):
        barrier.wait()
        return original_take(*args)

    monkeypatch.setattr(Journal, "take", take_after_barrier)
    with ThreadPoolExecutor(2) as pool:
        for trial in range(100):
            futures = [
                pool.submit(claim, spark, str(tmp_path / str(trial)), name)
                for name in "ab"
            ]
            assert {type(future.exception()) for future in futures} == {
                type(None),
                ConcurrentRunError,
            }


def test_restart_after_loading_does_not_duplicate_rows(
    spark, odd_dir, layout, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    Mart.copy_of(spark, odd_dir, layout)
    pipeline = MonthlyClose(spark, odd_dir, layout, check=check_raw_tables)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(close, "verify_mart", raise_interrupt)
        pipeline.run()
    pipeline.run()
    assert_matches_reference(
        period_dashboard(Mart(spark, layout.mart).table(FACTS)).toArrow(),
        "monthly_close",
        odd_dir,
    )
