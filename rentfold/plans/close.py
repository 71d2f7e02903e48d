"""The monthly close pipeline: from raw extracts to a verified mart and exported reports.

Each stage reads only the previous stage's output, and overwrites or upserts its own. Stages are therefore idempotent
and can be retried, run individually or scheduled as separate tasks.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import DataCheckError, StageError
from rentfold.period import DEFAULT_PERIOD, Period
from rentfold.plans.curated.kpis import curate_staging
from rentfold.plans.ingest.manifest import (
    FolderCheck,
    check_csv_folder,
    check_raw_tables,
)
from rentfold.plans.mart.exports import export_reports
from rentfold.plans.mart.load import load_mart
from rentfold.plans.mart.model import Mart
from rentfold.plans.mart.reconcile import verify_mart
from rentfold.plans.mart.reports import period_dashboard
from rentfold.plans.quality.run import run_quality
from rentfold.runtime import Scratch, new_run_id
from rentfold.sources.files import require_disjoint_paths
from rentfold.sources.layout import Layout
from rentfold.sources.mart_tables import DIM_PROPERTY, FACTS
from rentfold.sources.run_lock import RunLock

log = logging.getLogger(__name__)

STAGES = ("extraction", "transformation", "loading")


@dataclass(frozen=True)
class MonthlyClose:
    """A pipeline run for one period. Rerunning with the same `run_id` resumes after the last completed stage."""

    spark: SparkSession
    raw_dir: str
    layout: Layout
    period: Period = DEFAULT_PERIOD
    run_id: str = field(default_factory=new_run_id)
    check: FolderCheck = check_csv_folder
    retry_delay_seconds: float = 10
    on_failure: Callable[[StageError], None] = log.error

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages in pipeline order, holding an exclusive lock on the output directory."""
        require_disjoint_paths(
            self.spark,
            self.raw_dir,
            [self.layout.runs, self.layout.curated, self.layout.mart],
        )
        with RunLock(
            self.spark, self.layout.runs, self.run_id, self.period.months
        ) as lock:
            for stage in sorted(stages, key=STAGES.index):
                if not lock.has_finished(stage):
                    log.info("Run %s starts stage %s", self.run_id, stage)
                    self._run_with_one_retry(stage)
                    lock.finish(stage)

    def extraction(self) -> None:
        """Write the manifest, staging tables, quarantined rows and data quality report."""
        run_quality(
            self.spark, self.raw_dir, self.layout, self.period, self.run_id, self.check
        )

    def transformation(self) -> None:
        """Write the curated table."""
        curate_staging(self.spark, self.layout, self.period)

    def loading(self) -> None:
        """Load and verify the mart, then export its reports."""
        mart = load_mart(self.spark, self.layout, self.period, repeat=True)
        result = verify_mart(self.spark, self.layout, self.period)
        if not result.acceptable:
            raise DataCheckError(
                f"The mart disagrees with the curated table: {result}; see {self.layout.findings}."
            )
        log.info(
            "Run %s verified the mart: %s; see %s",
            self.run_id,
            result,
            self.layout.findings,
        )
        export_reports(
            mart.table(FACTS), mart.table(DIM_PROPERTY), self.layout, self.period
        )

    def _run_with_one_retry(self, stage: str) -> None:
        run_stage = getattr(self, stage)
        try:
            return run_stage()
        except Exception as error:
            log.warning(
                "Run %s failed in stage %s and will retry once: %s",
                self.run_id,
                stage,
                error,
            )
        time.sleep(self.retry_delay_seconds)
        try:
            return run_stage()
        except Exception as error:
            stage_error = StageError(self.run_id, stage, error)
            self.on_failure(stage_error)
            raise stage_error from error


def close_csv_folder(
    spark: SparkSession, raw_dir: str, layout: Layout, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run the full monthly close on the five CSV extracts and return the period's dashboard.

    The files are validated before the output directory is modified, so an invalid file leaves no output or lock.
    """
    with Scratch(spark) as scratch:
        check_result = check_csv_folder(spark, raw_dir, scratch)
        MonthlyClose(
            spark, raw_dir, layout, period, check=lambda *_: check_result
        ).run()
    return period_dashboard(Mart(spark, layout.mart).table(FACTS), period)


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full monthly close on a copy of the stored mart and return the period's dashboard."""
    layout = Layout.for_job(spark, "close", out_dir)
    Mart.copy_of(spark, data_dir, layout)
    MonthlyClose(spark, data_dir, layout, period, check=check_raw_tables).run()
    return period_dashboard(Mart(spark, layout.mart).table(FACTS), period)
