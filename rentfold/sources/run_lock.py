"""Prevent concurrent runs on the same output folder.

A run acquires the lock by atomically claiming the next sequence number in the folder's journal, then writes periodic
heartbeats. The next run may start once the run is marked as ended, or its heartbeat is stale because its process died.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from rentfold.errors import ConcurrentRunError, SettingsError
from rentfold.sources.files import (
    Journal,
    exists,
    join_path,
    modified_at,
    publish_json,
    write_json,
)

log = logging.getLogger(__name__)

STALE_AFTER_SECONDS = 300


class RunLock:
    """Context manager that holds an exclusive lock on a folder and records the run's completed stages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str,
        months: Sequence[str] = (),
        stale_after: float = STALE_AFTER_SECONDS,
    ):
        self.spark = spark
        self.run_id = run_id
        self._months = list(months)
        self._journal = Journal(spark, folder)
        self._stale_after = stale_after
        self._number = self._first_number = 0
        self._ending = threading.Event()
        self._heart = threading.Thread(target=self._beat, daemon=True)

    def __enter__(self) -> RunLock:
        last_number = self._journal.last_number()
        previous: dict[str, Any] = (
            self._journal.read(last_number) if last_number else {}
        )
        if last_number and self._is_running(last_number):
            raise ConcurrentRunError(
                f"Run {previous['run_id']} is still working on {self._journal.folder}."
            )
        self._number = last_number + 1
        # A restart inherits finished stages only if no other run has used the folder in between.
        is_restart = previous.get("run_id") == self.run_id
        if is_restart and previous.get("months", self._months) != self._months:
            raise SettingsError(
                f"Run {self.run_id} was started for {previous['months']}; other months need a new id."
            )
        self._first_number = previous["first_number"] if is_restart else self._number
        lock_entry = {
            "run_id": self.run_id,
            "first_number": self._first_number,
            "months": self._months,
        }
        if not self._journal.take(self._number, lock_entry):
            raise ConcurrentRunError(
                f"Another run has just started on {self._journal.folder}."
            )
        self._heart.start()
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._ending.set()
        self._heart.join()
        write_json(
            self.spark,
            self._mark(self._number, "ended"),
            {"error": str(error) if error_type else None},
        )

    def has_finished(self, stage: str) -> bool:
        """Return whether this run finished the stage, possibly before a restart."""
        return exists(self.spark, self._mark(self._first_number, stage))

    def finish(self, stage: str) -> None:
        """Mark a stage as finished. Fails if the lock went stale and another run has acquired it."""
        if self._journal.last_number() != self._number:
            raise ConcurrentRunError(
                f"Run {self.run_id} lost {self._journal.folder} to another run."
            )
        publish_json(
            self.spark, self._mark(self._first_number, stage), {"run_id": self.run_id}
        )

    def _mark(self, number: int, name: str) -> str:
        return join_path(self._journal.folder, f"{number:012d}", f"{name}.json")

    def _is_running(self, number: int) -> bool:
        if exists(self.spark, self._mark(number, "ended")):
            return False
        heartbeat_path = self._mark(number, "alive")
        last_activity_path = (
            heartbeat_path
            if exists(self.spark, heartbeat_path)
            else self._journal.path(number)
        )
        return (
            time.time() - modified_at(self.spark, last_activity_path)
            < self._stale_after
        )

    def _beat(self) -> None:
        while not self._ending.wait(self._stale_after / 10):
            try:
                write_json(
                    self.spark,
                    self._mark(self._number, "alive"),
                    {"run_id": self.run_id},
                )
            except (OSError, Py4JError) as error:
                log.warning(
                    "Run %s could not renew its lock and will try again: %s",
                    self.run_id,
                    error,
                )
