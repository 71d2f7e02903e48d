"""Spark session utilities used by all jobs: configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import SettingsError
from rentfold.sources.files import UniqueFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.rentfold.rowsPerTask"
ROWS_PER_TASK = 250_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which hides skew from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A period close generates several hundred classes. With these settings each is compiled once and stays cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Streaming state never expires, so it is stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each micro-batch uploads only its changelog, and all state stores on an executor share one memory limit.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the settings the jobs are tuned for. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("rentfold").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone, isolating them from concurrent jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be changed per session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def _parse_size_bytes(size: str) -> float:
    """Convert a size string from Spark settings or plans, such as `256k` or `1.5 MiB`, to bytes."""
    number, prefix = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** ("kmgtpe".index(prefix) + 1 if prefix else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast join threshold."""
    spark = df.sparkSession
    threshold = _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold <= 0:
        return False
    plan = spark.sql("explain cost select * from {rows}", rows=df).collect()[0].plan
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return size_match is not None and _parse_size_bytes(size_match[1]) <= threshold


def tasks_for(stored_df: DataFrame) -> int:
    """Return the number of tasks needed to sort each partition in memory, or 0 if a single task is enough.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
    """
    if fits_broadcast(stored_df):
        return 0
    spark = stored_df.sparkSession
    num_tasks = -(
        -stored_df.count()
        // int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 0


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a local temp directory."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise SettingsError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rentfold-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory, for a job with no explicit output directory."""
    return f"{shared_folder(spark).rstrip('/')}/rentfold/{job_name}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    """Return the current UTC timestamp as a run id."""
    return datetime.now(UTC).isoformat()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Intermediate tables stored in the shared directory, where they survive executor loss.

    They are removed at the end of a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = UniqueFolder(
            spark, join_path(shared_folder(spark), "rentfold"), "scratch"
        )
        self.folder.remove_at_exit()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.folder.remove()

    def new_path(self) -> str:
        return join_path(self.folder.path, uuid.uuid4().hex)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet, enabling column pruning and giving the planner size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table_by(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Materialize like `table`, partitioned by a low-cardinality column to enable partition pruning."""
        path = self.new_path()
        df.write.partitionBy(partition_column).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize to a scratch table kept until the application exits, for data that a returned result depends on.

    If the table is small, joins broadcast it in the initial plan and avoid shuffling the other side.
    """
    return Scratch(df.sparkSession).table(df)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
