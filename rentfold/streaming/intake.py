"""Track the status of each delivery as its files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentfold.plans.ingest.deliveries import summarize_deliveries
from rentfold.runtime import Scratch
from rentfold.sources.layout import Layout
from rentfold.sources.store import Change, TableStore
from rentfold.sources.tables import stream_table
from rentfold.streaming.runner import apply_stream

DELIVERY_STATES = "delivery_states"


def delivery_states(files: DataFrame) -> DataFrame:
    """Return each delivery's state: failed if any file is invalid, ready if all five are valid, otherwise waiting."""
    deliveries = summarize_deliveries(files).selectExpr(
        "*",
        "size(filter(files, file -> file.status <> 'missing')) as files_received",
        "size(filter(files, file -> file.status = 'ok')) as files_ok",
    )
    return deliveries.selectExpr(
        "delivery_id",
        "files_received",
        "files_ok",
        "case when delivery_ok then 'ready' when files_ok < files_received then 'failed' else 'waiting' end as state",
        "if(delivery_ok, array_max(files.uploaded_at), null) as ready_at",
        "if(delivery_ok, aggregate(files, 0L, (total, file) -> total + file.row_count), null) as total_rows",
    )


def track_delivery_status(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Validate each file on arrival and upsert its delivery's state.

    Spark's state store holds five validation results per delivery and emits only the updated deliveries.
    """

    def build_changes(updated_states: DataFrame, _: Scratch) -> list[Change]:
        return [store.upsert(DELIVERY_STATES, updated_states, ["delivery_id"])]

    return apply_stream(
        delivery_states(files), "delivery_intake", store, build_changes, interval
    )


def delivery_intake_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate files as they arrive and maintain each delivery's state: waiting, ready or failed.

    Invalid files are reported immediately, and a ready delivery can be ingested without waiting for the others.
    """
    store = TableStore(
        spark, Layout.for_job(spark, "streams", out_dir).stream("delivery_intake")
    )
    track_delivery_status(stream_table(spark, data_dir, "extract_files"), store)
    return store.read(DELIVERY_STATES)
