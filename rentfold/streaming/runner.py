"""Applies a stream to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentfold.operators.sieve import BloomFilter
from rentfold.runtime import STATE_SETTINGS, Scratch, settings_applied
from rentfold.sources.files import join_path
from rentfold.sources.store import Change, RowFilter, TableStore


def build_key_filter(
    batch: DataFrame, keys: Sequence[str], scratch: Scratch
) -> RowFilter:
    """Return a function that Bloom-filters a large table on the batch's keys, to reduce the data shuffled in a join."""
    key_expr = f"struct({', '.join(keys)})"
    get_bloom_filter = cache(
        lambda: BloomFilter(batch.selectExpr(f"{key_expr} as id"), scratch)
    )
    return lambda df: get_bloom_filter().passing(df, key_expr)


def apply_stream(
    stream: DataFrame,
    name: str,
    store: TableStore,
    compute_changes: Callable[[DataFrame, Scratch], Sequence[Change]],
    interval: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's changes together with its batch ID.

    `compute_changes` receives the materialized batch and scratch space that lasts until the commit. On restart, Spark
    replays the last batch, which is skipped if its ID is already committed. Without `interval`, process all available
    data and block until the query terminates. With a trigger interval such as `"1 minute"`, the query keeps running.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark) as scratch:
            # Consume the batch even if it is already committed, or stateful operators will not save their state.
            materialized = scratch.table(batch)
            if batch_id > store.notes.get(last_batch_key, -1):
                store.commit(
                    *compute_changes(materialized, scratch),
                    **{last_batch_key: batch_id},
                )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option(
        "checkpointLocation", join_path(store.root, "checkpoints", name)
    )
    with settings_applied(store.spark, STATE_SETTINGS):
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
    if not interval:
        query.awaitTermination()
        store.release_superseded()
    return query
