"""Exact deduplication of an append-only directory of Parquet documents, using stateful streaming.

The first stream reads each text once and appends its digest, id and locator (file and row index) to a ledger. The
second keeps one state entry per digest in RocksDB, with no TTL: the row to keep, the row count, and the locator of the
first text seen. The entry is an aggregate, so large duplicate groups are partially aggregated before the shuffle.

Matching digests are always verified: both texts are fetched by their locators and compared in full, and hash
collisions are split into separate groups. Source files must therefore not be moved or modified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    now,
    replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from rentfold.errors import DataCheckError
from rentfold.llm.corpus import join_decisions, lower_ascii, text_or_empty
from rentfold.operators.joins import hot_keys, lookup, salted_lookup
from rentfold.runtime import (
    STATE_SETTINGS,
    Scratch,
    materialize_with_stats,
    settings_applied,
)
from rentfold.sources.files import exists, join_path, literal_glob
from rentfold.sources.tables import stream_parquet, table_path

LOCATOR = "struct<file string, row long>"
LEDGER_SCHEMA = f"digest string, doc_id long, locator {LOCATOR}"
ENTRY_SCHEMA = f"keeper struct<doc_id long, locator {LOCATOR}>, group_size long, original {LOCATOR}"
COLLISION_SCHEMA = f"digest string, locator {LOCATOR}, content string"


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _row_locator(df: DataFrame) -> Column:
    """Return each Parquet row's file and index. Paths are normalized: Spark writes hostless URIs with :/ or :///."""
    metadata = df.metadataColumn("_metadata")
    file_path = replace(metadata["file_path"], lit(":///"), lit(":/"))
    return struct(file_path.alias("file"), metadata["row_index"].alias("row"))


def _group_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
    ]


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or directory `source`, storing its ledger and state in `state_dir`.

    Texts are compared after applying `normalize`, with null treated as empty. Each duplicate group keeps the row with
    the largest `doc_id`, with null ids sorting lowest. Exactly one row is kept on a tie. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """

    spark: SparkSession
    source: str
    state_dir: str
    normalize: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Ingest the files added since the last call. Call again to resume after an interruption."""
        schema = self.spark.read.parquet(self.source).select("doc_id", "text").schema
        docs = stream_parquet(self.spark, self.source, schema, files_per_batch)
        fingerprints = docs.select(
            self.digest(self.normalize(text_or_empty())).alias("digest"),
            col("doc_id").cast("long"),
            _row_locator(docs).alias("locator"),
        )
        self._drain(
            fingerprints.writeStream.format("parquet").option(
                "path", self._path("ledger")
            ),
            "ledger",
        )

        new_rows = stream_parquet(
            self.spark, self._path("ledger"), LEDGER_SCHEMA, files_per_batch
        )
        # The batch timestamp is checkpointed, so the first-seen text is stable across replays.
        first_seen = F.min(struct("seen_at", "locator"))["locator"].alias("original")
        entries = (
            new_rows.withColumn("seen_at", now())
            .groupBy("digest")
            .agg(*_group_aggregates(), first_seen)
        )
        changes = new_rows.unionByName(entries, allowMissingColumns=True)
        self._drain(
            changes.writeStream.outputMode("update").foreachBatch(self._record_batch),
            "state",
        )

    def verdicts(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, the `kept` flag, `digest` and `locator` for each ingested row."""
        changes = self._read("changes", f"{LEDGER_SCHEMA}, {ENTRY_SCHEMA}")
        rows = changes.where("group_size is null").select("digest", "doc_id", "locator")
        state_updates = changes.where("group_size is not null").groupBy("digest")
        entries = state_updates.agg(
            F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        hot_digests = hot_keys(rows, ["digest"])
        decisions = lookup(rows, entries, ["digest"], hot=hot_digests)

        collisions = self._read("collisions", COLLISION_SCHEMA)
        if not collisions.isEmpty():
            colliding_digests = collisions.select("digest").distinct()
            affected = lookup(
                rows, colliding_digests, ["digest"], "left_semi", hot_digests
            )
            # Content is null for rows matching the first-seen text. Wrap it in an array for a null-safe join key.
            affected = affected.join(collisions, ["digest", "locator"], "left")
            affected = affected.withColumn("content", array("content"))
            groups = affected.groupBy("digest", "content").agg(*_group_aggregates())
            regrouped = salted_lookup(affected, groups, ["digest", "content"]).drop(
                "content"
            )
            decisions = lookup(
                decisions, colliding_digests, ["digest"], "left_anti", hot_digests
            ).unionByName(regrouped)
        return decisions.selectExpr(
            "doc_id",
            "keeper.doc_id as keep_id",
            "group_size",
            "locator = keeper.locator as kept",
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all their columns, excluding those identified as duplicates."""
        duplicates = materialize_with_stats(
            self.verdicts().where("not kept").select("locator")
        )
        source_df = self.spark.read.parquet(self.source)
        rows = source_df.select(
            struct("*").alias("row"), _row_locator(source_df).alias("locator")
        )
        return join_decisions(rows, duplicates, "locator", "left_anti").select("row.*")

    def _path(self, *parts: str) -> str:
        return join_path(self.state_dir, *parts)

    def _read(self, name: str, schema: str) -> DataFrame:
        if not exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name)).drop("batch")

    def _drain(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", self._path("checkpoints", name)
        ).trigger(availableNow=True)
        with settings_applied(self.spark, STATE_SETTINGS):
            query = writer.start()
        query.awaitTermination()

    def _record_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows and state updates, and check for collisions. A replay overwrites its own output."""
        batch_df.write.mode("overwrite").parquet(
            self._path("changes", f"batch={batch_id}")
        )
        changes = self._read(
            f"changes/batch={batch_id}", f"{LEDGER_SCHEMA}, {ENTRY_SCHEMA}"
        )
        rows = changes.where("group_size is null").select("digest", "locator")
        duplicate_groups = changes.where("group_size > 1").select("digest", "original")
        with Scratch(self.spark) as scratch:
            matches = scratch.table(
                salted_lookup(rows, duplicate_groups, ["digest"]).where(
                    "locator != original"
                )
            )
            collisions = self._false_hits(matches, scratch)
            collisions.write.mode("overwrite").parquet(
                self._path("collisions", f"batch={batch_id}")
            )

    def _false_hits(self, matches: DataFrame, scratch: Scratch) -> DataFrame:
        """Return matches whose content differs from their digest's first-seen text. Only referenced files are read."""
        locators = scratch.table(
            matches.select(
                explode(array("locator", "original")).alias("locator")
            ).distinct()
        )
        paths = [
            literal_glob(unquote(row.file))
            for row in locators.select("locator.file").distinct().collect()
        ]
        if not paths:
            return matches.select("digest", "locator", lit("").alias("content"))
        source_df = self.spark.read.schema("text string").parquet(*paths)
        all_texts = source_df.select(
            _row_locator(source_df).alias("locator"), text_or_empty().alias("text")
        )
        texts = scratch.table(
            join_decisions(all_texts, locators, "locator", "left_semi")
        )
        if texts.count() != locators.count():
            raise DataCheckError(
                f"Files of {self.source} have changed since they were taken in."
            )

        originals = texts.selectExpr("locator as original", "text as original_text")
        pairs = lookup(
            matches.join(texts, "locator"),
            originals,
            ["original"],
            hot=hot_keys(matches, ["original"]),
        )
        content = self.normalize(col("text"))
        original_content = self.normalize(col("original_text"))
        collisions = pairs.where(
            (col("text") != col("original_text")) & (content != original_content)
        )
        return collisions.select("digest", "locator", content.alias("content"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per duplicate group, with all its columns. The input is first staged as Parquet for streaming."""
    scratch = Scratch(docs.sparkSession)
    deduplicator = ExactDeduplicator(
        docs.sparkSession, scratch.new_path(), scratch.new_path()
    )
    docs.write.parquet(deduplicator.source)
    deduplicator.catch_up()
    return deduplicator.survivors()


def exact_copies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report which document to keep in each group of exact duplicates, ignoring ASCII case.

    Reruns with the same `state_dir` are incremental: they read only new files and the earlier texts they duplicate.
    """
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), state_dir or Scratch(spark).new_path()
    )
    deduplicator.catch_up()
    return deduplicator.verdicts().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest as text_sha256"
    )
