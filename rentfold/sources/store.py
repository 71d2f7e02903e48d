"""A table store with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder while it is being read loses data. Each change is therefore
written to a new folder, after which a small commit file lists the folders that make up each table. A run that stops
before committing leaves the previous version intact. Nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rentfold.errors import ConcurrentRunError, SettingsError
from rentfold.operators.frames import to_schema_string, union_all
from rentfold.operators.merge import greatest_per_key
from rentfold.runtime import run_concurrently
from rentfold.sources.datasets import month_writer
from rentfold.sources.files import (
    Journal,
    UniqueFolder,
    join_path,
    qualify_path,
    subfolders,
)

FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Folder:
    """The files of one write. `months` is set if partitioned by month; `hidden_months` lists superseded months."""

    path: str
    months: list[str] | None = None
    hidden_months: list[str] = field(default_factory=list)
    writes: int = 1


@dataclass(frozen=True)
class StoredTable:
    """Table metadata recorded in a commit. If `keys` is set, reads return the most recently written row per key."""

    name: str
    types: dict[str, str]
    folders: list[Folder]
    keys: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    changed_in: int = 0


Change = Callable[[], StoredTable]
RowFilter = Callable[[DataFrame], DataFrame]


class TableStore:
    """A snapshot of the tables under one folder, as of the latest commit when the store was opened.

    `replace`, `replace_months`, `append`, `upsert` and `link` return deferred changes, which `commit` executes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._commits = Journal(spark, join_path(self.root, "commits"))
        self.version = self._commits.last_number()
        latest = (
            self._commits.read(self.version)
            if self.version
            else {"tables": [], "notes": {}}
        )
        self.notes: dict[str, Any] = latest["notes"]
        self._tables = {
            table["name"]: StoredTable(
                **{
                    **table,
                    "folders": [Folder(**folder) for folder in table["folders"]],
                }
            )
            for table in latest["tables"]
        }
        self._written: list[UniqueFolder] = []

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def last_change(self, name: str) -> int:
        """Return the version in which a table was last changed."""
        return self._tables[name].changed_in

    def read(self, name: str, key_filter: RowFilter | None = None) -> DataFrame:
        """Read a table's current rows. `key_filter` is applied before the shuffle that deduplicates row versions."""
        if name not in self:
            raise SettingsError(
                f"Nothing has been written to table {name} under {self.root} yet."
            )
        table = self._tables[name]
        return self._rows(table, table.folders, key_filter).select(*table.types)

    def commit(self, *changes: Change, **notes: Any) -> None:
        """Write all changes, then publish them atomically with `notes`, small metadata such as a batch id."""
        written = run_concurrently(self.spark, *changes)
        tables = {
            **self._tables,
            **{
                table.name: replace(table, changed_in=self.version + 1)
                for table in written
            },
        }
        notes = {**self.notes, **notes}
        if not self._commits.take(
            self.version + 1,
            {"tables": list(map(asdict, tables.values())), "notes": notes},
        ):
            raise ConcurrentRunError(
                f"{self.root} was changed by another run; nothing was committed."
            )
        self.version, self._tables, self.notes = self.version + 1, tables, notes

    def release_superseded(self) -> None:
        """Delete folders written by this instance that the latest commit no longer references."""
        in_use = TableStore(self.spark, self.root)._paths_in_use()
        for folder in self._written:
            if folder.path not in in_use:
                folder.remove()
        self._written = [folder for folder in self._written if folder.path in in_use]

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and aborted runs. They can be deleted once they have no readers."""
        paths = (
            path
            for name in self._tables
            for path in subfolders(self.spark, join_path(self.root, name))
        )
        # Skip folders of the next version, which may belong to a commit in progress.
        candidates = {
            path
            for path in paths
            if int(path.rpartition("/")[2].partition("-")[0]) <= self.version
        }
        return sorted(candidates - self._paths_in_use())

    def link(self, name: str, path: str, types: dict[str, str]) -> Change:
        """Create a table as a shallow, copy-on-write clone of an existing Parquet dataset, which is never modified."""
        return lambda: StoredTable(
            name, types, [Folder(qualify_path(self.spark, path))]
        )

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> Change:
        """Replace a whole table."""
        return partial(self._replace, name, df, file_format)

    def replace_months(self, name: str, df: DataFrame, months: Sequence[str]) -> Change:
        """Replace the given month partitions with `df`. Other months are not rewritten."""
        return partial(self._replace_months, name, df, list(months))

    def append(self, name: str, df: DataFrame) -> Change:
        """Append rows to a table."""
        return partial(self._add, name, df, [])

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> Change:
        """Upsert rows by `keys`, which must be unique in `df`. Only the new rows are written."""
        return partial(self._add, name, df, list(keys))

    def _new_path(self, name: str) -> str:
        folder = UniqueFolder(
            self.spark, join_path(self.root, name), f"{self.version + 1:06d}"
        )
        self._written.append(folder)
        return folder.path

    def _paths_in_use(self) -> set[str]:
        return {
            folder.path for table in self._tables.values() for folder in table.folders
        }

    def _replace(self, name: str, df: DataFrame, file_format: str) -> StoredTable:
        folder = Folder(self._new_path(name))
        df.write.format(file_format).save(folder.path)
        return StoredTable(name, dict(df.dtypes), [folder], file_format=file_format)

    def _replace_months(
        self, name: str, df: DataFrame, months: list[str]
    ) -> StoredTable:
        folders = [Folder(self._new_path(name), months)]
        month_writer(df).parquet(folders[0].path)
        for existing in self._tables[name].folders if name in self else []:
            hidden_months = {*existing.hidden_months, *months}
            if existing.months is None or not hidden_months.issuperset(existing.months):
                folders.append(replace(existing, hidden_months=sorted(hidden_months)))
        return StoredTable(name, dict(df.dtypes), folders)

    def _add(self, name: str, df: DataFrame, keys: list[str]) -> StoredTable:
        folders = [
            *(self._tables[name].folders if name in self else []),
            Folder(self._new_path(name)),
        ]
        table = StoredTable(name, dict(df.dtypes), folders, keys)
        versioned_df = (
            df.selectExpr("*", f"{self.version + 1}L as stored_version") if keys else df
        )
        versioned_df.write.parquet(folders[-1].path)
        # Tiered compaction limits a long-running stream's folder count and rewrites a row only log(batches) times.
        while (
            len(folders) >= FOLDERS_PER_MERGE
            and folders[-FOLDERS_PER_MERGE].writes == folders[-1].writes
        ):
            compacted = Folder(
                self._new_path(name), writes=folders[-1].writes * FOLDERS_PER_MERGE
            )
            self._rows(table, folders[-FOLDERS_PER_MERGE:]).write.parquet(
                compacted.path
            )
            folders[-FOLDERS_PER_MERGE:] = [compacted]
        return table

    def _rows(
        self,
        table: StoredTable,
        folders: Sequence[Folder],
        key_filter: RowFilter | None = None,
    ) -> DataFrame:
        schema = to_schema_string(
            {**table.types, "stored_version": "bigint"} if table.keys else table.types
        )

        def read_visible_rows(folder: Folder) -> DataFrame:
            df = (
                self.spark.read.schema(schema)
                .format(table.file_format)
                .load(folder.path)
            )
            hidden_months = ", ".join(
                f"date'{month}'" for month in folder.hidden_months
            )
            return df.where(f"month not in ({hidden_months})") if hidden_months else df

        df = union_all(map(read_visible_rows, folders))
        df = key_filter(df) if key_filter else df
        return (
            greatest_per_key(df, table.keys, ["stored_version"])
            if table.keys and len(folders) > 1
            else df
        )
