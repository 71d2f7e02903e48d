"""Utilities for paths and small control files on any file system Spark is configured to access."""

import json
import re
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rentfold.errors import SettingsError

# Object stores rename by copying, but support conditional (put-if-absent) writes. These options enable them.
_CONDITIONAL_CREATE = {"s3a": ("fs.option.create.conditional.overwrite",), "gs": ()}


def join_path(base_dir: str, *parts: str) -> str:
    return "/".join([str(base_dir).rstrip("/"), *parts])


def literal_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme. Local symlinks are resolved."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    if hadoop_path.toUri().getScheme() == "file":
        return f"file:{spark._jvm.java.io.File(hadoop_path.toUri().getPath()).getCanonicalPath()}"
    return hadoop_path.toString()


def require_disjoint_paths(
    spark: SparkSession, raw_dir: str, outputs: Iterable[str]
) -> None:
    """Raise if an output path is inside the raw directory or contains it, so that no write can modify raw files."""
    raw_prefix = join_path(qualify_path(spark, raw_dir), "")
    for output in outputs:
        output_prefix = join_path(qualify_path(spark, output), "")
        if output_prefix.startswith(raw_prefix) or raw_prefix.startswith(output_prefix):
            raise SettingsError(f"{output} must lie outside the raw folder {raw_dir}.")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _write_and_close(stream, chunks: Iterable[bytes]) -> None:
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def _encode_json(document: Any) -> list[bytes]:
    return [json.dumps(document, indent=2).encode() + b"\n"]


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _write_and_close(file_system.create(hadoop_path, True), chunks)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, _encode_json(document))


def _create_exclusively(
    spark: SparkSession, file_system, hadoop_path, document: Any
) -> bool:
    """Write a file with the file system's atomic create-if-absent operation, which is safe for concurrent writers."""
    scheme = hadoop_path.toUri().getScheme()
    if scheme in _CONDITIONAL_CREATE:
        builder = file_system.createFile(hadoop_path).overwrite(False)
        for option in _CONDITIONAL_CREATE[scheme]:
            builder = builder.must(option, True)
        _write_and_close(builder.build(), _encode_json(document))
        return True
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _write_and_close(file_system.create(temp_path, False), _encode_json(document))
    try:
        if scheme != "file":
            return file_system.rename(temp_path, hadoop_path)
        # A local rename overwrites its target, but a hard link does not.
        link, existing = (
            spark._jvm.java.io.File(path.toUri().getPath()).toPath()
            for path in (hadoop_path, temp_path)
        )
        spark._jvm.java.nio.file.Files.createLink(link, existing)
        return True
    finally:
        file_system.delete(temp_path, False)


def publish_json(spark: SparkSession, path: str, document: Any) -> bool:
    """Atomically create a JSON file if absent. Only one concurrent caller succeeds; the others get False."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    # Resolve the directory first, since a mount table hides the underlying file system.
    real_path = join_path(
        file_system.resolvePath(hadoop_path.getParent()).toString(),
        hadoop_path.getName(),
    )
    try:
        return _create_exclusively(
            spark, *_resolve_hadoop_path(spark, real_path), document
        )
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subdirectories of a path, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        join_path(path, entry.getPath().getName())
        for entry in entries
        if entry.isDirectory()
    )


class UniqueFolder:
    """A directory with a unique random name. It holds no unrelated files, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def hand_over(self, pattern: str, target: str) -> None:
        """Move the single file matching `pattern` to `target`, which must be on the same file system."""
        (file_status,) = self._file_system.globStatus(
            _resolve_hadoop_path(
                self._spark, join_path(literal_glob(self.path), pattern)
            )[1]
        )
        if not self._file_system.rename(
            file_status.getPath(), _resolve_hadoop_path(self._spark, target)[1]
        ):
            raise OSError(f"{target} could not be put in place.")

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def modified_at(spark: SparkSession, path: str) -> float:
    """Return a file's modification time, in seconds since the epoch."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime() / 1000


class Journal:
    """A directory of write-once JSON entries with contiguous sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, sequence_number: int) -> str:
        return join_path(self.folder, f"{sequence_number:012d}.json")

    def last_number(self) -> int:
        """Return the highest sequence number, or 0 if the journal is empty.

        Probes for entries because listing a long journal is slow on object stores.
        """
        last, step = 0, 1
        while step:
            if exists(self.spark, self.path(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def read(self, sequence_number: int) -> Any:
        return read_json(self.spark, self.path(sequence_number))

    def take(self, sequence_number: int, entry: Any) -> bool:
        """Atomically write an entry, returning False if its sequence number already exists."""
        return publish_json(self.spark, self.path(sequence_number), entry)
