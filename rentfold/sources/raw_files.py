"""Read raw files of any size through Spark's text source, on any file system that Spark is configured for.

Spark's CSV source reads a file with quoted line breaks in a single task, and it tolerates unclosed quotes and invalid
UTF-8, both of which must cause an extract to be rejected. Instead, files are read as lines in parallel, and window
functions over two quote flags per line identify the few lines that belong to multiline records.
"""

import codecs
import hashlib
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rentfold.functions import csv_text
from rentfold.operators.frames import aggregate
from rentfold.runtime import Scratch, clone_session
from rentfold.sources.files import literal_glob

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Pickle the hashing function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(
        [literal_glob(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )


def _hash_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash one file from its lines, using the file size to infer any stripped byte-order mark or trailing newline."""
    digests = {0: hashlib.sha256(), 3: hashlib.sha256(codecs.BOM_UTF8)}
    metadata = None
    hashed_bytes = 0
    for batch in batches:
        content = (b"\n" if metadata else b"") + b"\n".join(
            batch["line"].to_numpy(zero_copy_only=False)
        )
        metadata = metadata or batch["file"][0].as_py()
        hashed_bytes = hashed_bytes + len(content)
        for digest in digests.values():
            digest.update(content)
    if metadata:
        stripped_bytes = metadata["file_size"] - hashed_bytes
        if stripped_bytes not in (0, 1, 3, 4):
            raise ValueError(
                f"{metadata['file_path']} is compressed, or changed while it was read."
            )
        digest = digests[stripped_bytes - stripped_bytes % 3]
        digest.update(b"\n" * (stripped_bytes % 3))
        yield pa.record_batch(
            {"path": [metadata["file_path"]], "sha256": [digest.hexdigest()]}
        )


def file_hashes(
    spark: SparkSession, paths: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the `path` and `sha256` of every non-empty file at or under the given paths.

    SHA-256 must be computed sequentially, so each file is streamed through a single task in batches of lines.
    """
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    file_expr = f"if({is_first_row}, struct(_metadata.file_path, _metadata.file_size), null) as file"
    lines = _lines(clone_session(spark, _ONE_TASK_PER_FILE), paths).selectExpr(
        file_expr, "binary(value) as line"
    )
    return scratch.table(lines.mapInArrow(_hash_file, "path string, sha256 string"))


def _read_lines_with_quote_flags(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file split offset (`block`) and unique id (`place`). `text` is null for invalid UTF-8.

    A line ends inside quotes if it starts outside them and `opens` is true, or starts inside them and `stays` is true.
    """
    has_quote = """contains(text, '"')"""
    quote_prefixed = """('"' || text)"""
    lines = _lines(spark, [path]).selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_block_start as block",
        "monotonically_increasing_id() as place",
        "try_validate_utf8(value) as text",
    )
    return lines.selectExpr(
        "*",
        r"text in ('', '\r') as is_blank",
        f"{has_quote} and not {csv_text.is_complete_record('text')} as opens",
        f"not ({has_quote} and {csv_text.is_complete_record(quote_prefixed)}) as stays",
    )


def _with_quote_states(segments: DataFrame, window: str) -> DataFrame:
    """Add cumulative versions of the `opens` and `stays` flags over consecutive text segments.

    A segment with equal flags resets the quote state to that value. Any other segment preserves or toggles it.
    """
    running_window = f"({window} rows unbounded preceding)"
    return (
        segments.selectExpr(
            "*", f"count_if(opens and not stays) over {running_window} as flips"
        )
        .selectExpr(
            "*",
            f"last(if(opens = stays, int(opens) + flips, null), true) over {running_window} as settled",
        )
        .selectExpr(
            "* except (flips, settled)",
            "(coalesce(settled, 0) + flips) % 2 = 1 as opens_so_far",
            "(coalesce(settled, 1) + flips) % 2 = 1 as stays_so_far",
        )
    )


def _find_multiline_fragments(lines: DataFrame) -> DataFrame:
    """Return the lines that start or end inside quotes, with their record's `start` if it is in the same block."""
    block_window = "partition by path, block order by place"
    file_window = "partition by path order by block"
    states = _with_quote_states(
        lines.select("path", "block", "place", "opens", "stays"), block_window
    )
    block_end_flags = [
        f"max_by({flag}_so_far, place) as {flag}" for flag in ("opens", "stays")
    ]
    blocks = _with_quote_states(
        aggregate(states, ["path", "block"], *block_end_flags), file_window
    )
    initial_states = blocks.selectExpr(
        "path", "block", f"lag(opens_so_far, 1, false) over ({file_window}) as entered"
    )
    return (
        states.join(initial_states, ["path", "block"])
        .selectExpr("*", "if(entered, stays_so_far, opens_so_far) as inside")
        .selectExpr(
            "*", f"coalesce(lag(inside) over ({block_window}), entered) as continues"
        )
        .where("inside or continues")
        .selectExpr(
            "path",
            "block",
            "place",
            "inside",
            f"max(if(continues, null, place)) over ({block_window}) as start",
        )
    )


def _merge_multiline_records(
    lines: DataFrame, fragments: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge each multiline record into one row at its first line's `place`. Records may span any number of blocks."""
    preceding_blocks = "partition by path order by block rows between unbounded preceding and 1 preceding"
    previous_starts = aggregate(
        fragments, ["path", "block"], "max(start) as start"
    ).selectExpr(
        "path", "block", f"last(start, true) over ({preceding_blocks}) as carried"
    )
    with_starts = fragments.join(previous_starts, ["path", "block"])
    line_to_record = scratch.table(
        with_starts.selectExpr("place", "coalesce(start, carried) as start")
    )
    concat_expr = r"array_join(sort_array(collect_list(struct(block, place, text))).text, '\n') as text"
    merged = aggregate(
        lines.join(line_to_record, "place"), ["path", "start"], concat_expr
    )
    return (
        lines.join(line_to_record, "place", "left_anti")
        .select("path", "place", "text")
        .union(merged)
    )


def read_csv_records(
    spark: SparkSession, path: str, scratch: Scratch
) -> DataFrame | None:
    """Read a CSV file, or a folder of CSV files, into records with `path`, `fields` and `is_header` columns.

    Returns None if there is no header, or if a file contains invalid UTF-8 or an unclosed quote.
    """
    lines = scratch.table(_read_lines_with_quote_flags(spark, path))
    aggs = [
        "min(if(is_blank, null, place)) as place",
        "every(is_blank is not null) as valid",
        "any(opens) as opens",
    ]
    blocks = scratch.table(aggregate(lines, ["path", "block"], *aggs))
    summary = aggregate(
        blocks,
        [],
        "count(place) > 0 and every(valid) as readable",
        "any(opens) as opens",
    ).first()
    if not summary.readable:
        return None
    if summary.opens:
        fragments = scratch.table(_find_multiline_fragments(lines))
        if aggregate(
            fragments, [], "count_if(place = start) > count_if(not inside)"
        ).first()[0]:
            return None
        lines = _merge_multiline_records(lines, fragments, scratch)
    headers = aggregate(
        blocks.where("place is not null"), ["path"], "min_by(place, block) as place"
    )
    return (
        lines.join(headers.selectExpr("place", "true as is_header"), "place", "left")
        .selectExpr(
            "*",
            r"if(endswith(text, '\r'), substr(text, 1, length(text) - 1), text) as record",
        )
        .where("record <> ''")
        .selectExpr(
            "path",
            f"{csv_text.fields('record')} as fields",
            "is_header is not null as is_header",
        )
    )
