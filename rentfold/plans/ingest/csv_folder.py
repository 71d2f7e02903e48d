"""Validate a folder of five CSV extracts and parse them into string rows, matching columns by header name."""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, struct

from rentfold.errors import ExtractError
from rentfold.operators.frames import aggregate
from rentfold.operators.joins import salted_lookup
from rentfold.runtime import Scratch
from rentfold.sources.extracts import EXTRAS, Source
from rentfold.sources.files import exists, join_path
from rentfold.sources.raw_files import read_csv_records
from rentfold.sources.staging import QUARANTINE_COLUMNS


class CsvExtract(NamedTuple):
    """An extract's string rows and the `row_count` for each file `path`."""

    rows: DataFrame
    row_counts: DataFrame


def _column_names(header: Sequence[str], source: Source) -> list[str]:
    """Return unique column names for a header.

    Extra columns get a numeric suffix if their name is blank or already in use (case-insensitive).
    """
    names = []
    used_names = {"", *source.columns, *QUARANTINE_COLUMNS}
    for raw_name in header:
        name = raw_name
        if name not in source.columns or name in names:
            candidates = (
                f"{raw_name}_{suffix}" if suffix > 1 else raw_name
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        names.append(name)
        used_names.add(name.lower())
    return names


def _select_by_header(
    records: DataFrame, files: DataFrame, headers: list[list[str]], source: Source
) -> DataFrame:
    """Select the source's columns and pack all others into the `extras` struct.

    Fields missing from a file or record are null.
    """
    layouts = [_column_names(header, source) for header in headers]
    names = {name.lower(): name for layout in layouts for name in layout}
    position_maps = [
        {name.lower(): position for position, name in enumerate(layout)}
        for layout in layouts
    ]
    layout_index = lit(0)
    if len(headers) > 1:
        file_layouts = files.select(
            "path", (array_position(lit(headers), col("header")) - 1).alias("layout")
        )
        records, layout_index = salted_lookup(records, file_layouts, ["path"]), col(
            "layout"
        ).cast("int")
    columns = {
        key: get(
            "fields",
            lit([positions.get(key, -1) for positions in position_maps])[layout_index],
        ).alias(name)
        for key, name in names.items()
    }
    required_columns = [columns.pop(name) for name in source.columns]
    return records.select(
        *required_columns,
        *([struct(*columns.values()).alias(EXTRAS)] if columns else []),
    )


def read_csv_extract(
    spark: SparkSession, raw_dir: str, source: Source, scratch: Scratch
) -> CsvExtract:
    """Validate and parse one extract, raising `ExtractError` with the filename and cause if it is invalid.

    An extract such as `units.csv` is either a single file or a folder of part files, each with its own header. Files
    and records can be any size. Only the distinct headers are collected to the driver.
    """
    path = join_path(raw_dir, source.filename)
    unreadable_message = f"{source.filename}: empty, or not valid UTF-8 CSV"
    if not exists(spark, path):
        raise ExtractError(f"{source.filename}: source file not found")
    with Scratch(spark) as lines_scratch:
        records = read_csv_records(spark, path, lines_scratch)
        if records is None:
            raise ExtractError(unreadable_message)
        records = scratch.table(records.selectExpr("*", "size(fields) as width"))
    file_stats = aggregate(
        records, ["path"], "count(*) - 1 as row_count", "max(width) as width"
    )
    files = scratch.table(
        file_stats.join(
            records.where("is_header").selectExpr("path", "fields as header"), "path"
        )
    )
    header_stats = sorted(
        aggregate(
            files, ["header"], "sum(row_count) as row_count", "max(width) as width"
        ).collect()
    )

    if any(row.width > len(row.header) for row in header_stats):
        raise ExtractError(unreadable_message)
    if missing := sorted(
        {
            name
            for row in header_stats
            for name in source.columns
            if name not in row.header
        }
    ):
        raise ExtractError(
            f"{source.filename}: missing required columns: {', '.join(missing)}"
        )
    if not any(row.row_count for row in header_stats):
        raise ExtractError(f"{source.filename}: no data rows")
    data_rows = _select_by_header(
        records.where("not is_header"),
        files,
        [row.header for row in header_stats],
        source,
    )
    return CsvExtract(data_rows, files.select("path", "row_count"))
