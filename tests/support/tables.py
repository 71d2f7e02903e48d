"""Helpers to convert input tables between lists of tuples, files and DataFrames."""

import csv
import io
from collections import namedtuple
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentfold.period import DEFAULT_PERIOD
from rentfold.plans.portfolio import Extracts
from rentfold.sources.extracts import SOURCES
from rentfold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_arrow_table(rows, SCHEMAS.get(schema, schema)))


def create_extracts(spark, tables, period=DEFAULT_PERIOD):
    return Extracts(
        lambda source: create_df(spark, tables[source.raw_table], source.raw_table),
        period,
    )


def write_tables(data_dir, tables):
    """Append each table's rows under `data_dir` as a new Parquet part file, and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(rows, SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    row_type = namedtuple(table_name, table.column_names)
    return [row_type(**values) for values in table.to_pylist()]


def csv_bytes(header, rows, line_terminator="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue().encode()


def write_csv_extracts(output_dir, tables):
    """Write the five raw tables as CSV files, and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        (Path(output_dir) / source.filename).write_bytes(
            csv_bytes(source.columns, tables[source.raw_table])
        )
    return str(output_dir)


def file_contents(directory):
    """Return the bytes of every file under `directory`, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
