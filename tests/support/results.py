"""Helpers to collect Spark and DuckDB results as lists of tuples and compare them."""

from pathlib import Path

import duckdb
import pytest

from rentfold.expected import build_expected_sql


def _to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting columns or expressions first."""
    return _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def query_reference_table(query_name, data_dir, select="FROM result"):
    """Run `select` in DuckDB, where `result` is the output of the named reference SQL file on `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(
            f"WITH result AS ({build_expected_sql(query_name)}) {select}"
        ).to_arrow_table()


def query_reference_rows(query_name, data_dir, select="FROM result"):
    return _to_tuples(query_reference_table(query_name, data_dir, select))


def _sort_key(row):
    exact_values = [
        str(value)
        for value in row
        if not isinstance(value, float) and not hasattr(value, "tzinfo")
    ]
    timestamps = [value.timestamp() for value in row if hasattr(value, "tzinfo")]
    return (
        exact_values,
        timestamps,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        approx_row = tuple(
            pytest.approx(value, 1e-9, 1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert (
            tuple(actual_row) == approx_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_reference(table, query_name, data_dir):
    """Assert that an Arrow table has the columns and rows that the named reference SQL file returns on `data_dir`."""
    expected = query_reference_table(query_name, data_dir)
    assert (
        table.column_names == expected.column_names
    ), f"{table.column_names} instead of {expected.column_names}"
    assert_same_rows(_to_tuples(table), _to_tuples(expected))
