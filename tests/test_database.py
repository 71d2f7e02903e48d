"""Tests for the reporting database, using an in-memory database in the test JVM."""

import pytest

from rentfold import queries
from rentfold.sources.mart_tables import FACTS, MART_TABLES
from tests.support.results import collect_rows
from tests.support.small_portfolio import JANUARY, MART_ROWS, make_stored_fact
from tests.support.tables import create_df, write_tables


def create_mart_dfs(spark, tables):
    return {
        table: create_df(spark, tables[table.name], table.name)
        for table in MART_TABLES
        if table.name in tables
    }


def test_sync_copies_all_rows_when_stored_mart_fails_validation(
    spark, tmp_path, caplog
):
    invalid_fact = make_stored_fact("01", JANUARY, occupied_units=99)
    synced_df = queries.mart_database_sync(
        spark, write_tables(tmp_path, {**MART_ROWS, FACTS.name: [invalid_fact]})
    )
    assert (
        collect_rows(synced_df, *FACTS.columns) == [invalid_fact]
        and "['occupied_units']" in caplog.text
    )
