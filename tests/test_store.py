"""Tests for atomic multi-table commits in TableStore."""

import pytest

from rentfold.errors import ConcurrentRunError, SettingsError
from rentfold.sources.store import TableStore
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_portfolio import FEBRUARY, JANUARY, MARCH
from tests.support.tables import create_df


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key string, value int")


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, store):
    store.commit(store.replace("a", create_key_value_df(spark, ("k", 1))), step=1)
    failing_df = spark.sql("select string(raise_error('stopped')) as key")
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            store.replace("a", create_key_value_df(spark, ("k", 2))),
            store.replace("b", failing_df),
            step=2,
        )
    reopened_store = TableStore(spark, store.root)
    assert (collect_rows(reopened_store.read("a")), reopened_store.notes) == (
        [("k", 1)],
        {"step": 1},
    )
    with pytest.raises(SettingsError, match="Nothing has been written to table b"):
        reopened_store.read("b")


def test_stale_store_reads_its_snapshot_and_cannot_commit(spark, store):
    store.commit(store.replace("a", create_key_value_df(spark, ("k", 1))))
    stale_store = TableStore(spark, store.root)
    store.commit(
        store.replace("a", store.read("a").selectExpr("key", "value + 1 as value"))
    )
    assert collect_rows(stale_store.read("a")) == [("k", 1)]
    with pytest.raises(ConcurrentRunError):
        stale_store.commit(
            stale_store.replace("a", create_key_value_df(spark, ("k", 9)))
        )
    assert collect_rows(TableStore(spark, store.root).read("a")) == [("k", 2)]


def test_replace_months_preserves_other_partitions(spark, store):
    schema = "value int, month date"
    quarter_df = create_df(spark, [(1, JANUARY), (1, FEBRUARY), (1, MARCH)], schema)
    store.commit(
        store.replace_months("a", quarter_df, [str(JANUARY), str(FEBRUARY), str(MARCH)])
    )
    store.commit(
        store.replace_months(
            "a", create_df(spark, [(2, FEBRUARY)], schema), [str(FEBRUARY), str(MARCH)]
        )
    )
    assert_same_rows(collect_rows(store.read("a")), [(1, JANUARY), (2, FEBRUARY)])


def test_compaction_of_small_writes_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr("rentfold.sources.store.FOLDERS_PER_MERGE", 2)
    rows = [("a", 5), ("b", 4), ("a", 3), ("c", 2), ("b", None)]
    for row in rows:
        store.commit(
            store.upsert("latest", create_key_value_df(spark, row), ["key"]),
            store.append("all", create_key_value_df(spark, row)),
        )
    assert_same_rows(collect_rows(store.read("latest")), dict(rows).items())
    assert_same_rows(collect_rows(store.read("all")), rows)
    assert len({path.rsplit("/", 1)[0] for path in store.read("all").inputFiles()}) == 2


def test_run_deletes_only_its_own_superseded_folders_and_lists_others_as_unused(
    spark, store
):
    store.commit(store.replace("a", create_key_value_df(spark, ("k", 1))))
    next_run_store = TableStore(spark, store.root)
    for value in (2, 3):
        next_run_store.commit(
            next_run_store.replace("a", create_key_value_df(spark, ("k", value)))
        )
    previous_run_folder, _ = next_run_store.unused_folders()
    next_run_store.release_superseded()
    assert next_run_store.unused_folders() == [previous_run_folder]
    assert (collect_rows(store.read("a")), collect_rows(next_run_store.read("a"))) == (
        [("k", 1)],
        [("k", 3)],
    )
