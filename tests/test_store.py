"""Test atomic table commits in TableStore."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources import store as store_module
from ledgerflow.sources.store import TableStore
from tests.support import assert_same_rows, frame


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def test_failed_commit_publishes_no_tables(spark, store):
    store.publish("a", spark.range(2))
    with pytest.raises(Exception, match="stopped"), store.commit() as commit:
        commit.replace("a", spark.range(5))
        commit.replace(
            "b", spark.range(5).filter(F.raise_error("stopped").cast("boolean"))
        )
    reopened_store = TableStore(spark, store.root)
    assert reopened_store.read("a").count() == 2
    assert not reopened_store.has("b")


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.publish("a", spark.range(2))
    assert (store.publish("a", spark.range(5)).count(), snapshot_df.count()) == (5, 2)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as commit:
        commit.replace("a", spark.range(1))
        TableStore(spark, store.root).publish("a", spark.range(3))
    assert store.read("a").count() == 3


def test_partition_overwrite_preserves_other_partitions(spark, store):
    rows = [(dt.date(year, 5, 1), 1) for year in (2018, 2019, 2020)] + [(None, 1)]
    store.publish("a", frame(spark, rows, "day date, v int"), by_year_of="day")
    replaced_folders = store.snapshot().folders("a", [2019, 2020])
    unchanged_folders = store.snapshot().folders("a", [2018])
    with store.commit() as commit:
        partitions = commit.parts_of("a", frame(spark, rows[1:3], "day date, v int"))
        commit.replace_parts(
            "a", frame(spark, [(rows[1][0], 2)], "day date, v int"), partitions
        )
    assert_same_rows(store.read("a"), [rows[0], (rows[1][0], 2), (None, 1)])
    assert store.snapshot().folders("a", [2018, 2020]) == unchanged_folders
    assert store.superseded_folders() == replaced_folders


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(spark, store):
    store.publish("a", frame(spark, [(1,)], "k int"))
    with store.commit() as commit:
        commit.append("a", frame(spark, [(2, "x")], "k int, v string"))
    assert_same_rows(store.read("a"), [(1, None), (2, "x")])
    with pytest.raises(TypeError, match="stored as int"), store.commit() as commit:
        commit.append("a", frame(spark, [("3",)], "k string"))


def test_upserts_are_merged_and_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for batch_id in range(7):
        rows = [(batch_id % 4, batch_id), (None, batch_id)]
        with store.commit() as commit:
            commit.upsert("a", frame(spark, rows, "k int, v int"), ["k"])
        expected |= dict(rows)
        assert_same_rows(store.read("a"), list(expected.items()))
        assert len(store.snapshot().folders("a")) <= 3


def test_compaction_rewrites_only_fragmented_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    old_df, new_df = (
        frame(spark, [(dt.date(year, 5, 1),)], "day date") for year in (2018, 2019)
    )
    store.publish("a", old_df.union(new_df), by_year_of="day")
    unchanged_folders = store.snapshot().folders("a", [2018])
    with store.commit() as commit:
        commit.append("a", new_df)
        commit.compact("a")
    assert store.snapshot().folders("a", [2018]) == unchanged_folders
    assert (len(store.snapshot().folders("a")), store.read("a").count()) == (2, 3)


def test_table_note_persists_until_next_write(spark, store):
    with store.commit() as commit:
        commit.replace("a", spark.range(1))
        commit.set_note("a", "checked")
    assert TableStore(spark, store.root).note("a") == "checked"
    with store.commit() as commit:
        commit.append("a", spark.range(1))
    assert store.note("a") is None
