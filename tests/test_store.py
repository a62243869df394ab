"""Tests for atomic store commits and workspace utilities."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfrank.indexes.documents import DOCUMENTS, DocumentStore
from shelfrank.operators.catalog import upsert_outcomes
from shelfrank.plans.indexing import write_by_key
from shelfrank.sources import filesystem
from shelfrank.sources.store import Store, Table
from shelfrank.workspace import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    get_shared_root,
    new_work_path,
)
from tests.samples import table, collect_sorted_tuples

LOG_TABLE = Table("log")
WORD_COUNT_TABLE = Table("tally", key=("word",), sums=("n",))


@pytest.fixture
def store(spark, tmp_path):
    document_store = DocumentStore(spark, str(tmp_path / "a store"))
    document_store.create(
        table(
            spark,
            [("A", "old"), ("B", "old"), ("a", "old")],
            "item_id string, name string",
        )
    )
    return document_store


@pytest.mark.parametrize("write", [DocumentStore.upsert, write_by_key])
def test_upsert_replaces_whole_rows_and_adds_columns(spark, store, write):
    initial_snapshot = store.snapshot()
    updates_df = table(
        spark,
        [("B", None, "DE"), ("C", "new", "US")],
        "item_id string, name string, country string",
    )
    for _ in range(2):
        write(store, updates_df)
        assert collect_sorted_tuples(
            store.read().join(
                upsert_outcomes(initial_snapshot.read(DOCUMENTS), updates_df), "item_id"
            )
        ) == [
            ("A", "old", None, "kept"),
            ("B", None, "DE", "replaced"),
            ("C", "new", "US", "inserted"),
            ("a", "old", None, "kept"),
        ]
    assert collect_sorted_tuples(initial_snapshot.read(DOCUMENTS)) == [
        ("A", "old"),
        ("B", "old"),
        ("a", "old"),
    ]


def test_create_requires_replace_to_overwrite_existing_store(spark, store):
    replacement_df = table(spark, [("Z", 1)], "item_id string, size int")
    with pytest.raises(FileExistsError):
        store.create(replacement_df)
    store.create(replacement_df, replace=True)
    assert collect_sorted_tuples(store.read()) == [("Z", 1)]


def test_ids_with_sql_special_characters_are_matched_literally(spark, store):
    ids = ["it's", "back\\", "\\u0041", "${spark.app.name}", "line\nbreak", "100%", ""]
    documents_df = table(
        spark, [(item_id, "odd") for item_id in ids], "item_id string, name string"
    )
    store.upsert(documents_df)
    assert collect_sorted_tuples(store.read(documents_df)) == collect_sorted_tuples(
        documents_df
    )


def test_upsert_rejects_column_type_change(spark, store):
    with pytest.raises(TypeError, match="name"):
        store.upsert(table(spark, [("A", 1)], "item_id string, name int"))


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    updates_df = table(spark, [("A", "new")], "item_id string, name string")
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    with pytest.raises(PySparkException):
        store.upsert(updates_df, also={LOG_TABLE: failing_df})
    assert collect_sorted_tuples(store.read(updates_df)) == [("A", "old")]

    store.upsert(updates_df, also={LOG_TABLE: spark.range(2)})
    assert collect_sorted_tuples(store.read(updates_df)) == [("A", "new")]
    assert collect_sorted_tuples(store.snapshot().read(LOG_TABLE)) == [(0,), (1,)]


def test_counters_are_summed_and_compaction_preserves_data(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for deltas in ([("oak", 2), ("pine", 1)], [("oak", 1), ("pine", -1)], []):
        deltas_df = table(spark, deltas, "word string, n bigint")
        store.commit(append={WORD_COUNT_TABLE: deltas_df, LOG_TABLE: deltas_df})
    for max_folders, n_folders in [(3, 3), (2, 1)]:
        store.compact(max_folders)
        assert (
            len(store.snapshot().tables[WORD_COUNT_TABLE.name]["folders"]) == n_folders
        )
        assert collect_sorted_tuples(store.snapshot().read(WORD_COUNT_TABLE)) == [
            ("oak", 3)
        ]
        assert store.snapshot().read(LOG_TABLE).count() == 4


def test_snapshot_raises_for_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).snapshot()


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit")
    filesystem.publish(spark, path, b"first", f"{path}.1")
    with pytest.raises(FileExistsError):
        filesystem.publish(spark, path, b"second", f"{path}.2")
    assert filesystem.read_bytes(spark, path) == b"first"


def test_materialized_rows_are_computed_once(spark):
    df = materialize(
        spark.range(3).select(F.expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df)


def test_small_cached_result_is_coalesced_to_one_partition(spark):
    with cached(spark.range(100).groupBy(F.hex("id")).count()) as counts_df:
        assert counts_df.select(F.spark_partition_id()).distinct().count() == 1
    assert not counts_df.is_cached


def test_work_paths_are_under_shared_root(spark, monkeypatch):
    get_shared_root(spark)
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_SETTING: "hdfs:///shared/"}.get)
    assert new_work_path(spark, "index").startswith("hdfs:///shared/index-")


def test_cluster_requires_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_work_path(spark, "index")
