"""Tests for the table store, scratch storage and dataset loading."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook.session import switched_on
from rollbook.sources import housekeeping, merge, revisions, scratch
from rollbook.sources.delimited import MALFORMED_COLUMN, read_delimited, write_delimited
from rollbook.sources.layout import Layout
from rollbook.sources.store import Store
from rollbook.sources.tables import (
    SchemaError,
    open_tables,
    require_tables,
    create_summary_df,
    open_working_store,
)
from tests.comparison import get_physical_plan
from tests.datasets import collect_sorted

ID_RANGE_LAYOUT = Layout.by_id_range("id", run=10)


def ids(df):
    return sorted(row["id"] for row in df.collect())


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace("a", spark.range(2))
    writer.commit()
    snapshot_df = Store(spark, tmp_path)["a"]
    writer.append("a", spark.range(2, 3))
    writer.replace("b", spark.range(1))
    assert {name: ids(df) for name, df in Store(spark, tmp_path).items()} == {
        "a": [0, 1]
    }
    writer.commit()
    assert ids(Store(spark, tmp_path)["a"]) == [0, 1, 2] and "b" in Store(
        spark, tmp_path
    )
    assert ids(snapshot_df) == [0, 1]


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(10):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit()


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = Store(spark, tmp_path)
    second = Store(spark, tmp_path)
    first.commit("mine")
    with pytest.raises(FileExistsError):
        second.commit("theirs")
    assert Store(spark, tmp_path).is_applied("mine") and not second.is_applied("theirs")


def test_copied_store_reads_from_new_location(spark, tmp_path):
    store = Store(spark, tmp_path / "here")
    store.replace("a", spark.range(25), ID_RANGE_LAYOUT)
    store.commit()
    copied_store = Store(
        spark, shutil.copytree(tmp_path / "here", tmp_path / "over there")
    )
    assert ids(copied_store["a"]) == list(range(25))
    assert all("/over there/" in path for path in copied_store.paths("a"))


def test_upsert_leaves_other_partitions_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction():
        store.upsert(
            "a",
            spark.range(30).selectExpr("id", "'old' AS state"),
            ["id"],
            ID_RANGE_LAYOUT,
        )
    before = store.folders("a")
    updates_df = spark.range(29, 31).selectExpr("id", "'new' AS state")
    merge.Batch.written(updates_df, ID_RANGE_LAYOUT).upsert_to(
        store, "a", updates_df, ["id"]
    )
    assert ids(store["a"]) == list(range(31)) and ids(
        store["a"].where("state = 'new'")
    ) == [29, 30]
    assert [part for part in before if store.folders("a")[part] == before[part]] == [
        "0",
        "1",
    ]


def test_compaction_preserves_updates_and_deletes(spark, tmp_path):
    store = Store(spark, tmp_path)
    before_df = spark.range(0).selectExpr("id", "id AS value")
    for min_id in range(3):
        after_df = spark.range(min_id, 5, 1, 1).selectExpr(
            "id", f"IF(id = 4, {min_id}, id) AS value"
        )
        with store.transaction():
            store.upsert(
                "a",
                revisions.compute_changes(before_df, after_df),
                ["id"],
                ID_RANGE_LAYOUT,
            )
        before_df = after_df
    assert housekeeping.compact(store, "a") == 3
    assert collect_sorted(store["a"]) == [(2, 2), (3, 3), (4, 2)]
    assert store.read_folders("a", store.paths("a")).count() == 5


@pytest.mark.parametrize(
    "values", [[], [None], [3, 4], [None, -15, 4, 25], list(range(0, 400, 10))], ids=len
)
def test_written_partitions_match_batch_scan(spark, tmp_path, monkeypatch, values):
    monkeypatch.setattr("rollbook.sources.layout._FEW_BYTES", 0)
    store = Store(spark, tmp_path)
    df = create_summary_df(spark, list(zip(values)), "id bigint")
    batch = merge.Batch.scanned(df, ID_RANGE_LAYOUT)
    batch.append_to(store, "known", df, ID_RANGE_LAYOUT)
    store.append("unknown", df, ID_RANGE_LAYOUT)
    for name in store:
        assert sorted(store.folders(name)) == batch.partitions[ID_RANGE_LAYOUT]
        assert collect_sorted(batch.read_touched(store, name)) == collect_sorted(df)


def test_failed_write_leaves_no_data_files(spark, tmp_path):
    failing_df = spark.range(30).selectExpr(
        "IF(id < 29, id, raise_error('bad sector')) AS id"
    )
    with pytest.raises(Exception, match="bad sector"):
        Store(spark, tmp_path).append(
            "a", failing_df.coalesce(1), ID_RANGE_LAYOUT, ["0", "1", "2"]
        )
    assert list(tmp_path.rglob("*.parquet")) == []


def test_max_id_reflects_appends_and_deletes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", spark.range(0), ID_RANGE_LAYOUT)
    assert store.highest("a", "id") is None
    store.append("a", spark.range(5, 25))
    assert store.highest("a", "id") == 24
    store.commit()
    store = Store(spark, tmp_path)
    store.append("a", spark.range(5))
    assert store.highest("a", "id") == 24
    store.replace_partitions("a", spark.range(0), ["2"])
    assert store.highest("a", "id") == 19


def test_compaction_merges_only_small_folders_and_leaves_them_unreferenced(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.replace("a", spark.range(40_000), Layout.by_id_range("id", run=15_000))
    large_folders = store.paths("a")
    for row_id in range(40_000, 40_003):
        store.append("a", spark.range(row_id, row_id + 1))
    small_folders = {path for path in store.paths("a") if path not in large_folders}
    assert housekeeping.find_unreferenced_folders(store) == []
    assert housekeeping.compact(store, "a") == 3
    assert (
        ids(store["a"]) == list(range(40_003))
        and store.paths("a")[:-1] == large_folders
    )
    assert set(housekeeping.find_unreferenced_folders(store)) == small_folders


def test_scratch_context_uses_shared_folder_and_deletes_only_its_own_files(spark):
    def materialize_to_file(df):
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(1))
    with scratch.short_lived_scratch(spark):
        inner_file = materialize_to_file(spark.range(1))
        assert inner_file.is_relative_to(
            urlparse(str(scratch.get_shared_folder(spark))).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_materialize_deletes_replaced_scratch_table_but_not_source_data(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = scratch.materialize(source_df, replacing=source_df)
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df = scratch.materialize(first_df, replacing=first_df)
    assert ids(source_df) == ids(second_df) == [0, 1, 2] and not first_file.exists()
    assert (
        scratch.get_materialized_count(source_df),
        scratch.get_materialized_count(second_df),
    ) == (None, 3)


def test_materialize_by_key_avoids_reshuffle_and_leaves_no_catalog_entry(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    keyed_df = scratch.materialize_by_key(
        spark.range(100).selectExpr("id % 50 AS id"), "id"
    )
    joined_df = keyed_df.join(spark.range(45, 60), "id")
    assert get_physical_plan(joined_df).count("hashpartitioning") == 1 and ids(
        joined_df
    ) == list(range(45, 50))
    assert scratch.get_materialized_count(keyed_df) == 50
    assert not spark.catalog.listTables(pattern="rollbook_scratch_*")
    data_file = Path(urlparse(keyed_df.inputFiles()[0]).path)
    scratch.discard(keyed_df, joined_df)
    assert not data_file.exists()


def test_config_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.parquet.mergeSchema"
    first = switched_on(spark, config_key)
    second = switched_on(spark, config_key)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_error_lists_missing_tables_and_columns(spark, tmp_path):
    spark.range(1).toDF("major_id").write.parquet(str(tmp_path / "major.parquet"))
    error_pattern = "major lacks department_id, major_name.*grade is missing"
    with pytest.raises(SchemaError, match=error_pattern):
        require_tables(spark, open_tables(spark, tmp_path), ["major", "grade"])


def test_store_is_not_initialized_when_source_tables_are_missing(spark, tmp_path):
    with pytest.raises(SchemaError, match="course, student"):
        open_working_store(
            spark, tmp_path / "mistyped", tmp_path / "store", ["course", "student"]
        )
    assert Store(spark, tmp_path / "store").version == 0


def test_delimited_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [None, "", " ", " a ", "\\N", '"', 'a,"b"', "#"]
    texts += ["a\r\nb", "%0A", "%25", "\\", "\0", "😀"]
    rows = [(text, str(index)) for index, text in enumerate(texts)]
    write_delimited(
        create_summary_df(spark, rows, "text string, n string"), tmp_path / "out"
    )
    result_df = read_delimited(spark, tmp_path / "out", ["text", "n"])
    assert set(collect_sorted(result_df, "text", "n", MALFORMED_COLUMN)) == {
        (*row, None) for row in rows
    }
