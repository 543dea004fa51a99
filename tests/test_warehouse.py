"""Tests for warehouse atomic commits, partition-level writes and isolation between concurrent runs."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from gleanery.errors import ConcurrentRunError, GleaneryError
from gleanery.execution import get_checkpoint_dir
from gleanery.sources.filesystem import Folder
from gleanery.sources.run_lock import run_lock
from gleanery.sources.warehouse import Append, Overwrite, Replace, Warehouse
from tests.support import table


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string").coalesce(1)


def read_sorted_rows(warehouse, table_name="pairs"):
    return sorted(map(tuple, warehouse.read(table_name).collect()))


def get_input_folders(df):
    return {path.removeprefix("file://").rpartition("/")[0] for path in df.inputFiles()}


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_incremental_commits_apply_in_order_and_survive_compaction(spark, warehouse):
    warehouse.commit(
        pairs=Overwrite(
            make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
        )
    )
    warehouse.commit(
        pairs=Replace(
            make_key_value_df(spark, (1, "e")),
            ["key"],
            cleared=make_key_value_df(spark, (2, "")),
        )
    )
    assert read_sorted_rows(warehouse) == [(1, "e"), (3, "d")]
    warehouse.commit(pairs=Append(make_key_value_df(spark, (2, "f"), (4, "g"))))
    warehouse.commit(
        pairs=Replace(make_key_value_df(spark, (1, "h"), (4, "i")), ["key"])
    )
    expected = [(1, "h"), (2, "f"), (3, "d"), (4, "i")]
    assert read_sorted_rows(reopen_warehouse(warehouse)) == expected
    warehouse.compact("pairs")
    assert read_sorted_rows(reopen_warehouse(warehouse)) == expected


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(pairs=Overwrite(make_key_value_df(spark, (1, "old"))))
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            pairs=Overwrite(make_key_value_df(spark, (1, "new"))),
            other=Overwrite(
                spark.range(1).select(raise_error("disk full").cast("int").alias("key"))
            ),
        )
    assert read_sorted_rows(reopen_warehouse(warehouse)) == [(1, "old")]
    assert not reopen_warehouse(warehouse).has("other")


def test_stale_reader_keeps_snapshot_and_cannot_commit(spark, warehouse):
    warehouse.commit(pairs=Overwrite(make_key_value_df(spark, (1, "old"))))
    reader = reopen_warehouse(warehouse)
    warehouse.commit(pairs=Overwrite(make_key_value_df(spark, (1, "new"))))
    assert read_sorted_rows(reader) == [(1, "old")]
    with pytest.raises(ConcurrentRunError):
        reader.commit(pairs=Overwrite(make_key_value_df(spark, (1, "stale"))))
    reader.refresh()
    assert read_sorted_rows(reader) == [(1, "new")]


def test_external_table_files_are_not_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "categories"
    table(
        spark, "categories", [{"category_id": 1, "category_name": "old"}]
    ).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse.adopt(categories=str(source_dir))
    updates_df = table(
        spark, "categories", [{"category_id": 1, "category_name": "new"}]
    )
    warehouse.commit(categories=Replace(updates_df, ["category_id"]))
    assert read_sorted_rows(warehouse, "categories") == [(1, "new", None)]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents
    with pytest.raises(GleaneryError):
        warehouse.adopt(categories=str(source_dir))


def test_second_run_is_rejected_only_while_lock_is_held(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.exclusive_run():
        with pytest.raises(ConcurrentRunError), reopen_warehouse(
            warehouse
        ).exclusive_run():
            pass
        raise ZeroDivisionError
    with reopen_warehouse(warehouse).exclusive_run():
        pass


def test_stale_lock_expires_and_active_lock_is_renewed(spark, tmp_path):
    lock_folder = Folder(spark, str(tmp_path))
    stale_lock_file = tmp_path / "killed-run"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))
    with run_lock(lock_folder, lease_seconds=2):
        time.sleep(3)
        with pytest.raises(ConcurrentRunError), run_lock(lock_folder, lease_seconds=2):
            pass
    assert stale_lock_file.exists()


def make_fake_cluster_session(conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(GleaneryError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_auto_compaction_limits_small_folder_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr("gleanery.sources.warehouse.MAX_SMALL_FOLDERS", 2)
    for i in range(9):
        batch_df = spark.range(i, i + 1).selectExpr("id", "id % 4 AS key")
        warehouse.commit(
            log=Append(batch_df),
            latest=Replace(
                batch_df, ["key"], cleared=batch_df.selectExpr("key + 1 AS key")
            ),
        )
    for table_name, expected_ids in {
        "log": list(range(9)),
        "latest": [6, 7, 8],
    }.items():
        assert (
            sorted(row.id for row in warehouse.read(table_name).collect())
            == expected_ids
        )
        assert len(get_input_folders(warehouse.read(table_name))) <= 2


@pytest.fixture
def partitioned(spark, warehouse, monkeypatch):
    monkeypatch.setattr("gleanery.sources.warehouse.PARTITION_BYTES", 1)
    monkeypatch.setattr("gleanery.sources.warehouse.MAX_PARTITIONS", 8)
    df = spark.range(200).selectExpr("int(nullif(id, 199)) AS key", "'old' AS value")
    warehouse.commit(pairs=Replace(df, ["key"]))
    return warehouse


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, partitioned):
    updates_df = make_key_value_df(spark, (7, "new"), (None, "new"))
    unaffected_folders = get_input_folders(
        partitioned.read("pairs")
    ) - get_input_folders(partitioned.read("pairs", holding=updates_df))
    original_contents = {
        file: file.read_bytes()
        for folder in unaffected_folders
        for file in Path(folder).glob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"deliberately unreadable")
    partitioned.commit(pairs=Replace(updates_df, ["key"]))
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert len(unaffected_folders) >= 6 and unaffected_folders < get_input_folders(
        partitioned.read("pairs")
    )
    assert dict(partitioned.read("pairs").collect()) == dict.fromkeys(
        range(199), "old"
    ) | {7: "new", None: "new"}
    assert (
        spark.read.parquet(*get_input_folders(partitioned.read("pairs"))).count() == 200
    )


def test_partitions_split_on_write(spark, partitioned, monkeypatch):
    monkeypatch.setattr("gleanery.sources.warehouse.MAX_PARTITIONS", 32)
    for key in (7, 8, 7):
        partitioned.commit(
            pairs=Replace(make_key_value_df(spark, (key, "new")), ["key"])
        )
    assert 8 < len(get_input_folders(partitioned.read("pairs"))) <= 14
    assert partitioned.read("pairs").count() == 200
    scanned_rows = partitioned.read(
        "pairs", holding=spark.range(7, 9).toDF("key")
    ).collect()
    assert {(7, "new"), (8, "new")} <= set(map(tuple, scanned_rows)) and len(
        scanned_rows
    ) < 30


def test_read_changed_returns_only_changed_partitions(spark, partitioned):
    partitioned.commit(twin=Replace(partitioned.read("pairs"), ["key"]))
    version = partitioned.version
    to_delete_df = partitioned.read("pairs", holding=make_key_value_df(spark, (7, "")))
    assert [
        df.count() for df in partitioned.read_changed(version, "pairs", "twin")
    ] == [0, 0]
    partitioned.commit(
        pairs=Replace(to_delete_df.limit(0), ["key"], within=to_delete_df)
    )
    assert [
        df.count() for df in partitioned.read_changed(version, "pairs", "twin")
    ] == [0, to_delete_df.count()]


def test_id_high_water_mark_is_persisted_on_next_commit(spark, warehouse):
    warehouse.commit(numbers=Append(spark.range(10)))
    assert warehouse.highest_id("numbers", "id") == 9
    warehouse.commit(
        numbers=Replace(spark.range(0).select("id"), ["id"], cleared=spark.range(5, 10))
    )
    assert Warehouse(spark, warehouse.root).highest_id("numbers", "id") == 9
    warehouse.commit(numbers=Append(spark.range(20, 30)))
    assert reopen_warehouse(warehouse).notes["highest numbers.id"] == 29
