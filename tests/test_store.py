from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from starcast import workspace
from starcast.sources import store as store_module
from starcast.sources.store import Append, Replace, Store, Upsert
from tests.builders import make_df, count_shuffle_rows
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "id string, value int")


def test_staged_changes_are_invisible_until_published_atomically(spark, tmp_path, rows):
    initial_store = (
        Store.open(spark, tmp_path).stage(Replace("a", rows(("x", 1)))).publish()
    )
    staged_store = initial_store.stage(
        Replace("a", rows(("x", 2))), Append("b", rows())
    ).with_properties(n=1)

    reader = Store.open(spark, tmp_path)
    assert (list(reader.tables), reader.properties) == (["a"], {})
    staged_store.publish()

    assert_same_rows(reader.read("a"), [("x", 1)])
    latest_store = Store.open(spark, tmp_path)
    assert_same_rows(latest_store.read("a"), [("x", 2)])
    assert (latest_store.read("b").count(), latest_store.properties) == (0, {"n": 1})


def test_second_concurrent_writer_fails_on_conflict(spark, tmp_path, rows):
    store = Store.open(spark, tmp_path)
    store.stage(Replace("a", rows(("first", 1)))).publish()
    with pytest.raises(Py4JJavaError, match="already exists"):
        store.stage(Replace("a", rows(("second", 2)))).publish()
    assert_same_rows(Store.open(spark, tmp_path).read("a"), [("first", 1)])


def test_upserts_replace_whole_rows_before_and_after_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 3)
    store, expected = Store.open(spark, tmp_path), {}
    for updates in (
        {"a": 1, "b": 1},
        {"a": 2, "c": 2},
        {"a": None},
        {"d": 4},
        {"b": 5},
    ):
        store = store.stage(Upsert("t", rows(*updates.items()), "id"))
        expected |= updates
        assert_same_rows(store.read("t"), expected.items())
        assert len(store.tables["t"]["folders"]) <= 3


def test_small_upserts_and_lookups_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, rows
):
    large_df = spark.range(400_000).selectExpr("md5(string(id)) AS id", "0 AS value")
    store = (
        Store.open(spark, tmp_path)
        .stage(Replace("t", large_df))
        .stage(Upsert("t", large_df, "id"))
    )
    large_folders = store.tables["t"]["folders"]
    for i in range(32):
        store = store.stage(Upsert("t", rows((f"k{i % 20}", i)), "id"))
    assert store.tables["t"]["folders"][:2] == large_folders
    matched_df = store.read("t", rows(("k1", 0), ("k15", 0), ("none", 0)).select("id"))
    assert count_shuffle_rows(matched_df) < 10
    assert_same_rows(matched_df, [("k1", 21), ("k15", 15)])


def test_keyed_table_rejects_appends(spark, tmp_path, rows):
    store = Store.open(spark, tmp_path).stage(Upsert("t", rows(("a", 1)), "id"))
    with pytest.raises(ValueError, match="upserted by id"):
        store.stage(Append("t", rows(("a", 2))))


def test_scratch_tables_are_written_to_shared_folder(spark, rows):
    shared_dir = Path(urlparse(workspace.get_shared_folder(spark)).path)
    for file in workspace.materialize(rows(("a", 1))).inputFiles():
        assert Path(urlparse(file).path).is_relative_to(shared_dir)


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    outer_df = workspace.materialize(rows(("a", 1)))
    with workspace.scratch_scope(spark):
        [inner_df] = workspace.map_concurrently(
            spark, workspace.materialize, [outer_df]
        )
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///w"}
    )
    assert workspace.get_shared_folder(session) == "hdfs:///w"
    session.conf["spark.checkpoint.dir"] = "hdfs:///c"
    assert workspace.get_shared_folder(session) == "hdfs:///c"
