"""Tests for keyed tables, batch logs, model persistence and scratch space."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from kerbside.model import ClusterModel
from kerbside.schemas import BOOLEAN, LONG, STRING, SchemaMismatchError, build_schema
from kerbside.sources import filesystem
from kerbside.sources.folders import BatchId, BatchLog
from kerbside.sources.keyed_table import ConcurrentWriteError, KeyedTable
from kerbside.sources.model_store import load_model, save_model
from kerbside.workspace import (
    create_local_df,
    materialize,
    get_shared_dir,
    run_concurrently,
)
from tests.support import TWO_CENTERS, get_query_plan

ITEM_SCHEMA = build_schema(name=STRING, version=LONG, value=STRING)


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_df(spark, rows, ITEM_SCHEMA).coalesce(1)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that simulates a partial write: one task succeeds and the other fails."""
    name_expr = "IF(id = 0, 'partial', raise_error('executor lost')) AS name"
    return spark.range(0, 2, 1, 2).selectExpr(
        name_expr, "id AS version", "'x' AS value"
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_latest_upsert_replaces_entire_row(spark, tmp_path, items):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",))
    table.create(items(("a", 9, "old"), ("b", 9, "kept")))
    table.upsert(items(("a", 5, "newer"), ("c", 1, "added")))
    table.upsert(items(("a", 1, None)))
    assert read_sorted_rows(table) == [
        ("a", 1, None),
        ("b", 9, "kept"),
        ("c", 1, "added"),
    ]


def test_precedence_overrides_arrival_order_even_after_compaction(
    spark, tmp_path, items
):
    table = KeyedTable(
        spark, str(tmp_path), ITEM_SCHEMA, ("name",), precedence=("version",)
    )
    table.create(items(("a", None, "start"), ("b", None, "start")))
    table.upsert(items(("a", 2, "second"), ("a", 3, "third"), ("b", -1, "first")))
    table.compact()
    table.upsert(items(("a", 1, "replayed")))
    assert read_sorted_rows(table) == [("a", 3, "third"), ("b", -1, "first")]


def test_superseded_paths_exclude_active_files(spark, tmp_path, items):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",)).create(
        items(("a", 1, "x"))
    )
    table.upsert(items(("b", 1, "x")))
    table.compact()
    table.upsert(items(("c", 1, "x")))
    superseded = table.superseded_paths()
    assert [path.split("/")[-2] for path in superseded] == ["data"] * 2 + [
        "revisions"
    ] * 3
    active_files = table.read().inputFiles()
    assert not any(
        path.split("/")[-1] in file for path in superseded for file in active_files
    )


def test_revisions_are_listed_only_when_latest_hint_is_invalid(
    spark, tmp_path, items, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",)).create()
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "last_matching")
        patch.delattr(filesystem, "matching")
        table.upsert(items(("a", 1, "x")))
        table.upsert(items(("b", 1, "x")))
        filesystem.overwrite_text(spark, f"{tmp_path}/latest", "1")
        assert table.read().count() == 2
    for invalid_hint in ("", "99"):
        filesystem.overwrite_text(spark, f"{tmp_path}/latest", invalid_hint)
        assert table.revision().number == 3


def test_create_over_does_not_copy_or_modify_dump(spark, tmp_path, items):
    items(("a", 9, "dumped"), ("b", 9, "dumped")).write.parquet(f"{tmp_path}/dump")
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "dump").iterdir()
    }
    table = KeyedTable(
        spark, f"{tmp_path}/table", ITEM_SCHEMA, ("name",), precedence=("version",)
    )
    with pytest.raises(FileNotFoundError, match="no dump"):
        table.create_over(f"{tmp_path}/elsewhere")
    table.create_over(f"{tmp_path}/dump")
    assert not (tmp_path / "table" / "data").exists()

    table.upsert(items(("a", 1, "upserted")))
    table.compact()
    assert read_sorted_rows(table) == [("a", 1, "upserted"), ("b", 9, "dumped")]
    assert not any("/dump/" in file for file in table.read().inputFiles())
    assert {
        file: file.read_bytes() for file in (tmp_path / "dump").iterdir()
    } == original_contents


def test_write_with_stale_revision_raises_and_leaves_table_unchanged(
    spark, tmp_path, items
):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",)).create(
        items(("a", 1, "x"))
    )
    stale_revision = table.revision()
    table.upsert(items(("b", 1, "x")))
    for write in (table.replace, table.upsert_unique):
        with pytest.raises(ConcurrentWriteError):
            write(items(("c", 1, "x")), stale_revision)
    assert read_sorted_rows(table) == [("a", 1, "x"), ("b", 1, "x")]


def test_small_batches_are_merged_without_rewriting_large_snapshot(spark, tmp_path):
    initial_df = spark.range(0, 3000, 1, 1).selectExpr(
        "string(id) AS name", "sha(string(id)) AS value"
    )
    table = KeyedTable(
        spark, str(tmp_path), ITEM_SCHEMA, ("name",), max_batches=3
    ).create(initial_df)
    snapshot, expected, rng = (
        table.revision().snapshot,
        dict(initial_df.collect()),
        random.Random(1),
    )
    change_schema = build_schema(name=STRING, value=STRING, _deleted=BOOLEAN)
    for batch_size in (1200, 4, 4, 4, 4, 4):
        names = map(str, rng.sample(range(2 * batch_size), batch_size))
        batch = [(name, str(rng.random()), rng.random() < 0.3) for name in names]
        table.upsert(create_local_df(spark, batch, change_schema).coalesce(1))
        expected |= {name: None if deleted else value for name, value, deleted in batch}
        if batch_size > 4:
            (large_batch,) = table.revision().changes
    revision = table.revision()
    assert (revision.snapshot, revision.changes[0]) == (snapshot, large_batch)
    assert len(revision.changes) <= 3
    assert read_sorted_rows(table) == sorted(
        (key, None, value) for key, value in expected.items() if value
    )


def test_deleted_keys_are_removed_and_can_be_reinserted(spark, tmp_path, items):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",))
    table.create(items(("a", 1, "x"), ("b", 1, "x")))
    tombstone_schema = build_schema(name=STRING, _deleted=BOOLEAN)
    table.upsert(create_local_df(spark, [("a", True), ("b", True)], tombstone_schema))
    table.upsert(items(("b", 2, "back")))
    assert read_sorted_rows(table) == [("b", 2, "back")]


def test_auto_compaction_preserves_committed_batch_ids(spark, tmp_path, items):
    table = KeyedTable(
        spark, str(tmp_path), ITEM_SCHEMA, ("name",), max_batches=2
    ).create()
    for batch_number in range(3):
        table.upsert(items(("a", batch_number, "x")), BatchId("stream", batch_number))
    assert table.revision().snapshot and len(table.revision().changes) == 1
    assert read_sorted_rows(table) == [("a", 2, "x")]
    assert table.has_batch(BatchId("stream", 0))
    assert not table.has_batch(BatchId("stream", 3)) and not table.has_batch(
        BatchId("other", 0)
    )


def test_reads_are_snapshot_isolated_and_exclude_failed_writes(
    spark, tmp_path, items, failing
):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",)).create(
        items(("a", 1, "x"))
    )
    snapshot_df = table.read()
    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException, match="executor lost"):
            write(failing)
    assert read_sorted_rows(table) == [("a", 1, "x")]
    table.replace(items(("b", 1, "x")))
    assert (
        read_sorted_rows(table) == [("b", 1, "x")] and snapshot_df.first().name == "a"
    )


def test_read_with_few_changes_avoids_snapshot_shuffle_and_pushes_down_filters(
    spark, tmp_path, items
):
    table = KeyedTable(
        spark, str(tmp_path), ITEM_SCHEMA, ("name",), precedence=("version",)
    )
    table.create(items(("a", 1, "x"))).upsert(items(("b", 1, "x")))
    plan = get_query_plan(table.read().filter("name <= 'a'"))
    assert "SortMergeJoin" not in plan
    assert plan.count("LessThanOrEqual(name,a)") == plan.count("Location:")


def test_table_rejects_upsert_before_create_duplicate_create_and_missing_key(
    spark, tmp_path, items
):
    table = KeyedTable(spark, str(tmp_path), ITEM_SCHEMA, ("name",))
    with pytest.raises(FileNotFoundError):
        table.upsert(items())
    assert read_sorted_rows(table.create()) == []
    with pytest.raises(FileExistsError):
        table.create()
    with pytest.raises(SchemaMismatchError, match="name"):
        table.upsert(items().drop("name"))


def test_batch_log_append_is_idempotent_across_retries(spark, tmp_path, items, failing):
    log = BatchLog(spark, str(tmp_path), ITEM_SCHEMA)
    batch_id = BatchId("stream", 1)
    with pytest.raises(PySparkException, match="executor lost"):
        log.append(failing, batch_id)
    assert not log.has_batch(batch_id) and read_sorted_rows(log) == []
    log.append(items(("a", 1, "x")), batch_id)
    log.append(items(("a", 1, "x")), batch_id)
    assert read_sorted_rows(log) == [("a", 1, "x")]


def test_save_model_overwrites_at_full_precision_and_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the library's")
    high_precision_model = ClusterModel.of([(5, 0.1 + 0.2, -1 / 3)])
    save_model(spark, TWO_CENTERS, str(tmp_path))
    save_model(spark, high_precision_model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == high_precision_model
    assert (tmp_path / "notes.txt").exists()


def test_write_commits_without_spark_success_marker(spark, tmp_path, monkeypatch):
    def write_without_marker(writer, path, **options):
        original_write(writer, path, **options)
        Path(path, "_SUCCESS").unlink()

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_without_marker)
    save_model(spark, TWO_CENTERS, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == TWO_CENTERS


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_materialize_writes_to_shared_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark, failing):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(PySparkException, match="executor lost"):
        run_concurrently(spark, spark.range(3).count, failing.collect)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def create_fake_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            create_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_fake_cluster_session())
