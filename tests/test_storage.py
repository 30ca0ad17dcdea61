"""Tests for keyed tables, model persistence and the shared storage directory."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from coppice.schema import FEATURES
from coppice.session import run_concurrently
from coppice.sources import folders, keyed_table
from coppice.sources.inbox import read_inbox
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.models import load_model, save_model, read_saved_trees
from coppice.sources.tables import (
    append_rows,
    materialize,
    read_or_empty,
    read_table,
    create_literal_table,
)
from coppice.trees.model import Model
from tests.support import collect_sorted_rows, make_tree_node_rows, table

SCHEMA = "id bigint, name string"


@pytest.fixture
def names(spark, output) -> KeyedTable:
    return KeyedTable(spark, output, SCHEMA, ["id"], locality="id")


@pytest.fixture
def batch(spark):
    return lambda *rows: create_literal_table(spark, rows, SCHEMA)


def test_upsert_replaces_by_key_and_preserves_earlier_snapshots(names, batch):
    assert collect_sorted_rows(names.read()) == []
    names.upsert(batch((1, "ash"), (2, None)))
    snapshot_df = names.read()
    names.upsert(batch((2, "oak"), (3, "yew")))
    assert collect_sorted_rows(names.read()) == [(1, "ash"), (2, "oak"), (3, "yew")]
    assert collect_sorted_rows(snapshot_df) == [(1, "ash"), (2, None)]


def test_labelled_merge_is_idempotent(names, batch):
    for label in ("load-1", "load-11", "load-1"):
        names.merge(batch((len(label), label)), DataFrame.union, label)
    assert collect_sorted_rows(names.read()) == [(6, "load-1"), (7, "load-11")]


def test_uncommitted_merge_is_ignored_and_can_be_retried(names, batch, monkeypatch):
    def failing_move(*_):
        raise OSError("lost")

    names.upsert(batch((1, "ash")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "move", failing_move)
        names.upsert(batch((1, "elm")), "second")
    assert collect_sorted_rows(names.read()) == [(1, "ash")]
    names.upsert(batch((1, "elm")), "second")
    assert collect_sorted_rows(names.read()) == [(1, "elm")]

    unused_dirs = names.unused_folders()
    assert len(unused_dirs) == 2
    assert not [
        file
        for file in names.read().inputFiles()
        for directory in unused_dirs
        if directory in file
    ]


def test_merge_fails_on_concurrent_commit(names, batch):
    def merge_with_concurrent_write(
        target_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        names.upsert(batch((1, "ash")))
        return target_df.union(updates_df)

    with pytest.raises(RuntimeError, match="Another job"):
        names.merge(batch((2, "oak")), merge_with_concurrent_write)
    assert collect_sorted_rows(names.read()) == [(1, "ash")]


def test_growing_table_rebuckets_immediately_then_rewrites_only_affected_buckets(
    names, batch, monkeypatch
):
    names.upsert(batch((0, "elm")))
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "BUCKET_BYTES", 400)
        names.upsert(batch(*[(i, "ash") for i in range(1, 100)]))
    bucket_files = set(names.read().inputFiles())
    names.upsert(batch((1, "oak")))
    assert len(bucket_files) > 8
    assert len(set(names.read().inputFiles()) - bucket_files) == 1
    assert collect_sorted_rows(names.read()) == [
        (0, "elm"),
        (1, "oak"),
        *[(i, "ash") for i in range(2, 100)],
    ]

    bucket_rows = collect_sorted_rows(names.read_near(batch((1, None))))
    names.merge(batch((1, None)), lambda target_df, _: target_df.limit(0))
    assert (1, "oak") in bucket_rows
    assert names.read().count() == 100 - len(bucket_rows)


def test_concurrent_appends_all_commit_and_failed_append_adds_no_rows(
    spark, output, batch
):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id", "IF(id = 7, raise_error('full'), 'elm') AS name"
    )
    with pytest.raises(PySparkException, match="full"):
        append_rows(failing_df, output, "names")
    assert collect_sorted_rows(read_or_empty(spark, output, "names", SCHEMA)) == []
    run_concurrently(
        spark,
        *[partial(append_rows, batch((i, "ash")), output, "names") for i in range(6)]
    )
    assert collect_sorted_rows(read_or_empty(spark, output, "names", SCHEMA)) == [
        (i, "ash") for i in range(6)
    ]


def test_save_model_round_trips_and_is_idempotent(spark, output):
    nodes = table(
        spark,
        "tree_nodes",
        make_tree_node_rows(-4, (0, 2.5, 0.3, 1, (55, [0, 39], 0.1, 2, 3)))
        + make_tree_node_rows(9, 5),
    )
    for run_id in (-4, 9, -4):
        save_model(Model.of_run(nodes, run_id, FEATURES[::-1]), output)
    assert collect_sorted_rows(
        read_saved_trees(spark, output), *nodes.columns
    ) == collect_sorted_rows(nodes)

    loaded_model = load_model(spark, output, -4)
    assert loaded_model.feature_order == FEATURES[::-1]
    assert collect_sorted_rows(loaded_model.nodes) == collect_sorted_rows(
        nodes.where("run_id = -4")
    )
    with pytest.raises(LookupError):
        load_model(spark, output, 4)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_reads_do_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, odd_dir, "parcels").count()
    read_inbox(session, odd_dir, "parcels")
    assert session.conf.getAll == original_conf


def test_shared_dir_is_optional_only_on_single_machine(spark, monkeypatch):
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setenv(folders.LOCAL_FOLDER_VARIABLE, "/scratch")
    assert folders.get_shared_root(spark) == "/scratch"
    monkeypatch.delenv(folders.LOCAL_FOLDER_VARIABLE)
    assert folders.get_shared_root(spark) == spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(folders, "is_single_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        folders.new_scratch_path(spark, "anything")
