"""Tests that writes are idempotent and atomic, and leave pre-existing data untouched."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from echoland.jobs.feature_table import FeatureTable
from echoland.jobs.tiles import ingest_tiles
from echoland.literals import literal_table
from echoland.plans.features.queries import feature_table_refresh
from echoland.storage import scratch, versions
from echoland.storage.versions import AppendTable, KeyedTable
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    make_points_df,
    make_df,
    with_sequential_ids,
    make_point,
    make_text_point,
)


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "odd [name]")
    fail_on_last_row = F.assert_true(F.col("id") < 8, "stopped").isNull()
    with pytest.raises(Exception, match="stopped"):
        table.append(spark.range(0, 9, 1, 3).filter(fail_on_last_row))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], versions_per_snapshot=2)
    batches = [
        {"a": 0, None: 0},
        {"b": 1},
        {"a": 2},
        {None: 3, "b": 3},
        {"b": 4},
        {"c": 5},
    ]
    expected = {}
    for batch in batches:
        table.upsert(literal_table(spark, batch.items(), "key string, value int"))
        expected |= batch
        assert_same_rows(table.read(), expected.items())
    table.upsert(literal_table(spark, [("c", -1)], "key string, value int"), version=5)
    assert_same_rows(table.read(), expected.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 2


def test_keyed_table_compacts_changed_partitions_and_expires_only_its_own_versions(
    spark, tmp_path
):
    def upsert(table: KeyedTable, key: int, version: int) -> None:
        table.upsert(
            literal_table(spark, [(key, version)], "key int, value int"), version
        )

    previous_writer, table = (
        KeyedTable(spark, tmp_path, ["key"], "key", 2) for _ in range(2)
    )
    upsert(previous_writer, 0, version=0)
    upsert(table, 1, version=1)
    for version in range(2, 7):
        upsert(table, 2, version)
    upsert(table, 1, version=3)
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 6)])
    assert list(table.versions()) == [0, 5, 6]
    partition_dirs = sorted(tmp_path.glob("snapshots/*/in_area=*"))
    assert [int(path.name[-1]) for path in partition_dirs] == [0, 1, 2, 2]


def test_keyed_table_delegates_partition_discovery_and_pruning_to_spark(
    spark, tmp_path, monkeypatch
):
    patterns, original_glob = [], versions.glob
    monkeypatch.setattr(
        versions, "glob", lambda *args: patterns.append(args[1]) or original_glob(*args)
    )
    table = KeyedTable(spark, tmp_path / "day=1" / "odd [name]", ["key"], "key", 2)

    def upsert(version: int, *keys: int) -> None:
        table.upsert(
            literal_table(spark, [(key, version) for key in keys], "key int, value int")
        )

    for version, keys in enumerate([(0, 1, 2), (), (1,), (2,), (3,), (3,)]):
        upsert(version, *keys)
    assert_same_rows(table.read_with_version([1, 3, 9]), [(1, 2, 2), (3, 5, 5)])
    assert (
        table.read_with_version([]).isEmpty() and table.read_with_version([9]).isEmpty()
    )
    before_upsert_df = table.read()
    upsert(6, 0)
    assert_same_rows(before_upsert_df, [(0, 0), (1, 2), (2, 3), (3, 5)])
    assert_same_rows(table.read(), [(0, 6), (1, 2), (2, 3), (3, 5)])
    assert not any("in_area" in pattern for pattern in patterns)


def test_incremental_batch_reads_only_affected_partitions(spark, tmp_path):
    points_df = make_points_df(
        spark,
        [
            make_point(1, 1),
            make_point(5001, 1),
            make_point(5001, 2),
            make_point(1, 1, 4.0),
        ],
    )
    table = FeatureTable(spark, tmp_path)
    table.apply(points_df.filter("point_id < 3"))
    table.apply(points_df.filter("point_id = 3"))
    other_partition_files = list(tmp_path.glob("*/in_area=1280/*.parquet"))
    assert len(other_partition_files) == 2
    for path in other_partition_files:
        path.write_text("corrupted for the test")
    changes_df = table.changes(table.apply(points_df.filter("point_id = 4")))
    assert_same_rows(
        changes_df.select("point_id", "height_above_ground"), [(1, 6.0), (4, 0.0)]
    )


def test_feature_table_refresh_is_idempotent(spark, awkward_tables, tmp_path):
    first_result = to_tuples(feature_table_refresh(spark, awkward_tables, tmp_path))
    assert {row[-1] for row in first_result} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        feature_table_refresh(spark, awkward_tables, tmp_path), first_result
    )


def test_late_arriving_point_updates_only_affected_cells(spark, tmp_path):
    points_df = make_points_df(
        spark,
        [
            make_point(1, 1),
            make_point(3, 3),
            make_point(7, 7),
            make_point(90, 90),
            make_point(1, 1, 4.0),
        ],
    )
    table = FeatureTable(spark, tmp_path)
    table.apply(points_df.filter(F.col("point_id") < 5))
    changes_df = table.changes(table.apply(points_df.filter(F.col("point_id") == 5)))
    actual = changes_df.select("point_id", "height_above_ground", "local_density")
    assert_same_rows(actual, [(1, 6.0, 2), (2, 6.0, 1), (5, 0.0, 2)])


def test_ingest_skips_already_loaded_rows_and_quarantines_invalid_rows(spark, tmp_path):
    typed_points = [
        make_point(),
        make_point(xyz=[1.0], red=None),
        make_point(classification=162),
        make_point(),
    ]
    text_df = make_df(
        spark,
        "text_points",
        with_sequential_ids([make_text_point(), make_text_point(red="n/a")], "row_id"),
    )
    ingest_tiles(make_points_df(spark, typed_points[:2]), text_df, tmp_path)
    counts_df = ingest_tiles(make_points_df(spark, typed_points), text_df, tmp_path)
    expected = [
        ("typed", "train/TRAIN-1.parquet", 2, 1, 0, 1),
        ("text", "text/TRAIN-1.parquet", 1, 0, 1, 0),
    ]
    assert_same_rows(counts_df, expected)
    quarantine_df = AppendTable(spark, tmp_path / "quarantine").read()
    raw_by_reason = dict(to_tuples(quarantine_df.select("reason", "received")))
    assert (
        '"red":"n/a"' in raw_by_reason["bad_attribute"]
        and '"xyz":[1.0]' in raw_by_reason["bad_position"]
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_data(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    (checkpoint_dir / "other-application").mkdir()
    scratch_file = Path(
        urlsplit(scratch.materialize(spark.range(3), "numbers").inputFiles()[0]).path
    )
    assert checkpoint_dir in scratch_file.parents and scratch_file.exists()
    scratch.cleanup_scratch(spark)
    assert not scratch_file.exists() and (checkpoint_dir / "other-application").exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
