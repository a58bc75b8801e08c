"""Tests for the tile, file listing and run record readers. Corrupt files are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from echoland.jobs.tiles import (
    audit_store,
    check_typed_nulls,
    ingest_tiles,
    inspect_tiles,
)
from echoland.operators.run_records import match_logs_to_metrics
from echoland.sources.listing import list_files
from echoland.sources.texts import read_metric_files, read_run_logs
from echoland.sources.tiles import read_listed_files, read_tiles
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    make_arrow_table,
    make_df,
    landscape,
    logged,
    make_point,
    make_text_point,
    write_partially_corrupt_parquet,
    write_parquet,
    write_text_tile,
    write_tiles,
)


@pytest.fixture
def tiles(spark, tmp_path):
    root = tmp_path / "north coast"
    write_tiles(root, landscape({"train": 3, "val": 1, "test": 1}, points_per_file=5))
    return root


def test_read_tiles_accepts_file_list_glob_or_directory(spark, tiles):
    train_path = tiles / "train" / "TRAIN-0.parquet"
    val_path = tiles / "val" / "VAL-0.parquet"
    inputs = [
        train_path,
        [train_path, val_path],
        f"{tiles}/*/*-0.parquet",
        tiles / "train",
    ]
    counts = [
        read_tiles(spark, paths).select("point_id").distinct().count()
        for paths in inputs
    ]
    assert counts == [5, 10, 15, 15]
    sources_df = (
        read_tiles(spark, [train_path, val_path])
        .select("split", "file_name", "intensity")
        .distinct()
    )
    assert_same_rows(
        sources_df, [("train", "TRAIN-0.parquet", 500), ("val", "VAL-0.parquet", 500)]
    )


def test_missing_column_is_read_as_null(spark, tmp_path):
    tile = make_arrow_table("lidar_points", [make_point()] * 2)
    write_parquet(tile.drop_columns("infrared"), tmp_path / "A.parquet")
    write_parquet(tile, tmp_path / "B.parquet")
    null_counts = dict(
        to_tuples(
            check_typed_nulls(spark, tmp_path).select("column_name", "null_count")
        )
    )
    assert (
        len(null_counts) == 19
        and null_counts["infrared"] == sum(null_counts.values()) == 2
    )
    assert inspect_tiles(spark, tmp_path).count() == 1


def test_ingest_keeps_all_rows_when_file_names_collide_across_stores(spark, tmp_path):
    for store in ("north", "south"):
        write_tiles(tmp_path / store, [make_point()] * 100)
        typed_df = read_tiles(spark, tmp_path / store / "train")
        text_df = make_df(spark, "text_points", [])
        counts_df = ingest_tiles(typed_df, text_df, tmp_path / "table")
    assert to_tuples(counts_df) == [("typed", "train/TRAIN-1.parquet", 200, 0, 0, 0)]


def test_audit_reports_all_invalid_files_recursively(spark, tmp_path, caplog):
    files_with_nulls = [f"_old/a/b/c/TRAIN-{i}.parquet" for i in range(60)]
    for name in files_with_nulls:
        write_text_tile(tmp_path / "store" / name, [make_text_point(z="n/a")])
    tile = make_arrow_table("text_points", [make_text_point()] * 100).drop_columns(
        ["row_id", "file_path"]
    )
    write_partially_corrupt_parquet(tile, tmp_path / "store" / "TRAIN-half.parquet")

    audit_df = audit_store(spark, str(tmp_path / "store"), str(tmp_path / "reports"))
    expected_statuses = dict.fromkeys(files_with_nulls, "nulls") | {
        "TRAIN-half.parquet": "unread"
    }
    assert dict(to_tuples(audit_df.select("file_path", "status"))) == expected_statuses
    report_df = spark.read.csv(str(tmp_path / "reports/*/current"), header=True)
    assert {row.file_path for row in report_df.collect()} == set(expected_statuses)
    assert "60 files have nulls" in caplog.text


def test_row_groups_are_read_in_parallel_and_preserve_row_index(spark, tmp_path):
    pq.write_table(
        pa.table({"red": range(1000)}), tmp_path / "large", row_group_size=30
    )
    pq.write_table(
        pa.table({"red": [*range(99), 2**40]}), tmp_path / "unfit", row_group_size=10
    )
    files_df = spark.createDataFrame(
        [("large",), ("unfit",), ("absent",)], ["file_path"]
    )
    df = read_listed_files(files_df, str(tmp_path), "red int")
    expected = [("large", n, n, True) for n in range(1000)] + [
        ("unfit", None, None, False)
    ]
    assert_same_rows(
        df.selectExpr("file_path", "row_index", "red", "isnull(error)"), expected
    )
    partition_ids_df = df.filter("file_path = 'large'").selectExpr(
        "spark_partition_id()"
    )
    assert (
        len(set(to_tuples(partition_ids_df))) == spark.sparkContext.defaultParallelism
    )


def test_list_files_includes_empty_files_and_returns_unescaped_paths(spark, tmp_path):
    sizes = {"a+b 100%.txt": 3, "deep/er/empty.parquet": 0, "_k=v/.[1].json": 1}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    assert_same_rows(
        list_files(spark, str(tmp_path)).drop("modified_at"), sizes.items()
    )


def test_logs_and_metrics_are_matched_by_path_despite_missing_files(spark, tmp_path):
    (tmp_path / "sweep 1").mkdir()
    for name in ("r1.log", "r2.log", "sweep 1/r3.log", "r5.log.bak"):
        (tmp_path / name).write_text(logged("Concluded!"))
    for name, text in (
        ("r1", "numTasks\n1"),
        ("sweep 1/r3", ""),
        ("r4", "numTasks\n4"),
    ):
        (tmp_path / f"{name}-stagemetrics.csv").write_text(text)
    actual = match_logs_to_metrics(
        read_run_logs(spark, tmp_path), read_metric_files(spark, tmp_path)
    )
    expected = {
        "r1": "paired",
        "r2": "log_only",
        "sweep 1/r3": "paired",
        "r4": "csv_only",
    }
    assert dict(to_tuples(actual.select("run_path", "status"))) == expected


def test_log_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [logged(f"step {i}") for i in range(1, 301)]
    (tmp_path / "long.log").write_text("\r\n".join(lines))
    (tmp_path / "empty.log").write_text("")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    expected = [("long.log", *line) for line in enumerate(lines, 1)] + [
        ("empty.log", 1, "")
    ]
    assert_same_rows(read_run_logs(session, tmp_path), expected)
