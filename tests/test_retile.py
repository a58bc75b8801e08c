"""Tests for retiling points into a block-partitioned store. Corrupt files are synthetic."""

import pyarrow as pa

from echoland.jobs.retile import retile, retile_files
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import make_points_df, make_point, write_parquet, write_tiles


def test_block_partition_includes_margin_and_is_overwritten_on_rerun(spark, tmp_path):
    retile(make_points_df(spark, [make_point(150, 50), make_point(900, 900)]), tmp_path)
    points = [
        make_point(94.99, 50),
        make_point(95, 50),
        make_point(150, 99),
        make_point(xyz=[150.0, 50.0]),
    ]
    index_df = retile(make_points_df(spark, points), tmp_path)
    expected_index = [
        ("train", 0, 0, 2, 0, 1, 94.99, 95.0, 50.0, 50.0),
        ("train", 1, 0, 1, 1, 1, 150.0, 150.0, 99.0, 99.0),
        ("train", None, None, 1, 0, 1, None, None, None, None),
    ]
    assert_same_rows(index_df, expected_index)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current/index"), expected_index)
    block_df = spark.read.parquet(
        f"{tmp_path}/current/points/split=train/block_x=1/block_y=0"
    )
    expected_block = [(2, 100, True), (3, 100, False)]
    assert_same_rows(block_df.select("point_id", "red", "is_margin"), expected_block)
    assert spark.read.parquet(f"{tmp_path}/current/points").count() == 5


def test_retile_merges_schemas_and_reports_unreadable_files(spark, tmp_path):
    tiles_dir = tmp_path / "tiles"
    output_dir = tmp_path / "blocks"
    write_tiles(tiles_dir, [make_point()])
    custom_columns = {
        "xyz": [[1.0, 1.0, 1.0]],
        "Red": pa.array([65_000], pa.uint16()),
        "Echo Width": [2.5],
    }
    write_parquet(pa.table(custom_columns), tiles_dir / "val" / "_VAL-1.parquet")
    (tiles_dir / "val" / "VAL-2.parquet").write_text("not a tile")
    (tiles_dir / "val" / "VAL-3.parquet").write_text("")

    assert retile_files(spark, str(tiles_dir), str(output_dir)).count() == 2
    points_df = spark.read.parquet(f"{output_dir}/current/points").select(
        "split", "red", "echo width"
    )
    assert_same_rows(points_df, [("train", 100, None), ("val", 65_000, 2.5)])
    unreadable_df = spark.read.csv(
        f"{output_dir}/unreadable/current", header=True
    ).select("file_path")
    assert sorted(to_tuples(unreadable_df)) == [
        ("val/VAL-2.parquet",),
        ("val/VAL-3.parquet",),
    ]
