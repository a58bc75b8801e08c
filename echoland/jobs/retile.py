"""Repartition many small tiles into a store of 100 m blocks with overlapping margins.

Block boundaries align with the 2 m and 5 m grids, and each block's margin contains all neighbouring
points within 5 m of it. Each block can therefore be read and processed independently.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.functions.conditions import all_of
from echoland.functions.grid import coordinates
from echoland.operators.skew import filter_by_keys
from echoland.reports import save_report
from echoland.sources.listing import list_files
from echoland.sources.tiles import infer_tile_schema, read_listed_tiles
from echoland.storage.exports import replace_export
from echoland.storage.filesystem import escape_glob, join_path
from echoland.storage.scratch import materialize

log = logging.getLogger(__name__)

BLOCK_SIZE = 100.0
MARGIN = 5.0

_BLOCK_KEY_COLUMNS = ("split", "block_x", "block_y")


def retile(points: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the store in ``<output_dir>/current``, and return its index.

    ``points`` is partitioned by split, block_x and block_y. It keeps all input columns, and
    is_margin flags the margin copies. Points with missing coordinates go to a block with null
    indexes. ``index`` has one row per block with its bounds and its counts of points, margin
    copies and source files.
    """
    spark, coords = points.sparkSession, coordinates()
    has_position = all_of(map(F.isnotnull, coords.values()))
    xy_coords = {axis: F.when(has_position, coords[axis]) for axis in "xy"}
    core_points = points.withColumns(
        {f"block_{axis}": _index(coord) for axis, coord in xy_coords.items()}
    )
    bounds = {
        f"{name}_{axis}": agg_fn(coord)
        for axis, coord in xy_coords.items()
        for name, agg_fn in (("min", F.min), ("max", F.max))
    }
    block_stats = core_points.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        F.count("*").alias("points"),
        F.count_distinct("file_name").alias("source_files"),
        *(bound.alias(name) for name, bound in bounds.items()),
    )
    block_stats = materialize(block_stats.withColumn("_block", _block_key()), "blocks")

    candidates, is_own_block = points, F.lit(True)
    for axis, coord in xy_coords.items():
        block_range = F.sequence(_index(coord - MARGIN), _index(coord + MARGIN))
        candidates = candidates.withColumn(f"block_{axis}", F.explode(block_range))
        is_own_block &= F.col(f"block_{axis}") == _index(coord)
    candidates = candidates.filter(~is_own_block).withColumn("_block", _block_key())
    margin_points = filter_by_keys(candidates, block_stats.select("_block"), "point_id")

    margin_counts = margin_points.groupBy("_block").agg(
        F.count("*").alias("margin_points")
    )
    index = block_stats.join(margin_counts, "_block", "left").fillna(
        {"margin_points": 0}
    )
    index = index.select(
        *_BLOCK_KEY_COLUMNS, "points", "margin_points", "source_files", *bounds
    )

    def write_store(store_dir: str) -> None:
        df = core_points.withColumn("is_margin", F.lit(False))
        df = df.unionByName(
            margin_points.drop("_block").withColumn("is_margin", F.lit(True))
        )
        # Rebalance to write one file per small block and split large blocks across tasks.
        writer = df.hint("rebalance", *_BLOCK_KEY_COLUMNS).write.partitionBy(
            *_BLOCK_KEY_COLUMNS
        )
        writer.parquet(join_path(store_dir, "points"))
        index.write.parquet(join_path(store_dir, "index"))

    return spark.read.parquet(
        escape_glob(join_path(replace_export(spark, output_dir, write_store), "index"))
    )


def retile_files(spark: SparkSession, tiles_dir: str, output_dir: str) -> DataFrame:
    """Run ``retile`` on the typed tiles under a directory, reading each with its own schema.

    Files that cannot be read in full are skipped and listed in ``<output_dir>/unreadable``.
    """
    files = materialize(list_files(spark, tiles_dir, ending=".parquet"), "tile-files")
    tiles_df = materialize(
        read_listed_tiles(files, tiles_dir, infer_tile_schema(files, tiles_dir)),
        "tiles",
    )
    read_errors = tiles_df.select("file_path", "error").dropna()
    report_path = join_path(output_dir, "unreadable")
    save_report(
        log, "files could not be read", read_errors, report_path, logging.WARNING
    )
    return retile(
        tiles_df.filter(F.isnull("error")).drop("file_path", "error"), output_dir
    )


def _index(coordinate: Column) -> Column:
    return (coordinate / BLOCK_SIZE).try_cast("bigint")


def _block_key() -> Column:
    """Serialize the block key columns into a single null-safe join key."""
    return F.to_json(F.struct(*_BLOCK_KEY_COLUMNS))
