"""Partition a raster into square blocks with a halo and apply a neighbourhood operation to each.

A single shuffle supports as many neighbourhood steps as the halo width. Each cell appears once per
block, so block size is bounded by area regardless of point density.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoland.functions.grid import floor_div

BLOCK_SIDE = 512


def explode_halo_blocks(index: Column, side: int, halo: int) -> Column:
    """Explode a cell index into every block along that axis that covers it, halo included."""
    return F.explode(
        F.sequence(floor_div(index - halo, side), floor_div(index + halo, side))
    )


def map_blocks(
    cells: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
    halo: int,
    side: int = BLOCK_SIDE,
) -> DataFrame:
    """Apply ``func`` to each block, passing the cell columns and ``own`` (false for halo cells)."""
    cx, cy = F.col("cx"), F.col("cy")
    is_owned = (floor_div(cx, side) == F.col("block_x")) & (
        floor_div(cy, side) == F.col("block_y")
    )
    return (
        cells.withColumn("block_x", explode_halo_blocks(cx, side, halo))
        .withColumn("block_y", explode_halo_blocks(cy, side, halo))
        .withColumn("own", is_owned)
        .groupBy("block_x", "block_y")
        .applyInArrow(
            lambda block: func(block.drop_columns(["block_x", "block_y"])), schema
        )
    )
