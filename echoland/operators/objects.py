"""Detect land-cover regions, buildings and trees as connected components of grid cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.grid import GROUND_CELL, LOCAL_CELL, cell, cell_index
from echoland.kernels.rasters import link_equal_classes, link_touching, link_uphill
from echoland.operators.blocks import BLOCK_SIDE
from echoland.operators.components import aggregate_components
from echoland.operators.features import filter_valid_positions
from echoland.schemas import BUILDING, HIGH_VEGETATION

_BOUNDING_BOX_AGGS = {
    "min_x": (F.min, "x"),
    "max_x": (F.max, "x"),
    "min_y": (F.min, "y"),
    "max_y": (F.max, "y"),
}


def find_land_cover_regions(land_cover: DataFrame, side: int = BLOCK_SIDE) -> DataFrame:
    """Merge edge-adjacent land-cover cells of the same class into regions."""
    aggregations = {"classification": F.max, "points": F.sum}
    cells = land_cover.select("cx", "cy", *aggregations)
    regions = aggregate_components(cells, link_equal_classes, aggregations, side=side)
    return regions.select("cx", "cy", "classification", "cells", "points")


def find_buildings(points: DataFrame, side: int = BLOCK_SIDE) -> DataFrame:
    """Merge adjacent majority-building cells, with their building points' bounds and mean height."""
    bbox_aggs = {name: agg_fn for name, (agg_fn, _) in _BOUNDING_BOX_AGGS.items()}
    aggregations = {"points": F.sum, **bbox_aggs, "heights": F.sum}
    buildings = aggregate_components(
        _find_building_cells(points), link_touching, aggregations, side=side
    )
    return buildings.withColumn("mean_height", F.col("heights") / F.col("points")).drop(
        "heights"
    )


def find_trees(points: DataFrame, side: int = BLOCK_SIDE) -> DataFrame:
    """Group high-vegetation cells into trees by the local maximum reached by steepest ascent.

    Each step leads to a higher-ranked cell, so a component has exactly one peak: its top-ranked cell.
    """
    cells = (
        filter_valid_positions(
            points.filter(F.col("classification") == HIGH_VEGETATION)
        )
        .groupBy(*cell(LOCAL_CELL))
        .agg(F.max("z").alias("top_z"), F.count("*").alias("points"))
    )
    aggregations = {"top_z": F.max, "points": F.sum}
    crowns = aggregate_components(
        cells, link_uphill, aggregations, highest=["top_z"], side=side
    )
    return crowns.select("cx", "cy", "top_z", "cells", "points")


def _find_building_cells(points: DataFrame) -> DataFrame:
    """Return local cells with a majority of building points, and the sum of those points' heights.

    Heights are summed per (local cell, ground cell) pair to avoid joining points to cells.
    """
    is_building = F.col("classification") == BUILDING
    ground_cell = [
        cell_index(axis, GROUND_CELL).alias(f"ground_{axis}") for axis in ("x", "y")
    ]
    ground_z = F.min("lowest_z").over(Window.partitionBy("ground_x", "ground_y"))
    return (
        filter_valid_positions(points)
        .groupBy(*cell(LOCAL_CELL), *ground_cell)
        .agg(
            F.count("*").alias("all_points"),
            F.count_if(is_building).alias("points"),
            F.min("z").alias("lowest_z"),
            F.avg(F.when(is_building, F.col("z"))).alias("roof_z"),
            *(
                agg_fn(F.when(is_building, F.col(axis))).alias(name)
                for name, (agg_fn, axis) in _BOUNDING_BOX_AGGS.items()
            ),
        )
        .withColumn("heights", (F.col("roof_z") - ground_z) * F.col("points"))
        .groupBy("cx", "cy")
        .agg(
            F.sum("all_points").alias("all_points"),
            F.sum("points").alias("points"),
            F.sum("heights").alias("heights"),
            *(
                agg_fn(name).alias(name)
                for name, (agg_fn, _) in _BOUNDING_BOX_AGGS.items()
            ),
        )
        .filter(F.col("points") * 2 > F.col("all_points"))
        .drop("all_points")
    )
