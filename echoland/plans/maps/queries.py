"""Rasterization of the full point cloud, and detection of regions, buildings and trees."""

from pyspark.sql import DataFrame, SparkSession

from echoland.operators import flights, objects, rasters, soil
from echoland.sources.tables import read_points


def land_cover_raster(spark: SparkSession, tables: str) -> DataFrame:
    """Rasterize labelled points into a 2 m land-cover map."""
    return rasters.rasterize_land_cover(read_points(spark, tables))


def land_cover_change(spark: SparkSession, tables: str) -> DataFrame:
    """Detect class and surface changes per 2 m cell between consecutive capture dates."""
    return flights.map_changes(read_points(spark, tables))


def elevation_raster(spark: SparkSession, tables: str) -> DataFrame:
    """Rasterize ground, surface and canopy height at 5 m resolution."""
    return rasters.rasterize_elevation(read_points(spark, tables))


def canopy_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Rasterize canopy cover and height at 10 m resolution."""
    return rasters.rasterize_canopy(read_points(spark, tables))


def grid_size_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare cell sizes by occupancy, roughness and residual soil height above ground."""
    return rasters.compare_cell_sizes(read_points(spark, tables))


def neighbourhood_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute density and roughness over each 2 m cell's neighbourhood to reduce edge effects."""
    return rasters.compute_neighbourhood_stats(read_points(spark, tables))


def nearest_soil_height(spark: SparkSession, tables: str) -> DataFrame:
    """Compute height above the nearest soil point, a finer reference than the cell minimum."""
    return soil.compute_height_above_soil(read_points(spark, tables))


def ground_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Fill ground elevation gaps under roofs, water and dense canopy inward from soil cells."""
    return rasters.fill_ground(read_points(spark, tables))


def land_cover_smoothing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the land-cover map before and after despeckling with three majority filter passes."""
    return rasters.smooth_land_cover(land_cover_raster(spark, tables))


def land_cover_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected regions of one class, such as woods, fields and rivers, across tile edges."""
    return objects.find_land_cover_regions(land_cover_raster(spark, tables))


def building_footprints(spark: SparkSession, tables: str) -> DataFrame:
    """Detect individual buildings and return their extent and mean height."""
    return objects.find_buildings(read_points(spark, tables))


def tree_crowns(spark: SparkSession, tables: str) -> DataFrame:
    """Detect individual trees in high vegetation and return each crown's top and size."""
    return objects.find_trees(read_points(spark, tables))


def approx_covered_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of 2 m cells each class covers, per split and overall."""
    return rasters.estimate_covered_cells(read_points(spark, tables))


def approx_dense_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Find dense 5 m cells, which contain at least 1/2,000 of all points."""
    return rasters.find_dense_cells(read_points(spark, tables))
