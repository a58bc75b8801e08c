"""Inventory of listed and stored tiles and their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.jobs.retile import retile
from echoland.jobs.tiles import inspect_tiles
from echoland.operators import catalog
from echoland.operators.features import split_xyz
from echoland.schemas import BANDS, POSITION_COLUMNS
from echoland.sources.tables import read_points, read_table, table_path
from echoland.storage.filesystem import escape_glob
from echoland.storage.scratch import new_scratch_path


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each split's files and points, to compare its share of files with its share of rows."""
    return catalog.count_splits(read_points(spark, tables))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of points across land-cover classes, with class descriptions."""
    return inspect_tiles(spark, escape_glob(table_path(tables, "lidar_points")))


def file_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count points by tile file and class, with each class's share of the file."""
    return catalog.count_classes_by_file(read_points(spark, tables))


def class_mix_by_split(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each split's class distribution with the train split, including missing classes."""
    return catalog.compare_class_distributions(read_points(spark, tables))


def tile_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List every tile file with its extent, point density and arrival times."""
    return catalog.catalog_tiles(read_points(spark, tables))


def spectral_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each tile's vegetation and water cover from spectral bands, without labels."""
    return catalog.estimate_land_cover(read_points(spark, tables))


def retile_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the points as 100 m blocks with halos, so each can be processed independently."""
    return retile(
        read_points(spark, tables), output or new_scratch_path(spark, "blocks")
    )
