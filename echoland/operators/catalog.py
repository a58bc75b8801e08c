"""Tile summary statistics: point counts by class, file and split, extents and land cover."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoland.functions.conditions import all_not_null
from echoland.functions.echoes import VEGETATION_NDVI, WATER_NDWI, spectral_columns
from echoland.operators.features import split_xyz
from echoland.operators.skew import share_of_total
from echoland.schemas import CLASS_DESCRIPTIONS, POSITION_COLUMNS

_FILE_KEY_COLUMNS = ("split", "file_name")


def class_map(spark: SparkSession) -> DataFrame:
    """Return a lookup table of the known class codes and their descriptions."""
    return spark.range(1).select(
        F.explode(_class_description_map()).alias("classification", "description")
    )


def count_classes(points: DataFrame) -> DataFrame:
    """Return the point count and share per class. Unknown codes get a null description."""
    counts = _count_points_by_class(points)
    return counts.select(
        "classification",
        F.try_element_at(_class_description_map(), "classification").alias(
            "description"
        ),
        "points",
        share_of_total(counts, "points").alias("share"),
    )


def count_classes_by_file(points: DataFrame) -> DataFrame:
    file_total = F.sum("points").over(Window.partitionBy(*_FILE_KEY_COLUMNS))
    return _count_points_by_class(points, *_FILE_KEY_COLUMNS).withColumn(
        "share", F.col("points") / file_total
    )


def count_splits(points: DataFrame) -> DataFrame:
    counts = (
        points.groupBy(*_FILE_KEY_COLUMNS)
        .count()
        .groupBy("split")
        .agg(F.count("*").alias("files"), F.sum("count").alias("points"))
    )
    totals = counts.agg(
        F.struct(*(F.sum(name).alias(name) for name in ("files", "points")))
    )
    return counts.withColumn("_totals", totals.scalar()).select(
        "split",
        "files",
        "points",
        (F.col("files") / F.col("_totals.files")).alias("file_share"),
        (F.col("points") / F.col("_totals.points")).alias("point_share"),
    )


def compare_class_distributions(points: DataFrame) -> DataFrame:
    """Return each observed class's share of every split, and its ratio to the share in train.

    Class codes are 16-bit, which bounds the list of classes that each split is padded with.
    """
    counts = _count_points_by_class(
        points.filter(F.isnotnull("classification")), "split"
    )
    distribution = F.struct(
        F.map_from_entries(F.collect_list(F.struct("classification", "points"))).alias(
            "classes"
        ),
        F.sum("points").alias("total"),
    )
    train_count = F.sum(F.when(F.col("split") == "train", F.col("points"))).alias(
        "points"
    )
    train_dist = (
        counts.groupBy("classification").agg(train_count).agg(distribution).scalar()
    )
    class_count = F.coalesce(
        F.try_element_at("own.classes", "classification"), F.lit(0)
    )
    share = class_count / F.col("own.total")
    train_share = F.col("in_train") / F.col("train.total")
    return (
        counts.groupBy("split")
        .agg(distribution.alias("own"))
        .withColumn("train", train_dist)
        .select("*", F.explode("train.classes").alias("classification", "in_train"))
        .select(
            "split",
            "classification",
            class_count.alias("points"),
            share.alias("share"),
            (share / train_share).alias("ratio_to_train"),
        )
    )


def catalog_tiles(points: DataFrame) -> DataFrame:
    """Return per-file point counts, extent and density of valid positions, and ingestion times."""
    has_position = all_not_null(POSITION_COLUMNS)
    extent = {
        f"{name}_{axis}": agg_func(F.when(has_position, F.col(axis)))
        for axis in POSITION_COLUMNS
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    area = (extent["max_x"] - extent["min_x"]) * (extent["max_y"] - extent["min_y"])
    return (
        split_xyz(points)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            F.count_if(has_position).alias("located_points"),
            *(bound.alias(name) for name, bound in extent.items()),
            F.try_divide(F.count_if(has_position), area).alias("density"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def estimate_land_cover(points: DataFrame) -> DataFrame:
    """Return each file's mean NDVI and NDWI and estimated shares of vegetation and water points."""
    indices = spectral_columns()
    has_bands = all_not_null(("red", "green", "infrared"))
    ndvi, ndwi = (F.when(has_bands, indices[name]) for name in ("ndvi", "ndwi"))
    return points.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.count_if(has_bands).alias("measured_points"),
        F.avg(ndvi).alias("mean_ndvi"),
        F.avg(ndwi).alias("mean_ndwi"),
        F.avg((ndvi > VEGETATION_NDVI).cast("int")).alias("vegetation_share"),
        F.avg((ndwi > WATER_NDWI).cast("int")).alias("water_share"),
    )


def _class_description_map() -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(CLASS_DESCRIPTIONS.items())))


def _count_points_by_class(points: DataFrame, *by: str) -> DataFrame:
    class_code = F.col("classification").cast("int").alias("classification")
    return points.groupBy(*by, class_code).agg(F.count("*").alias("points"))
