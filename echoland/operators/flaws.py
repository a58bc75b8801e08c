"""Point cloud quality checks beyond nulls: duplicates, outliers, misalignment and data leakage."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.aggregates import sum_or_zero
from echoland.functions.grid import GROUND_CELL, LOCAL_CELL, cell, cell_index
from echoland.operators.features import filter_valid_positions
from echoland.operators.skew import (
    deduplicate_with_counts,
    salt_from_hash,
    with_group_aggregates,
)
from echoland.schemas import POSITION_COLUMNS, SOIL, TYPED_FIELDS
from echoland.storage.scratch import materialize

_FILE_KEY_COLUMNS = ("split", "file_name")
_VOXEL_KEY_COLUMNS = ["cx", "cy", "cz"]


def count_duplicate_points(points: DataFrame) -> DataFrame:
    """Count total and duplicate points per file. Duplicates must match on every tile field."""
    return (
        deduplicate_with_counts(
            points.select("point_id", *_FILE_KEY_COLUMNS, *TYPED_FIELDS), "point_id"
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            F.sum("copies").alias("points"),
            F.sum(F.col("copies") - 1).alias("repeated_points"),
        )
    )


def find_isolated_points(points: DataFrame, size: float = GROUND_CELL) -> DataFrame:
    """Find points with no other point in their voxel or its 26 neighbours, such as birds or noise.

    Only single-point voxels are checked for neighbours, against one row per occupied voxel.
    """
    voxels = materialize(
        filter_valid_positions(points)
        .groupBy(*cell(size), cell_index("z", size).alias("cz"))
        .agg(
            F.count("*").alias("points"),
            *(F.min(name).alias(name) for name in ("point_id", *POSITION_COLUMNS)),
        ),
        "voxels",
    )
    singletons = voxels.filter(F.col("points") == 1)
    offsets = [list(offset) for offset in product((-1, 0, 1), repeat=3) if any(offset)]
    neighbour_keys = {
        name: F.col(name) + F.col("shift")[index]
        for index, name in enumerate(_VOXEL_KEY_COLUMNS)
    }
    non_isolated = (
        singletons.withColumn("shift", F.explode(F.lit(offsets)))
        .withColumns(neighbour_keys)
        .join(voxels.select(*_VOXEL_KEY_COLUMNS), _VOXEL_KEY_COLUMNS, "left_semi")
    )
    return singletons.join(non_isolated, "point_id", "left_anti").select(
        "point_id", *POSITION_COLUMNS
    )


def compare_flight_lines(points: DataFrame, size: float = LOCAL_CELL) -> DataFrame:
    """Measure each flight line's vertical offset from overlapping lines, using soil points.

    In each cell, a line's mean soil elevation is compared with the average of the other lines'
    means. Flight line IDs are 16-bit, which bounds the size of each cell's window partition.
    """
    cell_window = Window.partitionBy("cx", "cy")
    elevation = F.col("level")
    other_line_count = F.count("*").over(cell_window) - 1
    offset = elevation - F.try_divide(
        F.sum(elevation).over(cell_window) - elevation, other_line_count
    )
    return (
        filter_valid_positions(
            points.filter(
                (F.col("classification") == SOIL) & F.isnotnull("pointsourceid")
            )
        )
        .groupBy(*cell(size), F.col("pointsourceid").cast("int").alias("flight_line"))
        .agg(F.avg("z").alias("level"))
        .withColumn("offset", offset)
        .groupBy("flight_line")
        .agg(
            F.count("*").alias("soil_cells"),
            F.count("offset").alias("shared_cells"),
            F.avg("offset").alias("mean_offset"),
            F.sqrt(F.avg(F.col("offset") * F.col("offset"))).alias("rms_offset"),
        )
    )


def measure_train_overlap(points: DataFrame, size: float = GROUND_CELL) -> DataFrame:
    """For each file outside the train split, count the points that share a cell with train points.

    Coordinates are features, so spatial overlap with the training data is a form of leakage.
    """
    is_train = F.col("split") == "train"
    cell_keys = {"east": F.col("cx"), "north": F.col("cy")}
    counts = (
        filter_valid_positions(points)
        .groupBy(*cell(size), *_FILE_KEY_COLUMNS)
        .agg(F.count("*").alias("points"))
    )
    shared_count = sum_or_zero(F.when(F.col("has_train"), F.col("points")))
    has_train = F.max("is_train").over(Window.partitionBy(*cell_keys))
    return (
        with_group_aggregates(
            materialize(counts, "file-cells"),
            keys=cell_keys,
            lane=salt_from_hash("file_name"),
            partials=[F.max(is_train).alias("is_train")],
            merge=lambda partials: partials.withColumn("has_train", has_train),
            values=["has_train"],
        )
        .filter(~is_train)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(F.sum("points").alias("points"), shared_count.alias("shared_points"))
        .withColumn("shared_share", F.col("shared_points") / F.col("points"))
    )
