"""Rasters built from points with valid positions. Cells span files and splits.

Every raster starts with a map-side aggregation per cell, so a dense cell adds only scan cost.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import (
    weighted_mode,
    height_moments,
    pooled_z_range,
    pooled_z_std,
)
from echoland.functions.grid import GROUND_CELL, LOCAL_CELL, cell, floor_div, roughness
from echoland.functions.sketches import distinct_estimate, distinct_sketch
from echoland.kernels.rasters import OFFSETS_3X3, spread_ground, vote
from echoland.literals import cross_join_values
from echoland.operators.blocks import BLOCK_SIDE, map_blocks
from echoland.operators.features import filter_valid_positions, with_height_above_ground
from echoland.schemas import SOIL, VEGETATION
from echoland.storage.scratch import materialize

CANOPY_CELL_SIZE = 10.0
MIN_CANOPY_HEIGHT = 2.0

CELLS_PER_TASK = 500_000
STEPS_PER_SHUFFLE = 64

_PATCH_SIDE = 32
_FILL_SCHEMA = "cx bigint, cy bigint, ground_z double, fill_round int"


def z_for_classes(*class_codes: int) -> Column:
    """Return z for points of the given classes, and null for all others."""
    return F.when(F.col("classification").isin(*class_codes), F.col("z"))


def rasterize_land_cover(points: DataFrame, cell_size: float = LOCAL_CELL) -> DataFrame:
    """Compute each cell's most frequent class, that class's share (purity) and the class count."""
    return (
        filter_valid_positions(points)
        .filter(F.isnotnull("classification"))
        .groupBy(*cell(cell_size), "classification")
        .agg(F.count("*").alias("votes"))
        .groupBy("cx", "cy")
        .agg(
            F.sum("votes").alias("points"),
            weighted_mode("classification", "votes").alias("classification"),
            (F.max("votes") / F.sum("votes")).alias("purity"),
            F.count("*").cast("int").alias("classes"),
        )
    )


def rasterize_elevation(points: DataFrame, cell_size: float = GROUND_CELL) -> DataFrame:
    """Compute each cell's min and max z, mean soil elevation, and canopy height above the min z."""
    return (
        filter_valid_positions(points)
        .groupBy(*cell(cell_size))
        .agg(
            F.count("*").alias("points"),
            F.min("z").alias("ground_z"),
            F.max("z").alias("surface_z"),
            F.avg(z_for_classes(SOIL)).alias("soil_z"),
            (F.max(z_for_classes(*VEGETATION)) - F.min("z")).alias("canopy_height"),
        )
    )


def rasterize_canopy(
    points: DataFrame, cell_size: float = CANOPY_CELL_SIZE
) -> DataFrame:
    """Compute each cell's pulse count, canopy cover and mean canopy height.

    Canopy cover is the fraction of pulses that hit vegetation above 2 m. Only first returns are
    counted, so foliage with many echoes is not overweighted.
    """
    height = F.col("height_above_ground")
    canopy_height = F.when(
        F.col("classification").isin(*VEGETATION) & (height > MIN_CANOPY_HEIGHT), height
    )
    return (
        with_height_above_ground(filter_valid_positions(points))
        .filter(F.col("returnnumber") == 1)
        .groupBy(*cell(cell_size))
        .agg(
            F.count("*").alias("pulses"),
            (F.count(canopy_height) / F.count("*")).alias("canopy_cover"),
            F.avg(canopy_height).alias("mean_canopy_height"),
        )
    )


def compute_neighbourhood_stats(
    points: DataFrame, cell_size: float = LOCAL_CELL
) -> DataFrame:
    """Compute density, height spread and roughness over each occupied cell's 3x3 neighbourhood.

    Per-cell moments, rather than points, are replicated to neighbouring cells. Cells are first
    repartitioned by patch, so most of the replicated rows are combined map-side.
    """
    offsets = F.array(
        *(
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx, dy in OFFSETS_3X3
        )
    )
    is_centre = (F.col("dx") == 0) & (F.col("dy") == 0)
    return (
        filter_valid_positions(points)
        .groupBy(*cell(cell_size))
        .agg(*height_moments())
        .repartition(*(floor_div(F.col(index), _PATCH_SIDE) for index in ("cx", "cy")))
        .select("*", F.inline(offsets))
        .groupBy(
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
        )
        .agg(
            F.sum(F.when(is_centre, F.col("points"))).alias("points"),
            F.sum("points").alias("block_points"),
            pooled_z_std().alias("block_z_std"),
            pooled_z_range().alias("block_z_range"),
        )
        .filter(F.isnotnull("points"))
        .withColumn(
            "block_roughness", roughness(F.col("block_z_std"), F.col("block_z_range"))
        )
    )


def compare_cell_sizes(
    points: DataFrame, cell_sizes: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute occupancy, soil height and mean roughness for each cell size in a single scan."""
    cell_indexes = (
        (F.col(axis) / F.col("grid_size")).try_cast("bigint") for axis in ("x", "y")
    )
    soil_z = z_for_classes(SOIL)
    cells = (
        filter_valid_positions(points)
        .select(
            "x",
            "y",
            "z",
            "classification",
            F.explode(F.lit(list(cell_sizes))).alias("grid_size"),
        )
        .groupBy("grid_size", *cell_indexes)
        .agg(
            F.count("*").alias("points"),
            F.count(soil_z).alias("soil_points"),
            (F.avg(soil_z) - F.min("z")).alias("soil_height"),
            roughness(F.stddev_samp("z"), F.max("z") - F.min("z")).alias("roughness"),
        )
        .select("grid_size", "points", "soil_points", "soil_height", "roughness")
    )
    placeholder_rows = cross_join_values(points.sparkSession, grid_size=cell_sizes)
    soil_height_sum = F.sum(F.col("soil_height") * F.col("soil_points"))
    return (
        cells.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("grid_size")
        .agg(
            F.count("points").alias("cells"),
            F.count_if(F.col("points") == 1).alias("single_point_cells"),
            F.max("points").alias("max_density"),
            F.try_divide(soil_height_sum, F.sum("soil_points")).alias(
                "soil_mean_height"
            ),
            F.avg("roughness").alias("mean_roughness"),
        )
    )


def smooth_land_cover(
    land_cover: DataFrame, passes: int = 3, side: int = BLOCK_SIDE
) -> DataFrame:
    """Apply a majority filter, returning each cell's original first_class and smoothed final_class."""
    return map_blocks(
        land_cover.select("cx", "cy", F.col("classification").alias("first_class")),
        partial(vote, passes=passes),
        "cx bigint, cy bigint, first_class int, final_class int",
        halo=passes,
        side=side,
    )


def fill_ground(
    points: DataFrame,
    cell_size: float = LOCAL_CELL,
    side: int = BLOCK_SIDE,
    steps_per_shuffle: int = STEPS_PER_SHUFFLE,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Flood-fill ground elevation from cells with soil points into all connected cells.

    fill_round is the step at which a cell was filled. Each shuffle advances the frontier by the
    halo width, and only frontier and unfilled cells enter the next iteration. Once those fit in a
    single task, all remaining steps run there.
    """
    pending = (
        filter_valid_positions(points)
        .groupBy(*cell(cell_size))
        .agg(F.min(z_for_classes(SOIL)).alias("ground_z"))
        .withColumn("fill_round", F.when(F.isnotnull("ground_z"), 0))
    )
    fill_round = F.col("fill_round")
    completed_parts = []
    steps_done = 0
    while True:
        fill_kernel = partial(
            spread_ground, steps_done=steps_done, steps=steps_per_shuffle
        )
        cells = materialize(
            map_blocks(pending, fill_kernel, _FILL_SCHEMA, steps_per_shuffle, side),
            "ground",
        )
        steps_done += steps_per_shuffle
        is_frontier = fill_round == steps_done
        is_unfilled = fill_round.isNull()
        frontier_count, unfilled_count = cells.agg(
            F.count_if(is_frontier), F.count_if(is_unfilled)
        ).first()
        if not frontier_count or not unfilled_count:
            return reduce(DataFrame.unionByName, completed_parts, cells)

        completed_parts.append(cells.filter(fill_round < steps_done))
        pending = cells.filter(is_frontier | is_unfilled)
        if frontier_count + unfilled_count <= cells_per_task:
            final_part = _finish_fill_in_single_task(
                pending, steps_done, unfilled_count
            )
            return reduce(DataFrame.unionByName, completed_parts, final_part)


def estimate_covered_cells(
    points: DataFrame, cell_size: float = LOCAL_CELL
) -> DataFrame:
    """Count points and estimate distinct cells per split and class. A null split means all splits."""
    return (
        filter_valid_positions(points)
        .filter(F.isnotnull("classification"))
        .groupBy("classification", "split")
        .agg(
            F.count("*").alias("points"),
            distinct_sketch(F.xxhash64(*cell(cell_size))).alias("cells"),
        )
        .groupingSets(
            [["split", "classification"], ["classification"]], "split", "classification"
        )
        .agg(
            F.sum("points").alias("points"),
            distinct_estimate("cells").alias("cells_estimate"),
        )
    )


def find_dense_cells(
    points: DataFrame, cell_size: float = GROUND_CELL, threshold_divisor: int = 2000
) -> DataFrame:
    """Return the cells that contain at least ``1 / threshold_divisor`` of all points.

    The counts are exact. A cell's points are co-located in the files, so one scan reduces them to
    about one row per cell, whereas a frequent-items sketch would need a second scan for the counts.
    """
    counts = (
        filter_valid_positions(points)
        .groupBy(*cell(cell_size))
        .agg(F.count("*").alias("points_estimate"))
    )
    total = counts.agg(F.sum("points_estimate")).scalar()
    return counts.withColumn("total_points", total).filter(
        F.col("points_estimate") * threshold_divisor >= F.col("total_points")
    )


def _finish_fill_in_single_task(
    cells: DataFrame, steps_done: int, max_steps: int
) -> DataFrame:
    return (
        cells.withColumn("own", F.lit(True))
        .groupBy()
        .applyInArrow(
            lambda table: spread_ground(table, steps_done, max_steps), _FILL_SCHEMA
        )
    )
