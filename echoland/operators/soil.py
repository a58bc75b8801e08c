"""Height above the nearest soil point, computed with an exact nearest-neighbour join.

Points are partitioned into 80 m blocks, each with a halo of soil points within the search radius.
Skewed blocks are split further into 20 m subblocks. Soil is reduced to its lowest point per square
centimetre, so a subblock's area bounds its soil count. Non-soil points in a subblock are salted
across as many buckets as needed, and the soil is replicated to each bucket.

The input is scanned twice: once for the soil and the counts, and once for the query points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.grid import centimetres, floor_div
from echoland.kernels.nearest import match_nearest
from echoland.operators.blocks import explode_halo_blocks
from echoland.operators.features import filter_valid_positions
from echoland.operators.skew import BROADCAST_LIMIT_BYTES, salted_join
from echoland.schemas import SOIL
from echoland.storage.scratch import materialize

SEARCH_RADIUS_CM = 500
POINTS_PER_SALT_BUCKET = 50_000

_SUBBLOCK_CM = 2000
_SUBBLOCKS_PER_SIDE = 4
_BLOCK_CM = _SUBBLOCK_CM * _SUBBLOCKS_PER_SIDE
_BLOCK_AXES = {"block_x": "east", "block_y": "north"}

# Upper bound on the join size of one block row, including its 16 subblocks' salt bucket counts.
_BYTES_PER_BLOCK = 400


def compute_height_above_soil(
    points: DataFrame,
    radius_cm: int = SEARCH_RADIUS_CM,
    points_per_lane: int = POINTS_PER_SALT_BUCKET,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute distance_m, soil_z and height for every non-soil point with a valid position.

    Distances are horizontal and use whole-centimetre coordinates. Ties go to the lowest soil point.
    All three values are null if there is no soil within ``radius_cm``.
    """
    if not 0 <= radius_cm <= _SUBBLOCK_CM:
        raise ValueError(f"reach must be from 0 to {_SUBBLOCK_CM} cm, not {radius_cm}")
    valid_df = filter_valid_positions(points).select(
        "point_id",
        centimetres("x").alias("east"),
        centimetres("y").alias("north"),
        "z",
        F.col("classification").eqNullSafe(SOIL).alias("is_soil"),
    )
    locations_df = materialize(_aggregate_by_location(valid_df), "spots")
    soil_df = (
        locations_df.filter("is_soil")
        .select("east", "north", "z")
        .withColumn("block_x", explode_halo_blocks(F.col("east"), _BLOCK_CM, radius_cm))
        .withColumn(
            "block_y", explode_halo_blocks(F.col("north"), _BLOCK_CM, radius_cm)
        )
    )
    block_keys = {
        block: floor_div(F.col(axis), _BLOCK_CM) for block, axis in _BLOCK_AXES.items()
    }
    non_soil_df = (
        valid_df.filter(~F.col("is_soil")).drop("is_soil").withColumns(block_keys)
    )
    df = non_soil_df.unionByName(soil_df, allowMissingColumns=True)
    skewed_blocks_df = materialize(
        _find_skewed_blocks(locations_df, points_per_lane), "crowded-blocks"
    )
    if skewed_blocks_df.count() * _BYTES_PER_BLOCK <= broadcast_limit:
        df = df.join(F.broadcast(skewed_blocks_df), list(_BLOCK_AXES), "left")
    else:
        df = salted_join(
            df,
            skewed_blocks_df,
            list(_BLOCK_AXES),
            F.struct("point_id", "east", "north"),
        )
    return (
        _with_search_group(df, radius_cm)
        .select("group", "point_id", "east", "north", "z")
        .groupBy("group")
        .applyInArrow(
            lambda group: match_nearest(group, radius_cm),
            "point_id bigint, z double, squared_cm bigint, site_z double",
        )
        .select(
            "point_id",
            (F.sqrt("squared_cm") / 100).alias("distance_m"),
            F.col("site_z").alias("soil_z"),
            (F.col("z") - F.col("site_z")).alias("height"),
        )
    )


def _aggregate_by_location(points: DataFrame) -> DataFrame:
    """Compute point count and minimum z per square centimetre for soil, per subblock otherwise."""

    def snap_to_grid(axis: str) -> Column:
        subblock_origin = floor_div(F.col(axis), _SUBBLOCK_CM) * _SUBBLOCK_CM
        return (
            F.when(F.col("is_soil"), F.col(axis)).otherwise(subblock_origin).alias(axis)
        )

    by_location = points.groupBy("is_soil", snap_to_grid("east"), snap_to_grid("north"))
    return by_location.agg(F.count("*").alias("points"), F.min("z").alias("z"))


def _find_skewed_blocks(locations_df: DataFrame, points_per_lane: int) -> DataFrame:
    """Find blocks too large for one salt bucket, with the bucket count each subblock needs.

    The target bucket size is at least the subblock's soil count, so replicated soil rows never
    greatly outnumber the query points.
    """
    non_soil_count = F.sum(F.when(F.col("is_soil"), 0).otherwise(F.col("points")))
    bucket_size = F.greatest(F.count_if("is_soil"), F.lit(points_per_lane))
    buckets_by_subblock = F.map_from_entries(
        F.collect_list(F.struct(_subblock_index(), "lanes"))
    )
    return (
        locations_df.groupBy(
            floor_div(F.col("east"), _SUBBLOCK_CM).alias("part_x"),
            floor_div(F.col("north"), _SUBBLOCK_CM).alias("part_y"),
        )
        .agg(
            F.sum("points").alias("points"),
            F.ceil(non_soil_count / bucket_size).alias("lanes"),
        )
        .groupBy(
            floor_div(F.col("part_x"), _SUBBLOCKS_PER_SIDE).alias("block_x"),
            floor_div(F.col("part_y"), _SUBBLOCKS_PER_SIDE).alias("block_y"),
        )
        .agg(
            F.sum("points").alias("points"), buckets_by_subblock.alias("lanes_by_part")
        )
        .filter(F.col("points") > points_per_lane)
        .drop("points")
    )


def _with_search_group(df: DataFrame, radius_cm: int) -> DataFrame:
    """Assign each query point to one group and replicate soil to every group that may need it.

    The group key is a hash. Collisions are harmless, as they only add extra soil candidates.
    """
    is_soil = F.isnull("point_id")
    halo = F.when(is_soil, radius_cm).otherwise(0)

    def explode_if_skewed(values: Column) -> Column:
        return F.explode_outer(F.when(F.isnotnull("lanes_by_part"), values))

    def subblocks_in_range(block: str) -> Column:
        axis = F.col(_BLOCK_AXES[block])
        first_subblock = F.col(block) * _SUBBLOCKS_PER_SIDE
        return F.sequence(
            F.greatest(floor_div(axis - halo, _SUBBLOCK_CM), first_subblock),
            F.least(
                floor_div(axis + halo, _SUBBLOCK_CM),
                first_subblock + _SUBBLOCKS_PER_SIDE - 1,
            ),
        )

    num_buckets = F.greatest(
        F.try_element_at("lanes_by_part", _subblock_index()), F.lit(1)
    )
    point_salt = F.array(F.pmod(F.xxhash64("point_id"), num_buckets))
    salts = F.when(is_soil, F.sequence(F.lit(0), num_buckets - 1)).otherwise(point_salt)
    return (
        df.withColumn("part_x", explode_if_skewed(subblocks_in_range("block_x")))
        .withColumn("part_y", explode_if_skewed(subblocks_in_range("block_y")))
        .withColumn("lane", explode_if_skewed(salts))
        .withColumn("group", F.xxhash64(*_BLOCK_AXES, "part_x", "part_y", "lane"))
    )


def _subblock_index() -> Column:
    """Return the index of a subblock within its block."""
    column, row = (
        F.pmod(name, F.lit(_SUBBLOCKS_PER_SIDE)) for name in ("part_x", "part_y")
    )
    return column * _SUBBLOCKS_PER_SIDE + row
