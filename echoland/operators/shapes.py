"""Per-point shape features, computed with an exact 3D k-nearest-neighbour (kNN) join.

Each split's distinct positions (sites) are partitioned into squares, which are smaller in denser
areas. A site first searches its own square, which bounds the distance to its true neighbours. It is
replicated to other squares only if that search radius crosses a boundary. Squares have no halo,
because a halo next to a dense square could hold an unbounded number of points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.conditions import all_not_null
from echoland.functions.grid import centimetres, floor_div
from echoland.kernels import shapes
from echoland.kernels.shapes import AXES, DISTANCE_SHIFT, MAX_OFFSET, MEASURES
from echoland.operators.features import filter_valid_positions
from echoland.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    range_bucket,
    apply_bloom_filter,
    compute_num_partitions,
)
from echoland.schemas import POSITION_COLUMNS
from echoland.storage.scratch import materialize

NUM_NEIGHBOURS = 20
SEARCH_RADIUS_CM = 500
SITES_PER_SQUARE = 100_000

# Log2 of the side length in centimetres of a block and of the smallest square within it.
_BLOCK_BITS, _FINEST_BITS = 13, 6

_HORIZONTAL_AXES = AXES[:2]
_SITE_KEYS = ["layer", *AXES]
_BLOCK_KEYS = ["layer", "block_east", "block_north"]
_SQUARE_KEYS = ["layer", "bits", "square_east", "square_north"]


def compute_shape_features(
    points: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    max_radius_cm: int = SEARCH_RADIUS_CM,
    sites_per_square: int = SITES_PER_SQUARE,
) -> DataFrame:
    """Compute neighbours, radius_m and four shape features for each point with a valid position.

    A neighbourhood is the nearest distinct positions in the point's split within ``max_radius_cm``,
    including its own, with ties broken by lowest x, y and z. Linearity, planarity and scattering
    sum to 1 and are high on wires, roofs and foliage respectively. Verticality is 0 on a horizontal
    plane and 1 on a wall. All four are null with fewer than three neighbours, and verticality is
    also null if the neighbours do not define a plane.
    """
    if not 0 <= max_radius_cm <= MAX_OFFSET:
        raise ValueError(
            f"reach must be from 0 to {MAX_OFFSET} cm, not {max_radius_cm}"
        )
    points_cm = filter_valid_positions(points).select(
        "point_id",
        F.coalesce(F.concat(F.lit("="), "split"), F.lit("")).alias("layer"),
        *(centimetres(axis).alias(name) for axis, name in zip(POSITION_COLUMNS, AXES)),
    )
    # A single-point site keeps its point_id, so only sites with multiple points are joined back.
    single_point_id = F.when(F.count("*") == 1, F.min("point_id")).alias("point_id")
    sites = materialize(
        points_cm.filter(all_not_null(AXES)).groupBy(*_SITE_KEYS).agg(single_point_id),
        "sites",
    )
    sites = sites.withColumns(
        {f"block_{a}": F.shiftright(a, _BLOCK_BITS) for a in _HORIZONTAL_AXES}
    )
    square_bits = materialize(_compute_square_bits(sites, sites_per_square), "sides")
    square_indexes = {
        f"square_{axis}": _square_index(F.col(axis)) for axis in _HORIZONTAL_AXES
    }
    sites = broadcast_or_salted_join(
        sites, square_bits, _BLOCK_KEYS, F.struct(*AXES)
    ).withColumns(square_indexes)

    has_k_neighbours = F.size("nearest") == num_neighbours
    search_radius = F.when(has_k_neighbours, F.ceil(_radius_cm())).otherwise(
        max_radius_cm
    )
    is_interior = F.lit(True)
    for axis in map(F.col, _HORIZONTAL_AXES):
        is_interior &= _square_index(axis - search_radius) == _square_index(
            axis + search_radius
        )
    # A neighbour list is several times larger than its features, so store it only for boundary sites.
    local_knn = _with_shape_features(
        _find_nearest_in_own_square(sites, max_radius_cm, num_neighbours)
    )
    local_knn = materialize(
        local_knn.withColumn("nearest", F.when(~is_interior, F.col("nearest"))),
        "shapes",
    )

    boundary_sites = local_knn.filter(F.isnotnull("nearest")).select(
        *_SITE_KEYS, "point_id", "nearest"
    )
    replicas = _replicate_to_nearby_squares(
        boundary_sites.select(*_SITE_KEYS, search_radius.alias("reach")), square_bits
    )
    remote_knn = _find_nearest_sites(
        replicas, F.col("reach"), local_knn, num_neighbours
    ).filter(F.size("nearest") > 0)
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("nearest"))), 1, num_neighbours
    )
    merged_knn = (
        boundary_sites.unionByName(remote_knn, allowMissingColumns=True)
        .groupBy(*_SITE_KEYS)
        .agg(F.max("point_id").alias("point_id"), nearest.alias("nearest"))
    )
    site_features = materialize(
        _with_shape_features(merged_knn).drop("nearest"), "edge-shapes"
    )
    site_features = site_features.unionByName(
        local_knn.filter(F.isnull("nearest")).select(site_features.columns)
    )

    shared_sites = site_features.filter(F.isnull("point_id")).drop("point_id")
    duplicate_points = salted_join(
        apply_bloom_filter(points_cm, shared_sites.select(*_SITE_KEYS)),
        shared_sites,
        _SITE_KEYS,
        range_bucket("point_id"),
    )
    return (
        site_features.filter(F.isnotnull("point_id"))
        .unionByName(duplicate_points.filter(F.isnotnull("neighbours")))
        .unionByName(points_cm.filter(~all_not_null(AXES)), allowMissingColumns=True)
        .drop(*_SITE_KEYS)
    )


def _with_shape_features(sites: DataFrame) -> DataFrame:
    """Add the neighbour count, radius and shape features computed from ``nearest``."""
    shape_udf = F.arrow_udf(
        shapes.describe_shapes, ", ".join(f"{m} double" for m in MEASURES)
    )
    return sites.withColumn("shape", shape_udf("nearest")).select(
        *sites.columns,
        F.size("nearest").alias("neighbours"),
        (_radius_cm() / 100).alias("radius_m"),
        "shape.*",
    )


def _square_index(coordinate: Column) -> Column:
    return F.call_function("shiftright", coordinate, F.col("bits"))


def _radius_cm() -> Column:
    return F.sqrt(F.shiftright(F.array_max("nearest"), DISTANCE_SHIFT))


def _compute_square_bits(sites: DataFrame, sites_per_square: int) -> DataFrame:
    """Compute each block's log2 square size, subdividing oversized blocks based on peak density."""
    extra_bits = F.floor(F.log(4.0, sites_per_square / F.max("count")))
    bits = F.least(_FINEST_BITS + F.greatest(extra_bits, F.lit(0)), F.lit(_BLOCK_BITS))
    bits = F.when(F.sum("count") > sites_per_square, bits).otherwise(_BLOCK_BITS)
    finest_squares = sites.groupBy(
        *_BLOCK_KEYS, *(F.shiftright(axis, _FINEST_BITS) for axis in _HORIZONTAL_AXES)
    )
    return (
        finest_squares.count().groupBy(*_BLOCK_KEYS).agg(bits.cast("int").alias("bits"))
    )


def _replicate_to_nearby_squares(
    boundary_sites: DataFrame, square_bits: DataFrame
) -> DataFrame:
    """Replicate each site to every square within its search radius, excluding its own."""
    block_side = 1 << _BLOCK_BITS
    search_radius = F.col("reach")
    is_own_square = F.lit(True)
    for axis in _HORIZONTAL_AXES:
        bounds = (
            floor_div(F.col(axis) + offset, block_side)
            for offset in (-search_radius, search_radius)
        )
        boundary_sites = boundary_sites.withColumn(
            f"block_{axis}", F.explode(F.sequence(*bounds))
        )
    replicas = broadcast_or_salted_join(
        boundary_sites, square_bits, _BLOCK_KEYS, F.struct(*AXES)
    )
    for axis in _HORIZONTAL_AXES:
        coord = F.col(axis)
        block_start = F.col(f"block_{axis}") * block_side
        bounds = F.greatest(coord - search_radius, block_start), F.least(
            coord + search_radius, block_start + block_side - 1
        )
        replicas = replicas.withColumn(
            f"square_{axis}", F.explode(F.sequence(*map(_square_index, bounds)))
        )
        is_own_square &= F.col(f"square_{axis}") == _square_index(coord)
    return replicas.filter(~is_own_square)


def _find_nearest_in_own_square(
    sites: DataFrame, max_radius_cm: int, num_neighbours: int
) -> DataFrame:
    """Find each site's nearest neighbours within its own square."""
    candidates = sites.select(*_SQUARE_KEYS, *AXES, "point_id")
    return (
        candidates.repartition(compute_num_partitions(candidates), *_SQUARE_KEYS)
        .withColumn("reach", F.lit(max_radius_cm))
        .groupBy(*_SQUARE_KEYS)
        .applyInArrow(
            lambda square: shapes.find_neighbours(square, square, num_neighbours),
            ", ".join([*map(" ".join, candidates.dtypes), "nearest array<bigint>"]),
        )
    )


def _find_nearest_sites(
    points: DataFrame, search_radius: Column, sites: DataFrame, num_neighbours: int
) -> DataFrame:
    """Find each query point's nearest sites within the square identified by its square keys."""
    queries = points.select(*_SQUARE_KEYS, *AXES, search_radius.alias("reach"))
    candidates = sites.select(
        *(F.col(name).alias(name) for name in (*_SQUARE_KEYS, *AXES))
    )
    return (
        queries.groupBy(*_SQUARE_KEYS)
        .cogroup(candidates.groupBy(*_SQUARE_KEYS))
        .applyInArrow(
            lambda points, sites: shapes.find_neighbours(points, sites, num_neighbours),
            ", ".join([*map(" ".join, candidates.dtypes), "nearest array<bigint>"]),
        )
    )
