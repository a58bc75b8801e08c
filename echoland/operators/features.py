"""Feature engineering for the classifier: cell geometry, return structure and spectral indices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from echoland.functions.aggregates import height_moments, pooled_z_range, pooled_z_std
from echoland.functions.conditions import all_of, all_not_null
from echoland.functions.echoes import return_columns, spectral_columns
from echoland.functions.grid import (
    GROUND_CELL,
    LOCAL_CELL,
    cell_index,
    coordinates,
    roughness,
)
from echoland.functions.numbers import is_finite
from echoland.operators.skew import salt_from_id, with_group_aggregates
from echoland.schemas import ECHO_ATTRIBUTES, FEATURES, MAX_LABEL, POSITION_COLUMNS

_SPREAD_COLUMNS = ("local_density", "local_z_std", "local_z_range")
LOCAL_STATS = (*_SPREAD_COLUMNS, "roughness")


def split_xyz(points: DataFrame) -> DataFrame:
    """Replace the xyz array with x, y and z columns, each null if missing or not finite."""
    return _upcast_attributes(points).withColumns(coordinates()).drop("xyz")


def filter_valid_positions(points: DataFrame) -> DataFrame:
    """Keep the points with three finite coordinates, splitting xyz into x, y and z columns."""
    axes = {axis: F.get("xyz", index) for index, axis in enumerate(POSITION_COLUMNS)}
    has_position = all_of(map(is_finite, axes.values()))
    return _upcast_attributes(points).filter(has_position).withColumns(axes).drop("xyz")


def with_height_above_ground(
    points: DataFrame, size: float = GROUND_CELL, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the minimum z of each point's cell as ground_z, and the point's height above it.

    Cells are aggregated separately for each combination of ``partition_by`` values.
    """
    cell_keys = _cell_key(size) | _columns(partition_by)
    ground_z = F.min("z_min").over(Window.partitionBy(*cell_keys))
    return with_group_aggregates(
        points,
        keys=cell_keys,
        lane=salt_from_id("point_id"),
        partials=[F.min("z").alias("z_min")],
        merge=lambda partials: partials.withColumn("ground_z", ground_z),
        values=["ground_z"],
    ).withColumn("height_above_ground", F.col("z") - F.col("ground_z"))


def with_local_stats(
    points: DataFrame, size: float = LOCAL_CELL, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the density, height spread and roughness of each point's cell."""
    cell_keys = _cell_key(size) | _columns(partition_by)
    return with_group_aggregates(
        points,
        keys=cell_keys,
        lane=salt_from_id("point_id"),
        partials=height_moments(),
        merge=lambda partials: partials.withColumns(
            _pooled_local_stats(Window.partitionBy(*cell_keys))
        ),
        values=_SPREAD_COLUMNS,
    ).withColumn("roughness", _roughness())


def with_cell_features(
    points: DataFrame,
    ground_size: float = GROUND_CELL,
    local_size: float = LOCAL_CELL,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add height above ground and the local statistics with a single join.

    Points are pre-aggregated per intersection of a ground cell and a local cell. Both grids' values
    are then merged from those partial aggregates, so the points are shuffled at most once.
    """
    overlay = _GridOverlay(ground_size, local_size, partition_by)
    height = F.col("z") - F.col("ground_z")
    return (
        with_group_aggregates(
            points,
            keys=overlay.overlap(),
            lane=salt_from_id("point_id"),
            partials=height_moments(),
            merge=overlay.merge,
            values=["ground_z", *_SPREAD_COLUMNS],
        )
        .withColumns({"height_above_ground": height, "roughness": _roughness()})
        .drop("ground_z")
    )


def aggregate_cells(
    points: DataFrame, by: Sequence[str], partition_by: Sequence[str] = ("split",)
) -> DataFrame:
    """Compute ``height_moments`` per cell intersection and ``by``, with ground_z and local stats.

    This is sufficient to aggregate the cell features, and no points are shuffled. The ``by``
    columns must have low cardinality, as class codes do.
    """
    overlay = _GridOverlay(GROUND_CELL, LOCAL_CELL, partition_by)
    keys = (key.alias(name) for name, key in (overlay.overlap() | _columns(by)).items())
    partials = points.groupBy(*keys).agg(*height_moments())
    return overlay.merge(partials).withColumn("roughness", _roughness())


def with_echo_features(points: DataFrame) -> DataFrame:
    """Add the return features and spectral indices, which are computed independently per point."""
    return points.withColumns(return_columns() | spectral_columns())


def with_features(
    points: DataFrame,
    partition_by: Sequence[str] = ("split",),
    ground_size: float = GROUND_CELL,
    local_size: float = LOCAL_CELL,
) -> DataFrame:
    """Add the derived features to points that already have x, y and z columns."""
    return with_echo_features(
        with_cell_features(points, ground_size, local_size, partition_by)
    )


def derive_features(
    points: DataFrame,
    partition_by: Sequence[str] = ("split",),
    keep: Sequence[str] = (),
    ground_size: float = GROUND_CELL,
    local_size: float = LOCAL_CELL,
) -> DataFrame:
    """Return point_id, ``partition_by`` and ``keep`` columns, classification and the 21 features.

    ``points`` contains typed tile rows. Features are computed per split by default, so that
    held-out points cannot leak into training features.
    """
    features = with_features(split_xyz(points), partition_by, ground_size, local_size)
    return features.select(
        "point_id", *partition_by, *keep, "classification", *FEATURES
    )


def has_all_features() -> Column:
    """Check that a point has all 21 features. Derived features are non-null if their inputs are."""
    return all_not_null((*POSITION_COLUMNS, *ECHO_ATTRIBUTES))


def is_usable() -> Column:
    """Check that a point has all features and a label the classifier supports. Never null."""
    label = F.col("classification")
    return has_all_features() & label.isNotNull() & label.between(0, MAX_LABEL)


def _upcast_attributes(points: DataFrame) -> DataFrame:
    """Cast attributes to 32-bit integers, since tiles store them as either 16-bit or 32-bit."""
    present = [
        name for name in ("classification", *ECHO_ATTRIBUTES) if name in points.columns
    ]
    return points.withColumns({name: F.col(name).cast("int") for name in present})


def _cell_key(size: float, prefix: str = "c") -> dict[str, Column]:
    return {f"{prefix}{axis}": cell_index(axis, size) for axis in ("x", "y")}


def _columns(names: Sequence[str]) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _pooled_local_stats(cell_window: WindowSpec) -> dict[str, Column]:
    return {
        "local_density": F.sum("points").over(cell_window),
        "local_z_std": pooled_z_std(cell_window),
        "local_z_range": pooled_z_range(cell_window),
    }


def _roughness() -> Column:
    return roughness(F.col("local_z_std"), F.col("local_z_range"))


@dataclass(frozen=True)
class _GridOverlay:
    """An overlay of the ground and local grids, partitioned by the ``apart`` columns."""

    ground_size: float
    local_size: float
    apart: Sequence[str]

    def overlap(self) -> dict[str, Column]:
        cell_keys = _cell_key(self.ground_size, "ground_") | _cell_key(
            self.local_size, "local_"
        )
        return cell_keys | _columns(self.apart)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Add ground_z and the local spread to the ``height_moments`` of each cell intersection."""
        block_keys = []
        if (block := self._common_block()) is not None:
            partials = partials.withColumn("block", block).repartition("block")
            block_keys = ["block"]
        ground_window = Window.partitionBy(
            *block_keys, "ground_x", "ground_y", *self.apart
        )
        local_window = Window.partitionBy(
            *block_keys, "local_x", "local_y", *self.apart
        )
        ground_stats = {"ground_z": F.min("z_min").over(ground_window)}
        return partials.withColumns(ground_stats | _pooled_local_stats(local_window))

    def _common_block(self) -> Column | None:
        """Return a partition key of square blocks aligned to both grids, so they share one shuffle.

        Only integer sizes divide exactly in floating point. Other sizes return None and need one
        shuffle per grid.
        """
        ground = int(self.ground_size)
        local = int(self.local_size)
        if (ground, local) != (self.ground_size, self.local_size):
            return None
        side = F.lit(math.lcm(ground, local) // ground)
        block_indices = (
            F.call_function("div", index, side) for index in ("ground_x", "ground_y")
        )
        return F.xxhash64(*block_indices, *self.apart)
