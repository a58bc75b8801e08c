"""A persisted feature table, updated incrementally as batches of points arrive."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.functions.grid import GROUND_CELL, LOCAL_CELL, cell_index
from echoland.operators.features import split_xyz, with_features
from echoland.operators.skew import filter_by_keys
from echoland.schemas import ECHO_ATTRIBUTES, FEATURES, POSITION_COLUMNS
from echoland.storage.scratch import materialize
from echoland.storage.versions import VERSION_COLUMN, KeyedTable

_INPUT_COLUMNS = (
    "point_id",
    "split",
    "classification",
    *ECHO_ATTRIBUTES,
    *POSITION_COLUMNS,
)
_OUTPUT_COLUMNS = ("point_id", "split", "classification", *FEATURES)

# The grids are aligned: no ground or local cell spans two blocks, and no block spans two areas.
_BLOCK_SIZE = math.lcm(int(GROUND_CELL), int(LOCAL_CELL))
_AREA_SIZE = 100 * _BLOCK_SIZE

# Area ids wrap around after this many kilometres, which bounds the number of partitions.
_AREAS_PER_SIDE = 256


class FeatureTable:
    """Features of all points ingested so far, keyed by point_id.

    A new point changes the features of other points in the same cell. Each batch is therefore
    processed together with the existing points in the 10 m blocks it affects, and only new and
    changed rows are written. Incoming points that already exist in the table are ignored.

    Each version is partitioned by square kilometre, and a batch reads only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["point_id"], area="area")

    def apply(self, batch: DataFrame, version: int | None = None) -> int:
        """Upsert typed tile rows as the given version (default: next), and return its number."""
        versions = self._table.versions()
        version = self._table.next_version() if version is None else version
        if self._table.has(version):
            return version

        metadata_columns = {
            "block": _block(),
            "area": _area(),
            "first_version": F.lit(version).cast("bigint"),
        }
        points = split_xyz(batch).select(*_INPUT_COLUMNS).withColumns(metadata_columns)
        changes = (
            self._merged_with_stored(points) if versions else with_features(points)
        )
        return self._table.upsert(
            changes.select(*_OUTPUT_COLUMNS, *metadata_columns), version
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*_OUTPUT_COLUMNS)

    def changes(self, version: int) -> DataFrame:
        """Return the features of the points inserted or updated in a version."""
        return self._table.changes(version).select(*_OUTPUT_COLUMNS)

    def outcomes(self, start_version: int) -> DataFrame:
        """Return all features with each point's change type since ``start_version`` (inclusive)."""
        change_type = (
            F.when(F.col("first_version") >= start_version, "inserted")
            .when(F.col(VERSION_COLUMN) >= start_version, "updated")
            .otherwise("unchanged")
        )
        return self._table.read_with_version().select(
            *_OUTPUT_COLUMNS, change_type.alias("outcome")
        )

    def compact(self) -> None:
        self._table.compact()

    def _merged_with_stored(self, incoming_points: DataFrame) -> DataFrame:
        affected_blocks = materialize(
            incoming_points.select("block", "area").distinct(), "touched-blocks"
        )
        affected_areas = affected_blocks.agg(F.collect_set("area")).first()[0]

        def filter_to_affected_blocks(df: DataFrame) -> DataFrame:
            return filter_by_keys(df, affected_blocks.select("block"), "point_id")

        # Points are never removed, so a local cell with the same density is unchanged.
        feature_state = F.struct("height_above_ground", "local_density")
        existing_points = self._table.read_with_version(
            affected_areas, filter_to_affected_blocks
        ).select(*incoming_points.columns, feature_state.alias("before"))
        new_points = incoming_points.join(existing_points, "point_id", "left_anti")
        affected_points = materialize(
            existing_points.unionByName(new_points, allowMissingColumns=True),
            "affected-points",
        )
        return with_features(affected_points).filter(
            ~F.col("before").eqNullSafe(feature_state)
        )


def _block() -> Column:
    """Return a hash key for a point's block. A collision only recomputes an extra block."""
    return F.xxhash64(
        "split", cell_index("x", _BLOCK_SIZE), cell_index("y", _BLOCK_SIZE)
    )


def _area() -> Column:
    """Return the id of a point's square-kilometre partition. Null coordinates are treated as 0."""
    x_index, y_index = (
        F.pmod(
            F.coalesce(cell_index(axis, _AREA_SIZE), F.lit(0)), F.lit(_AREAS_PER_SIDE)
        )
        for axis in ("x", "y")
    )
    return (x_index * _AREAS_PER_SIDE + y_index).cast("int")
