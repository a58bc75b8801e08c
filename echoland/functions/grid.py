"""Expressions for point coordinates and square grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoland.functions.numbers import finite_or_null
from echoland.schemas import POSITION_COLUMNS

# Cell sizes in metres. The lowest point in a ground cell defines the ground elevation; density
# and roughness are computed per local cell.
GROUND_CELL = 5.0
LOCAL_CELL = 2.0

# Avoids division by zero in the roughness of flat cells.
ROUGHNESS_OFFSET = 0.01


def coordinates(xyz_col: str = "xyz") -> dict[str, Column]:
    """Extract x, y and z from a coordinate array. Missing or non-finite values become null."""
    return {
        axis: finite_or_null(F.get(xyz_col, i))
        for i, axis in enumerate(POSITION_COLUMNS)
    }


def cell_index(axis: str, size: float) -> Column:
    """Return the cell index along one axis. Truncation toward zero makes cell 0 twice as wide."""
    if not size > 0:
        raise ValueError(f"cell size must be positive, not {size}")
    return (F.col(axis) / float(size)).try_cast("bigint")


def cell(size: float) -> list[Column]:
    """Return the index columns cx and cy of the cell containing (x, y)."""
    return [cell_index("x", size).alias("cx"), cell_index("y", size).alias("cy")]


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding down for negative values too."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def centimetres(axis: str) -> Column:
    """Convert a coordinate to integer centimetres, rounding half away from zero.

    trunc(2v) - trunc(v) gives exactly this rounding without the decimal arithmetic of ``round``.
    """
    value = F.col(axis) * 100.0
    return (value * 2.0).try_cast("bigint") - value.try_cast("bigint")


def roughness(z_std: Column, z_range: Column) -> Column:
    """Return the standard deviation of z relative to its range, or 0 if either is null."""
    return F.coalesce(z_std / (z_range + ROUGHNESS_OFFSET), F.lit(0.0))
