"""Aggregate expressions that Spark lacks, or whose built-in versions have awkward edge cases."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_CODE_RANGE = 1 << 16


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def sample_std(value: Column | str) -> Column:
    """Return the sample standard deviation, exactly 0 when all values are equal.

    Merging partial aggregates can leave a rounding error when the true variance is zero, and
    dividing by that error would scale a constant feature to huge values.
    """
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def weighted_mode(code_col: str, weight_col: str) -> Column:
    """Return the non-null 16-bit code with the highest weight, breaking ties by lowest code.

    Weight and code are packed into one ordering key so that Spark can use hash aggregation.
    """
    return F.max_by(code_col, F.col(weight_col) * _CODE_RANGE - F.col(code_col))


def height_moments() -> list[Column]:
    """Return partial aggregates of z that ``pooled_z_std`` can merge across groups of points."""
    return [
        F.count("*").alias("points"),
        F.count("z").alias("z_count"),
        F.avg("z").alias("z_mean"),
        (F.var_pop("z") * F.count("z")).alias("z_squares"),
        F.min("z").alias("z_min"),
        F.max("z").alias("z_max"),
    ]


def pooled_products(
    count_col: str,
    mean_a_col: str,
    mean_b_col: str,
    products_col: str,
    window: WindowSpec | None = None,
) -> Column:
    """Merge per-group sums of centred products (co-moments), given each group's count and means.

    The between-group term is derived from covariances of the group means. This takes one pass
    and, unlike a difference of raw products, preserves centimetre precision at any altitude.
    """
    weighted_a = F.col(count_col) * F.col(mean_a_col)
    pooled_mean_a = F.try_divide(
        _apply_window(F.sum(weighted_a), window),
        _apply_window(F.sum(count_col), window),
    )
    between_group_term = _apply_window(F.count(mean_a_col), window) * (
        _apply_window(F.covar_pop(weighted_a, mean_b_col), window)
        - pooled_mean_a * _apply_window(F.covar_pop(count_col, mean_b_col), window)
    )
    return _apply_window(F.sum(products_col), window) + between_group_term


def pooled_z_std(window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of z from ``height_moments`` rows; 0 for constant z."""
    sum_of_squares = F.abs(
        pooled_products("z_count", "z_mean", "z_mean", "z_squares", window)
    )
    variance = F.try_divide(sum_of_squares, _apply_window(F.sum("z_count"), window) - 1)
    return F.when(pooled_z_range(window) > 0, F.sqrt(variance)).otherwise(0.0)


def pooled_z_range(window: WindowSpec | None = None) -> Column:
    """Return the range (max - min) of z from ``height_moments`` rows."""
    return _apply_window(F.max("z_max"), window) - _apply_window(F.min("z_min"), window)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
