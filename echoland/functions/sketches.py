"""Mergeable sketches for approximate distinct counts.

A theta sketch keeps the 16,384 smallest hashes. It is exact up to that many values and has a
standard error of 0.8% beyond. A union trims to exactly those hashes, so its estimate depends
only on the set of values, not on ordering, duplicates or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_HASHES = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch."""
    return F.theta_sketch_agg(value, _LOG2_HASHES)


def distinct_estimate(sketch_col: str) -> Column:
    """Union the sketches and estimate their combined distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _LOG2_HASHES))
