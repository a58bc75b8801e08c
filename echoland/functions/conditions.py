"""Multi-column predicates for filters and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(map(F.isnotnull, columns))


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def null_safe_join_condition(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Build a null-safe join condition on a composite key. Types must match on both sides.

    The only equi-join key visible to Spark is a 64-bit hash, which it sorts or looks up several
    times faster than a composite key. The key columns are then compared on rows with matching
    hashes, so collisions do not affect the result.
    """
    key_matches = (
        left_key.eqNullSafe(right_key)
        for left_key, right_key in zip(left, right, strict=True)
    )
    return (F.xxhash64(*left) == F.xxhash64(*right)) & F.least(
        F.lit(True), *key_matches
    )
