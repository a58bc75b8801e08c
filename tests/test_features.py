"""Tests for classifier features, using points whose expected values can be computed by hand."""

import random
import statistics
from collections import defaultdict
from math import inf, nan

import pytest

from echoland.operators.feature_stats import compute_correlations
from echoland.operators.features import (
    derive_features,
    split_xyz,
    with_height_above_ground,
)
from echoland.schemas import FEATURES
from tests.support.compare import assert_same_rows
from tests.support.rows import make_points_df, make_df, with_sequential_ids, make_point


def test_cell_indices_are_truncated_toward_zero(spark):
    points = [
        make_point(-0.5, 0.5, 0.25),
        make_point(0.5, 0.5, 1.0),
        make_point(0.6, 0.7, 3.0),
        make_point(9, 9, 2.0),
    ]
    std = statistics.stdev([0.25, 1.0, 3.0])
    actual = derive_features(make_points_df(spark, points)).select(
        "point_id", "height_above_ground", "local_density", "local_z_std", "roughness"
    )
    cell_stats = (3, std, std / 2.76)
    expected = [
        (1, 0.0, *cell_stats),
        (2, 0.75, *cell_stats),
        (3, 2.75, *cell_stats),
        (4, 0.0, 1, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_missing_and_non_finite_coordinates_become_null(spark):
    coordinates = [None, [1.0], [nan, 2.0, -inf], [1.0, 2.0, 3.0, 4.0]]
    actual = split_xyz(
        make_points_df(spark, [make_point(xyz=xyz) for xyz in coordinates])
    ).select("x", "y", "z")
    assert_same_rows(
        actual, [(None,) * 3, (1.0, None, None), (None, 2.0, None), (1.0, 2.0, 3.0)]
    )


def test_return_features_handle_zero_or_null_return_count(spark):
    returns = [(1, 1), (1, 2), (3, 2), (1, 0), (1, None), (None, 2)]
    points = [
        make_point(returnnumber=number, numberofreturns=count)
        for number, count in returns
    ]
    actual = (
        derive_features(make_points_df(spark, points)).orderBy("point_id").collect()
    )
    assert [row.return_ratio for row in actual] == [1, 0.5, 1.5, 0, 0, None]
    assert [row.is_single_return for row in actual] == [1, 0, 0, 0, None, 0]
    assert [row.is_last_return for row in actual] == [1, 0, 0, 0, 0, None]


def test_spectral_indices_avoid_overflow_and_division_by_zero(spark):
    points = [
        make_point(),
        *(make_point(red=value, green=value, infrared=value) for value in (30_000, 0)),
    ]
    actual = derive_features(make_points_df(spark, points)).select(
        "point_id", *FEATURES[-3:]
    )
    expected = [
        (1, 100 / 300.001, 50 / 100.001, -150 / 250.001),
        (2, 0.0, 30_000 / 30_000.001, 0.0),
        (3, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_cell_features_are_computed_per_split(spark):
    points_df = make_points_df(
        spark, [make_point(z=10.0), make_point(z=12.0), make_point(z=1.0, split="test")]
    )
    actual = derive_features(points_df).select(
        "point_id", "height_above_ground", "local_density"
    )
    assert_same_rows(actual, [(1, 0.0, 2), (2, 2.0, 2), (3, 0.0, 1)])


@pytest.mark.parametrize(("ground_size", "local_size"), [(5, 2), (4, 6), (2.5, 0.7)])
def test_salted_cell_features_match_brute_force(spark, ground_size, local_size):
    rng = random.Random(3)
    positions = [
        (
            rng.randint(-130, 130) / 10,
            rng.randint(-30, 30) / 10,
            4000 + rng.randrange(3) / 100,
        )
        for _ in range(1500)
    ]

    def get_cell_heights_per_point(cell_size: float) -> list[list[float]]:
        heights_by_cell = defaultdict(list)
        for x, y, z in positions:
            heights_by_cell[int(x / cell_size), int(y / cell_size)].append(z)
        return [
            heights_by_cell[int(x / cell_size), int(y / cell_size)]
            for x, y, _ in positions
        ]

    def compute_stddev(heights: list[float]) -> float:
        return statistics.stdev(heights) if len(heights) > 1 else 0.0

    rows = with_sequential_ids([make_point(*xyz) for xyz in positions], step=1000)
    expected = [
        (
            row["point_id"],
            row["xyz"][2] - min(ground_z),
            len(local_z),
            compute_stddev(local_z),
        )
        for row, ground_z, local_z in zip(
            rows,
            get_cell_heights_per_point(ground_size),
            get_cell_heights_per_point(local_size),
        )
    ]
    actual = derive_features(
        make_df(spark, "lidar_points", rows),
        ground_size=ground_size,
        local_size=local_size,
    )
    columns = ("point_id", "height_above_ground", "local_density", "local_z_std")
    assert_same_rows(actual.select(*columns), expected)


def test_cell_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="cell size"):
        with_height_above_ground(
            split_xyz(make_points_df(spark, [make_point()])), size=0
        )


@pytest.fixture(scope="module")
def unscaled(spark):
    points = [
        make_point(red=1),
        make_point(red=3),
        make_point(red=9, blue=None),
        make_point(red=50, split="val"),
    ]
    return spark.createDataFrame(
        derive_features(make_points_df(spark, points)).toArrow()
    )


def test_correlation_is_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "3e6 + (id % 7) / 64 AS a", "(id % 7) + (id % 3) AS b", "0.1D AS c"
    )
    pairs = [(i % 7, i % 7 + i % 3) for i in range(30_000)]
    expected = [("a", "b", 30_000, statistics.correlation(*zip(*pairs)))]
    expected_nulls = [("a", "c", 30_000, None), ("b", "c", 30_000, None)]
    assert_same_rows(
        compute_correlations(df, ["c", "b", "a"]), expected + expected_nulls
    )
