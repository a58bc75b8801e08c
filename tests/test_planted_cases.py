"""Data quality, change detection and shape tests on small point clouds with hand-computed results."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from echoland.literals import literal_table
from echoland.operators import flaws, flights
from echoland.operators.rasters import rasterize_canopy
from echoland.operators.run_analysis import node_times
from echoland.operators.run_records import RESULT_TYPES
from echoland.operators.shapes import compute_shape_features
from echoland.storage.scratch import materialize
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import make_points_df, make_point

SECONDS_PER_DAY = 24 * 3600


def test_duplicates_must_match_on_all_fields_within_a_file(spark):
    points = [
        make_point(),
        make_point(),
        make_point(),
        make_point(red=1),
        make_point(file_name="TRAIN-2.parquet"),
    ]
    expected = [("train", "TRAIN-1.parquet", 4, 2), ("train", "TRAIN-2.parquet", 1, 0)]
    assert_same_rows(
        flaws.count_duplicate_points(make_points_df(spark, points)), expected
    )


def test_find_isolated_points_flags_bird_but_not_treetop(spark):
    ground = [make_point(6, 6, 6), make_point(7, 7, 6)]
    treetop = make_point(11, 11, 14)
    bird = make_point(6, 6, 80)
    actual = flaws.find_isolated_points(make_points_df(spark, [*ground, treetop, bird]))
    assert to_tuples(actual) == [(4, 6.0, 6.0, 80.0)]


def test_compare_flight_lines_detects_vertical_offset(spark):
    base_line = [make_point(x, 3, 100 + x, pointsourceid=1) for x in (3, 5, 7)]
    offset_line = [make_point(x, 3, 100.3 + x, pointsourceid=2) for x in (5, 7)]
    tree = make_point(5, 3, 130, pointsourceid=2, classification=5)
    actual = flaws.compare_flight_lines(
        make_points_df(spark, [*base_line, *offset_line, tree])
    )
    assert_same_rows(actual, [(1, 3, 2, -0.3, 0.3), (2, 2, 2, 0.3, 0.3)])


def test_train_overlap_considers_only_cells_with_train_points(spark):
    test_points = [
        make_point(x, 6, split="test", file_name="T") for x in (9, 11, 12, 13)
    ]
    train_val_points = [make_point(6, 6), make_point(11, 6, split="val", file_name="V")]
    actual = flaws.measure_train_overlap(
        make_points_df(spark, test_points + train_val_points)
    )
    assert_same_rows(actual, [("test", "T", 4, 1, 0.25), ("val", "V", 1, 0, 0.0)])


def test_canopy_counts_first_returns_from_vegetation_above_two_metres(spark):
    crowns = [make_point(z=z, classification=5) for z in (20, 30)]
    shrub = make_point(z=11, classification=3)
    roof = make_point(z=25, classification=6)
    second_return = make_point(z=18, classification=5, returnnumber=2)
    actual = rasterize_canopy(
        make_points_df(spark, [make_point(z=10), *crowns, shrub, roof, second_return])
    )
    assert_same_rows(actual, [(0, 0, 5, 0.4, 15.0)])


def test_node_times_divides_durations_by_node_count(spark):
    run = dict.fromkeys(RESULT_TYPES) | {"elapsed_time": 200_000, "time_fit": 100.0}
    schema = ", ".join(map(" ".join, RESULT_TYPES.items()))
    times = node_times(
        literal_table(spark, [tuple(run.values())], schema), nodes=4
    ).first()
    assert (times.elapsed_per_node_s, times.fit_per_node_s) == (50, 25)


def test_audit_classifies_each_pulse_by_first_failed_check(spark):
    pulses = [
        [(1, 2), (2, 2)],
        [(1, 2)],
        [(1, 3), (1, 3)],
        [(1, 1), (1, 2)],
        [(3, 2)],
        [(None, 1)],
    ]
    points = [
        make_point(
            gpstime=float(gps_time),
            returnnumber=return_number,
            numberofreturns=num_returns,
        )
        for gps_time, pulse in enumerate(pulses, 1)
        for return_number, num_returns in pulse
    ]
    untimed_points = [
        make_point(gpstime=gps_time, pointsourceid=None)
        for gps_time in (0.0, None, float("nan"))
    ]
    expected = [(0, 9, 0, 6, 3, 1, 1, 1), (None, 3, 3, 0, 0, 0, 0, 0)]
    assert_same_rows(
        flights.audit_pulses(make_points_df(spark, points + untimed_points)), expected
    )


def test_map_changes_detects_felled_tree_and_new_house(spark):
    tree = [make_point(z=30, classification=5, gpstime=1.0)]
    clearing = [
        make_point(z=10, gpstime=SECONDS_PER_DAY + 1.0),
        make_point(z=11, classification=3, gpstime=SECONDS_PER_DAY + 2.0),
    ]
    house = [
        make_point(z=17, classification=6, gpstime=10.0 * SECONDS_PER_DAY),
        make_point(9, 9),
    ]
    assert_same_rows(
        flights.map_changes(make_points_df(spark, house + tree + clearing)),
        [
            (0, 0, date(2011, 9, 15), date(2011, 9, 14), 2, 2, 5, -19.0),
            (0, 0, date(2011, 9, 24), date(2011, 9, 15), 1, 6, 2, 6.0),
        ],
    )


def test_shape_features_distinguish_wire_roof_and_wall(spark):
    wire = [make_point(x, 0, 20) for x in range(3)]
    roof = [make_point(100 + x, y, 5) for x, y in product(range(2), repeat=2)]
    wall = [make_point(200, y, z) for y, z in product(range(2), repeat=2)]
    isolated = [make_point(0, 0, 20, split="val")] * 3
    actual = sorted(
        to_tuples(
            compute_shape_features(make_points_df(spark, wire + roof + wall + isolated))
        )
    )
    assert_same_rows(
        [actual[i] for i in (0, 3, 7, 11)],
        [
            (1, 3, 2.0, 1.0, 0.0, 0.0, None),
            (4, 4, 2**0.5, 0.0, 1.0, 0.0, 0.0),
            (8, 4, 2**0.5, 0.0, 1.0, 0.0, 1.0),
            (12, 1, 0.0, None, None, None, None),
        ],
    )
    assert compute_shape_features(
        make_points_df(spark, [make_point(xyz=None)])
    ).isEmpty()


@pytest.mark.parametrize("sites_per_square", [100_000, 50])
def test_nearest_neighbours_match_brute_force_at_any_density(spark, sites_per_square):
    rng = np.random.default_rng(0)
    positions = np.vstack(
        [
            rng.integers(-1200, 1200, (500, 3)),
            rng.integers(-4, 5, (400, 3)) + [64, 0, 0],
            rng.integers(-5, 6, (300, 3)) * 100 + [8192, 0, 0],
        ]
    )
    points_df = make_points_df(
        spark, [make_point(*(position / 100)) for position in positions]
    )
    actual = sorted(
        to_tuples(compute_shape_features(points_df, sites_per_square=sites_per_square))
    )

    unique_positions = np.unique(positions, axis=0)
    for position, (_, num_neighbours, radius, *shape_features) in zip(
        positions, actual, strict=True
    ):
        sq_distances = np.square(unique_positions - position).sum(axis=1)
        nearest_idx = np.argsort(sq_distances, kind="stable")[
            : min(20, np.sum(sq_distances <= 500**2))
        ]
        assert (num_neighbours, radius) == (
            len(nearest_idx),
            np.sqrt(sq_distances[nearest_idx[-1]]) / 100,
        )
        if len(nearest_idx) >= 3:
            c, b, a = np.linalg.eigvalsh(np.cov(unique_positions[nearest_idx].T))
            assert shape_features[:3] == pytest.approx(
                [(a - b) / a, (b - c) / a, c / a], abs=1e-6
            )


def test_neighbours_are_materialized_only_near_spatial_partition_boundaries(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr("echoland.operators.shapes.materialize", materialize_spy)
    interior = [make_point(x, 40) for x in (40, 41, 42, 42)]
    boundary = [make_point(x, 40) for x in (-1, 1, 1)]
    actual = compute_shape_features(
        make_points_df(spark, [*interior, *boundary, make_point(1e300)])
    )
    assert sorted(row[:2] for row in to_tuples(actual)) == [
        *enumerate([3, 3, 3, 3, 2, 2, 2, None], 1)
    ]
    neighbour_dfs = [
        df.dropna(subset="nearest")
        for df in materialized_dfs
        if "nearest" in df.columns
    ]
    assert sum(df.count() for df in neighbour_dfs) == 2
