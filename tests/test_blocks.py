"""Test that block-partitioned operators return the same results regardless of block size."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from echoland.kernels.graphs import label_connected_components
from echoland.kernels.nearest import match_nearest
from echoland.literals import literal_table
from echoland.operators import objects, rasters
from echoland.operators.components import find_component_roots
from echoland.operators.soil import compute_height_above_soil
from echoland.sources.tables import read_points
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.rows import make_points_df, make_point

SMALL_BLOCK_QUERIES = {
    "land_cover_regions": lambda points_df: objects.find_land_cover_regions(
        rasters.rasterize_land_cover(points_df), side=3
    ),
    "building_footprints": lambda points_df: objects.find_buildings(points_df, side=2),
    "tree_crowns": lambda points_df: objects.find_trees(points_df, side=3),
    "land_cover_smoothing": lambda points_df: rasters.smooth_land_cover(
        rasters.rasterize_land_cover(points_df), side=2
    ),
    "ground_gap_fill": lambda points_df: rasters.fill_ground(
        points_df, side=4, steps_per_shuffle=2, cells_per_task=0
    ),
    "nearest_soil_height": lambda points_df: compute_height_above_soil(
        points_df, points_per_lane=20
    ),
}


@pytest.mark.parametrize("name", SMALL_BLOCK_QUERIES)
def test_small_blocks_match_reference_sql(spark, awkward_tables, name):
    result_df = SMALL_BLOCK_QUERIES[name](read_points(spark, awkward_tables))
    assert_same_rows(result_df, run_sql(awkward_tables, "FROM ${" + name + "}"))


def test_splits_all_skewed_blocks_above_broadcast_limit(spark, awkward_tables, capsys):
    points_df = read_points(spark, awkward_tables)
    result_df = compute_height_above_soil(
        points_df, points_per_lane=20, broadcast_limit=0
    )
    result_df.explain()
    assert "Limit" not in capsys.readouterr().out
    assert_same_rows(result_df, run_sql(awkward_tables, "FROM ${nearest_soil_height}"))


def make_serpentine_path(length: int) -> list[tuple[int, int]]:
    """Return the cells of a serpentine path: rows of 20 cells, connected across one-row gaps."""
    cells = []
    for row in range(length):
        columns = list(range(1, 21))[:: -1 if row % 2 else 1]
        cells += [(column, 2 * row + 1) for column in columns] + [
            (columns[-1], 2 * row + 2)
        ]
    return cells[:length]


def test_river_spanning_many_blocks_is_one_region(spark):
    river = [
        make_point(2 * cx, 2 * cy, classification=9)
        for cx, cy in make_serpentine_path(600)
    ]
    land_cover_df = rasters.rasterize_land_cover(make_points_df(spark, river))
    assert_same_rows(
        objects.find_land_cover_regions(land_cover_df, side=4), [(1, 1, 9, 600, 600)]
    )


@pytest.mark.parametrize("cells_per_task", [0, 1000])
def test_ground_fill_propagates_across_multiple_shuffles(spark, cells_per_task):
    bridge = [make_point(2 * cx, 0, 50.0, classification=17) for cx in range(1, 150)]
    points_df = make_points_df(
        spark,
        [make_point(0, 0, 7.0), *bridge, make_point(900, 900, classification=None)],
    )
    expected = [(cx, 0, 7.0, cx) for cx in range(150)] + [(450, 450, None, None)]
    assert_same_rows(
        rasters.fill_ground(points_df, cells_per_task=cells_per_task), expected
    )


def test_contracts_graph_too_large_for_one_task(spark):
    chain = [(f"a{node}", f"a{node + 1}") for node in range(400)]
    star = [("b0", f"b{node}") for node in range(1, 200)]
    edges_df = literal_table(
        spark, [*chain, *star, ("c0", "c0")], "node string, other string"
    )
    roots_df = find_component_roots(edges_df, most_links=600, links_per_task=100)
    components_df = roots_df.groupBy("root").agg(
        F.collect_set(F.left("node", F.lit(1))), F.count("*")
    )
    assert sorted(row[1:] for row in to_tuples(components_df)) == [
        (["a"], 401),
        (["b"], 200),
        (["c"], 1),
    ]


def test_matches_soil_within_five_metres_and_breaks_ties_by_lowest_z(spark):
    soil = [make_point(83, 4, 2.0), make_point(77, -4, 1.0), make_point(77, -4, 1.5)]
    non_soil = [
        make_point(80, 0, 0.5, classification=None),
        make_point(88.01, 4, classification=5),
    ]
    result_df = compute_height_above_soil(make_points_df(spark, soil + non_soil))
    assert_same_rows(result_df, [(4, 5.0, 1.0, -0.5), (5, None, None, None)])


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 1500),
    st.sampled_from([2, 30, 900]),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_nearest_sites_match_brute_force(num_sites, extent, exclude_centre, seed):
    rng = np.random.default_rng(seed)
    sites = rng.integers(-extent, extent, (num_sites, 2))
    sites = sites[np.hypot(*sites.T) >= exclude_centre * extent / 2]
    z = rng.integers(0, 4, len(sites)) / 2
    query_points = rng.integers(-extent, extent, (40, 2)) // 4
    east, north = np.concatenate([query_points, sites]).T
    point_ids = pa.array([*range(40), *[None] * len(sites)])
    block = pa.table(
        {"point_id": point_ids, "east": east, "north": north, "z": [0.0] * 40 + [*z]}
    )

    def find_nearest(query_point: np.ndarray) -> tuple:
        dist_sq = ((sites - query_point) ** 2).sum(axis=1)
        return min(
            zip(dist_sq[dist_sq <= 400**2], z[dist_sq <= 400**2]), default=(None, None)
        )

    actual = match_nearest(block, reach=400).select(["squared_cm", "site_z"])
    assert to_tuples(actual) == list(map(find_nearest, query_points))


@pytest.mark.parametrize("seed", range(5))
def test_local_connected_components_match_brute_force(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    labels = list(range(300))
    for src, dst in edges:
        merged = {labels[src], labels[dst]}
        labels = [min(merged) if label in merged else label for label in labels]
    assert label_connected_components(300, *np.array(edges).T).tolist() == labels
