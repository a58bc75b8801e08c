"""Tests comparing approximate queries with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from echoland.functions.sketches import distinct_estimate, distinct_sketch
from echoland.plans.corpus.queries import approx_vocabulary
from echoland.plans.features.queries import approx_feature_quantiles
from echoland.plans.maps.queries import approx_covered_cells, approx_dense_cells
from tests.support.compare import assert_same_rows, run_sql, to_tuples


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_last_column_approx_equal(actual, expected):
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in to_tuples(rows)} for rows in (actual, expected)
    )
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_covered_cells_is_within_tolerance(spark, tables):
    exact_sql = """
        SELECT split, classification, count(*), count(DISTINCT (cx, cy))
        FROM ${gridded_points} WHERE classification IS NOT NULL
        GROUP BY GROUPING SETS ((split, classification), (classification))
    """
    assert_last_column_approx_equal(
        approx_covered_cells(spark, tables), run_sql(tables, exact_sql)
    )


def test_approx_vocabulary_is_within_tolerance(spark, tables):
    exact_sql = """
        SELECT documents.source, count(word), count(DISTINCT word)
        FROM documents LEFT JOIN ${kept_words} USING (doc_id) GROUP BY ALL
    """
    assert_last_column_approx_equal(
        approx_vocabulary(spark, tables), run_sql(tables, exact_sql)
    )


def test_approx_dense_cells_matches_exact_result(spark, tables):
    exact_sql = """
        SELECT cx, cy, points, (sum(points) OVER ())::BIGINT AS total
        FROM ${elevation_raster} QUALIFY points >= total / 2000
    """
    assert_same_rows(approx_dense_cells(spark, tables), run_sql(tables, exact_sql))


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    exact_sql = """
        SELECT classification, feature, list(amount ORDER BY amount)
        FROM (FROM ${gridded_points} JOIN ${spectral_indices} USING (point_id))
        UNPIVOT (amount FOR feature IN (height, intensity, ndvi))
        WHERE classification IS NOT NULL GROUP BY ALL
    """
    values_by_group = {
        (code, feature): values
        for code, feature, values in to_tuples(run_sql(tables, exact_sql))
    }
    actual = to_tuples(approx_feature_quantiles(spark, tables))
    assert len(actual) == 5 * len(values_by_group)
    for code, feature, percentile, count, estimate in actual:
        values = values_by_group[code, feature]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile + 1) * count / 100 + 1
        assert bisect_right(values, estimate) >= (percentile - 1) * count / 100 - 1


def test_saturated_sketch_is_unaffected_by_duplicates_and_partitioning(spark):
    def estimate_distinct(num_rows: int, num_partitions: int) -> int:
        df = spark.range(0, num_rows, 1, num_partitions)
        sketch_df = df.agg(distinct_sketch(F.col("id") % 200_000).alias("sketch"))
        return sketch_df.agg(distinct_estimate("sketch")).first()[0]

    assert (
        estimate_distinct(200_000, 1)
        == estimate_distinct(700_000, 5)
        == pytest.approx(200_000, rel=0.03)
    )
