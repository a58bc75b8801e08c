"""Tests that query plans and partitioning scale to large, skewed datasets."""

import random
import re
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.literals import literal_table
from echoland.operators.features import with_cell_features
from echoland.operators.skew import (
    deduplicate_with_counts,
    filter_by_keys,
    broadcast_or_salted_join,
    median_from_counts,
    apply_bloom_filter,
    with_running_total,
)
from echoland.plans import get_all_queries
from tests.support.compare import assert_same_rows, to_tuples

NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast joins and AQE disabled, to mimic plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    return session


@pytest.fixture
def plan_of(cluster, sample_tables, capsys):
    def explain_query(name: str) -> str:
        get_all_queries()[name](cluster, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("class_distribution", {"classification"}),
        ("spectral_indices", {"point_id", "red", "green", "infrared"}),
        ("height_above_ground", {"point_id", "xyz"}),
        ("land_cover_smoothing", {"xyz", "classification"}),
        ("top_words", {"text", "line_text"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_split_filter_is_pushed_down_to_every_scan(plan_of):
    filters = re.findall(r"PushedFilters: (.*)", plan_of("feature_correlation"))
    assert len(filters) == 2 and all(
        "EqualTo(split,train)" in pushed for pushed in filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "point_features",
        "corpus_counters",
        "text_tile_preparation",
        "cluster_setting_ranking",
    ],
)
def test_plans_avoid_python_udfs_and_use_only_shuffle_equi_joins(plan_of, name):
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.parametrize(
    "name", ["feature_null_counts", "class_feature_profile", "feature_shift"]
)
def test_feature_aggregations_avoid_joins(plan_of, name):
    assert "Join" not in plan_of(name)


def test_text_fields_are_parsed_once(plan_of):
    assert plan_of("text_tile_preparation").count("try_cast(") == 22


def test_skewed_cell_is_balanced_across_partitions(cluster):
    points_df = cluster.range(600_000).selectExpr(
        "id AS point_id",
        "if(id % 3 = 0, 1, 20 + id / 10) AS x",
        "1D AS y",
        "double(id % 7) AS z",
    )
    features_df = with_cell_features(points_df).filter(F.col("local_density") > 0)
    assert features_df.agg(F.max("local_density")).first()[0] == 200_000
    assert largest_partition_share(features_df) < 1.5 / NUM_PARTITIONS


@pytest.mark.parametrize(("how", "first_listed"), [("semi", 0), ("anti", 1)])
def test_filter_by_keys_salts_hot_key_above_broadcast_limit(cluster, how, first_listed):
    df = cluster.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS file")
    keys_df = cluster.range(first_listed, 30_000, 2).toDF("file")
    filtered_df = filter_by_keys(
        df, keys_df.unionAll(keys_df), "id", how, broadcast_limit=0
    )
    assert sorted(to_tuples(filtered_df)) == sorted(
        to_tuples(filter_by_keys(df, keys_df, "id", how))
    )
    assert filtered_df.count() == 20_000
    assert largest_partition_share(filtered_df) < 0.2


def test_salted_join_matches_broadcast_join_and_balances_hot_key(cluster):
    df = cluster.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = cluster.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = broadcast_or_salted_join(df, lookup_df, "key", "id", broadcast_limit=0)
    assert_same_rows(joined_df, broadcast_or_salted_join(df, lookup_df, "key", "id"))
    assert (
        largest_partition_share(joined_df.filter("value IS NULL OR value <= 0"))
        < 1.5 / NUM_PARTITIONS
    )


def test_bloom_filter_drops_rows_before_any_shuffle(cluster, capsys):
    df = cluster.range(400_000)
    keys_df = cluster.range(0, 400_000, 10)
    filtered_df = apply_bloom_filter(df, keys_df)
    assert (
        filtered_df.filter("id % 10 = 0").count() == 40_000
        and filtered_df.count() < 40_400
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan and "Exchange" not in plan[: plan.index("step=1,")]
    )


def test_deduplicate_with_counts_handles_heavily_duplicated_row(cluster):
    df = cluster.range(30_000).selectExpr("id", "if(id % 3 = 0, null, id) AS value")
    counts_df = deduplicate_with_counts(df, "id").groupBy("copies").count()
    assert dict(to_tuples(counts_df)) == {10_000: 1, 1: 20_000}


def count_tasks_by_shuffle_key(plan: str) -> dict[str, int]:
    """Map the last partitioning key of each shuffle in the plan to its post-shuffle task count."""
    shuffles = re.findall(r"hashpartitioning\(.*?(\w+)#\w+, (\d+)\)", plan)
    return {key: int(num_tasks) for key, num_tasks in shuffles}


def test_pulse_audit_shuffle_partitions_scale_with_row_count(plan_of, monkeypatch):
    monkeypatch.setattr("echoland.operators.skew.ROWS_PER_TASK", 1000)
    task_counts = count_tasks_by_shuffle_key(plan_of("pulse_audit"))
    assert (
        task_counts.pop("pointsourceid") == NUM_PARTITIONS
        and min(task_counts.values()) > 30
    )


def test_duplicate_count_shuffle_partitions_scale_with_row_count(plan_of, monkeypatch):
    monkeypatch.setattr("echoland.operators.skew.ROWS_PER_TASK", 1000)
    task_counts = count_tasks_by_shuffle_key(plan_of("repeated_points"))
    assert (
        task_counts.pop("file_name") == NUM_PARTITIONS
        and min(task_counts.values()) > 30
    )


def test_running_totals_and_medians_are_correct_across_chunks(cluster):
    rng = random.Random(5)
    values = sorted(rng.sample(range(-50_000, 50_000), 200))
    counts = [rng.randint(1, 4) for _ in values]
    rows = [
        (key, value, count)
        for key in ("hot", None)
        for value, count in zip(values, counts)
    ]
    df = literal_table(cluster, rows, "key string, value bigint, copies bigint")
    totals_df = with_running_total(df, ["key"], ["value"], F.col("copies"))

    expected = [
        (key, *pair)
        for key in ("hot", None)
        for pair in zip(values, accumulate(counts))
    ]
    assert_same_rows(totals_df.select("key", "value", "running_total"), expected)
    median = statistics.median(
        value for value, count in zip(values, counts) for _ in range(count)
    )
    medians_df = totals_df.groupBy("key").agg(median_from_counts("value", "copies"))
    assert dict(to_tuples(medians_df)) == {"hot": median, None: median}
