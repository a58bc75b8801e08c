"""Tests for training run tracking, sweeps and round-tripping of run records."""

import re
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from echoland.jobs.runs import collect_results
from echoland.plans.models import queries
from echoland.session import ClusterSettings
from echoland.training import sweeps
from tests.support.rows import landscape, make_manifest, write_tables

CLUSTER = ClusterSettings(8, 5, "14g", "4g")

LISTED_POINTS_SQL = """
    SELECT *, coalesce(
        x + y + z + intensity + red + green + blue + infrared + returnnumber + numberofreturns
        IS NOT NULL AND classification BETWEEN 0 AND 99, false) AS is_usable
    FROM ${listed_points_scan}
"""


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory) -> str:
    points = landscape({"train": 60, "val": 20, "test": 10}, points_per_file=40)
    points[0]["infrared"] = None
    tables_dir = tmp_path_factory.mktemp("landscape")
    return write_tables(
        tables_dir, lidar_points=points, manifest_lines=make_manifest(points)
    )


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Capture the pushed filters of each lidar_points scan in subsequent Parquet writes."""
    pushed_filters = []
    original_write = DataFrameWriter.parquet

    def capture_filters_and_write(writer: DataFrameWriter, path: str) -> None:
        explain = spark._jvm.PythonSQLUtils.explainString
        plan = explain(writer._df._jdf.queryExecution(), "formatted")
        pushed_filters.extend(re.findall(r"lidar_points.parquet]\n(.*)", plan))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_filters_and_write)
    return pushed_filters


def mock_cluster_session(num_executors: int, cores_per_executor: int) -> Mock:
    """Mock a session with no explicit core config, so each executor uses all its worker's cores."""
    spark_context = Mock(
        master="spark://master.test:7077",
        defaultParallelism=num_executors * cores_per_executor,
    )
    spark_context.getConf.return_value = {}
    spark_context._jsc.sc().statusTracker().getExecutorInfos.return_value = [None] * (
        num_executors + 1
    )
    return Mock(sparkContext=spark_context)


def test_derived_cluster_sizes_fit_worker_capacity():
    sizes = sweeps.derive_cluster_sizes(mock_cluster_session(3, 4))
    assert [(size.executors, size.cores) for size in sizes] == [(1, 3), (2, 3), (3, 4)]
    assert [size.as_conf()["spark.cores.max"] for size in sizes] == ["3", "6", "12"]


def test_scaling_benchmark_runs_same_job_at_increasing_cluster_sizes(
    spark, small_tables, tmp_path
):
    rows = queries.cluster_scaling_benchmark(
        spark, small_tables, str(tmp_path), [0.1]
    ).collect()
    rows.sort(key=lambda row: row.num_cores)
    assert len(list((tmp_path / "event-logs").iterdir())) >= len(rows)
    assert [row.num_executors * row.num_cores for row in rows] == [1, 2, 4]
    assert len({(row.train_points, row.test_accuracy) for row in rows}) == 1
    assert rows[0].speedup == 1
    assert all(
        row.concluded and row.test_accuracy > 0.9 and row.num_tasks for row in rows
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
