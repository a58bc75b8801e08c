"""Training, scoring and analysis of the land-cover classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from echoland.operators.features import derive_features, is_usable
from echoland.operators.filters import filter_by_splits
from echoland.schemas import HELD_OUT_SPLITS
from echoland.session import ClusterSettings
from echoland.sources.tables import read_points
from echoland.storage.filesystem import join_path
from echoland.storage.scratch import new_scratch_path
from echoland.training import sweeps
from echoland.training.clusters import cluster_surfaces


def cluster_scaling_benchmark(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    sample_fractions: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Collect run times and stage totals at 25%, 50% and 100% of this application's size."""
    output = output or new_scratch_path(spark, "benchmark")
    return sweeps.benchmark_in_subprocess(
        spark, tables, output, sample_fractions, sweeps.derive_cluster_sizes(spark)
    )


def point_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster points into as many surface types as there are classes, without using labels."""
    return cluster_surfaces(derive_features(read_points(spark, tables)))
