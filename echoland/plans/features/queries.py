"""Classifier features and statistics for evaluating them."""

from datetime import UTC, datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.functions.grid import GROUND_CELL, LOCAL_CELL, cell
from echoland.jobs.feature_table import FeatureTable
from echoland.operators import feature_stats, features, shapes
from echoland.operators.filters import filter_by_splits
from echoland.schemas import FEATURES, RETURN_FEATURES, SPECTRAL_FEATURES
from echoland.sources.tables import read_points
from echoland.storage.scratch import new_scratch_path

DEFAULT_REFRESH_CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)


def point_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each point's 21 geometry, return and spectral features, separately per split."""
    return features.derive_features(read_points(spark, tables))


def height_above_ground(
    spark: SparkSession, tables: str, cell_size: float = GROUND_CELL
) -> DataFrame:
    """Compute each point's height above the lowest point in its cell, across all splits."""
    points = features.split_xyz(read_points(spark, tables))
    return features.with_height_above_ground(points, cell_size).select(
        "point_id", *cell(cell_size), "ground_z", "height_above_ground"
    )


def local_stats(
    spark: SparkSession, tables: str, cell_size: float = LOCAL_CELL
) -> DataFrame:
    """Compute the density, height spread and roughness of each point's cell, across all splits."""
    points = features.split_xyz(read_points(spark, tables))
    return features.with_local_stats(points, cell_size).select(
        "point_id", *cell(cell_size), *features.LOCAL_STATS
    )


def return_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each return's position in its pulse, to help separate vegetation from buildings."""
    points = features.with_echo_features(read_points(spark, tables))
    return points.select("point_id", *RETURN_FEATURES)


def spectral_indices(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each point's vegetation and water indices from its colour and infrared bands."""
    points = features.with_echo_features(read_points(spark, tables))
    return points.select("point_id", *SPECTRAL_FEATURES)


def point_shape_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute linearity, planarity, scattering and verticality from each point's neighbours."""
    return shapes.compute_shape_features(read_points(spark, tables))


def feature_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls in each feature and the label per split, to show what training would skip."""
    return feature_stats.count_feature_nulls(read_points(spark, tables))


def feature_table_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_REFRESH_CUTOFF,
) -> DataFrame:
    """Store features for points landed before the cutoff, upsert the rest and report changes."""
    points = read_points(spark, tables)
    table = FeatureTable(spark, output or new_scratch_path(spark, "feature-table"))
    table.apply(points.filter(F.col("landed_at") < cutoff), version=0)
    refresh = table.apply(points.filter(F.col("landed_at") >= cutoff), version=1)
    return table.outcomes(refresh).select(
        "point_id", "height_above_ground", "local_density", "outcome"
    )


def class_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each feature by class to identify discriminative features."""
    return feature_stats.describe_features(
        read_points(spark, tables), by="classification"
    )


def feature_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations on the train split to identify redundant features."""
    train_df = filter_by_splits(read_points(spark, tables), "train")
    return feature_stats.compute_correlations(
        features.derive_features(train_df).filter(features.has_all_features())
    )


def feature_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift in the validation and test splits relative to the train split."""
    return feature_stats.measure_feature_drift(read_points(spark, tables))


def height_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of height above ground per class, with one-metre bins."""
    return feature_stats.compute_height_histogram(read_points(spark, tables))


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of height, intensity and vegetation index for each class."""
    return feature_stats.estimate_quantiles(read_points(spark, tables))
