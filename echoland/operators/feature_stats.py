"""Feature statistics: class summaries, drift between splits, correlations and height histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.aggregates import pooled_products, pooled_z_std, sum_or_zero
from echoland.functions.echoes import spectral_columns
from echoland.kernels.moments import sum_up_pairs
from echoland.literals import cross_join_values
from echoland.operators.features import (
    LOCAL_STATS,
    filter_valid_positions,
    split_xyz,
    aggregate_cells,
    with_echo_features,
    with_height_above_ground,
)
from echoland.operators.filters import filter_by_splits
from echoland.operators.profiles import describe_columns, count_nulls, profile_columns
from echoland.operators.skew import with_running_total
from echoland.schemas import CELL_FEATURES, FEATURES, HELD_OUT_SPLITS

PERCENTILES = (5, 25, 50, 75, 95)

_PER_POINT_FEATURES = tuple(name for name in FEATURES if name not in CELL_FEATURES)

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_PAIR_SCHEMA = (
    "feature_a string, feature_b string, points bigint, mean_a double, mean_b double, "
    "products_aa double, products_ab double, products_bb double"
)


def describe_features(points: DataFrame, by: str) -> DataFrame:
    """Summarise the 21 features of typed tile rows by split or class, without shuffling points.

    Per-point features are aggregated during the scan, and cell features from per-cell aggregates.
    """
    xyz_points = split_xyz(points)
    return (
        describe_columns(with_echo_features(xyz_points), _PER_POINT_FEATURES, [by])
        .unionByName(_describe_cell_features(xyz_points, by))
        .withColumnRenamed("column_name", "feature")
    )


def count_feature_nulls(points: DataFrame) -> DataFrame:
    """Count the nulls in each feature and the label, and the rows with any null, per split.

    A cell feature is null only where z is null, so it adds no incomplete rows.
    """
    xyz_points = split_xyz(points)
    split_window = Window.partitionBy("split")
    point_nulls = count_nulls(
        with_echo_features(xyz_points),
        ("classification", *_PER_POINT_FEATURES),
        ["split"],
    )
    null_count = F.coalesce("null_count", F.col("total_rows") - F.col("value_count"))
    return (
        point_nulls.unionByName(
            _describe_cell_features(xyz_points, "split"), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.max(name).over(split_window)
                for name in ("rows_with_null", "total_rows")
            }
        )
        .withColumn("null_count", null_count)
        .select(point_nulls.columns)
    )


def measure_feature_drift(
    points: DataFrame, splits: Sequence[str] = HELD_OUT_SPLITS
) -> DataFrame:
    """Measure each feature's mean shift from train to each split, in train standard deviations."""
    selected_points = filter_by_splits(points, "train", *splits)
    all_features = cross_join_values(points.sparkSession, feature=FEATURES)

    def get_split_stat(split: str, stat: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(stat)))

    split_stats = (
        F.struct(
            F.lit(split).alias("split"),
            F.coalesce(get_split_stat(split, "value_count"), F.lit(0)).alias(
                "value_count"
            ),
            get_split_stat(split, "mean_value").alias("mean_value"),
        )
        for split in splits
    )
    shift = F.try_divide(F.col("mean_value") - F.col("train_mean"), F.col("train_std"))
    return (
        describe_features(selected_points, by="split")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.array(*split_stats).alias("compared"),
            get_split_stat("train", "mean_value").alias("train_mean"),
            get_split_stat("train", "std_value").alias("train_std"),
        )
        .select(F.inline("compared"), "feature", "train_mean", "train_std")
        .select(
            "split", "feature", "value_count", "mean_value", "train_mean", "train_std"
        )
        .withColumn("shift", shift)
    )


def compute_correlations(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the Pearson correlation of every pair of columns, which must not contain nulls.

    Each task uses matrix products to reduce its rows to one partial aggregate per pair, and these
    are then pooled. The coefficient is null if either column is constant.
    """

    def pool_comoment(left: str, right: str) -> Column:
        means = (f"mean_{left}", f"mean_{right}")
        return pooled_products("points", *means, f"products_{left}{right}")

    def has_variance(side: str) -> Column:
        sum_squares = F.col(f"products_{side}{side}")
        mean = F.col(f"mean_{side}")
        return (F.max(sum_squares) > 0) | (F.min(mean) < F.max(mean))

    all_pairs = cross_join_values(df.sparkSession, feature_a=columns, feature_b=columns)
    denominator = F.sqrt(pool_comoment("a", "a")) * F.sqrt(pool_comoment("b", "b"))
    clamped = F.greatest(
        F.lit(-1.0),
        F.least(F.lit(1.0), F.try_divide(pool_comoment("a", "b"), denominator)),
    )
    return (
        df.select(*(F.col(name).cast("double") for name in sorted(columns)))
        .mapInArrow(sum_up_pairs, _PAIR_SCHEMA)
        .unionByName(
            all_pairs.filter("feature_a < feature_b"), allowMissingColumns=True
        )
        .groupBy("feature_a", "feature_b")
        .agg(
            sum_or_zero("points").alias("points"),
            F.when(has_variance("a") & has_variance("b"), clamped).alias("correlation"),
        )
    )


def compute_height_histogram(points: DataFrame) -> DataFrame:
    """Return each class's point count and cumulative share per 1 m bin of height above ground."""
    bins = (
        with_height_above_ground(filter_valid_positions(points))
        .groupBy("classification", F.floor("height_above_ground").alias("layer"))
        .agg(F.count("*").alias("points"))
    )
    return with_running_total(
        bins, ["classification"], ["layer"], F.col("points")
    ).select(
        *bins.columns,
        (F.col("running_total") / F.col("group_total")).alias("cumulative_share"),
    )


def estimate_quantiles(
    points: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of height, intensity and NDVI per class using mergeable sketches."""
    features = with_height_above_ground(filter_valid_positions(points)).select(
        "classification",
        F.col("height_above_ground").alias("height"),
        F.col("intensity").cast("double"),
        spectral_columns()["ndvi"].alias("ndvi"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = profile_columns(
        features.filter(F.isnotnull("classification")),
        ("height", "intensity", "ndvi"),
        {
            "value_count": F.count,
            "estimates": lambda name: F.percentile_approx(
                name, fractions, _QUANTILE_ACCURACY
            ),
        },
        by=["classification"],
    )
    return summaries.select(
        "*", F.posexplode("estimates").alias("place", "estimate")
    ).select(
        "classification",
        F.col("column_name").alias("feature"),
        F.get(F.array(*map(F.lit, percentiles)), "place").alias("percent"),
        "value_count",
        "estimate",
    )


def _describe_cell_features(points: DataFrame, by: str) -> DataFrame:
    """Summarise the cell features from aggregates per intersection of a ground and a local cell.

    Within an intersection, height is z minus a constant and the other features are constant.
    """

    def pack_moments(name: str, *values: Column) -> Column:
        fields = zip(values, ("z_count", "z_mean", "z_squares", "z_min", "z_max"))
        aliased = (value.alias(field) for value, field in fields)
        return F.struct(F.lit(name).alias("column_name"), *aliased)

    def pack_constant_moments(name: str) -> Column:
        value = F.col(name)
        count = F.when(F.isnotnull(name), F.col("points"))
        return pack_moments(name, count, value, F.lit(0.0), value, value)

    mean, low, high = (
        F.col(z) - F.col("ground_z") for z in ("z_mean", "z_min", "z_max")
    )
    height = pack_moments(
        "height_above_ground", F.col("z_count"), mean, F.col("z_squares"), low, high
    )
    value_count = sum_or_zero("z_count")
    total = F.sum(F.col("z_count") * F.col("z_mean"))
    return (
        aggregate_cells(points, [by])
        .select(by, F.inline(F.array(height, *map(pack_constant_moments, LOCAL_STATS))))
        .groupBy(by, "column_name")
        .agg(
            value_count.alias("value_count"),
            F.try_divide(total, value_count).alias("mean_value"),
            F.when(value_count > 1, pooled_z_std()).alias("std_value"),
            F.min("z_min").alias("min_value"),
            F.max("z_max").alias("max_value"),
        )
    )
