"""Unsupervised clustering of points into surface types."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.schemas import CLASS_DESCRIPTIONS, DEFAULT_SEED
from echoland.storage.scratch import materialize
from echoland.training.vectors import (
    VECTOR,
    apply_scaling,
    assembler,
    handle_nulls,
    in_stable_order,
    learn_deviations,
)

SURFACE_FEATURES = ("height_above_ground", "roughness", "return_ratio", "ndvi", "ndwi")


def cluster_surfaces(
    features: DataFrame,
    num_clusters: int = len(CLASS_DESCRIPTIONS),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on five location-independent features and return point_id and cluster_no.

    Features are scaled to unit standard deviation so values in metres don't dominate the indices.
    """
    complete_df = handle_nulls(features, SURFACE_FEATURES, "skip")
    surface_df = materialize(
        complete_df.select("point_id", *SURFACE_FEATURES), "surfaces"
    )
    stddevs = learn_deviations(surface_df, SURFACE_FEATURES)
    if not any(stddevs.values()):
        # K-means fails with fewer than two distinct points.
        return surface_df.select("point_id", F.lit(0).alias("cluster_no"))

    scaled_df = apply_scaling(surface_df, stddevs)
    row_count = surface_df.count()
    vector_assembler = assembler(SURFACE_FEATURES)
    kmeans = KMeans(
        k=num_clusters, seed=seed, featuresCol=VECTOR, predictionCol="cluster_no"
    )
    model = kmeans.fit(
        vector_assembler.transform(in_stable_order(scaled_df, row_count))
    )
    return model.transform(vector_assembler.transform(scaled_df)).select(
        "point_id", "cluster_no"
    )
