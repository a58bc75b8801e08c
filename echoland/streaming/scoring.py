"""Classify streaming points, updating earlier predictions when late points change a grid cell."""

from pyspark.sql import DataFrame

from echoland.jobs.feature_table import FeatureTable
from echoland.literals import literal_table
from echoland.storage.filesystem import join_path
from echoland.storage.versions import KeyedTable
from echoland.streaming.runner import run_micro_batches
from echoland.training.saved_models import load_model

_PREDICTION_TYPES = {
    "point_id": "bigint",
    "split": "string",
    "classification": "int",
    "prediction": "int",
}


def score_stream(
    points: DataFrame,
    model_path: str,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Return the saved model's latest prediction for every complete point received so far.

    Each batch is merged into the feature table ``<output_path>/features``. Inserted and updated
    points are classified and upserted into ``<output_path>/predictions``. History is kept in
    tables rather than in the state store, where a dense cell would be a single unbounded value.
    """
    spark = points.sparkSession
    model = load_model(spark, model_path)
    feature_table = FeatureTable(spark, join_path(output_path, "features"))
    prediction_table = KeyedTable(
        spark, join_path(output_path, "predictions"), ["point_id"]
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = feature_table.changes(feature_table.apply(batch_df, batch_id))
        prediction_table.upsert(
            model.predict(changed_df).select(*_PREDICTION_TYPES), batch_id
        )

    run_micro_batches(points, output_path, score_batch, trigger_interval)
    if not prediction_table.versions():
        return literal_table(
            spark, [], ", ".join(map(" ".join, _PREDICTION_TYPES.items()))
        )
    return prediction_table.read()
