"""Validate a stream of string-typed tiles, storing complete rows and quarantining the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import sum_or_zero
from echoland.literals import literal_table
from echoland.operators.filters import filter_without_pushdown
from echoland.operators.text_tiles import cast_and_count_nulls
from echoland.storage.filesystem import join_path
from echoland.storage.versions import AppendTable
from echoland.streaming.runner import run_micro_batches


def audit_stream(
    text_points: DataFrame, output_path: str, trigger_interval: str | None = None
) -> DataFrame:
    """Return the cumulative total_rows, rows_with_null and null_values for each file.

    Rows without nulls are cast and appended to ``<output_path>/clean``. The rest are appended
    unchanged to ``<output_path>/quarantine``. The counts are computed from these two tables, so
    they always match the stored data.
    """
    spark = text_points.sparkSession
    clean_table = AppendTable(spark, join_path(output_path, "clean"))
    quarantine_table = AppendTable(spark, join_path(output_path, "quarantine"))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = cast_and_count_nulls(batch_df)
        is_clean = F.col("null_values") == 0
        clean_table.append(
            filter_without_pushdown(checked_df, is_clean).select(batch_df.columns),
            batch_id,
        )
        quarantine_table.append(
            filter_without_pushdown(checked_df, ~is_clean).select("received.*"),
            batch_id,
        )

    run_micro_batches(text_points, output_path, route_batch, trigger_interval)
    if quarantine_table.versions():
        clean_df = clean_table.read()
        quarantined_df = quarantine_table.read()
    else:
        clean_df = quarantined_df = literal_table(spark, [], text_points.schema)
    return (
        cast_and_count_nulls(quarantined_df)
        .select("file_path", "null_values")
        .unionByName(clean_df.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("total_rows"),
            F.count("null_values").alias("rows_with_null"),
            sum_or_zero("null_values").alias("null_values"),
        )
    )
