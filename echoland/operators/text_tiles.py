"""Casting, cleaning and null checks for text tiles, which store their fields as strings."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.functions.numbers import (
    finite_or_null,
    has_only_numeric_chars,
    parse_double,
)
from echoland.operators.filters import filter_without_pushdown
from echoland.operators.profiles import describe_columns, profile_columns
from echoland.schemas import SCANNER_METADATA, TEXT_FIELDS


def cast_fields_to_double(
    df: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Cast string fields to double. Non-numeric values become null."""
    return (
        df.withColumn("_plain", has_only_numeric_chars(F.concat_ws("", *fields)))
        .withColumns(
            {name: parse_double(F.col(name), F.col("_plain")) for name in fields}
        )
        .drop("_plain")
    )


def cast_and_count_nulls(df: DataFrame) -> DataFrame:
    """Cast fields to double, adding a ``null_values`` count and the raw row as ``received``."""
    null_count = reduce(add, (F.isnull(name).cast("int") for name in TEXT_FIELDS))
    typed_df = cast_fields_to_double(df.withColumn("received", F.struct(*df.columns)))
    return typed_df.withColumn("null_values", null_count)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Cast fields to double and drop rows in which any field is null or NaN."""
    values = F.array(*TEXT_FIELDS)
    # array_contains returns null for an array with a null but no NaN, so those rows are dropped too.
    return filter_without_pushdown(
        cast_fields_to_double(df), ~F.array_contains(values, float("nan"))
    )


def prepare_for_training(df: DataFrame) -> DataFrame:
    """Keep complete numeric rows, drop scanner metadata and rename classification to label."""
    training_cols = [name for name in TEXT_FIELDS if name not in SCANNER_METADATA]
    return (
        filter_complete_rows(df)
        .select("row_id", *training_cols)
        .withColumnRenamed("classification", "label")
    )


def describe_fields(df: DataFrame) -> DataFrame:
    """Compute summary statistics for each field's finite values over the complete rows."""
    finite_cols = {name: finite_or_null(F.col(name)) for name in TEXT_FIELDS}
    return describe_columns(
        filter_complete_rows(df).withColumns(finite_cols), TEXT_FIELDS
    )


def count_nulls_by_file(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per file and field after casting."""
    total_rows = F.count("*")
    return profile_columns(
        cast_fields_to_double(df),
        TEXT_FIELDS,
        {
            "null_count": lambda name: total_rows - F.count(name),
            "nan_count": lambda name: F.count_if(F.isnan(name)),
        },
        by=["file_path"],
        overall={
            "total_rows": total_rows,
            "file_has_nulls": F.least(*map(F.count, TEXT_FIELDS)) < total_rows,
        },
    ).select(
        "file_path",
        "column_name",
        "total_rows",
        "null_count",
        "nan_count",
        "file_has_nulls",
    )


def audit_files(files_df: DataFrame, text_df: DataFrame) -> DataFrame:
    """Report each file's row count, null count, columns containing nulls and status.

    The status is 'clean', 'nulls', or 'unread' for a file that yielded no rows.
    """
    row_count = F.count("*")
    null_counts = {name: row_count - F.count(name) for name in sorted(TEXT_FIELDS)}
    null_columns = (F.when(count > 0, name) for name, count in null_counts.items())
    file_stats_df = (
        cast_fields_to_double(text_df)
        .groupBy("file_path")
        .agg(
            row_count.alias("row_count"),
            reduce(add, null_counts.values()).alias("null_values"),
            F.concat_ws(",", *null_columns).alias("null_columns"),
        )
    )
    status = (
        F.when(F.col("row_count") == 0, "unread")
        .when(F.col("null_values") > 0, "nulls")
        .otherwise("clean")
    )
    return (
        files_df.select("file_path")
        .join(file_stats_df, "file_path", "left")
        .fillna({"row_count": 0, "null_values": 0, "null_columns": ""})
        .withColumn("status", status)
    )
