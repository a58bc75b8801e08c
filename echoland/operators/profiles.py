"""Column profiling. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import sample_std
from echoland.functions.conditions import any_null
from echoland.literals import cross_join_values


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: dict[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    overall: dict[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and column_name, with per-column and group-level aggregates.

    All columns are aggregated in wide format, and only the aggregated results are unpivoted.
    """
    overall = overall or {}
    profiles = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                *(agg_fn(column).alias(name) for name, agg_fn in aggregations.items()),
            )
            for column in columns
        )
    )
    return (
        df.groupBy(*by)
        .agg(
            profiles.alias("_profiles"),
            *(value.alias(name) for name, value in overall.items()),
        )
        .select(*by, F.inline("_profiles"), *overall)
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return null_count per column, plus the group's rows_with_null and total_rows. NaN is not null."""
    total_rows = F.count("*")
    return profile_columns(
        df,
        columns,
        {"null_count": lambda column: total_rows - F.count(column)},
        by,
        {"rows_with_null": F.count_if(any_null(columns)), "total_rows": total_rows},
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of each column's non-null values as doubles.

    Values are unpivoted before aggregation. In wide format, the aggregates of 21 columns exceed
    the limits of Spark's whole-stage code generation and take twice as long.
    """
    numeric_values = F.array(*(F.col(column).cast("double") for column in columns))
    unpivoted = df.select(*by, F.posexplode(numeric_values).alias("place", "value"))
    if not by:
        placeholder_rows = cross_join_values(df.sparkSession, place=range(len(columns)))
        unpivoted = unpivoted.unionByName(placeholder_rows, allowMissingColumns=True)
    return (
        unpivoted.groupBy(*by, "place")
        .agg(
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            sample_std("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("place")
    )
