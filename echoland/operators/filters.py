"""Filters shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, so that their columns are computed only once.

    Spark pushes an ordinary filter below the projection, so every column it references is computed
    twice. It also infers a constraint for each subset of those columns, which runs out of memory
    during planning with 22 columns. A generator avoids both because it is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")
