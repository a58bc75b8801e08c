"""Small DataFrames built from driver-side literals. Reading them starts no Python worker."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def cross_join_values(
    spark: SparkSession, **column_values: Sequence[str | int]
) -> DataFrame:
    """Return the Cartesian product of the given column values.

    Union this with the input of an aggregation so that a report includes groups with no data.
    """
    df = spark.range(0, 1, 1, 1)
    for name, values in column_values.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df.select(*column_values)
