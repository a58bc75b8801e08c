"""Readers for landed tables, stored as one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from echoland.schemas import TABLE_SCHEMAS
from echoland.storage.filesystem import escape_glob, is_file, join_path

# By default, the file source ignores files over a week older than the newest one it has seen.
_ANY_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(tables_dir, name)))


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lidar_points")


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream files as they arrive in a table's directory. A single-file table is read once."""
    path = table_path(tables_dir, name)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    pattern = f"{name}.parque[t]" if is_file(spark, path) else f"{name}.parquet"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", _ANY_AGE)
        .parquet(join_path(escape_glob(str(tables_dir)), pattern))
    )
