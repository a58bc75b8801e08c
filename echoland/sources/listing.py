"""Recursive file listings with the schema of the stored_files table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.functions.names import decoded_path
from echoland.kernels.files import expand_folders
from echoland.literals import literal_table
from echoland.schemas import TABLE_SCHEMAS
from echoland.storage.filesystem import qualify_path

_SCHEME_AND_HOST_PATTERN = r"\A[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
_REPARTITION_DEPTH = 2


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    file_path = F.regexp_replace(
        decoded_path(F.col("_metadata.file_path")), _SCHEME_AND_HOST_PATTERN, ""
    )
    root_path = F.regexp_replace(
        F.lit(qualify_path(spark, root).rstrip("/")), _SCHEME_AND_HOST_PATTERN, ""
    )
    return F.substr(file_path, F.length(root_path) + 2)


def list_files(
    spark: SparkSession, root: str, subdir: str = "", ending: str = ""
) -> DataFrame:
    """Recursively list the files in a subdirectory of ``root``.

    Returns file_path (relative to ``root``), size_bytes and modified_at. The listing runs on the
    executors, with the upper directory levels distributed across tasks. Unlike Spark's readers,
    it includes empty files and names that start with a dot or an underscore. No file is opened.
    """
    schema = TABLE_SCHEMAS["stored_files"]
    expand = partial(expand_folders, root=qualify_path(spark, root))
    entries = literal_table(spark, [(subdir, None, None)], schema)
    for _ in range(_REPARTITION_DEPTH):
        entries = repartition_files(
            entries.mapInArrow(partial(expand, to_any_depth=False), schema)
        )
    files = entries.mapInArrow(partial(expand, to_any_depth=True), schema)
    return files.filter(F.col("file_path").endswith(ending))


def repartition_files(files: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition a file listing across all cores by file_path and any extra keys.

    Spark would otherwise process such a small DataFrame in a single task.
    """
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(num_partitions, "file_path", *extra_keys)
