"""Readers for text files: manifests, corpora, stop word lists, run logs and metric files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.operators.skew import with_running_total
from echoland.run_format import LOG_SUFFIX
from echoland.schemas import SPLITS
from echoland.sources.listing import list_files, relative_path
from echoland.storage.filesystem import escape_glob, join_path


def read_manifests(
    spark: SparkSession, directory: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read each ``<split>_files.txt`` in the directory as rows of split and line_text."""
    manifests = (
        spark.read.text(escape_glob(join_path(directory, f"{split}_files.txt"))).select(
            F.lit(split).alias("split"), F.col("value").alias("line_text")
        )
        for split in splits
    )
    return reduce(DataFrame.unionByName, manifests)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one newline-terminated text row per line, so large files can be split across tasks."""
    return spark.read.text(str(path)).select(
        F.concat("value", F.lit("\n")).alias("text")
    )


def read_stop_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(str(path)).withColumnRenamed("value", "line_text")


def read_run_logs(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the .log files under ``root`` as file_path, line_no and line_text.

    Large logs are read in multiple blocks, with line numbers continuing across blocks. An empty
    log yields one empty line.
    """
    lines = _read_text(spark, root, LOG_SUFFIX, whole=False).select(
        relative_path(spark, root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = lines.unionByName(
        _list_empty_files(spark, root, LOG_SUFFIX), allowMissingColumns=True
    )
    return with_running_total(
        lines, ["file_path"], ["place"], F.lit(1), F.col("block")
    ).select(
        "file_path",
        F.col("running_total").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_metric_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the .csv files under ``root`` as file_path and csv_text.

    Each file has its own header and column order, so Spark's CSV reader cannot union them.
    """
    files = _read_text(spark, root, ".csv", whole=True).select(
        relative_path(spark, root).alias("file_path"), "value"
    )
    return files.unionByName(_list_empty_files(spark, root, ".csv")).toDF(
        "file_path", "csv_text"
    )


def _read_text(spark: SparkSession, root: str, suffix: str, whole: bool) -> DataFrame:
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    return reader.text(escape_glob(str(root)), wholetext=whole)


def _list_empty_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """List empty files, which Spark scans skip. Hidden files are excluded, as in a scan."""
    is_hidden = F.col("file_path").rlike("(^|/)[._]")
    empty_files = list_files(spark, root, ending=suffix).filter(
        (F.col("size_bytes") == 0) & ~is_hidden
    )
    return empty_files.select("file_path", F.lit("").alias("value"))
