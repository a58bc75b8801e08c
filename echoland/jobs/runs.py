"""Collect training run logs and metrics into exported tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoland.operators.run_records import RESULT_TYPES, build_results
from echoland.operators.tasks import aggregate_by_application
from echoland.run_format import LOG_SUFFIX
from echoland.sources.texts import read_metric_files, read_run_logs
from echoland.storage.exports import export_csv, read_csv_export

log = logging.getLogger(__name__)


def save_results(
    log_lines: DataFrame, metric_files: DataFrame, output_dir: str
) -> DataFrame:
    """Export the results table as CSV, then read it back and return it."""
    file_counts = _count_files(log_lines, LOG_SUFFIX), _count_files(
        metric_files, ".csv"
    )
    log.info("Found %d log files and %d CSV files", *file_counts)
    log.info(
        "Results written to %s",
        export_csv(build_results(log_lines, metric_files), output_dir),
    )
    return read_results(log_lines.sparkSession, output_dir)


def collect_results(
    spark: SparkSession, records_dir: str, output_dir: str
) -> DataFrame:
    """Run ``save_results`` on the .log and .csv files found recursively under a directory."""
    return save_results(
        read_run_logs(spark, records_dir),
        read_metric_files(spark, records_dir),
        output_dir,
    )


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    return read_csv_export(spark, results_dir, RESULT_TYPES)


def save_stage_totals(task_records: DataFrame, output_dir: str) -> DataFrame:
    """Export per-application task metric totals as CSV, then read them back and return them."""
    totals = aggregate_by_application(task_records)
    log.info("Stage totals written to %s", export_csv(totals, output_dir))
    return read_csv_export(task_records.sparkSession, output_dir, dict(totals.dtypes))


def _count_files(df: DataFrame, suffix: str) -> int:
    return (
        df.select("file_path")
        .filter(F.col("file_path").endswith(suffix))
        .distinct()
        .count()
    )
