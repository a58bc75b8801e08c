"""Cluster performance analysis based on training run records and task metrics."""

from pyspark.sql import DataFrame, SparkSession

from echoland.jobs.runs import save_results, save_stage_totals
from echoland.operators import run_analysis, run_records, tasks
from echoland.sources.tables import read_table
from echoland.storage.scratch import new_scratch_path


def run_log_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse cluster settings, sample fraction, accuracies and step times from each run log."""
    return run_records.parse_settings(_read_log_lines(spark, tables))


def run_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """List the run attempts appended to each log and where each one stopped."""
    return run_records.parse_attempts(_read_log_lines(spark, tables))


def run_metric_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Union all metric CSV files by column name into one typed table."""
    return run_records.parse_metrics(_read_metric_files(spark, tables))


def run_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Match run logs to their metric files, keeping unmatched runs from both sides."""
    return run_records.match_logs_to_metrics(
        _read_log_lines(spark, tables), _read_metric_files(spark, tables)
    )


def run_results_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the metrics and settings of all runs as CSV and read them back as a typed table."""
    output = output or new_scratch_path(spark, "results")
    return save_results(
        _read_log_lines(spark, tables), _read_metric_files(spark, tables), output
    )


def run_performance_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute cores, CPU utilisation, parallel efficiency and time share for each saved run."""
    return run_analysis.derive_performance(run_results_table(spark, tables, output))


def run_node_times(
    spark: SparkSession, tables: str, num_nodes: int = run_analysis.CLUSTER_NODES
) -> DataFrame:
    """Compute each run's elapsed and fit time per cluster node."""
    return run_analysis.node_times(_results(spark, tables), num_nodes)


def run_times_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each run's step times to one row per step, for time breakdowns."""
    return run_analysis.step_times(_results(spark, tables))


def run_speedup(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's speed-up over the 8-executor run of the same sweep and sample fraction."""
    return run_analysis.speedups(_results(spark, tables))


def best_elapsed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fastest run for each sample fraction."""
    return run_analysis.fastest_runs(_results(spark, tables))


def cluster_setting_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank executor and core settings by typical run time, and report their cost and accuracy."""
    return run_analysis.rank_settings(_results(spark, tables))


def run_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Model run time as a function of sample fraction and core count, for cluster sizing."""
    return run_analysis.fit_time_model(_results(spark, tables))


def stage_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate task metrics into one row per application and save the result as CSV."""
    output = output or new_scratch_path(spark, "stage-totals")
    return save_stage_totals(read_table(spark, tables, "task_records"), output)


def stage_task_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Measure task skew to identify stages delayed by stragglers."""
    return tasks.measure_stage_skew(read_table(spark, tables, "task_records"))


def _read_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_log_lines")


def _read_metric_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_files")


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return run_records.build_results(
        _read_log_lines(spark, tables), _read_metric_files(spark, tables)
    )
