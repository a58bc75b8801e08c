"""Analyse the efficiency, speed-up and scaling of cluster settings from the results table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.conditions import all_of
from echoland.functions.names import folder_of
from echoland.operators.skew import (
    salt_from_hash,
    median_from_counts,
    range_bucket,
    share_of_total,
    with_group_aggregates,
    with_running_total,
)
from echoland.run_format import STEP_LABELS
from echoland.storage.scratch import materialize

BASELINE_EXECUTORS = 8
CLUSTER_NODES = 8

_RUN_KEYS = ("log_path", "row_no")
_SETTING_COLUMNS = ("percentage", "num_executors", "num_cores")

# Regressors whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def derive_performance(results: DataFrame) -> DataFrame:
    """Compute core counts, CPU utilization, parallel efficiency and time shares for each run."""
    executors = F.col("num_executors").cast("bigint")
    total_cores = executors * F.col("num_cores")
    elapsed_s = F.col("elapsed_time") / 1000
    run_s = F.col("executor_run_time") / 1000
    capacity_s = F.col("num_tasks") * elapsed_s
    percent = F.rint(F.col("percentage") * 100).try_cast("decimal(38, 0)")
    return results.select(
        *_RUN_KEYS,
        F.concat(percent.cast("string"), F.lit("%")).alias("sampling"),
        total_cores.alias("total_cores"),
        run_s.alias("executor_run_s"),
        capacity_s.alias("task_capacity_s"),
        F.try_divide("executor_cpu_time", "executor_run_time").alias("cpu_utilization"),
        F.try_divide(run_s, capacity_s).alias("parallelism_efficiency"),
        F.try_divide(elapsed_s, executors).alias("elapsed_per_executor_s"),
        F.try_divide(elapsed_s, total_cores).alias("elapsed_per_core_s"),
        F.try_divide("time_fit", executors).alias("fit_per_executor_s"),
        share_of_total(results, "elapsed_time").alias("elapsed_share"),
    )


def node_times(results: DataFrame, nodes: int = CLUSTER_NODES) -> DataFrame:
    """Return each run's settings with its elapsed and fit time per node, in seconds."""
    return results.select(
        *_RUN_KEYS,
        *_SETTING_COLUMNS,
        (F.col("elapsed_time") / nodes / 1000).alias("elapsed_per_node_s"),
        (F.col("time_fit") / nodes).alias("fit_per_node_s"),
    )


def step_times(results: DataFrame) -> DataFrame:
    """Unpivot step durations to one row per run and step, keeping nulls."""
    id_columns = (
        *_RUN_KEYS,
        "num_executors",
        "num_cores",
        "percentage",
        "val_accuracy",
        "test_accuracy",
    )
    return results.unpivot(
        id_columns, list(STEP_LABELS), "step", "step_seconds"
    ).select(*_RUN_KEYS, "step", "step_seconds", *id_columns[len(_RUN_KEYS) :])


def speedups(
    results: DataFrame, baseline_executors: int = BASELINE_EXECUTORS
) -> DataFrame:
    """Compute each run's speed-up over the fastest baseline with the same folder and sample fraction."""
    elapsed = F.when(F.col("elapsed_time") > 0, F.col("elapsed_time"))
    is_baseline = (F.col("num_executors") == baseline_executors) & F.isnotnull(
        "percentage"
    )
    sweep_keys = {"folder": folder_of(F.col("log_path")), "share": F.col("percentage")}
    baseline_time = F.min("fastest").over(Window.partitionBy(*sweep_keys))
    runs = materialize(
        results.select(*_RUN_KEYS, "percentage", "num_executors", "elapsed_time"),
        "runs",
    )
    return (
        with_group_aggregates(
            runs,
            keys=sweep_keys,
            lane=salt_from_hash(F.struct("log_path", range_bucket("row_no"))),
            partials=[F.min(F.when(is_baseline, elapsed)).alias("fastest")],
            merge=lambda partial_aggs: partial_aggs.withColumn(
                "baseline_time", baseline_time
            ),
            values=["baseline_time"],
        )
        .withColumn("speedup", F.col("baseline_time") / elapsed)
        .orderBy("percentage", "num_executors", *_RUN_KEYS)
    )


def fastest_runs(results: DataFrame) -> DataFrame:
    """Return the fastest run for each sample fraction, breaking ties by the smallest log path."""
    run = F.struct("elapsed_time", "log_path", "num_executors", "num_cores")
    return (
        results.filter(F.isnotnull("percentage") & (F.col("elapsed_time") > 0))
        .groupBy("percentage")
        .agg(F.count("*").alias("runs"), F.min(run).alias("fastest"))
        .select("percentage", "runs", "fastest.*")
    )


def rank_settings(results: DataFrame) -> DataFrame:
    """Rank settings by exact median time within each sample fraction, with mean cost and accuracy."""
    time_counts = (
        _filter_timed_runs(results)
        .groupBy(*_SETTING_COLUMNS, "elapsed_time")
        .agg(
            F.count("*").alias("runs"),
            F.sum("test_accuracy").alias("accuracy_sum"),
            F.count("test_accuracy").alias("scored_runs"),
        )
    )
    mean_seconds = F.sum(F.col("elapsed_time") / 1000 * F.col("runs")) / F.sum("runs")
    rank_window = Window.partitionBy("percentage").orderBy("median_elapsed_ms")
    return (
        with_running_total(
            time_counts, _SETTING_COLUMNS, ["elapsed_time"], F.col("runs")
        )
        .groupBy(*_SETTING_COLUMNS)
        .agg(
            F.sum("runs").alias("runs"),
            median_from_counts("elapsed_time", "runs").alias("median_elapsed_ms"),
            (mean_seconds * F.col("num_executors") * F.col("num_cores")).alias(
                "mean_core_seconds"
            ),
            F.try_divide(F.sum("accuracy_sum"), F.sum("scored_runs")).alias(
                "mean_test_accuracy"
            ),
        )
        .withColumn("place", F.rank().over(rank_window))
    )


def fit_time_model(results: DataFrame) -> DataFrame:
    """Fit seconds = exp(intercept) * share^share_exponent * cores^core_exponent.

    Uses log-log least squares, solved from covariances computed in one pass. The coefficients are
    null if share (the sample fraction) or cores is constant, or if their logarithms are collinear.
    """
    log_values = _filter_timed_runs(results).select(
        F.log("percentage").alias("share"),
        F.log(F.col("num_executors").cast("bigint") * F.col("num_cores")).alias(
            "cores"
        ),
        F.log(F.col("elapsed_time") / 1000).alias("time"),
    )
    share_var = F.var_pop("share")
    cores_var = F.var_pop("cores")
    share_cores_cov = F.covar_pop("share", "cores")
    share_time_cov = F.covar_pop("share", "time")
    cores_time_cov = F.covar_pop("cores", "time")
    determinant = share_var * cores_var - share_cores_cov * share_cores_cov
    is_full_rank = determinant > share_var * cores_var * _COLLINEARITY_TOLERANCE
    divisor = F.when(
        _has_multiple_values("share") & _has_multiple_values("cores") & is_full_rank,
        determinant,
    )
    share_exponent = (
        share_time_cov * cores_var - cores_time_cov * share_cores_cov
    ) / divisor
    core_exponent = (
        cores_time_cov * share_var - share_time_cov * share_cores_cov
    ) / divisor
    intercept = (
        F.avg("time") - share_exponent * F.avg("share") - core_exponent * F.avg("cores")
    )
    explained_var = share_exponent * share_time_cov + core_exponent * cores_time_cov
    return log_values.agg(
        F.count("*").alias("runs"),
        intercept.alias("intercept"),
        share_exponent.alias("share_exponent"),
        core_exponent.alias("core_exponent"),
        F.when(
            _has_multiple_values("time"), F.try_divide(explained_var, F.var_pop("time"))
        ).alias("r_squared"),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) < F.max(column)


def _filter_timed_runs(results: DataFrame) -> DataFrame:
    return results.filter(
        all_of(F.col(name) > 0 for name in (*_SETTING_COLUMNS, "elapsed_time"))
    )
