"""Task metric aggregation and skew analysis. Records are deduplicated by app_id and task_id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import sum_or_zero
from echoland.functions.grid import floor_div
from echoland.kernels.copies import distinct_per_batch
from echoland.operators.skew import median_from_counts, range_bucket, with_running_total
from echoland.storage.scratch import materialize

_TASK_KEYS = ["app_id", "task_id"]
_STAGE_KEYS = ["app_id", "stage_no"]

# Maps each application-level total to the task field it sums.
_TASK_METRICS = {
    "run_ms": "run_ms",
    "cpu_ms": "cpu_ms",
    "gc_ms": "gc_ms",
    "spilled_bytes": "spilled_bytes",
    "records_read": "scanned.record_count",
    "bytes_read": "scanned.byte_count",
    "shuffle_records_read": "shuffle_read.record_count",
    "shuffle_bytes_read": "shuffle_read.byte_count",
    "shuffle_records_written": "shuffle_written.record_count",
    "shuffle_bytes_written": "shuffle_written.byte_count",
}


def aggregate_by_application(task_records: DataFrame) -> DataFrame:
    """Aggregate stage and task counts, durations and metric totals per application."""
    metric_cols = [F.col(field).alias(name) for name, field in _TASK_METRICS.items()]
    metric_sums = [sum_or_zero(name).alias(name) for name in _TASK_METRICS]
    stages_df = (
        task_records.select(
            *_TASK_KEYS, "stage_no", "launched_at", "finished_at", *metric_cols
        )
        .dropDuplicates(_TASK_KEYS)
        .groupBy(*_STAGE_KEYS)
        .agg(
            F.count("*").alias("tasks"),
            F.min("launched_at").alias("launched_at"),
            F.max("finished_at").alias("finished_at"),
            *metric_sums,
        )
    )
    stage_duration = _span_ms(F.col("launched_at"), F.col("finished_at"))
    return stages_df.groupBy("app_id").agg(
        F.count("*").alias("num_stages"),
        F.sum("tasks").alias("num_tasks"),
        _span_ms(F.min("launched_at"), F.max("finished_at")).alias("elapsed_ms"),
        sum_or_zero(stage_duration).alias("stage_duration_ms"),
        *metric_sums,
    )


def aggregate_by_minute(task_records: DataFrame) -> DataFrame:
    """Aggregate task metrics by application and UTC minute of completion.

    Streaming deduplication only happens after the shuffle. Each Arrow batch is deduplicated first,
    so that a heavily duplicated record cannot overload one task.
    """
    minute_start_seconds = floor_div(F.unix_micros("finished_at"), 60_000_000) * 60
    metric_names = ("run_ms", "cpu_ms", "bytes_read")
    finished_df = task_records.filter(F.isnotnull("finished_at")).select(
        *_TASK_KEYS,
        minute_start_seconds.alias("second"),
        (F.col("status") != "SUCCESS").alias("unsuccessful"),
        *(F.col(_TASK_METRICS[name]).alias(name) for name in metric_names),
    )
    return (
        finished_df.mapInArrow(distinct_per_batch, finished_df.schema)
        .dropDuplicates(_TASK_KEYS)
        .groupBy("app_id", F.timestamp_seconds("second").alias("minute_start"))
        .agg(
            F.count("*").alias("tasks"),
            F.count_if("unsuccessful").alias("unsuccessful_tasks"),
            *(sum_or_zero(name).alias(name) for name in metric_names),
        )
    )


def measure_stage_skew(task_records: DataFrame) -> DataFrame:
    """Compare each stage's slowest successful task with its exact median, and count stragglers.

    A straggler takes more than twice the median. The computation uses range-bucketed counts of
    distinct run times, so a large stage is never sorted or joined in a single task.
    """
    run_time_counts_df = materialize(
        task_records.filter((F.col("status") == "SUCCESS") & F.isnotnull("run_ms"))
        .groupBy(*_STAGE_KEYS, "run_ms")
        .agg(
            F.count_distinct("task_id").alias("tasks"),
            F.min("task_id").alias("first_task_id"),
        ),
        "task-times",
    )
    stage_medians_df = (
        with_running_total(run_time_counts_df, _STAGE_KEYS, ["run_ms"], F.col("tasks"))
        .groupBy(*_STAGE_KEYS)
        .agg(
            median_from_counts("run_ms", "tasks").alias("median_ms"),
            F.collect_set(range_bucket("run_ms")).alias("value_runs"),
        )
        .select(*_STAGE_KEYS, "median_ms", F.explode("value_runs").alias("value_run"))
    )
    is_straggler = F.col("run_ms") > 2 * F.col("median_ms")
    return (
        run_time_counts_df.withColumn("value_run", range_bucket("run_ms"))
        .join(stage_medians_df, [*_STAGE_KEYS, "value_run"], "left")
        .groupBy(*_STAGE_KEYS)
        .agg(
            F.sum("tasks").alias("tasks"),
            F.max("median_ms").alias("median_ms"),
            F.max("run_ms").alias("max_ms"),
            F.max_by("first_task_id", "run_ms").alias("slowest_task_id"),
            F.try_divide(F.max("run_ms"), F.max("median_ms")).alias("skew"),
            sum_or_zero(F.when(is_straggler, F.col("tasks"))).alias("stragglers"),
        )
    )


def _span_ms(start: Column, end: Column) -> Column:
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)
