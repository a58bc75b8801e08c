"""Streaming queries over the landed tables.

Each query processes all available input and returns its result table. Rerunning it with the same
``output`` resumes from the checkpoint and processes only new files. If ``every`` is set to a
trigger interval, such as '1 minute', the query polls for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from echoland.operators.filters import filter_by_splits
from echoland.schemas import HELD_OUT_SPLITS
from echoland.sources.tables import read_points, read_table, stream_table
from echoland.storage.filesystem import join_path
from echoland.storage.scratch import new_scratch_path
from echoland.streaming import aggregates
from echoland.streaming.audit import audit_stream
from echoland.streaming.scoring import score_stream


def stream_class_counts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain point counts per split and class as tiles arrive."""
    points = stream_table(spark, tables, "lidar_points")
    return aggregates.track_classes(
        points, output or new_scratch_path(spark, "class-counts"), every
    )


def stream_cell_stats(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain statistics per 2 m cell, including late-arriving points for existing cells."""
    points = stream_table(spark, tables, "lidar_points")
    return aggregates.track_cells(
        points, output or new_scratch_path(spark, "cell-stats"), every
    )


def stream_hourly_capture(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain total and late-arriving point counts per capture hour."""
    points = stream_table(spark, tables, "lidar_points")
    return aggregates.track_capture_hours(
        points, output or new_scratch_path(spark, "hours"), every
    )


def stream_null_audit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Audit missing values per all-text file while accepting or quarantining its rows."""
    text_points = stream_table(spark, tables, "text_points")
    return audit_stream(
        text_points, output or new_scratch_path(spark, "null-audit"), every
    )


def stream_word_count(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain word and document counts for a growing corpus, excluding stop words."""
    return aggregates.track_words(
        stream_table(spark, tables, "documents"),
        read_table(spark, tables, "stop_words"),
        output or new_scratch_path(spark, "word-counts"),
        every,
    )


def stream_run_progress(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest state of each training run from its log."""
    lines = stream_table(spark, tables, "run_log_lines")
    return aggregates.track_runs(
        lines, output or new_scratch_path(spark, "run-progress"), every
    )


def stream_task_totals(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate task metrics per application and minute, handling late and duplicate records."""
    records = stream_table(spark, tables, "task_records")
    return aggregates.track_tasks(
        records, output or new_scratch_path(spark, "task-totals"), every
    )
