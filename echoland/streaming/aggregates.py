"""Streaming aggregations. Each takes a stream and an output path, and returns the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoland.functions.aggregates import sample_std
from echoland.functions.capture import capture_unix_time, has_valid_gps_time
from echoland.functions.grid import LOCAL_CELL, cell, floor_div, roughness
from echoland.functions.words import words
from echoland.operators.corpus import remove_stop_words
from echoland.operators.features import filter_valid_positions
from echoland.operators.run_records import get_latest_run_states
from echoland.operators.tasks import aggregate_by_minute
from echoland.streaming.runner import upsert_streaming_aggregate

# A point is late if it is ingested more than a week after its capture time.
LATENESS_THRESHOLD_SECONDS = 7 * 24 * 3600

_SECONDS_PER_HOUR = 3600


def track_classes(
    points: DataFrame, output_path: str, trigger_interval: str | None = None
) -> DataFrame:
    """Track the point count and latest ingestion time per split and class."""
    class_code = F.col("classification").cast("int").alias("classification")
    counts = points.groupBy("split", class_code).agg(
        F.count("*").alias("points"), F.max("landed_at").alias("last_landed_at")
    )
    return upsert_streaming_aggregate(
        counts, ["split", "classification"], output_path, trigger_interval
    )


def track_cells(
    points: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
    cell_size: float = LOCAL_CELL,
) -> DataFrame:
    """Track point density, elevation statistics and roughness per split and grid cell."""
    cell_stats = (
        filter_valid_positions(points)
        .groupBy("split", *cell(cell_size))
        .agg(
            F.count("*").alias("local_density"),
            F.min("z").alias("min_z"),
            (F.max("z") - F.min("z")).alias("local_z_range"),
            F.coalesce(sample_std("z"), F.lit(0.0)).alias("local_z_std"),
        )
        .withColumn(
            "roughness", roughness(F.col("local_z_std"), F.col("local_z_range"))
        )
    )
    return upsert_streaming_aggregate(
        cell_stats, ["split", "cx", "cy"], output_path, trigger_interval
    )


def track_capture_hours(
    points: DataFrame, output_path: str, trigger_interval: str | None = None
) -> DataFrame:
    """Track total and late point counts and mean intensity per UTC hour of capture."""
    capture_time = capture_unix_time()
    hour_start = F.timestamp_seconds(
        floor_div(capture_time, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
    is_late = F.col("landed_at") > F.timestamp_seconds(
        capture_time + LATENESS_THRESHOLD_SECONDS
    )
    hourly_stats = (
        points.filter(has_valid_gps_time())
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_late).alias("late_points"),
            F.avg("intensity").alias("mean_intensity"),
        )
    )
    return upsert_streaming_aggregate(
        hourly_stats, ["hour_start"], output_path, trigger_interval
    )


def track_words(
    documents: DataFrame,
    stop_words: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Track the occurrence count and document frequency of each word, excluding stop words.

    Each document is exploded twice, into all its words and into its distinct words, so that a
    single aggregation computes both counts without per-document state.
    """
    word_lists = F.array("words", F.array_distinct("words"))
    counts = (
        documents.select(words(F.col("text")).alias("words"))
        .select(F.posexplode(word_lists).alias("listing", "words"))
        .select("listing", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("listing") == 0).alias("occurrences"),
            F.count_if(F.col("listing") == 1).alias("document_count"),
        )
    )
    filtered_counts = remove_stop_words(counts, stop_words, identity="word")
    return upsert_streaming_aggregate(
        filtered_counts, ["word"], output_path, trigger_interval
    )


def track_runs(
    log_lines: DataFrame, output_path: str, trigger_interval: str | None = None
) -> DataFrame:
    """Track the latest log message and state of each training run."""
    return upsert_streaming_aggregate(
        get_latest_run_states(log_lines), ["log_path"], output_path, trigger_interval
    )


def track_tasks(
    task_records: DataFrame, output_path: str, trigger_interval: str | None = None
) -> DataFrame:
    """Track task metrics per application and minute. Duplicate task records are counted once."""
    return upsert_streaming_aggregate(
        aggregate_by_minute(task_records),
        ["app_id", "minute_start"],
        output_path,
        trigger_interval,
    )
