"""Capture-time analysis: pulse consistency checks and change detection between flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoland.functions.aggregates import weighted_mode, sum_or_zero
from echoland.functions.capture import capture_unix_time, has_valid_gps_time
from echoland.functions.grid import LOCAL_CELL, cell, floor_div
from echoland.operators.features import filter_valid_positions
from echoland.operators.skew import deduplicate_with_counts

PULSE_KINDS = ("contradictory", "repeated", "incomplete", "complete")

_DAY_SECONDS = 24 * 3600
_PULSE_KEY_COLUMNS = ("pointsourceid", "scanchannel", "time")


def audit_pulses(points: DataFrame) -> DataFrame:
    """Count points, points without a valid GPS time, and pulses of each kind per flight line.

    A pulse is the set of echoes with the same flight line, scan channel and GPS time. It is
    contradictory if their return numbers are inconsistent. Otherwise it is repeated if a return
    number is duplicated, incomplete if one is missing, or else complete.
    """
    return_number = F.col("returnnumber")
    num_returns = F.col("numberofreturns")
    echo_count = F.sum("copies")
    distinct_echo_count = F.count("*")
    pulse_kind = (
        F.when(F.isnull("time"), None)
        .when(
            F.count_if(return_number.between(1, num_returns)) < distinct_echo_count,
            "contradictory",
        )
        .when(F.min(num_returns) < F.max(num_returns), "contradictory")
        .when(distinct_echo_count < echo_count, "repeated")
        .when(echo_count < F.max(num_returns), "incomplete")
        .otherwise("complete")
    )
    flight_line = F.col("pointsourceid").cast("int").alias("pointsourceid")
    gps_time = F.when(has_valid_gps_time(), F.col("gpstime")).alias("time")
    returns = points.select(
        "point_id", flight_line, "scanchannel", gps_time, return_number, num_returns
    )
    return (
        deduplicate_with_counts(returns, "point_id", together=_PULSE_KEY_COLUMNS)
        .groupBy(*_PULSE_KEY_COLUMNS)
        .agg(echo_count.alias("echoes"), pulse_kind.alias("kind"))
        .groupBy("pointsourceid")
        .agg(
            F.sum("echoes").alias("points"),
            sum_or_zero(F.when(F.isnull("kind"), F.col("echoes"))).alias(
                "untimed_points"
            ),
            F.count("kind").alias("pulses"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in PULSE_KINDS),
        )
    )


def map_changes(points: DataFrame, cell_size: float = LOCAL_CELL) -> DataFrame:
    """Compare each capture day of a cell with the previous one. The first day produces no row.

    Each day is summarised by its most frequent class and its maximum z (the surface). Points are
    pre-aggregated to one row per cell, day and class, so dense cells do not cause skew.
    """
    capture_day = F.date_from_unix_date(
        floor_div(capture_unix_time(), _DAY_SECONDS).cast("int")
    )
    cell_window = Window.partitionBy("cx", "cy").orderBy("capture_day")
    return (
        filter_valid_positions(
            points.filter(has_valid_gps_time() & F.isnotnull("classification"))
        )
        .groupBy(*cell(cell_size), capture_day.alias("capture_day"), "classification")
        .agg(F.count("*").alias("points"), F.max("z").alias("surface"))
        .repartition("cx", "cy")
        .groupBy("cx", "cy", "capture_day")
        .agg(
            F.sum("points").alias("points"),
            weighted_mode("classification", "points").alias("classification"),
            F.max("surface").alias("surface"),
        )
        .select(
            *("cx", "cy", "capture_day"),
            F.lag("capture_day").over(cell_window).alias("previous_day"),
            *("points", "classification"),
            F.lag("classification").over(cell_window).alias("previous_class"),
            (F.col("surface") - F.lag("surface").over(cell_window)).alias(
                "surface_change"
            ),
        )
        .filter(F.isnotnull("previous_day"))
    )
