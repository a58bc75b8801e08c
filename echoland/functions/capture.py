"""Capture time expressions for LiDAR returns."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# gpstime is in seconds since this epoch. Valid values lie strictly between 0 and the limit.
GPS_EPOCH = datetime(2011, 9, 14, 1, 46, 40, tzinfo=UTC)
GPS_TIME_LIMIT = 2_000_000_000


def has_valid_gps_time() -> Column:
    return (F.col("gpstime") > 0) & (F.col("gpstime") < GPS_TIME_LIMIT)


def capture_unix_time() -> Column:
    """Convert a valid gpstime to Unix time in whole seconds."""
    return F.floor("gpstime") + int(GPS_EPOCH.timestamp())
