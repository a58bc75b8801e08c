"""Land-cover classification and analytics for airborne LiDAR point clouds on Apache Spark."""

__version__ = "0.1.0"
