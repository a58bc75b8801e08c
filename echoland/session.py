"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wait for all executors to register before starting a timed run.
    "spark.scheduler.minRegisteredResourcesRatio": "1.0",
    # Random forest training shuffles its statistics as serialized objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Use a shuffled hash join to avoid sorting the points when every cell partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_EXECUTOR_WAIT_SECONDS = 120


@dataclass(frozen=True)
class ClusterSettings:
    """Application resource settings. Fields left as None use the cluster's configuration."""

    executors: int | None = None
    cores: int | None = None
    executor_memory: str | None = None
    driver_memory: str | None = None

    @classmethod
    def of(cls, spark: SparkSession) -> "ClusterSettings":
        """Return a running session's resources. Local mode always counts as one executor."""
        conf = spark.sparkContext.getConf()
        parallelism = spark.sparkContext.defaultParallelism
        executors = max(_count_executors(spark), 1)
        configured_cores = None if is_local(spark) else conf.get("spark.executor.cores")
        cores = int(configured_cores or max(parallelism // executors, 1))
        memory = conf.get("spark.executor.memory"), conf.get("spark.driver.memory")
        return cls(executors, cores, *memory)

    def as_conf(self) -> dict[str, str]:
        settings = {
            "spark.executor.instances": self.executors,
            "spark.executor.cores": self.cores,
            # A standalone master accepts only a total core limit, not an executor count.
            "spark.cores.max": self.executors
            and self.cores
            and self.executors * self.cores,
            "spark.executor.memory": self.executor_memory,
            "spark.driver.memory": self.driver_memory,
        }
        return {key: str(value) for key, value in settings.items() if value is not None}


def build_session(
    app_name: str = "echoland",
    master: str | None = None,
    cluster: ClusterSettings = ClusterSettings(),
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session from the library defaults, cluster settings and ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULTS, **cluster.as_conf(), **(conf or {})}
    ).getOrCreate()


def event_log_conf(log_dir: str) -> dict[str, str]:
    """Return settings for an event log that can be read while the application is running."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def await_executors(spark: SparkSession) -> None:
    """Wait for an executor to register, raising on timeout so that jobs do not hang forever."""
    deadline = time.monotonic() + _EXECUTOR_WAIT_SECONDS
    while not (is_local(spark) or _count_executors(spark)):
        if time.monotonic() >= deadline:
            raise TimeoutError("the cluster has no room for an executor of this size")
        time.sleep(1)


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _count_executors(spark: SparkSession) -> int:
    # Subtract the driver, which is listed along with the registered executors.
    return len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1
