"""Working tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and lets later steps
read only the columns that they need. Each application keeps to one folder of its own in there.
"""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from echoland.session import is_local
from echoland.storage.filesystem import escape_glob, join_path, delete_recursively

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_own_folders: dict[str, str] = {}
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _own_folders:
            _own_folders[app_id] = join_path(
                get_scratch_root(spark), _unique_name("echoland")
            )
        return join_path(_own_folders[app_id], _unique_name(prefix))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables, invalidating any DataFrames that read them."""
    with _lock:
        scratch_dir = _own_folders.pop(spark.sparkContext.applicationId, None)
    if scratch_dir is not None:
        delete_recursively(spark, scratch_dir)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="echoland-", ignore_cleanup_errors=True)


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
